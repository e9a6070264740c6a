"""Web archives, main text and chat rendering on small made-up rows."""

from __future__ import annotations

import hashlib
import json
import time

import pytest

from aerolake.llm import chat, warc, wrappers
from aerolake.session import run_folder

PAGE = ("<html><body><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies</div><article><h1>{title}</h1>"
        "<p>First &amp; <b>bold</b>\n text<p>Second{n}</article><div class=comments><p>Nice post</p></div>"
        "<script>if (a<b) '</p>'</script><footer>(c)</footer></body></html>")


def test_archives_round_trip(spark):
    long = "žluť " * 50
    big = "".join(chr(33 + i * 7919 % 90) for i in range(1000)) * 17_000
    rows = [(1, "http://a/x y", long), (2, None, long), (3, "http://a/3", "short"), (4, "http://a/4", "short"), (5, "u", None),
            (6, "u", ""), (7, "u", big)]
    path = run_folder(spark, "warc-test")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = {r["record_id"].split(":")[-1]: r for r in warc.read_archives(spark, path).collect()}
    assert len(found) == len(rows) and all(r["intact"] for r in found.values())
    for i, _, text in rows:
        data, r = (text or "").encode(), found[str(i)]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert r["record_type"] == ("revisit" if i == 2 else "response")
        assert r["payload"] == (None if i == 2 else data)
    assert found["2"]["refers_to"].endswith(":1") and found["1"]["target_uri"] == "http://a/x%20y"


def test_damaged_record_is_noticed():
    data = warc.record("urn:record:1", "u", "d", b"payload", hashlib.sha256(b"payload").hexdigest(), None)
    assert warc.parse(data)[-1] and not warc.parse(data.replace(b"payload\r\n\r\n", b"pay1oad\r\n\r\n"))[-1]


def test_main_text_of_articles(spark):
    rows = [(i, f"http://news.example/{i}", PAGE.format(title=f"T{i}", n=i)) for i in range(4)]
    rows += [(8, None, None), (9, "not a url", ""), (10, "http://one.example", "just text &lt;here&gt;")]
    found = {r["page_id"]: r for r in wrappers.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[2]["text"] == "T2\n\nFirst & bold text\n\nSecond2"
    assert found[8]["text"] == found[9]["text"] == "" and found[9]["n_chars"] == 0
    assert found[10]["text"] == "just text <here>"


def test_wrapper_tells_template_text_from_content(spark):
    """Without an article element, text that all pages of a host share belongs to the template."""
    rows = [(i, "http://plain.example/p", f"<body><div class=top>Site name</div><div class=text><p>Story {i}</p></div></body>")
            for i in range(5)]
    found = wrappers.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"Story {i}" for i in range(5)}


def test_texts_with_a_common_opening_are_content(spark):
    """Only texts that are equal to their end belong to the template."""
    opening = "The office gives notice of the following change to the timetable of all regional lines: "
    rows = [(i, "http://notices.example/p", f"<body><div class=top>{opening * 2}</div><div class=text>{opening}line {i}</div></body>")
            for i in range(5)]
    found = wrappers.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"{opening}line {i}" for i in range(5)}


def test_alignment_finds_optional_and_repeated_groups():
    a, b = (wrappers.page_tree(wrappers.blocks(h)) for h in ("<div><p>a<p>b</div><h2>x</h2>", "<div><p>c</div><ul><li>n</ul><h2>x</h2>"))
    div, ul, h2 = wrappers.align(a, b)[4]
    assert (div[0], div[4][0][0], div[4][0][3]) == ("div", "p", True) and (ul[0], ul[2]) == ("ul", True)
    assert h2[4][0][1] == "x" and div[4][0][4][0][1] is None


def test_every_participant_is_the_assistant_once(spark):
    rows = [(1, 0, "system", "Be kind"), (1, 1, "ann", "hi"), (1, 2, "bob", "yo <|im_end|>"), (1, 3, "ann", None), (1, 3, "ann", None),
            (1, None, None, "late"), (2, 0, "system", "alone"), (None, 0, "eve", "lost")]
    found = chat.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    by = {(r["conv_id"], r["assistant"]): r for r in sorted(found, key=lambda r: r["first_turn"] is not None)}
    assert set(by) == {(1, "ann"), (1, "bob"), (1, "unknown"), (None, "eve")}
    ann = by[1, "ann"]
    assert ann["text"] == ("<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>assistant\nhi<|im_end|>\n"
                           "<|im_start|>user name=bob\nyo < |im_end|><|im_end|>\n<|im_start|>assistant\n<|im_end|>\n")
    assert [r["text"] for r in found if r["assistant"] == "ann" and r["first_turn"] is None] == [
        "<|im_start|>user name=unknown\nlate<|im_end|>\n"]
    assert [ann["text"][m["start"]:m["start"] + m["length"]] for m in ann["mask"]] == ["hi<|im_end|>", "<|im_end|>"]


def test_long_and_crowded_dialogues_come_in_parts(spark):
    rows = [(1, t // 3, f"s{t % 2}", f"m{t}") for t in range(60)]
    found = chat.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"),
                                     turns_per_part=10, messages_per_part=20).collect()
    for who in ("s0", "s1"):
        parts = [r for r in found if r["assistant"] == who]
        assert len(parts) > 2 and sum(r["n_messages"] for r in parts) == 60
        assert all(sum(f"\nm{t}<" in r["text"] for r in parts) == 1 for t in range(60))


def text_of(*pages):
    """Texts of made-up pages of one host, by their common wrapper."""
    trees = [wrappers.page_tree(wrappers.blocks(page)) for page in pages]
    whole = trees[0]
    for tree in trees[1:]:
        whole = wrappers.align(whole, tree)
    fields = wrappers.content_fields(json.dumps(whole), len(pages))
    return [wrappers.main_text(page, fields) for page in pages]


@pytest.mark.parametrize("around", [
    "<div class='no-sidebar'>{}</div>", "<div class='page comments-open'>{}</div>", "<div class='has-banner'>{}</div>",
    "<form id='page'><input name=q>{}</form>", "<div class='social'>{}</div>"])
@pytest.mark.parametrize("article", ["<article><p>The whole story</p></article>", "<div class=text><p>The whole story</p></div>"])
def test_elements_around_an_article_do_not_hide_it(around, article):
    if "social" in around and "<article>" not in article:
        pytest.skip("nothing tells this text from a list of shares")
    assert text_of(f"<body><nav>Menu</nav>{around.format(article)}<footer>(c)</footer></body>") == ["The whole story"]


def test_comments_in_article_elements_are_left_out():
    page = "<body><div class=text><p>Story</p></div><div class=comments><article><p>A long reader comment</p></article></div></body>"
    assert text_of(page) == ["Story"]


def test_other_pages_of_a_host_decide_what_is_content():
    pages = [f"<body><div class=a><p>Printed in five towns</p></div><div class=b><p>Story {i}</p></div></body>" for i in range(3)]
    assert text_of(pages[0]) == ["Printed in five towns\n\nStory 0"]
    assert text_of(*pages) == [f"Story {i}" for i in range(3)]


@pytest.mark.parametrize("opening", ["<div>" * 3000, "<div class=x><section>" * 3000, "<ul><li>" * 3000])
def test_deeply_nested_pages(opening):
    assert text_of(f"{opening}<article><p>Deep text</p></article>", "<p>Other</p>")[0] == "Deep text"


@pytest.mark.parametrize("piece", ["<a ", "<!", "<a x=\"", "<div x='", "<div>x", "<script>", "</p>"])
def test_time_is_linear_in_broken_markup(piece):
    start = time.perf_counter()
    text_of(piece * (300_000 // len(piece)))
    assert time.perf_counter() - start < 20


def test_scripts_do_not_hide_what_follows():
    assert text_of("<script>document.write(\"<p title='\")</script><p>It's here</p><script>x = '>'</script>") == ["It's here"]
