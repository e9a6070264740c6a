"""Chunked ordered scans equal a plain sequential scan, hot groups and day boundaries included."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from aerolake.operators.sequences import day_chunk, with_previous, with_run_start, with_value_runs


def test_previous_and_runs_across_many_days(spark):
    rnd = random.Random(5)
    start = dt.datetime(2021, 5, 1)
    rows = []
    for g, n in ((1, 3000), (2, 40), (3, 1)):
        t = start
        for _ in range(n):
            t += dt.timedelta(minutes=rnd.choice([1, 30, 90, 600, 3000]))
            rows.append((g, t, rnd.choice([1.0, 1.0, 2.0])))
    df = spark.createDataFrame(rows, "g int, t timestamp, v double")
    prev = with_previous(df, ["g"], "t", ["v"], day_chunk(F.col("t")))
    flagged = prev.withColumn("s", F.col("prev_v").isNull() | (F.col("prev_v") != F.col("v")))
    runs = with_run_start(flagged, ["g"], "t", "s", day_chunk(F.col("t")), "run")
    got = {(r.g, r.t): (r.prev_t, r.prev_v, r.run) for r in runs.collect()}
    expected = {}
    for g in (1, 2, 3):
        seq = sorted((t, v) for gg, t, v in rows if gg == g)
        run = None
        for i, (t, v) in enumerate(seq):
            p = seq[i - 1] if i else (None, None)
            if i == 0 or p[1] != v:
                run = t
            expected[(g, t)] = (p[0], p[1], run)
    assert got == expected


def test_single_pass_value_runs_equal_two_pass(spark):
    rnd = random.Random(11)
    start = dt.datetime(2021, 5, 1)
    rows = []
    for g, n in ((1, 2500), (2, 30), (3, 1)):
        t = start
        for _ in range(n):
            t += dt.timedelta(minutes=rnd.choice([1, 30, 90, 600, 3000]))
            rows.append((g, t, rnd.choice([1.0, 1.0, 1.0, 2.0])))
    df = spark.createDataFrame(rows, "g int, t timestamp, v double")
    got = {(r.g, r.t): r.run for r in with_value_runs(df, ["g"], "t", "v", day_chunk(F.col("t")), "run").collect()}
    expected = {}
    for g in (1, 2, 3):
        seq = sorted((t, v) for gg, t, v in rows if gg == g)
        run = None
        for i, (t, v) in enumerate(seq):
            if i == 0 or seq[i - 1][1] != v:
                run = t
            expected[(g, t)] = run
    assert got == expected
