"""Fetching measurements from the REST API, and publishing them to the topic.

Fetching runs inside Spark tasks: the sensor table is spread over ``n``
partitions, and each task keeps several of its sensors' requests in flight;
``n`` times that number bounds the concurrent requests.  Every request yields one
row, successful or not, so one failing sensor never stops the others.
Because task retries repeat requests, callers write the fetched rows out
once before using them.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.sources.messages import TOPIC

RESPONSE_SCHEMA = (
    "sensor_id long, requested_at timestamp, http_status int, content_type string, body string, "
    "error string, elapsed_ms int"
)


def http_fetcher(url_template: str, headers: Mapping[str, str] | None = None,
                 timeout_s: float = 30.0) -> Callable[[int], dict]:
    """A function from sensor id to one response row, via HTTP GET.

    ``url_template`` holds ``{sensor_id}``; credentials go in ``headers`` and
    are never written to the output.
    """
    def fetch(sensor_id: int) -> dict:
        url = url_template.format(sensor_id=sensor_id)
        request = urllib.request.Request(url, headers=dict(headers or {}))
        started = time.monotonic()
        row = {"sensor_id": sensor_id, "requested_at": pd.Timestamp.now(tz="UTC").tz_localize(None),
               "http_status": None, "content_type": None, "body": None, "error": None}
        try:
            with urllib.request.urlopen(request, timeout=timeout_s) as response:
                row["http_status"] = response.status
                row["content_type"] = response.headers.get("Content-Type")
                row["body"] = response.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as e:
            row["http_status"] = e.code
            row["body"] = e.read().decode("utf-8", "replace")
        except Exception as e:  # a failed request becomes an error row
            row["error"] = str(e) or type(e).__name__
        row["elapsed_ms"] = int((time.monotonic() - started) * 1000)
        return row

    return fetch


def fetch_measurements(sensors: DataFrame, fetch: Callable[[int], dict], concurrency: int = 8, in_flight: int = 16) -> DataFrame:
    """One response row per sensor id, fetched inside Spark tasks.

    ``concurrency`` tasks keep up to ``in_flight`` requests open each, so a
    slow sensor holds up no other and at most ``concurrency * in_flight``
    requests are open at once.  Rows come in the order of the answers.
    """
    def guarded(sensor_id: int) -> dict:
        started = time.monotonic()
        try:
            return fetch(sensor_id)
        except Exception as e:  # a transport failure becomes an error row
            return {"sensor_id": sensor_id, "requested_at": pd.Timestamp.now(tz="UTC").tz_localize(None),
                    "http_status": None, "content_type": None, "body": None,
                    "error": str(e) or type(e).__name__, "elapsed_ms": int((time.monotonic() - started) * 1000)}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = (int(s) for batch in batches for s in batch["sensor_id"])
        with ThreadPoolExecutor(in_flight) as pool:
            open_ = {pool.submit(guarded, s) for s in islice(waiting, in_flight)}
            while open_:
                done, open_ = wait(open_, return_when=FIRST_COMPLETED)
                open_ |= {pool.submit(guarded, s) for s in islice(waiting, len(done))}
                yield pd.DataFrame([f.result() for f in done], columns=["sensor_id", "requested_at", "http_status", "content_type",
                                                                        "body", "error", "elapsed_ms"])

    ids = sensors.select(F.col("sensor_id").cast("long").alias("sensor_id"))
    return ids.repartition(concurrency).mapInPandas(run, RESPONSE_SCHEMA)


def publish_messages(messages: DataFrame, servers: str | None = None, path: str | None = None,
                     topic: str = TOPIC, mode: str = "append") -> None:
    """Publish ``(key, value)`` messages: to Kafka with gzip, or as gzip Parquet under ``path``.

    ``mode`` says what happens to files already under ``path``.
    """
    rows = messages.select("key", "value")
    if servers:
        (rows.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
         .option("kafka.compression.type", "gzip").save())
    elif path:
        rows.withColumn("topic", F.lit(topic)).write.mode(mode).option("compression", "gzip").parquet(path)
    else:
        raise ValueError("give Kafka servers or a path to publish to")
