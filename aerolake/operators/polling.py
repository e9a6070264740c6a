"""Polling the measurement API: requests, outcomes and published messages.

A poll round issues one request per active installation through a
transport.  The transport returns ``(http_status, body, error, elapsed_ms)``
per request; recorded responses stand in for it offline.  Good responses
become keyed topic messages, failures become error rows, and one failure
never stops the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.functions import floor_time
from aerolake.operators.readings import is_json_object, with_document
from aerolake.sources.tables import broadcast_if_small

# Installations are polled at every full and half hour.
ROUND_SECONDS = 1800
RESPONSE_REASONS = ("transport_error", "http_error", "not_json", "no_current", "no_values")


def response_ok(status: Column, body: Column) -> Column:
    """A usable response: HTTP 200 with a JSON object body."""
    return F.coalesce((status == F.lit(200)) & body.isNotNull() & is_json_object(body), F.lit(False))


def polled_requests(installations: DataFrame, responses: DataFrame) -> DataFrame:
    """The requests of active installations (null or false ``active`` is not polled)."""
    active = installations.where(F.col("active") == F.lit(True)).select(
        F.col("sensor_id").cast("long").alias("_active_id")
    )
    return responses.join(broadcast_if_small(active), responses["sensor_id"] == F.col("_active_id"), "left_semi")


def recorded_answers(installations: DataFrame, responses: DataFrame, rounds: DataFrame, every: int = ROUND_SECONDS) -> DataFrame:
    """What recorded ``responses`` answer when all active installations are polled in each of ``rounds``.

    An installation's answer in a round is its earliest request of that time,
    the one with the lowest id among equals; without one it isn't polled.
    Keeps the columns of ``responses`` and adds ``round``.
    """
    placed = polled_requests(installations, responses).withColumn("round", floor_time(F.col("requested_at"), every))
    first = F.min_by(F.struct(*responses.columns), F.struct("requested_at", "response_id")).alias("answer")
    return placed.join(rounds, "round", "left_semi").groupBy("round", F.col("sensor_id").alias("of")).agg(first).select("round", "answer.*")


def encode_messages(requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Good responses as keyed messages; failures as error rows.

    ``key`` is the sensor id's decimal text and ``value`` the body, both
    UTF-8; for failures both are null and ``error`` says what went wrong.
    """
    ok = response_ok(F.col("http_status"), F.col("body"))
    error = (
        F.when(F.col("http_status").isNull(),
               F.concat(F.lit("transport error: "), F.coalesce(F.col("error"), F.lit("no response"))))
        .when(F.col("http_status") != F.lit(200), F.concat(F.lit("http status "), F.col("http_status").cast("string")))
        .otherwise(F.lit("response body is not a JSON object"))
    )
    return requests.select(
        *keep, "response_id", "sensor_id", ok.alias("ok"),
        F.when(ok, F.col("sensor_id").cast("string").cast("binary")).alias("key"),
        F.when(ok, F.col("body").cast("binary")).alias("value"),
        F.when(~ok, error).alias("error"),
    )


def poll_and_publish(installations: DataFrame, responses: DataFrame) -> DataFrame:
    """One outcome row per request of an active installation."""
    return encode_messages(polled_requests(installations, responses))


def poll_error_summary(responses: DataFrame) -> DataFrame:
    """Per sensor and day: requests, successes and failures by kind, mean latency."""
    ok = response_ok(F.col("http_status"), F.col("body"))
    status = F.col("http_status")
    return responses.groupBy("sensor_id", F.to_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(ok, F.lit(1))).alias("ok"),
        F.count(F.when((status == 200) & ~ok, F.lit(1))).alias("bad_body"),
        F.count(F.when(status.isNotNull() & (status != 200), F.lit(1))).alias("http_error"),
        F.count(F.when(status.isNull(), F.lit(1))).alias("transport_error"),
        F.avg("elapsed_ms").alias("mean_elapsed_ms"),
    )


def poll_latency_quantiles(responses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate latency percentiles per status class (2xx, 4xx, 5xx...)."""
    rows = responses.where(F.col("http_status").isNotNull() & F.col("elapsed_ms").isNotNull())
    klass = F.concat(F.floor(F.col("http_status") / 100).cast("string"), F.lit("xx"))
    q = F.percentile_approx("elapsed_ms", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy(klass.alias("status_class")).agg(F.count(F.lit(1)).alias("requests"), q.alias("q"))
    return agg.select("status_class", "requests", *[
        F.col("q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p90", "p99"))
    ])


def response_quarantine(responses: DataFrame) -> DataFrame:
    """Responses that cannot yield a measurement, with the first failed check."""
    parsed = with_document(responses, F.col("body"), schemas.document(current=("values",)),
                           keep=("response_id", "sensor_id", "http_status", "body"))
    cur = F.col("doc.current")
    reason = (
        F.when(F.col("http_status").isNull(), F.lit("transport_error"))
        .when(F.col("http_status") != F.lit(200), F.lit("http_error"))
        .when(F.col("doc").isNull(), F.lit("not_json"))
        .when(cur.isNull(), F.lit("no_current"))
        .when(F.coalesce(F.size(cur["values"]), F.lit(-1)) <= 0, F.lit("no_values"))
    )
    return parsed.select("response_id", "sensor_id", reason.alias("reason")).where(F.col("reason").isNotNull())
