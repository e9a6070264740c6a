"""Data-quality checks on landed messages, catalogues and site labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake import schemas
from aerolake.functions import sensor_id_from_key, to_float, wall_clock_time
from aerolake.operators.polling import response_ok
from aerolake.operators.readings import body_text, is_clean, parse_document, with_document
from aerolake.operators.sequences import range_chunk, with_previous
from aerolake.sources.tables import broadcast_if_small

# Quarantine reasons, in the order the checks run.
QUARANTINE_REASONS = ("null_body", "not_json", "no_current", "no_values", "bad_key", "bad_time", "bad_value")


def quarantine_reason(doc: Column, is_object: Column, value: Column, key: Column) -> Column:
    """The first failed check of a message, or null when it gives clean readings.

    ``doc`` is the parsed document and ``is_object`` whether the body is a
    JSON object; both are computed once per message by the caller.
    """
    cur = doc["current"]
    values = cur["values"]
    bad_element = F.exists(
        values, lambda e: e.isNull() | e["name"].isNull() | to_float(e["value"]).isNull()
    )
    return (
        F.when(value.isNull(), F.lit("null_body"))
        .when(~is_object, F.lit("not_json"))
        .when(cur.isNull(), F.lit("no_current"))
        .when(F.coalesce(F.size(values), F.lit(-1)) <= 0, F.lit("no_values"))
        .when(sensor_id_from_key(key).isNull(), F.lit("bad_key"))
        .when(wall_clock_time(cur["fromDateTime"]).isNull() | wall_clock_time(cur["tillDateTime"]).isNull(),
              F.lit("bad_time"))
        .when(bad_element, F.lit("bad_value"))
    )


def _checked(messages: DataFrame) -> DataFrame:
    """Messages with their parsed document as ``_doc`` and a ``reason``, null for clean messages.

    The parsed document passes through a one-element generator, which
    Catalyst cannot inline into the checks: each body is parsed once, not
    once per check.
    """
    parsed = messages.select(
        "*",
        F.inline(F.array(F.struct(
            parse_document(F.col("value"), schemas.document()).alias("_doc"),
        ))),
    )
    reason = quarantine_reason(F.col("_doc"), F.col("_doc").isNotNull(), F.col("value"), F.col("key"))
    return parsed.withColumn("reason", reason)


def with_quarantine_reason(messages: DataFrame) -> DataFrame:
    """Messages with a ``reason`` column, null for clean messages."""
    return _checked(messages).drop("_doc")


def checked_periods(messages: DataFrame) -> DataFrame:
    """Every message's position, key and ``reason`` with its current period instead of its body.

    The period is as ``select_current`` gives it, so nothing has to be parsed
    again, and the rows are small enough to be kept.
    """
    current = F.col("_doc.current")
    return _checked(messages).select(
        "partition", "offset", "key", "reason", sensor_id_from_key(F.col("key")).alias("sensor_id"),
        wall_clock_time(current["fromDateTime"]).alias("from_time"), wall_clock_time(current["tillDateTime"]).alias("until_time"),
        current["values"].alias("values"))


def message_quarantine(messages: DataFrame) -> DataFrame:
    """Every message row that cannot give clean readings, with its first failed check."""
    return with_quarantine_reason(messages).where(F.col("reason").isNotNull()).select(
        "partition", "offset", "key", "reason"
    )


def installation_scorecard(installations: DataFrame, responses: DataFrame, messages: DataFrame) -> DataFrame:
    """Every installation with its poll failures, message quality and last clean reading.

    Each count is made for its own table, so many requests never multiply
    messages; it is 0 where the sensor has no rows.  Each body is parsed once:
    a message gives a row of its own beside those of its values.
    """
    values = F.coalesce(F.col("_doc.current.values"), F.expr("array()"))
    parsed = messages.select("key", "value", F.inline(F.array(F.struct(parse_document(F.col("value"), schemas.document()).alias("_doc")))))
    rows = parsed.select(
        sensor_id_from_key(F.col("key")).alias("sensor_id"),
        quarantine_reason(F.col("_doc"), F.col("_doc").isNotNull(), F.col("value"), F.col("key")).isNotNull().alias("bad"),
        wall_clock_time(F.col("_doc.current.fromDateTime")).alias("from_time"),
        wall_clock_time(F.col("_doc.current.tillDateTime")).alias("until_time"),
        F.posexplode(F.concat(F.array(F.lit(None)), values)).alias("place", "e"))
    of_message, of_value = F.col("place") == 0, F.col("place") > 0
    distinct = rows.groupBy(
        "sensor_id", of_message.alias("is_message"), F.when(of_value, F.col("from_time")).alias("from_time"),
        F.when(of_value, F.col("until_time")).alias("until_time"), F.col("e.name").alias("metric"), to_float(F.col("e.value")).alias("value"),
    ).agg(F.count(F.lit(1)).alias("copies"), F.count_if("bad").alias("bad"))
    clean = ~F.col("is_message") & is_clean()
    topic = distinct.groupBy("sensor_id").agg(
        F.sum(F.when(F.col("is_message"), F.col("copies"))).alias("messages"),
        F.sum(F.when(F.col("is_message"), F.col("bad"))).alias("quarantined"),
        F.count_if(clean).alias("readings"), F.max(F.when(clean, F.col("from_time"))).alias("last_from_time"))
    polls = responses.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(~response_ok(F.col("http_status"), F.col("body"))).alias("failed_requests"))
    counts = ("requests", "failed_requests", "messages", "quarantined", "readings")
    return (installations.select("sensor_id", "active").join(polls, "sensor_id", "left")
            .join(topic.withColumn("sensor_id", F.col("sensor_id").cast("long")), "sensor_id", "left")
            .select("sensor_id", "active", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts), "last_from_time"))


def message_quality_daily(messages: DataFrame) -> DataFrame:
    """Per broker day and sensor: messages received, clean and quarantined."""
    marked = with_quarantine_reason(messages)
    return marked.groupBy(
        F.to_date("timestamp").alias("day"), sensor_id_from_key(F.col("key")).alias("sensor_id")
    ).agg(F.count(F.lit(1)).alias("messages"), F.count("reason").alias("quarantined")).select(
        "day", "sensor_id", "messages", (F.col("messages") - F.col("quarantined")).alias("clean"), "quarantined"
    )


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Messages whose exact key and body bytes were delivered more than once.

    Two partial aggregations: per position, then per message; a message copied
    many times is combined before either shuffle.
    """
    per_position = messages.groupBy("key", "value", "partition", "offset").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")
    )
    return per_position.groupBy("key", "value").agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("positions"),
        F.min("lo").alias("first_timestamp"), F.max("hi").alias("last_timestamp"),
    ).where(F.col("copies") > 1)


def keyed_messages(messages: DataFrame) -> DataFrame:
    """One row per message with its sensor id (by the key rule) and broker time."""
    return messages.select(sensor_id_from_key(F.col("key")).alias("sensor_id"), "timestamp")


def unknown_sensor_messages(messages: DataFrame, installations: DataFrame) -> DataFrame:
    """Message counts per sensor id absent from the installation catalogue."""
    per_sensor = keyed_messages(messages).where(F.col("sensor_id").isNotNull()).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )
    known = broadcast_if_small(installations.select(F.col("sensor_id").cast("long").alias("_known")))
    return per_sensor.join(known, per_sensor["sensor_id"].cast("long") == known["_known"], "left_anti")


def silent_installations(installations: DataFrame, readings: DataFrame,
                         start: str = "2021-06-24 00:00:00", end: str = "2021-07-01 00:00:00") -> DataFrame:
    """Active installations without a reading in ``[start, end)``, with their last reading time."""
    in_range = (F.col("from_time") >= F.to_timestamp(F.lit(start))) & (F.col("from_time") < F.to_timestamp(F.lit(end)))
    per_sensor = readings.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id").agg(
        F.max("from_time").alias("last_from_time"),
        F.max(F.when(in_range, F.lit(1)).otherwise(F.lit(0))).alias("_seen"),
    )
    active = installations.where(F.col("active") == F.lit(True)).select(F.col("sensor_id").cast("long").alias("sensor_id"))
    joined = active.join(per_sensor.withColumn("sensor_id", F.col("sensor_id").cast("long")), "sensor_id", "left")
    return joined.where(F.coalesce(F.col("_seen"), F.lit(0)) == 0).select("sensor_id", "last_from_time")


def late_arrivals(messages: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Messages that reached the topic more than ``threshold_seconds`` after their period ended."""
    parsed = with_document(messages, body_text(F.col("value")), schemas.document(current=("tillDateTime",)),
                           keep=("partition", "offset", "key", "timestamp"))
    rows = parsed.select(
        "partition", "offset", sensor_id_from_key(F.col("key")).alias("sensor_id"),
        wall_clock_time(F.col("doc.current.tillDateTime")).alias("until_time"), "timestamp",
    ).where(F.col("until_time").isNotNull())
    delay = F.floor((F.unix_micros("timestamp") - F.unix_micros("until_time")) / F.lit(1_000_000))
    return rows.withColumn("delay_seconds", delay.cast("long")).where(F.col("delay_seconds") > F.lit(threshold_seconds))


def offset_gaps(messages: DataFrame, chunk_size: int = 1_000_000) -> DataFrame:
    """Runs of offsets missing inside each topic partition."""
    offsets = messages.select("partition", "offset").distinct()
    prev = with_previous(offsets, ["partition"], "offset", [], range_chunk(F.col("offset"), chunk_size))
    return prev.where(F.col("offset") - F.col("prev_offset") > 1).select(
        "partition", (F.col("prev_offset") + 1).alias("gap_start"), (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("missing"),
    )


def _location_problem(lat: Column, lon: Column) -> Column:
    missing = lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon)
    out = (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180)
    return F.when(missing, F.lit("missing")).when(out, F.lit("out_of_range"))


def invalid_locations(installations: DataFrame, points: DataFrame) -> DataFrame:
    """Installations and points whose coordinates cannot be used for distances."""
    inst = installations.select(
        F.lit("installations").alias("source"), F.col("sensor_id").cast("long").alias("id"),
        _location_problem(F.col("lat"), F.col("lon")).alias("reason"),
    )
    pts = points.select(
        F.lit("points").alias("source"), F.col("point_id").cast("long").alias("id"),
        _location_problem(F.col("lat"), F.col("lon")).alias("reason"),
    )
    return inst.unionByName(pts).where(F.col("reason").isNotNull())


@F.pandas_udf(T.StringType())
def normalize_label(labels):
    """Unicode NFC form, trimmed of white space at both ends, lower-cased."""
    import unicodedata

    return labels.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())


def site_label_variants(sites: DataFrame) -> DataFrame:
    """Raw site labels sharing a normalised form with another raw label."""
    per_variant = sites.where(F.col("site").isNotNull()).groupBy(F.col("site").alias("variant")).agg(
        F.count(F.lit(1)).alias("sensors")
    ).withColumn("normalized", normalize_label(F.col("variant")))
    shared = per_variant.groupBy("normalized").agg(F.count(F.lit(1)).alias("_variants")).where(F.col("_variants") >= 2)
    return per_variant.join(shared, "normalized").select("normalized", "variant", "sensors")


def metric_catalog(readings: DataFrame) -> DataFrame:
    """Metric names as sent, with volumes, value coverage, sensors and time span."""
    return readings.groupBy("metric").agg(
        F.count(F.lit(1)).alias("readings"), F.count("value").alias("with_value"),
        F.count_distinct("sensor_id").alias("sensors"), F.min("from_time").alias("first_from"),
        F.max("from_time").alias("last_from"),
    )
