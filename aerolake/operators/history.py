"""Reading histories: the legacy archive, backfill from history and forecasts.

Several sources describe the same reading identity (sensor, start time,
metric).  Merges are one ``groupBy`` over the union of the sources with
conditional aggregates per source, so the winning source and its extreme
values come out of a single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.functions import exact_time, sensor_id_from_text, to_float
from aerolake.operators.readings import is_clean

IDENTITY = ["sensor_id", "from_time", "metric"]


def import_legacy_archive(legacy: DataFrame) -> DataFrame:
    """Coerce the older archiver's all-text rows to the typed readings schema.

    Bad fields become null; repeated rows stay repeated.
    """
    return legacy.select(
        sensor_id_from_text(F.col("key")).alias("sensor_id"),
        exact_time(F.col("fromTime")).alias("from_time"),
        exact_time(F.col("untilTime")).alias("until_time"),
        F.col("name").alias("metric"),
        to_float(F.col("value")).alias("value"),
    )


def legacy_archive_dedupe(imported: DataFrame) -> DataFrame:
    """Distinct typed legacy readings with their copy counts."""
    return imported.groupBy(*schemas.READING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def prefer_source(preferred: DataFrame, fallback: DataFrame, preferred_name: str, fallback_name: str) -> DataFrame:
    """One row per reading identity in either input, the preferred input winning.

    Among the winning source's rows for an identity, value and until_time are
    the greatest.  Both inputs are limited to clean identity rows first.
    """
    cols = [*IDENTITY, "until_time", "value"]
    a = preferred.select(*cols, F.lit(True).alias("_pref"))
    b = fallback.select(*cols, F.lit(False).alias("_pref"))
    return prefer_marked(a.unionByName(b), preferred_name, fallback_name)


def prefer_marked(rows: DataFrame, preferred_name: str, fallback_name: str) -> DataFrame:
    """``prefer_source`` for readings of both sources in one table, where ``_pref`` marks the preferred one's."""
    agg = rows.where(is_clean()).groupBy(*IDENTITY).agg(
        F.max("_pref").alias("_has_pref"),
        F.max(F.when(F.col("_pref"), F.col("value"))).alias("_pv"),
        F.max(F.when(F.col("_pref"), F.col("until_time"))).alias("_pu"),
        F.max(F.when(~F.col("_pref"), F.col("value"))).alias("_fv"),
        F.max(F.when(~F.col("_pref"), F.col("until_time"))).alias("_fu"),
    )
    return agg.select(
        *IDENTITY,
        F.when(F.col("_has_pref"), F.col("_pu")).otherwise(F.col("_fu")).alias("until_time"),
        F.when(F.col("_has_pref"), F.col("_pv")).otherwise(F.col("_fv")).alias("value"),
        F.when(F.col("_has_pref"), F.lit(preferred_name)).otherwise(F.lit(fallback_name)).alias("source"),
    )


def backfill_from_history(readings: DataFrame) -> DataFrame:
    """Current readings, completed by history periods no current reading covers.

    ``readings`` hold both, told apart by ``section``.
    """
    return prefer_marked(readings.withColumn("_pref", F.col("section") == "current"), "current", "history")


def merge_archive_and_topic(archive: DataFrame, topic: DataFrame) -> DataFrame:
    """One history from the legacy archive and the topic, the topic winning conflicts."""
    return prefer_source(topic, archive, "topic", "archive")


def reconcile_archive_vs_topic(archive: DataFrame, topic: DataFrame) -> DataFrame:
    """Per sensor and day: identities held by the archive, the topic, both or one only."""
    a = archive.where(is_clean()).select(*IDENTITY, F.lit(1).alias("_a"), F.lit(0).alias("_t"))
    t = topic.where(is_clean()).select(*IDENTITY, F.lit(0).alias("_a"), F.lit(1).alias("_t"))
    ids = a.unionByName(t).groupBy(*IDENTITY).agg(F.max("_a").alias("a"), F.max("_t").alias("t"))
    daily = ids.groupBy("sensor_id", F.to_date("from_time").alias("day")).agg(
        F.sum("a").alias("in_archive"), F.sum("t").alias("in_topic"), F.sum(F.col("a") * F.col("t")).alias("in_both")
    )
    return daily.select(
        "sensor_id", "day", "in_archive", "in_topic", "in_both",
        (F.col("in_archive") - F.col("in_both")).alias("only_archive"),
        (F.col("in_topic") - F.col("in_both")).alias("only_topic"),
    ).select(
        "sensor_id", "day", *[F.col(c).cast("long").alias(c) for c in
                              ("in_archive", "in_topic", "in_both", "only_archive", "only_topic")]
    )


def with_actuals(readings: DataFrame) -> DataFrame:
    """Add ``actual``, what the sensor measured in the reading's hour; readings of hours without any go.

    ``readings`` are ``distinct_period_readings``.  ``actual`` is the mean of
    the distinct history values for the sensor, metric and start time, and
    ``least`` the least of them.
    """
    hour, measured = Window.partitionBy(*IDENTITY), F.when(F.col("section") == "history", F.col("value"))
    return readings.withColumns({"actual": F.avg(measured.cast("double")).over(hour), "least": F.min(measured).over(hour)}).where(
        F.col("actual").isNotNull())


def forecast_vs_actual(readings: DataFrame, measured: bool = False) -> DataFrame:
    """Issued forecasts scored against the later reported value of the same hour.

    ``readings`` are those of ``with_actuals``; each distinct forecast is one row.
    With ``measured``, each measured hour is one more row, however many values
    were reported for it.  It has no ``issued_time``, ``forecast``,
    ``lead_hours`` and ``error``.
    """
    wanted = (F.col("section") == "forecast") & F.col("issued_time").isNotNull()
    if measured:
        wanted = wanted | (F.col("section") == "history") & (F.col("value") == F.col("least"))
    forecast = F.when(F.col("section") == "forecast", F.col("value"))
    lead = (F.unix_seconds("from_time") - F.unix_seconds("issued_time")) / F.lit(3600.0)
    return readings.where(wanted).select(
        "sensor_id", "issued_time", "from_time", "metric", forecast.alias("forecast"), "actual",
        lead.alias("lead_hours"), (forecast.cast("double") - F.col("actual")).alias("error"),
    )


def forecast_skill(readings: DataFrame) -> DataFrame:
    """Forecast errors by metric and lead hour, against assuming that the last measured hour persists.

    ``readings`` are those of ``with_actuals``; forecasts without a measured
    value for the hour before their issue don't count.  ``skill`` is positive
    where forecasts beat persistence, and null where persistence was exact.
    """
    # Forecasts meet the hour measured last before their issue in one window; only what is averaged goes there.
    meeting = F.coalesce(F.date_trunc("hour", "issued_time"), F.col("from_time") + F.expr("INTERVAL 1 HOUR"))
    rows = forecast_vs_actual(readings, measured=True).select(
        "sensor_id", "metric", meeting.alias("issued_hour"), F.floor("lead_hours").alias("lead_hour"), "error", "actual")
    persisted = F.max(F.when(F.col("lead_hour").isNull(), F.col("actual"))).over(Window.partitionBy("sensor_id", "metric", "issued_hour"))
    known = rows.withColumn("baseline", persisted).where(F.col("lead_hour").isNotNull() & F.col("baseline").isNotNull())
    grouped = known.groupBy("metric", F.col("lead_hour").cast("int").alias("lead_hour")).agg(
        F.count(F.lit(1)).alias("forecasts"), F.avg("error").alias("bias"), F.avg(F.abs("error")).alias("mae"),
        F.avg(F.abs(F.col("baseline") - F.col("actual"))).alias("baseline_mae"))
    return grouped.withColumn("skill", F.when(F.col("baseline_mae") != 0, 1 - F.col("mae") / F.col("baseline_mae")))


def latest_by_version(rows: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """Keep, per key, the row greatest in ``order`` (nulls lowest), with its payload.

    ``max`` over a struct is associative and idempotent, so merging batches in
    any order, or merging one again, gives the same table.
    """
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_p_{c}") for c in payload])).alias("_b")
    picked = rows.groupBy(*keys).agg(best)
    out = [*keys]
    for c in dict.fromkeys([*order, *payload]):
        src = f"_b.{c}" if c in order else f"_b._p_{c}"
        out.append(F.col(src).alias(c))
    return picked.select(*out)


def upsert_latest_readings(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of positioned readings into a readings table keyed by identity.

    ``batch`` rows carry the message's ``timestamp``, ``partition`` and
    ``offset``; ``target`` is the previous table (or None).  The newest
    message wins (broker timestamp, then partition, offset, value with nulls
    last); ``version`` is the winning timestamp.
    """
    rows = batch.where(F.col("sensor_id").isNotNull() & F.col("from_time").isNotNull() & F.col("metric").isNotNull())
    staged = rows.select(
        *IDENTITY, "until_time", "value", F.col("timestamp").alias("version"), "partition", "offset",
    )
    if target is not None:
        staged = target.select(*IDENTITY, "until_time", "value", "version", "partition", "offset").unionByName(staged)
    return merge_upserted(staged)


def merge_upserted(rows: DataFrame) -> DataFrame:
    """Reduce merged readings rows (with version, partition, offset) to one per identity."""
    staged = rows.withColumn("_has_value", F.col("value").isNotNull())
    merged = latest_by_version(
        staged, IDENTITY, ["version", "partition", "offset", "_has_value", "value"], ["until_time"]
    )
    return merged.select(*IDENTITY, "until_time", "value", "version", "partition", "offset")
