"""Report sites and the cross-site comparison reports.

A report compares one metric across sites: readings in an exclusive time
range are labelled with their sensor's site, times are aligned to buckets
(rounded to the nearest minute, or floored to days for sparse data), values
are rounded to two decimals, and each bucket keeps a mean per site.  Only
buckets where every reported site has a value are kept.

The per-site means are conditional aggregates of one ``groupBy(bucket)``, so
the report costs one shuffle plus the final sort, and it also runs as a
streaming aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions import finite, floor_time, round_time, round_value, time_label
from aerolake.sources.tables import broadcast_if_small

# Report defaults: the day and the two named sites the comparison covers;
# every other sensor is reported under the catch-all label.
DAY_START = "2021-05-22 00:00:00"
DAY_END = "2021-05-23 00:00:00"
SPAN_START = "2021-04-01 00:00:00"
SPAN_END = "2021-07-01 00:00:00"
REPORT_SITES = ("Kamienna Wola", "Stare Brzozowo")
CATCH_ALL = "other"


def site_table(sites: DataFrame) -> DataFrame:
    """``(sensor_id, site)`` lookup, sensor ids widened to BIGINT."""
    return sites.select(F.col("sensor_id").cast("long").alias("_site_sensor"), F.col("site").alias("_site"))


def label_sites(readings: DataFrame, sites: DataFrame, catch_all: str | None = None,
                broadcast: bool = True) -> DataFrame:
    """Attach each reading's site; unmapped or null sensors get ``catch_all``.

    The site text is kept exactly as stored.  No reading is added or lost:
    the lookup is a left join on a table with one row per sensor.
    """
    lookup = site_table(sites)
    if broadcast:
        lookup = broadcast_if_small(lookup)
    joined = readings.join(lookup, readings["sensor_id"].cast("long") == lookup["_site_sensor"], "left")
    site = F.col("_site") if catch_all is None else F.coalesce(F.col("_site"), F.lit(catch_all))
    return joined.withColumn("site", site).drop("_site_sensor", "_site")


def in_period(readings: DataFrame, start: str, end: str) -> Column:
    """``start < from_time < end``; on a day-partitioned dataset also a ``day`` range.

    The ``day`` predicate lets a report over the compacted archive read only
    the partitions of its period.
    """
    cond = (F.col("from_time") > F.to_timestamp(F.lit(start))) & (F.col("from_time") < F.to_timestamp(F.lit(end)))
    if "day" in readings.columns:
        cond = cond & (F.col("day") >= F.to_date(F.to_timestamp(F.lit(start)))) & (
            F.col("day") <= F.to_date(F.to_timestamp(F.lit(end))))
    return cond


def filter_metric(readings: DataFrame, metric: str) -> DataFrame:
    """Readings of one metric, matched exactly (case-sensitive)."""
    return readings.where(F.col("metric") == F.lit(metric))


def filter_period(readings: DataFrame, start: str, end: str) -> DataFrame:
    """Readings with ``start < from_time < end`` (both bounds exclusive)."""
    return readings.where(in_period(readings, start, end))


def report_readings(readings: DataFrame, metric: str, start: str, end: str) -> DataFrame:
    """Readings of one metric (exact name) with a finite value in ``(start, end)``.

    Both bounds are exclusive and apply to the unrounded start time.
    """
    return readings.where(
        (F.col("metric") == F.lit(metric)) & finite(F.col("value")) & in_period(readings, start, end)
    )


def bucket_of(ts: Column, bucket_seconds: int = 60, floor: bool = False) -> Column:
    """Report bucket: nearest multiple of ``bucket_seconds``, or its floor."""
    return floor_time(ts, bucket_seconds) if floor else round_time(ts, bucket_seconds)


def bucket_values(labelled: DataFrame, bucket_seconds: int = 60, floor: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """``(keep..., bucket, site, v)``: report bucket, site and the two-decimal value in hundredths.

    Sums of whole hundredths are exact in doubles, so ordinary means do not
    depend on summation order, and any finite reading fits.
    """
    return labelled.select(
        *keep,
        bucket_of(F.col("from_time"), bucket_seconds, floor).alias("bucket"),
        "site",
        F.rint(round_value(F.col("value")) * 100).alias("v"),
    )


def site_bucket_sums(labelled: DataFrame, bucket_seconds: int = 60, floor: bool = False) -> DataFrame:
    """Per bucket and site: exact sum and count of the two-decimal values."""
    return (
        bucket_values(labelled, bucket_seconds, floor)
        .groupBy("bucket", "site")
        .agg(F.sum("v").alias("total"), F.count("v").alias("n"))
    )


def _mean(total: Column, n: Column) -> Column:
    return total / 100 / n


def wide_sums(values: DataFrame, report_sites: Sequence[str], keys: Sequence[str] = ("bucket",)) -> DataFrame:
    """One row per bucket with the exact sum ``t<i>`` and count ``n<i>`` of each site.

    ``keys`` tell the buckets of several reports apart.  A single ``groupBy`` with one conditional aggregate per site:
    partial aggregation runs before the shuffle, and the same aggregate works
    as a streaming aggregation.
    """
    aggs = []
    for i, s in enumerate(report_sites):
        aggs.append(F.sum(F.when(F.col("site") == F.lit(s), F.col("v"))).alias(f"t{i}"))
        aggs.append(F.count(F.when(F.col("site") == F.lit(s), F.col("v"))).alias(f"n{i}"))
    return values.groupBy(*keys).agg(*aggs)


def complete_rows(wide: DataFrame, report_sites: Sequence[str], keys: Sequence[str] = ("bucket",)) -> DataFrame:
    """Long ``(keys..., site, value)`` rows of the buckets where every site has a value."""
    complete = F.lit(True)
    for i in range(len(report_sites)):
        complete = complete & (F.col(f"n{i}") > 0)
    cells = F.array(*[
        F.struct(F.lit(s).alias("site"), _mean(F.col(f"t{i}"), F.col(f"n{i}")).alias("value"))
        for i, s in enumerate(report_sites)
    ])
    return wide.where(complete).select(*keys, F.inline(cells))


def report_labels(labelled_raw: DataFrame, report_sites: Sequence[str], catch_all: str) -> DataFrame:
    """Map raw site labels onto the report's sites: listed ones, else the catch-all."""
    site = F.when(F.col("site").isin(list(report_sites)), F.col("site")).otherwise(F.lit(catch_all))
    return labelled_raw.withColumn("site", site)


def compare_sites(readings: DataFrame, sites: DataFrame, metric: str = "PM25",
                  start: str = DAY_START, end: str = DAY_END,
                  report_sites: Sequence[str] = REPORT_SITES, catch_all: str = CATCH_ALL,
                  bucket_seconds: int = 60, floor: bool = False) -> DataFrame:
    """Compare one metric across sites: complete buckets of per-site means.

    Returns ``(bucket, site, value)`` ordered by bucket, one row per kept
    bucket and reported site (the listed sites and the catch-all).
    """
    picked = report_readings(readings, metric, start, end)
    labelled = report_labels(label_sites(picked, sites), report_sites, catch_all)
    layout = report_layout(report_sites, catch_all)
    wide = wide_sums(bucket_values(labelled, bucket_seconds, floor), layout)
    return complete_rows(wide, layout).orderBy("bucket", "site")


def daily_reports(readings: DataFrame, sites: DataFrame, metrics: Sequence[str], report_sites: Sequence[str] = REPORT_SITES,
                  catch_all: str = CATCH_ALL, bucket_seconds: int = 60) -> DataFrame:
    """The site comparisons of several metrics for every day that has readings, in one aggregation.

    Returns ``(day, metric, bucket, site, value)`` by day, metric and bucket.
    Each day and metric is a report of its own, as ``compare_sites`` gives it
    from one midnight to the next (both excluded): a bucket counts as complete
    by the day's own readings, and a reading just before midnight stays in its
    day although its bucket is the next midnight.
    """
    picked = readings.where(F.col("metric").isin(*metrics) & finite(F.col("value"))
                            & (F.col("from_time") != F.date_trunc("day", "from_time"))).withColumn("day", F.to_date("from_time"))
    labelled = report_labels(label_sites(picked, sites), report_sites, catch_all)
    layout, keys = report_layout(report_sites, catch_all), ("day", "metric", "bucket")
    wide = wide_sums(bucket_values(labelled, bucket_seconds, keep=keys[:2]), layout, keys)
    return complete_rows(wide, layout, keys).orderBy(*keys, "site")


def report_layout(report_sites: Sequence[str], catch_all: str) -> list[str]:
    """The reported sites: the listed ones, then the catch-all."""
    return list(dict.fromkeys([*report_sites, catch_all]))


def pivot_sites(readings: DataFrame, sites: DataFrame, metric: str = "PM25",
                start: str = DAY_START, end: str = DAY_END, catch_all: str = CATCH_ALL,
                bucket_seconds: int = 60, floor: bool = False) -> DataFrame:
    """Long-form site-by-bucket matrix: mean per bucket and site, incomplete kept."""
    picked = report_readings(readings, metric, start, end)
    labelled = label_sites(picked, sites, catch_all)
    sums = site_bucket_sums(labelled, bucket_seconds, floor)
    return sums.select("bucket", "site", _mean(F.col("total"), F.col("n")).alias("value"))


def observed_sites(matrix: DataFrame) -> list[str]:
    """Distinct site labels of a report, sorted by code point.

    The label set is bounded by the sites table; it is collected like the
    column values of a pivot.
    """
    labels = [r[0] for r in matrix.select("site").distinct().collect()]
    return sorted(labels, key=lambda s: s.encode("utf-8"))


def incomplete_buckets(matrix: DataFrame) -> DataFrame:
    """Buckets of a long-form matrix that lack some observed site.

    Returns ``(bucket, present_sites, missing_sites)`` with the missing
    labels sorted by code point.
    """
    all_sites = observed_sites(matrix)
    present = matrix.groupBy("bucket").agg(F.collect_set("site").alias("present"))
    missing = F.array_sort(F.array_except(F.array(*[F.lit(s) for s in all_sites]).cast("array<string>"), F.col("present")))
    return (
        present.select("bucket", F.size("present").cast("int").alias("present_sites"), missing.alias("missing_sites"))
        .where(F.size("missing_sites") > 0)
    )


def column_names(labels: Sequence[str]) -> list[str]:
    """A column name for each label: the label itself, with `` (2)`` and so on where the name is taken.

    Column names differ in more than case, and ``bucket`` is taken from the start.
    """
    taken, names = {"bucket"}, []
    for label in labels:
        name, n = label, 1
        while name.lower() in taken:
            n += 1
            name = f"{label} ({n})"
        taken.add(name.lower())
        names.append(name)
    return names


def site_matrix_wide(matrix: DataFrame) -> DataFrame:
    """The comparison as a wide table: one row per bucket, one column per site.

    Columns are the observed labels in code-point order, named by
    ``column_names``; buckets where some site has no value are dropped, and
    rows are ordered by bucket.
    """
    labels = observed_sites(matrix)
    wide = matrix.groupBy("bucket").agg(*[
        F.max(F.when(F.col("site") == F.lit(s), F.col("value"))).alias(f"site{i}") for i, s in enumerate(labels)
    ])
    complete = F.lit(True)
    for i in range(len(labels)):
        complete = complete & F.col(f"site{i}").isNotNull()
    return wide.where(complete).orderBy("bucket").toDF("bucket", *column_names(labels))


def ordered_series(readings: DataFrame, sites: DataFrame, metric: str = "PM25",
                   start: str = DAY_START, end: str = DAY_END, catch_all: str = CATCH_ALL) -> DataFrame:
    """One metric's readings in ``(start, end)`` with their site, by start time."""
    picked = readings.where((F.col("metric") == F.lit(metric)) & in_period(readings, start, end))
    labelled = label_sites(picked, sites, catch_all)
    return labelled.select("from_time", F.col("value").cast("double").alias("value"), "site").orderBy("from_time")


def report_time_labels(report: DataFrame) -> DataFrame:
    """Each distinct report bucket with its ``yyyy-MM-dd HH:mm`` axis label."""
    return report.select("bucket").distinct().select("bucket", time_label(F.col("bucket")).alias("label")).orderBy("bucket")
