"""Statistics over clean readings: per hour, day, week, site and sensor.

Inputs are clean readings (distinct, with identity and a finite value).  All
aggregates are built-in and partially aggregated before their shuffle.  Time
neighbours (three hours earlier, the week before) meet in one aggregation, and ordered scans use chunked windows, so a hot sensor is spread over
many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.operators.sequences import day_chunk, with_gap_runs, with_previous, with_value_runs
from aerolake.operators.sites import label_sites

STANDARD_METRICS = ("PM1", "PM25", "PM10", "PRESSURE", "HUMIDITY", "TEMPERATURE")
# Daily limits per metric, as the documents' 24-hour standards carry them.
DAILY_LIMITS = {"PM25": 25.0, "PM10": 50.0}
# Air-quality index levels that count as exceedances.
HIGH_LEVELS = ("HIGH", "VERY_HIGH")


def _dbl(c: str = "value"):
    return F.col(c).cast("double")


def hourly_sensor_stats(clean: DataFrame) -> DataFrame:
    """Per sensor, metric and hour: readings, mean, minimum and maximum."""
    return clean.groupBy("sensor_id", "metric", F.date_trunc("hour", "from_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(_dbl()).alias("mean"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def daily_site_stats(clean: DataFrame, sites: DataFrame, catch_all: str = "other") -> DataFrame:
    """Per site, metric and day: readings, reporting sensors, mean and extremes."""
    return label_sites(clean, sites, catch_all).groupBy("site", "metric", F.to_date("from_time").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("sensor_id").alias("sensors"),
        F.avg(_dbl()).alias("mean"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def diurnal_site_profile(clean: DataFrame, sites: DataFrame, catch_all: str = "other") -> DataFrame:
    """Per site, metric and hour of day: readings and mean, over the whole span."""
    return label_sites(clean, sites, catch_all).groupBy(
        "site", "metric", F.hour("from_time").cast("int").alias("hour_of_day")
    ).agg(F.count(F.lit(1)).alias("readings"), F.avg(_dbl()).alias("mean"))


def sensor_hour_wide(clean: DataFrame) -> DataFrame:
    """One row per sensor and period with the six standard metrics side by side."""
    picked = clean.where(F.col("metric").isin(list(STANDARD_METRICS)))
    return picked.groupBy("sensor_id", "from_time").agg(*[
        F.avg(F.when(F.col("metric") == F.lit(m), _dbl())).alias(m.lower()) for m in STANDARD_METRICS
    ])


def rolling_24h_means(clean: DataFrame, metrics=("PM25", "PM10")) -> DataFrame:
    """Trailing 24-hour mean per sensor and metric at each measured time.

    The window at time t is (t - 24 h, t].  Each group is split by day: a
    day's window partition holds that day's points plus the previous day's as
    context, so the frame is complete while a hot sensor is spread over days.
    """
    points = (
        clean.where(F.col("metric").isin(list(metrics)))
        .groupBy("sensor_id", "metric", "from_time")
        .agg(F.sum(_dbl()).alias("s"), F.count(F.lit(1)).alias("c"))
        .withColumn("epoch", F.unix_seconds("from_time"))
        .withColumn("day", F.floor(F.col("epoch") / F.lit(86400)))
    )
    copies = points.select("*", F.explode(F.array(
        F.struct(F.col("day").alias("part"), F.lit(True).alias("target")),
        F.struct((F.col("day") + 1).alias("part"), F.lit(False).alias("target")),
    )).alias("k")).select("*", "k.part", "k.target").drop("k")
    w = Window.partitionBy("sensor_id", "metric", "part").orderBy("epoch").rangeBetween(-86399, 0)
    framed = copies.select(
        "sensor_id", "metric", "from_time", "target",
        F.sum("c").over(w).alias("readings_24h"),
        F.sum("s").over(w).alias("sum_24h"),
    )
    return framed.where("target").select(
        "sensor_id", "metric", "from_time", "readings_24h", (F.col("sum_24h") / F.col("readings_24h")).alias("mean_24h")
    )


def daily_limit_exceedances(clean: DataFrame, limits: Mapping[str, float] = DAILY_LIMITS) -> DataFrame:
    """Sensor-days whose daily mean of a limited metric exceeds its limit."""
    limit_of = F.create_map(*[x for m, v in limits.items() for x in (F.lit(m), F.lit(float(v)))])
    daily = (
        clean.where(F.col("metric").isin(list(limits)))
        .groupBy("sensor_id", "metric", F.to_date("from_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("readings"), F.avg(_dbl()).alias("mean"))
        .withColumn("limit", limit_of[F.col("metric")])
    )
    return daily.where(F.col("mean") > F.col("limit")).select("sensor_id", "metric", "day", "readings", "mean", "limit")


def with_earlier(series: DataFrame, keys: list[str], time: str, later: Column, value: str, name: str) -> DataFrame:
    """Add as ``name`` the ``value`` of the row whose ``later`` time is this row's ``time``; null if there is none.

    Each row is copied to its later time and both meet in one aggregation, so
    the series is computed once, where a self-join would compute it twice.
    ``value`` is never null, and ``keys`` and ``time`` are unique.
    """
    nothing = F.lit(None).cast("double")
    copies = series.select(*keys, F.inline(F.array(
        F.struct(F.col(time).alias(time), F.col(value).alias(value), nothing.alias(name)),
        F.struct(later.alias(time), nothing.alias(value), F.col(value).alias(name)),
    )))
    met = copies.groupBy(*keys, time).agg(F.max(value).alias(value), F.max(name).alias(name))
    return met.where(F.col(value).isNotNull())


def weekly_site_trend(clean: DataFrame, sites: DataFrame, catch_all: str = "other") -> DataFrame:
    """Week-over-week change of each metric's mean per site (ISO weeks from Monday)."""
    weekly = label_sites(clean, sites, catch_all).groupBy(
        "site", "metric", F.date_trunc("week", "from_time").cast("date").alias("week")
    ).agg(F.avg(_dbl()).alias("mean"))
    paired = with_earlier(weekly, ["site", "metric"], "week", F.date_add("week", 7), "mean", "previous_mean")
    return paired.select(
        "site", "metric", "week", "mean", "previous_mean", (F.col("mean") - F.col("previous_mean")).alias("change")
    )


def pressure_tendency(clean: DataFrame, hours: int = 3) -> DataFrame:
    """Hourly mean pressure per sensor and its change from three hours earlier."""
    hourly = (
        clean.where(F.col("metric") == F.lit("PRESSURE"))
        .groupBy("sensor_id", F.date_trunc("hour", "from_time").alias("hour"))
        .agg(F.avg(_dbl()).alias("pressure"))
    )
    later = F.col("hour") + F.expr(f"INTERVAL {int(hours)} HOURS")
    return with_earlier(hourly, ["sensor_id"], "hour", later, "pressure", "earlier").select(
        "sensor_id", "hour", "pressure", (F.col("pressure") - F.col("earlier")).alias(f"tendency_{hours}h")
    )


def latest_values(readings_with_position: DataFrame) -> DataFrame:
    """Latest reading per sensor and metric.

    Order: greatest from_time, then broker timestamp, partition, offset and
    value.  ``max`` over a struct is a partial aggregate, so a hot sensor is
    combined before the shuffle.
    """
    rows = readings_with_position.where(
        F.col("sensor_id").isNotNull() & F.col("from_time").isNotNull() & F.col("metric").isNotNull()
        & F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") != F.lit(float("inf")))
    )
    best = F.max(F.struct("from_time", "timestamp", "partition", "offset", "value", "until_time")).alias("b")
    return rows.groupBy("sensor_id", "metric").agg(best).select(
        "sensor_id", "metric", F.col("b.from_time").alias("from_time"), F.col("b.until_time").alias("until_time"),
        F.col("b.value").alias("value"),
    )


def top_sensors_by_messages(keyed: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` sensors with most message rows, ranked, with their share of all rows.

    ``keyed`` holds one row per message with its ``sensor_id`` (null allowed).
    """
    total = keyed.select(F.count(F.lit(1))).scalar()
    counts = keyed.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id").agg(F.count(F.lit(1)).alias("messages"))
    top = counts.orderBy(F.col("messages").desc(), F.col("sensor_id").asc()).limit(k)
    w = Window.orderBy(F.col("messages").desc(), F.col("sensor_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "sensor_id", "messages",
        (F.col("messages") / total).alias("share"),
    )


def sensor_uptime_daily(clean: DataFrame, slot_seconds: int = 1800) -> DataFrame:
    """Distinct half-hour poll slots with a clean reading per sensor and day."""
    slots_per_day = 86400 // slot_seconds
    slot = F.timestamp_seconds(F.floor(F.unix_seconds("until_time") / F.lit(slot_seconds)) * F.lit(slot_seconds))
    return (
        clean.where(F.col("until_time").isNotNull())
        .select("sensor_id", slot.alias("slot"))
        .groupBy("sensor_id", F.to_date("slot").alias("day"))
        .agg(F.count_distinct("slot").cast("int").alias("slots"))
        .withColumn("uptime", F.col("slots") / F.lit(float(slots_per_day)))
    )


def sensor_metric_coverage(clean: DataFrame) -> DataFrame:
    """Per sensor and standard metric: readings, first and last time, next to those of the sensor as a whole.

    A metric that came later or stopped earlier than its sensor stands out.
    Metric names count in any case and are written in upper case.
    """
    metric = F.upper("metric")
    spans = clean.where(metric.isin(list(STANDARD_METRICS))).groupBy("sensor_id", metric.alias("metric")).agg(
        F.count(F.lit(1)).alias("readings"), F.min("from_time").alias("since"), F.max("from_time").alias("until")
    )
    # At most one row for each standard metric is in a sensor's window.
    sensor = Window.partitionBy("sensor_id")
    return spans.select("*", F.min("since").over(sensor).alias("sensor_since"),
                        F.max("until").over(sensor).alias("sensor_until"))


def daily_aqi_exceedance_hours(indexes: DataFrame, sites: DataFrame, catch_all: str = "other") -> DataFrame:
    """Per site and day: hours with any reported index level, and those with a high one.

    An hour counts once, however many sensors, indexes or repeated messages report it.
    """
    known = indexes.where(F.col("sensor_id").isNotNull() & F.col("from_time").isNotNull() & F.col("level").isNotNull())
    hours = label_sites(known, sites, catch_all).groupBy("site", F.date_trunc("hour", "from_time").alias("hour")).agg(
        F.bool_or(F.col("level").isin(*HIGH_LEVELS)).alias("high")
    )
    return hours.groupBy("site", F.to_date("hour").alias("day")).agg(
        F.count(F.lit(1)).alias("reported_hours"), F.count_if("high").alias("high_hours")
    )


def correlation(df: DataFrame, keys, x: str, y: str, min_pairs: int = 2, count_name: str = "pairs") -> DataFrame:
    """Pearson correlation of ``x`` and ``y`` per ``keys`` over rows where both exist.

    Groups need at least ``min_pairs`` pairs; r is null when either side has
    zero variance.
    """
    # The built-in corr fails in ANSI mode on a group without variance, so its parts are divided here.
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    agg = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.covar_pop(x, y).alias("_cov"),
        F.stddev_pop(x).alias("_sx"),
        F.stddev_pop(y).alias("_sy"),
    )
    r = F.when((F.col("_sx") > 0) & (F.col("_sy") > 0), F.col("_cov") / F.col("_sx") / F.col("_sy"))
    return agg.where(F.col(count_name) >= min_pairs).select(*keys, count_name, r.alias("r"))


def site_pair_correlation(clean: DataFrame, sites: DataFrame, metric: str = "PM25", catch_all: str = "other") -> DataFrame:
    """Correlation of hourly site means between every pair of sites sharing hours."""
    hourly = (
        label_sites(clean.where(F.col("metric") == F.lit(metric)), sites, catch_all)
        .groupBy("site", F.date_trunc("hour", "from_time").alias("hour"))
        .agg(F.avg(_dbl()).alias("mean"))
    )
    a = hourly.select(F.col("site").alias("site_a"), "hour", F.col("mean").alias("a"))
    b = hourly.select(F.col("site").alias("site_b"), "hour", F.col("mean").alias("b"))
    pairs = a.join(b, "hour").where(F.col("site_a") < F.col("site_b"))
    return correlation(pairs, ["site_a", "site_b"], "a", "b", 2, "hours")


def pm_humidity_correlation(wide: DataFrame) -> DataFrame:
    """Per sensor, correlation between PM2.5 and humidity of the same period."""
    return correlation(wide, ["sensor_id"], "pm25", "humidity", 2, "pairs")


def spike_outliers(clean: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Clean readings whose z-score within their sensor and metric exceeds ``threshold``."""
    stats = clean.groupBy("sensor_id", "metric").agg(
        F.avg(_dbl()).alias("mean"), F.stddev_pop(_dbl()).alias("stddev")
    ).where(F.col("stddev") > 0)
    # The statistics are derived, so counting them would rerun the whole
    # pipeline; adaptive execution measures them after their shuffle and
    # broadcasts them when they fit.
    joined = clean.join(stats, ["sensor_id", "metric"])
    z = (_dbl() - F.col("mean")) / F.col("stddev")
    return joined.select(
        "sensor_id", "from_time", "until_time", "metric", "value", "mean", "stddev", z.alias("z")
    ).where(F.abs("z") > F.lit(float(threshold)))


def stuck_values(clean: DataFrame, min_points: int = 6) -> DataFrame:
    """Runs of at least ``min_points`` consecutive equal values per sensor and metric.

    The series has one point per distinct time, valued at the greatest value.
    """
    keys = ["sensor_id", "metric"]
    series = clean.groupBy(*keys, "from_time").agg(F.max("value").alias("value"))
    runs = with_value_runs(series, keys, "from_time", "value", day_chunk(F.col("from_time")), "run_start")
    agg = runs.groupBy(*keys, "run_start").agg(
        F.max("from_time").alias("run_end"), F.count(F.lit(1)).cast("int").alias("points"), F.max("value").alias("value")
    )
    return agg.where(F.col("points") >= min_points).select("sensor_id", "metric", "run_start", "run_end", "points", "value")


def sensor_gaps(clean: DataFrame, min_gap_hours: float = 2.0) -> DataFrame:
    """Silences longer than ``min_gap_hours`` between a sensor's consecutive periods."""
    times = clean.select("sensor_id", "from_time").distinct()
    prev = with_previous(times, ["sensor_id"], "from_time", [], day_chunk(F.col("from_time")))
    hours = (F.unix_seconds("from_time") - F.unix_seconds("prev_from_time")) / F.lit(3600.0)
    return prev.where(F.col("prev_from_time").isNotNull()).select(
        "sensor_id", F.col("prev_from_time").alias("gap_start"), F.col("from_time").alias("gap_end"), hours.alias("gap_hours")
    ).where(F.col("gap_hours") > F.lit(float(min_gap_hours)))


def sensor_sessions(keyed: DataFrame, timeout_seconds: int = 7200) -> DataFrame:
    """Sessions of a sensor's messages on the broker clock.

    A new session starts when the step from the previous message exceeds the
    timeout.  ``keyed`` holds one row per message with sensor_id and timestamp.
    """
    stamps = keyed.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id", "timestamp").agg(
        F.count(F.lit(1)).alias("n")
    )
    runs = with_gap_runs(stamps, ["sensor_id"], "timestamp", F.lit(int(timeout_seconds) * 1_000_000),
                         day_chunk(F.col("timestamp")), "session_start")
    return runs.groupBy("sensor_id", "session_start").agg(
        F.max("timestamp").alias("session_end"), F.sum("n").alias("messages")
    )


def approx_daily_percentiles(clean: DataFrame, sites: DataFrame, metric: str = "PM25", catch_all: str = "other",
                             accuracy: int = 10000) -> DataFrame:
    """Approximate daily p50, p90 and p99 of one metric per site (exact counts)."""
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    agg = label_sites(clean.where(F.col("metric") == F.lit(metric)), sites, catch_all).groupBy(
        "site", F.to_date("from_time").alias("day")
    ).agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
    return agg.select(
        "site", "day", "readings",
        F.col("q")[0].cast("float").alias("p50"), F.col("q")[1].cast("float").alias("p90"),
        F.col("q")[2].cast("float").alias("p99"),
    )


def approx_distinct_sensors(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting sensors per day and metric (HyperLogLog++)."""
    return clean.groupBy(F.to_date("from_time").alias("day"), "metric").agg(
        F.approx_count_distinct("sensor_id", rsd).alias("sensors"), F.count(F.lit(1)).alias("readings")
    )
