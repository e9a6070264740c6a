"""Location jobs over points, the installation catalogue and readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators import geo as G
from aerolake.operators.sequences import day_chunk, with_run_start
from aerolake.plans.common import clean, table
from aerolake.plans.documents import BACKFILL_FROM_HISTORY_SQL, backfill_from_history
from aerolake.plans.readings import CLEAN_READINGS_SQL
from aerolake.session import checkpoint_root, run_folder


def nearest_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest installation of every requested point."""
    return G.nearest_sensor(table(spark, folder, "points"), table(spark, folder, "installations"))


def nearest_k_sensors(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` nearest installations of every valid point, ranked."""
    return G.nearest_k(table(spark, folder, "points"), table(spark, folder, "installations"), k)


def nearest_sensor_within_radius(spark: SparkSession, folder: str, radius_m: float = 10_000.0) -> DataFrame:
    """The nearest installation of every point, if within ``radius_m``."""
    return G.nearest_sensor_within_radius(table(spark, folder, "points"), table(spark, folder, "installations"), radius_m)


def sensor_neighbours(spark: SparkSession, folder: str, radius_m: float = 5_000.0) -> DataFrame:
    """Pairs of installations within ``radius_m`` of each other."""
    return G.sensor_neighbours(table(spark, folder, "installations"), radius_m)


def installation_clusters(spark: SparkSession, folder: str, link_m: float = 2_000.0) -> DataFrame:
    """Clusters of installations linked by chains of short distances."""
    checkpoint_root(spark)
    return G.installation_clusters(table(spark, folder, "installations"), link_m)


def neighbour_bias(spark: SparkSession, folder: str, metric: str = "PM25") -> DataFrame:
    """Calibration check: each sensor's hourly level against its neighbours', gaps filled from the documents' history.

    The hourly levels are stored first, as they are needed on both sides.
    """
    rows = backfill_from_history(spark, folder).where(F.col("metric") == metric)
    path = run_folder(spark, "hourly-levels")
    (rows.groupBy(F.col("sensor_id").cast("long").alias("sensor_id"), F.date_trunc("hour", "from_time").alias("hour"))
     .agg(F.avg(F.col("value").cast("double")).alias("level")).write.parquet(path))
    return G.neighbour_bias(spark.read.parquet(path), sensor_neighbours(spark, folder))


def point_pm25_estimate(spark: SparkSession, folder: str, day: str = "2021-05-22",
                        radius_m: float = 25_000.0) -> DataFrame:
    """Inverse-distance-weighted PM2.5 estimate at every point for one day."""
    means = (
        clean(spark, folder)
        .where((F.col("metric") == "PM25") & (F.to_date("from_time") == F.to_date(F.lit(day))))
        .groupBy("sensor_id").agg(F.avg(F.col("value").cast("double")).alias("m"))
    )
    return G.point_pm25_estimate(table(spark, folder, "points"), table(spark, folder, "installations"), means, radius_m)


def point_latest_air(spark: SparkSession, folder: str) -> DataFrame:
    """Latest PM2.5 of each point's nearest sensor known at the request time."""
    points = table(spark, folder, "points")
    nearest = G.nearest_sensor(points, table(spark, folder, "installations")).where(F.col("sensor_id").isNotNull())
    probes = nearest.join(points.select("point_id", "requested_at"), "point_id")
    pm = (
        clean(spark, folder).where(F.col("metric") == "PM25")
        .groupBy(F.col("sensor_id").cast("long").alias("sensor_id"), "from_time")
        .agg(F.max("value").alias("value"))
    )
    return latest_before(probes, pm)


def latest_before(probes: DataFrame, series: DataFrame) -> DataFrame:
    """As-of lookup: for each probe ``(point_id, sensor_id, requested_at)``, the
    sensor's series point ``(from_time, value)`` with the greatest time not after
    the request.

    Probes and series points are merged into one timeline per sensor; the
    last series point at or before each probe is found by a chunked scan
    (per day, with the previous days' last point carried in), so a hot
    sensor's history is never one task's work.  A series point's ``order``
    holds its value, so what the scan finds is the answer.
    """
    measured = series.select("sensor_id", F.struct(
        F.col("from_time").alias("t"), F.lit(0).alias("kind"), F.lit(0).cast("long").alias("point_id"), "value").alias("order"))
    asked = probes.select("sensor_id", F.struct(
        F.col("requested_at").alias("t"), F.lit(1).alias("kind"), "point_id", F.lit(None).cast("float").alias("value")).alias("order"))
    timeline = measured.unionByName(asked).withColumn("is_measured", F.col("order.kind") == 0)
    marked = with_run_start(timeline, ["sensor_id"], "order", "is_measured", day_chunk(F.col("order.t")), "last")
    return marked.where(F.col("order.kind") == 1).select(
        "order.point_id", "sensor_id", F.col("last.t").alias("from_time"), F.col("last.value").alias("value"))


def grid_daily_pm25(spark: SparkSession, folder: str) -> DataFrame:
    """Daily PM2.5 per 0.1-degree cell from the sensors located in it."""
    pm = clean(spark, folder).where(F.col("metric") == "PM25")
    return G.grid_daily(pm, table(spark, folder, "installations"))


# Reference SQL (DuckDB) of the location jobs, by brute force over all
# point-installation pairs.
_CANDIDATES = """
SELECT sensor_id, lat, lon FROM installations
WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
  AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
"""
_VALID_POINTS = """
SELECT point_id, lat, lon, requested_at FROM points
WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
  AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
"""


def _haversine_sql(a: str, b: str) -> str:
    return (f"2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(radians({b}.lat - {a}.lat) / 2), 2) + "
            f"cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2))))")


_RANKED_SQL = f"""
SELECT p.point_id, c.sensor_id, {_haversine_sql("p", "c")} AS distance_m,
       row_number() OVER (PARTITION BY p.point_id ORDER BY {_haversine_sql("p", "c")}, c.sensor_id) AS rank
FROM ({_VALID_POINTS}) p CROSS JOIN ({_CANDIDATES}) c
"""

NEAREST_SENSOR_SQL = f"""
SELECT p.point_id, r.sensor_id, r.distance_m
FROM points p LEFT JOIN ({_RANKED_SQL}) r ON r.point_id = p.point_id AND r.rank = 1
"""

NEAREST_K_SENSORS_SQL = f"""
SELECT point_id, CAST(rank AS INTEGER) AS rank, sensor_id, distance_m FROM ({_RANKED_SQL}) WHERE rank <= 3
"""

NEAREST_SENSOR_WITHIN_RADIUS_SQL = f"""
SELECT p.point_id, r.sensor_id, r.distance_m
FROM points p LEFT JOIN ({_RANKED_SQL}) r ON r.point_id = p.point_id AND r.rank = 1 AND r.distance_m <= 10000
"""

SENSOR_NEIGHBOURS_SQL = f"""
SELECT a.sensor_id AS sensor_a, b.sensor_id AS sensor_b, {_haversine_sql("a", "b")} AS distance_m
FROM ({_CANDIDATES}) a JOIN ({_CANDIDATES}) b ON a.sensor_id < b.sensor_id
WHERE {_haversine_sql("a", "b")} <= 5000
"""

GRID_DAILY_PM25_SQL = f"""
SELECT floor(c.lat * 10) / 10.0 AS cell_lat, floor(c.lon * 10) / 10.0 AS cell_lon, CAST(r.from_time AS DATE) AS day,
       count(DISTINCT r.sensor_id) AS sensors, count(*) AS readings, avg(CAST(r.value AS DOUBLE)) AS mean
FROM ({CLEAN_READINGS_SQL}) r JOIN ({_CANDIDATES}) c ON c.sensor_id = r.sensor_id
WHERE r.metric = 'PM25' GROUP BY 1, 2, 3
"""

POINT_PM25_ESTIMATE_SQL = f"""
WITH m AS (SELECT sensor_id, avg(CAST(value AS DOUBLE)) AS m FROM ({CLEAN_READINGS_SQL})
           WHERE metric = 'PM25' AND CAST(from_time AS DATE) = DATE '2021-05-22' GROUP BY 1),
u AS (SELECT p.point_id, m.m, {_haversine_sql("p", "c")} AS d
      FROM ({_VALID_POINTS}) p CROSS JOIN ({_CANDIDATES}) c JOIN m ON m.sensor_id = c.sensor_id
      WHERE {_haversine_sql("p", "c")} <= 25000)
SELECT point_id, CAST(count(*) AS INTEGER) AS sensors,
       CASE WHEN count(*) FILTER (d = 0) > 0 THEN avg(m) FILTER (d = 0)
            ELSE sum(m / (d * d)) / sum(1 / (d * d)) END AS estimate
FROM u GROUP BY 1
"""

POINT_LATEST_AIR_SQL = f"""
WITH n AS (SELECT r.point_id, r.sensor_id, p.requested_at FROM ({_RANKED_SQL}) r
           JOIN points p USING (point_id) WHERE r.rank = 1),
pm AS (SELECT sensor_id, from_time, max(value) AS value FROM ({CLEAN_READINGS_SQL}) WHERE metric = 'PM25' GROUP BY 1, 2),
best AS (SELECT n.point_id, max(pm.from_time) AS from_time FROM n JOIN pm
           ON pm.sensor_id = n.sensor_id AND pm.from_time <= n.requested_at GROUP BY 1)
SELECT n.point_id, n.sensor_id, best.from_time, pm.value
FROM n LEFT JOIN best USING (point_id) LEFT JOIN pm ON pm.sensor_id = n.sensor_id AND pm.from_time = best.from_time
"""

NEIGHBOUR_BIAS_SQL = f"""
WITH y AS (SELECT CAST(sensor_id AS BIGINT) AS sensor_id, date_trunc('hour', from_time) AS hour, avg(CAST(value AS DOUBLE)) AS level
           FROM ({BACKFILL_FROM_HISTORY_SQL}) WHERE metric = 'PM25' GROUP BY 1, 2),
n AS (SELECT sensor_a AS a, sensor_b AS b FROM ({SENSOR_NEIGHBOURS_SQL})
      UNION ALL SELECT sensor_b, sensor_a FROM ({SENSOR_NEIGHBOURS_SQL})),
p AS (SELECT s.sensor_id, s.hour, s.level, o.sensor_id AS other, o.level AS theirs
      FROM y s JOIN n ON n.a = s.sensor_id JOIN y o ON o.sensor_id = n.b AND o.hour = s.hour),
d AS (SELECT sensor_id, hour, max(level) - avg(theirs) AS diff FROM p GROUP BY 1, 2)
SELECT sensor_id, count(*) AS hours, (SELECT count(DISTINCT other) FROM p WHERE p.sensor_id = d.sensor_id) AS neighbours,
       avg(diff) AS bias, avg(abs(diff)) AS mean_abs_diff
FROM d GROUP BY sensor_id
"""
