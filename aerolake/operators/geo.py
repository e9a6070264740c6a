"""Location lookups: nearest installations, neighbours, clusters and maps.

Positions become unit vectors and are bucketed into cubic cells of a 3-D
grid; two positions within chord distance ``s`` always lie in the same or in
adjacent cells of a grid with cell size ``s``.  Installations are replicated
into the 27 cells around their own, so each point or installation joins only
the candidates of its own cell -- an equi-join, with no cross product.  The
replicated catalogue is broadcast when a row count shows it fits.

Nearest-neighbour search goes down a pyramid of such grids.  On every level a
point keeps the occupied cells that may hold one of its nearest installations,
judged by the bounds of what is in them, and only those are opened on the next
one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.geo import chord_of, haversine_m, unit_vector, valid_position
from aerolake.sources.tables import BROADCAST_MAX_ROWS, broadcast_if_small

# Cells of the top level of the pyramid are as wide as the earth's radius; each level's are an eighth of the one above.
LEVELS = 5
FAN = 8
_MARGIN = 1e-9


def candidates(installations: DataFrame) -> DataFrame:
    """Installations with a usable position, as ``(sensor_id, lat, lon, x, y, z)``."""
    inst = installations.where(valid_position(F.col("lat"), F.col("lon")))
    x, y, z = unit_vector(F.col("lat"), F.col("lon"))
    return inst.select(F.col("sensor_id").cast("long").alias("sensor_id"), "lat", "lon",
                       x.alias("x"), y.alias("y"), z.alias("z"))


def located(points: DataFrame, id_col: str = "point_id") -> DataFrame:
    """Valid points as ``(id, lat, lon, x, y, z)``."""
    pts = points.where(valid_position(F.col("lat"), F.col("lon")))
    x, y, z = unit_vector(F.col("lat"), F.col("lon"))
    return pts.select(F.col(id_col), "lat", "lon", x.alias("x"), y.alias("y"), z.alias("z"))


def _cell(size: float, prefix: str = "c"):
    return [F.floor(F.col(a) / F.lit(size)).alias(f"{prefix}{a}") for a in ("x", "y", "z")]


def replicated_cells(cands: DataFrame, size: float) -> DataFrame:
    """Each candidate copied into the 27 grid cells around its own (cell size ``size``)."""
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    base = cands.select(
        F.col("sensor_id").alias("s_id"), F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"),
        F.col("x").alias("sx"), F.col("y").alias("sy"), F.col("z").alias("sz"), *_cell(size, "b"),
    )
    return (
        base.withColumn("dx", F.explode(offsets)).withColumn("dy", F.explode(offsets)).withColumn("dz", F.explode(offsets))
        .select("s_id", "s_lat", "s_lon", "sx", "sy", "sz",
                (F.col("bx") + F.col("dx")).alias("cx"), (F.col("by") + F.col("dy")).alias("cy"),
                (F.col("bz") + F.col("dz")).alias("cz"))
    )


def catalogue_fits(cands: DataFrame) -> bool:
    """Whether the catalogue, replicated 27 times, is small enough to broadcast."""
    limit = BROADCAST_MAX_ROWS // 27
    return cands.count() <= limit


def pairs_within_cell(pts: DataFrame, cands: DataFrame, size: float, broadcast: bool | None = None) -> DataFrame:
    """Every (point, candidate) sharing a grid block of cell size ``size``.

    Returns the point columns plus ``s_id``, ``distance_m`` and ``chord``; all
    pairs with a chord below ``size`` are among them.
    """
    if broadcast is None:
        broadcast = catalogue_fits(cands)
    cells = replicated_cells(cands, size)
    if broadcast:
        cells = F.broadcast(cells)
    keyed = pts.select("*", *_cell(size))
    joined = keyed.join(cells, ["cx", "cy", "cz"])
    chord = F.sqrt(F.pow(F.col("x") - F.col("sx"), 2) + F.pow(F.col("y") - F.col("sy"), 2)
                   + F.pow(F.col("z") - F.col("sz"), 2))
    return joined.select(
        *pts.columns, "s_id", haversine_m(F.col("lat"), F.col("lon"), F.col("s_lat"), F.col("s_lon")).alias("distance_m"),
        chord.alias("chord"),
    )


def _cell_number(level: int) -> Column:
    """One number for the pyramid's cell that holds a unit vector."""
    x, y, z = (F.floor((F.col(a) + 1) * FAN**level) for a in ("x", "y", "z"))
    return (x * F.lit(1 << 20) + y) * F.lit(1 << 20) + z


def pyramid(cands: DataFrame) -> list[DataFrame]:
    """The occupied cells of every level, from the widest down to about 1.5 km.

    A cell has its ``above`` (the cell that holds it one level up), its
    ``cell``, how many installations it has, and their bounds.
    """
    levels = []
    for level in range(LEVELS):
        above = _cell_number(level - 1) if level else F.lit(0).cast("long")
        levels.append(cands.groupBy(above.alias("above"), _cell_number(level).alias("cell")).agg(
            F.count(F.lit(1)).alias("members"), *(f(a).alias(f"{a}_{f.__name__}") for a in ("x", "y", "z") for f in (F.min, F.max))))
    return levels


def nearest_k(points: DataFrame, installations: DataFrame, k: int = 1, id_col: str = "point_id") -> DataFrame:
    """The ``k`` nearest candidates of each valid point: ``(id, rank, sensor_id, distance_m)``.

    Equal distances rank by lower sensor id.  Exact: a cell is left out only
    if other cells have ``k`` installations that are all nearer than the
    nearest point of its bounds.  So a point meets the installations of a few
    small cells, however far away they are.
    """
    cands = candidates(installations)
    fits = cands.count() <= BROADCAST_MAX_ROWS
    here = ("x", "y", "z")
    low = F.sqrt(sum(F.pow(F.greatest(F.col(f"{a}_min") - F.col(a), F.col(a) - F.col(f"{a}_max"), F.lit(0.0)), 2) for a in here))
    high = F.sqrt(sum(F.pow(F.greatest(F.abs(F.col(a) - F.col(f"{a}_min")), F.abs(F.col(a) - F.col(f"{a}_max"))), 2) for a in here))
    # The distance within which the cells nearest by their far ends have k installations.
    enough = F.expr(f"""aggregate(array_sort(cells), named_struct('found', 0L, 'within', CAST('Infinity' AS DOUBLE)),
        (sum, c) -> IF(sum.found >= {k}, sum, named_struct('found', sum.found + c.members,
                       'within', IF(sum.found + c.members >= {k}, c.high, CAST('Infinity' AS DOUBLE)))), sum -> sum.within)""")
    seen = located(points, id_col).withColumn("above", F.lit(0).cast("long"))
    kept = [id_col, "lat", "lon", *here]
    # The nearest one alone needs no list of cells, only their least far end.  Broadcast joins leave a point's rows in
    # their place and order, so one shuffle serves all levels and a task holds the cells of one point at a time.
    streamed = k == 1 and fits
    if streamed:
        seen = seen.repartition(int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")), id_col)
    for cells in pyramid(cands):
        met = seen.join(F.broadcast(cells) if fits else cells, "above")
        if streamed:
            bounded = met.select(*kept, "cell", low.alias("low"), F.min(high).over(Window.partitionBy(id_col)).alias("within"))
            seen = bounded.where(F.col("low") <= F.col("within") + _MARGIN).select(*kept, F.col("cell").alias("above"))
            continue
        judged = met.groupBy(*kept).agg(F.collect_list(F.struct(high.alias("high"), "members", low.alias("low"), "cell")).alias("cells"))
        seen = (judged.withColumn("within", enough)
                .select(*kept, F.explode(F.expr(f"filter(cells, c -> c.low <= within + {_MARGIN})")).alias("c"))
                .select(*kept, F.col("c.cell").alias("above")))
    members = cands.select(_cell_number(LEVELS - 1).alias("above"), "sensor_id", F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"))
    found = seen.join(F.broadcast(members) if fits else members, "above").select(
        id_col, "sensor_id", haversine_m(F.col("lat"), F.col("lon"), F.col("s_lat"), F.col("s_lon")).alias("distance_m"))
    if k == 1:
        best = found.groupBy(id_col).agg(F.min(F.struct("distance_m", "sensor_id")).alias("b"))
        return best.select(id_col, F.lit(1).alias("rank"), "b.sensor_id", "b.distance_m")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy(id_col).orderBy("distance_m", "sensor_id")))
    return ranked.where(F.col("rank") <= k).select(id_col, "rank", "sensor_id", "distance_m")


def nearest_sensor(points: DataFrame, installations: DataFrame) -> DataFrame:
    """Nearest installation of every point; invalid points get nulls."""
    best = nearest_k(points, installations, 1).drop("rank")
    return points.select("point_id").join(best, "point_id", "left")


def within_radius(points: DataFrame, installations: DataFrame, radius_m: float, id_col: str = "point_id") -> DataFrame:
    """All (point, candidate) pairs at most ``radius_m`` apart: ``(id, sensor_id, distance_m)``."""
    size = chord_of(radius_m) * (1 + 1e-9)
    pairs = pairs_within_cell(located(points, id_col), candidates(installations), size)
    return pairs.where(F.col("distance_m") <= F.lit(float(radius_m))).select(
        id_col, F.col("s_id").alias("sensor_id"), "distance_m"
    )


def nearest_sensor_within_radius(points: DataFrame, installations: DataFrame, radius_m: float = 10_000.0) -> DataFrame:
    """Nearest installation of every point if it is within ``radius_m``, else nulls."""
    near = within_radius(points, installations, radius_m).groupBy("point_id").agg(
        F.min(F.struct("distance_m", "sensor_id")).alias("b")
    ).select("point_id", F.col("b.sensor_id").alias("sensor_id"), F.col("b.distance_m").alias("distance_m"))
    return points.select("point_id").join(near, "point_id", "left")


def sensor_neighbours(installations: DataFrame, radius_m: float = 5_000.0) -> DataFrame:
    """Unordered pairs of distinct installations at most ``radius_m`` apart."""
    pts = candidates(installations).withColumnRenamed("sensor_id", "sensor_a")
    pairs = within_radius(pts, installations, radius_m, id_col="sensor_a")
    return pairs.where(F.col("sensor_a") < F.col("sensor_id")).select(
        "sensor_a", F.col("sensor_id").alias("sensor_b"), "distance_m"
    )


def neighbour_bias(hourly: DataFrame, neighbours: DataFrame) -> DataFrame:
    """How far each sensor's hourly level lies from its neighbours' in the same hours.

    ``hourly`` has one ``level`` for each ``sensor_id`` and ``hour``,
    ``neighbours`` pairs of sensors as ``sensor_neighbours`` gives them.  Every
    level is passed along the pairs and averaged where it arrives, partly before
    the shuffle.  Hours count in which a sensor and at least one neighbour have
    a level; ``bias`` is the mean difference over them, ``mean_abs_diff`` its
    mean size, and ``neighbours`` says how many sensors were used.
    """
    pairs = neighbours.select(F.col("sensor_a").alias("neighbour"), F.col("sensor_b").alias("sensor_id"))
    both = pairs.unionByName(pairs.select(F.col("sensor_id").alias("neighbour"), F.col("neighbour").alias("sensor_id")))
    passed = (hourly.select(F.col("sensor_id").alias("neighbour"), "hour", F.col("level").alias("theirs"))
              .join(both, "neighbour").join(hourly, ["sensor_id", "hour"]))
    apart = passed.groupBy("sensor_id", "hour").agg((F.max("level") - F.avg("theirs")).alias("diff"))
    biases = apart.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("hours"), F.avg("diff").alias("bias"),
                                            F.avg(F.abs("diff")).alias("mean_abs_diff"))
    used = passed.select("sensor_id", "neighbour").distinct().groupBy("sensor_id").agg(F.count(F.lit(1)).alias("neighbours"))
    return biases.join(used, "sensor_id").select("sensor_id", "hours", "neighbours", "bias", "mean_abs_diff")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected edge list ``(a, b)`` with its component's smallest id.

    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), which need
    O(log^2 n) rounds however long the chains.  Each round's edges are
    checkpointed to cut the lineage.  Returns ``(node, label)`` for nodes
    with at least one edge.
    """
    e = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where(F.col("u") != F.col("v")).distinct()
    e = e.checkpoint()
    while True:
        sym = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        m = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = sym.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        m2 = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(m2, "u").select(
            F.explode(F.array(
                F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                F.struct(F.col("u").alias("u"), F.col("m").alias("v")),
            )).alias("p")
        ).select("p.u", "p.v").where(F.col("u") != F.col("v")).distinct().checkpoint()
        changed = small.exceptAll(e).limit(1).count() + e.exceptAll(small).limit(1).count()
        e = small
        if changed == 0:
            break
    labels = e.select(F.col("u").alias("node"), F.col("v").alias("label"))
    roots = e.select(F.col("v").alias("node")).distinct().join(e.select(F.col("u").alias("node")), "node", "left_anti")
    return labels.unionByName(roots.select("node", F.col("node").alias("label")))


def installation_clusters(installations: DataFrame, link_m: float = 2_000.0) -> DataFrame:
    """Clusters of installations linked by chains of distances up to ``link_m``."""
    cands = candidates(installations)
    links = sensor_neighbours(installations, link_m).select(F.col("sensor_a").alias("a"), F.col("sensor_b").alias("b"))
    comp = connected_components(links)
    labelled = cands.select("sensor_id").join(comp, cands["sensor_id"] == comp["node"], "left").select(
        "sensor_id", F.coalesce(F.col("label"), F.col("sensor_id")).alias("cluster_id")
    )
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labelled.join(sizes, "cluster_id").select("sensor_id", "cluster_id", "cluster_size")


def point_pm25_estimate(points: DataFrame, installations: DataFrame, daily_means: DataFrame,
                        radius_m: float = 25_000.0) -> DataFrame:
    """Inverse-distance-weighted estimate at each point from sensors within ``radius_m``.

    ``daily_means`` holds ``(sensor_id, m)``.  A sensor at distance 0 takes
    over: the estimate is then the mean of the zero-distance sensors.
    """
    near = within_radius(points, installations, radius_m)
    # Derived per-sensor means: adaptive execution measures them after their
    # shuffle and broadcasts them when they fit, without a separate count.
    means = daily_means.select(F.col("sensor_id").cast("long").alias("sensor_id"), "m")
    used = near.join(means, "sensor_id")
    w = F.lit(1.0) / F.pow(F.col("distance_m"), 2)
    agg = used.groupBy("point_id").agg(
        F.count(F.lit(1)).cast("int").alias("sensors"),
        F.sum(F.when(F.col("distance_m") == 0, F.col("m"))).alias("_z_sum"),
        F.count(F.when(F.col("distance_m") == 0, F.lit(1))).alias("_z_n"),
        F.sum(F.when(F.col("distance_m") > 0, F.col("m") * w)).alias("_wm"),
        F.sum(F.when(F.col("distance_m") > 0, w)).alias("_w"),
    )
    estimate = F.when(F.col("_z_n") > 0, F.col("_z_sum") / F.col("_z_n")).otherwise(F.col("_wm") / F.col("_w"))
    return agg.select("point_id", "sensors", estimate.alias("estimate"))


def grid_daily(clean: DataFrame, installations: DataFrame, cell_deg: float = 0.1) -> DataFrame:
    """Daily mean per regular latitude/longitude cell from the sensors located in it."""
    scale = round(1 / cell_deg)
    cells = candidates(installations).select(
        "sensor_id",
        (F.floor(F.col("lat") * F.lit(scale)) / F.lit(float(scale))).alias("cell_lat"),
        (F.floor(F.col("lon") * F.lit(scale)) / F.lit(float(scale))).alias("cell_lon"),
    )
    rows = clean.withColumn("sensor_id", F.col("sensor_id").cast("long")).join(broadcast_if_small(cells), "sensor_id")
    return rows.groupBy("cell_lat", "cell_lon", F.to_date("from_time").alias("day")).agg(
        F.count_distinct("sensor_id").alias("sensors"), F.count(F.lit(1)).alias("readings"),
        F.avg(F.col("value").cast("double")).alias("mean"),
    )
