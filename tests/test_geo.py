"""Location jobs: hand-made ties and antimeridian cases, and clusters against union-find."""

from __future__ import annotations

import datetime as dt
import math

import pyarrow.parquet as pq

from aerolake.operators import geo as G
from aerolake.plans import geo as geo_plan
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir

R = 6371008.8


def hav(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * R * math.asin(math.sqrt(min(1.0, a)))


def frames(spark, installations, points):
    inst = spark.createDataFrame(installations, "sensor_id long, lat double, lon double, active boolean")
    pts = spark.createDataFrame(points, "point_id long, lat double, lon double")
    return pts, inst


def test_ties_go_to_lowest_id_and_antimeridian_is_short(spark):
    # Positions invented for the test.
    installations = [(7, 50.0, 20.0, True), (3, 50.0, 20.0, True), (9, 10.0, 179.9, True), (11, 10.0, -170.0, None),
                     (12, None, 20.0, True), (13, 95.0, 20.0, True)]
    points = [(1, 50.0, 20.0), (2, 10.0, -179.9), (3, None, 1.0), (4, 123.4, 5.0), (5, -89.0, 0.0)]
    pts, inst = frames(spark, installations, points)
    got = {r[0]: (r[1], r[2]) for r in spark_rows(G.nearest_sensor(pts, inst))}
    assert got[1] == (3, 0.0)
    assert got[2][0] == 9 and abs(got[2][1] - hav(10.0, -179.9, 10.0, 179.9)) < 1e-6
    assert got[3] == (None, None) and got[4] == (None, None)
    assert got[5][0] in (3, 7, 9, 11)
    best5 = min((hav(-89.0, 0.0, la, lo), sid) for sid, la, lo, _ in installations[:4])
    assert got[5][0] == best5[1]
    top = spark_rows(G.nearest_k(pts, inst, 3).where("point_id = 1"))
    ranked = sorted((hav(50.0, 20.0, la, lo), sid) for sid, la, lo, _ in installations[:4])
    assert [r[2] for r in sorted(top, key=lambda r: r[1])] == [sid for _, sid in ranked[:3]]


def test_the_nearest_one_is_found_without_lists_of_cells(spark, capsys):
    # Positions invented for the test; point 1 is requested from two places.
    pts, inst = frames(spark, [(7, 50.001, 20.0, True), (9, 10.0, 179.9, True)], [(1, 50.0, 20.0), (1, 10.0, 179.9), (2, 49.0, 20.0)])
    found = G.nearest_sensor(pts, inst)
    capsys.readouterr()
    found.explain()
    assert "collect_list" not in capsys.readouterr().out
    assert sorted(r[:2] for r in spark_rows(found)) == [(1, 9), (1, 9), (2, 7)]


def test_latest_value_before_a_request(spark):
    # Sensor 1 has values on two days, sensor 2 none; all invented for the test.
    def at(day, hour):
        return dt.datetime(2021, 5, day, hour)

    series = spark.createDataFrame([(1, at(1, 9), 5.0), (1, at(1, 12), 3.0), (1, at(4, 9), 8.0)], "sensor_id long, from_time timestamp, value float")
    asked = [(1, 1, at(1, 8)), (2, 1, at(1, 12)), (3, 1, at(3, 1)), (4, 1, at(4, 8)), (5, 1, at(4, 9)), (6, 2, at(4, 9))]
    probes = spark.createDataFrame(asked, "point_id long, sensor_id long, requested_at timestamp")
    assert sorted(spark_rows(geo_plan.latest_before(probes, series))) == [
        (1, 1, None, None), (2, 1, at(1, 12), 3.0), (3, 1, at(1, 12), 3.0), (4, 1, at(1, 12), 3.0), (5, 1, at(4, 9), 8.0), (6, 2, None, None)]


def test_neighbours_within_radius_include_shared_positions(spark):
    installations = [(1, 50.0, 20.0, True), (2, 50.0, 20.0, True), (3, 50.03, 20.0, True), (4, 51.0, 20.0, True)]
    _, inst = frames(spark, installations, [])
    got = spark_rows(G.sensor_neighbours(inst, 5000.0).select("sensor_a", "sensor_b"))
    assert sorted(got) == [(1, 2), (1, 3), (2, 3)]


def _union_find_clusters(rows, link):
    ids = [r[0] for r in rows]
    parent = {i: i for i in ids}

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    cells = {}
    for sid, la, lo in rows:
        cells.setdefault((int(la * 20), int(lo * 10)), []).append((sid, la, lo))
    for (ci, cj), members in cells.items():
        near = [m for di in (-1, 0, 1) for dj in (-1, 0, 1) for m in cells.get((ci + di, cj + dj), [])]
        for a in members:
            for b in near:
                if a[0] < b[0] and hav(a[1], a[2], b[1], b[2]) <= link:
                    ra, rb = find(a[0]), find(b[0])
                    if ra != rb:
                        parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    out = []
    for members in groups.values():
        for i in members:
            out.append((i, min(members), len(members)))
    return out


def test_installation_clusters_equal_union_find(spark):
    folder = data_dir("sf0.01")
    table = pq.read_table(f"{folder}/installations.parquet", columns=["sensor_id", "lat", "lon"]).to_pylist()
    rows = [(r["sensor_id"], r["lat"], r["lon"]) for r in table
            if r["lat"] is not None and r["lon"] is not None and not math.isnan(r["lat"]) and not math.isnan(r["lon"])
            and -90 <= r["lat"] <= 90 and -180 <= r["lon"] <= 180]
    got = spark_rows(geo_plan.installation_clusters(spark, folder))
    assert_same_rows(got, _union_find_clusters(rows, 2000.0))


def test_long_chain_is_one_cluster(spark):
    # A chain of 40 sensors 1.5 km apart, invented for the test.
    step = 1500.0 / R * 180 / math.pi
    installations = [(100 + i, 50.0 + i * step, 20.0, True) for i in range(40)]
    _, inst = frames(spark, installations, [])
    got = spark_rows(G.installation_clusters(inst, 2000.0))
    assert {(c, n) for _, c, n in got} == {(100, 40)}
