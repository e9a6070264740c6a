"""Site comparison reports on a small hand-made day of readings."""

from __future__ import annotations

import datetime as dt

from aerolake import schemas
from aerolake.operators import sites as S
from tests.compare import assert_same_rows, spark_rows

T = dt.datetime
SITES = [(9002, "ustka"), (9941, "rembertow")]


def day(h, m=0, s=0):
    return T(2021, 5, 22, h, m, s)


def readings(spark, rows):
    full = [(sid, t, t + dt.timedelta(hours=1), "PM25", v) for sid, t, v in rows]
    return spark.createDataFrame(full, schemas.READINGS)


def golden(spark):
    # Values invented for the test: bounds, rounding ties, unknown sensors, incomplete rows.
    rows = [
        (9002, day(0), 1.0), (9941, day(0), 1.0), (39984, day(0), 1.0),
        (9002, day(10, 0, 10), 10.125), (9002, day(10, 0, 30), 20.375), (9941, day(9, 59, 30), 7.5),
        (39984, day(10, 0, 29), 30.0), (77777, day(10), 40.0),
        (9002, day(11), 5.0), (9941, day(11), 6.0),
        (9002, day(23, 59, 45), 1.0), (9941, day(23, 59, 45), 2.0), (39984, day(23, 59, 45), 3.0),
    ]
    return readings(spark, rows), spark.createDataFrame(SITES, "sensor_id long, site string")


def test_golden_report(spark):
    r, s = golden(spark)
    got = spark_rows(S.compare_sites(r, s, "PM25", "2021-05-22 00:00:00", "2021-05-23 00:00:00",
                                     ["ustka", "rembertow"], "bielsko_biala"))
    expected = [
        (T(2021, 5, 22, 10), "bielsko_biala", 35.0), (T(2021, 5, 22, 10), "rembertow", 7.5),
        (T(2021, 5, 22, 10), "ustka", 15.25),
        (T(2021, 5, 23), "bielsko_biala", 3.0), (T(2021, 5, 23), "rembertow", 2.0), (T(2021, 5, 23), "ustka", 1.0),
    ]
    assert_same_rows(got, expected, ordered=True)


def test_unrounded_times(spark):
    r, s = golden(spark)
    got = spark_rows(S.compare_sites(r, s, "PM25", "2021-05-22 00:00:00", "2021-05-23 00:00:00",
                                     ["ustka", "rembertow"], "bielsko_biala", bucket_seconds=1))
    t = day(23, 59, 45)
    assert_same_rows(got, [(t, "bielsko_biala", 3.0), (t, "rembertow", 2.0), (t, "ustka", 1.0)], ordered=True)


def test_pivot_and_incomplete_buckets(spark):
    r, s = golden(spark)
    matrix = S.pivot_sites(r, s, "PM25", "2021-05-22 00:00:00", "2021-05-23 00:00:00", "other")
    missing = spark_rows(S.incomplete_buckets(matrix))
    assert missing == [] or all(len(m) > 0 for _, _, m in missing)
    inc = {b: (n, tuple(m)) for b, n, m in missing}
    assert inc[T(2021, 5, 22, 11)] == (2, ("other",))
    wide = S.site_matrix_wide(matrix)
    assert wide.columns == ["bucket", "other", "rembertow", "ustka"]
    assert [r[0] for r in wide.collect()] == [T(2021, 5, 22, 10), T(2021, 5, 23)]


def test_label_sites_keeps_every_reading(spark):
    r, s = golden(spark)
    labelled = S.label_sites(r, s, "x")
    assert labelled.count() == r.count()
    assert {row.site for row in labelled.collect()} == {"ustka", "rembertow", "x"}


def test_report_plan_parses_once_and_shuffles_once(spark, sf001):
    from aerolake.plans import reports

    plan = reports.compare_pm25(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    import re

    # Key shuffles only: a round-robin spread appears when the input has
    # fewer splits than cores, as a single small file does.
    shuffles = re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition)", plan)
    assert len(shuffles) <= 2


def test_report_over_day_partitions_reads_only_its_days(spark, scratch):
    import os

    from aerolake.plans import common, reports, streams
    from tests.conftest import data_dir

    folder = data_dir("sf0.1")
    out = os.path.join(scratch, "by_day")
    streams.compact_by_day(common.readings(spark, folder), out)
    report = reports.compare_from_archive(spark, out, folder)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    assert_same_rows(spark_rows(report), spark_rows(reports.compare_pm25(spark, folder)), ordered=True)
    assert len(spark_rows(report)) > 0
