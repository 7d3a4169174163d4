"""Different routes to one answer agree."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from patrolstat.plans import division_distance, top_months
from patrolstat.sources import tables
from tests.helpers import assert_same_rows


@pytest.fixture(params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_rank_report_dataframe_equals_sql(spark, data_dir):
    inc = tables.incidents(spark, data_dir)
    assert_same_rows(top_months.top_months(inc, ties="rank").collect(),
                     top_months.top_months_sql(spark, inc).collect())


def test_fused_mean_and_count_equal_joined_aggregates(spark, data_dir):
    inc, st = tables.incidents(spark, data_dir), tables.stations(spark, data_dir)
    d = division_distance.joined_distances_km(inc, st).withColumnRenamed("division", "DIVISION")
    means = d.groupBy("DIVISION").agg(F.avg("distance").alias("average_distance"))
    counts = d.groupBy("DIVISION").agg(F.count(F.lit(1)).alias("incidents_total"))
    joined = means.join(counts, "DIVISION")
    assert_same_rows(division_distance.distance_by_division_km(inc, st).collect(), joined.collect())


def test_raw_line_report_equals_table_report_on_lines_typed_alike(spark, data_dir):
    from patrolstat.plans import daypart, raw_files

    typed = raw_files.csv_scan_typed(spark, data_dir)
    assert_same_rows(daypart.street_daypart(typed, encoding="minutes", sort=False).collect(),
                     daypart.street_daypart_counts_from_lines(spark, data_dir).collect())
