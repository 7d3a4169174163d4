"""Streaming jobs: final results equal the batch reports, also across restarts."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from patrolstat.plans import daypart, division_distance, raw_files, temporal
from patrolstat.streaming import jobs
from tests.helpers import assert_same_rows


def split_source(data_dir: str, target: str, name: str, parts: int) -> list[Path]:
    """Copy table ``name`` as ``parts`` files ``<target>/bNN/<name>.parquet``; return them."""
    table = pq.read_table(Path(data_dir) / f"{name}.parquet")
    n = table.num_rows
    table = table.take(np.random.default_rng(11).permutation(n))
    out = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        p = Path(target) / f"b{i:02d}" / f"{name}.parquet"
        p.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(chunk, p)
        out.append(p)
    return out


def stage_in_two_steps(data_dir, scratch, name, extra=()):
    """Write the first half of the parts now and return a function adding the rest."""
    src = Path(scratch) / "source"
    staging = Path(scratch) / "staging"
    parts = split_source(data_dir, staging, name, 4)
    for t in extra:
        split_source(data_dir, src / "static", t, 1)
    def publish(files):
        for p in files:
            dest = src / p.parent.name / p.name
            dest.parent.mkdir(parents=True, exist_ok=True)
            dest.write_bytes(p.read_bytes())
    publish(parts[:2])
    return str(src), lambda: publish(parts[2:])


def test_monthly_counts_survive_restart(spark, sf0001, scratch):
    src, publish_rest = stage_in_two_steps(sf0001, scratch, "incidents")
    work = f"{scratch}/work"
    jobs.run_monthly_counts(spark, src, work, max_files=1)
    publish_rest()
    final = jobs.run_monthly_counts(spark, src, work, max_files=1)
    expected = temporal.monthly_counts(spark, sf0001)
    assert_same_rows(final.select(*expected.columns).collect(), expected.collect())


def test_division_distance_survives_restart(spark, sf0001, scratch):
    src, publish_rest = stage_in_two_steps(sf0001, scratch, "incidents", extra=["stations"])
    work = f"{scratch}/work"
    jobs.run_division_distance(spark, src, work, max_files=1)
    publish_rest()
    final = jobs.run_division_distance(spark, src, work, max_files=1)
    expected = division_distance.division_distance_km(spark, sf0001)
    assert_same_rows(final.select(*expected.columns).collect(), expected.collect())


def test_street_daypart_lines_survive_restart(spark, sf0001, scratch):
    src, publish_rest = stage_in_two_steps(sf0001, scratch, "raw_lines")
    work = f"{scratch}/work"
    jobs.run_street_daypart(spark, src, work, max_files=1)
    publish_rest()
    final = jobs.run_street_daypart(spark, src, work, max_files=1)
    expected = daypart.street_daypart_counts_from_lines(spark, sf0001)
    assert_same_rows(final.select(*expected.columns).collect(), expected.collect())


def test_ingest_lines_exactly_once_across_restart(spark, sf0001, scratch):
    src, publish_rest = stage_in_two_steps(sf0001, scratch, "raw_lines")
    work = f"{scratch}/work"
    first = jobs.run_ingest_lines(spark, src, work, max_files=1).count()
    publish_rest()
    again = jobs.run_ingest_lines(spark, src, work, max_files=1)
    expected = raw_files.csv_scan_typed(spark, sf0001).drop("status")
    rows = again.select(*expected.columns).collect()
    assert first < len(rows)
    assert_same_rows(rows, expected.collect())
    assert again.select("file_name", "line_no").distinct().count() == len(rows)


@pytest.mark.parametrize("job,batch", [
    (jobs.streaming_monthly_counts, temporal.monthly_counts),
    (jobs.streaming_street_daypart_counts, daypart.street_daypart_counts_from_lines),
])
def test_registered_streaming_jobs_equal_batch(spark, sf0001, job, batch):
    expected = batch(spark, sf0001)
    got = job(spark, sf0001)
    assert_same_rows(got.select(*expected.columns).collect(), expected.collect())


def test_scheduled_query_keeps_result_current(spark, sf0001, scratch):
    src, publish_rest = stage_in_two_steps(sf0001, scratch, "incidents")
    work = f"{scratch}/work"
    q = jobs.start_monthly_counts(spark, src, work, every="1 second")
    try:
        q.processAllAvailable()
        publish_rest()
        q.processAllAvailable()
    finally:
        q.stop()
    expected = temporal.monthly_counts(spark, sf0001)
    got = spark.read.parquet(f"{work}/result")
    assert_same_rows(got.select(*expected.columns).collect(), expected.collect())


def test_folder_of_part_files_streams_and_resumes(spark, sf0001, scratch):
    """A table written by Spark as a folder of part files; more parts arrive later."""
    incidents = spark.read.parquet(f"{sf0001}/incidents.parquet")
    first, rest = incidents.randomSplit([0.5, 0.5], seed=5)
    src = f"{scratch}/source"
    first.write.parquet(f"{src}/incidents.parquet")
    work = f"{scratch}/work"
    jobs.run_monthly_counts(spark, src, work)
    rest.write.mode("append").parquet(f"{src}/incidents.parquet")
    final = jobs.run_monthly_counts(spark, src, work)
    expected = temporal.monthly_counts(spark, sf0001)
    assert_same_rows(final.select(*expected.columns).collect(), expected.collect())
