"""Physical plans: no single-partition funnel, no Python in the jobs, pruned scans."""

import datetime as dt
import os

import pytest

from landfall.operators.numbering import with_row_number
from landfall.plans import docks, passengers, pipelines, staffing
from landfall.session import new_database
from landfall.sinks.files import read_csv
from landfall.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_numbers_never_funnel_source_rows(spark, sf001):
    samples = read_table(spark, sf001, "iris_samples")
    plan = _plan(with_row_number(samples, "sample_id"))
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only the per-partition counts (one row per range partition)
            # may be gathered in one place.
            below = "\n".join(lines[i + 1:i + 3])
            assert "HashAggregate" in below and "_n" in "\n".join(lines[i - 2:i + 3])


def test_jobs_run_without_python(spark, sf001):
    frames = [
        passengers.rows_parsed(read_table(spark, sf001, "passenger_lines")),
        passengers.audit_counts(read_table(spark, sf001, "passenger_lines")),
        docks.month_totals(read_table(spark, sf001, "dock_snapshots")),
        staffing.state_weekly_totals(read_table(spark, sf001, "staffing_reports")),
    ]
    for df in frames:
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(passengers.rows_parsed(read_table(spark, sf001, "passenger_lines")))
    assert "PushedFilters: [IsNotNull(line_no), GreaterThan(line_no,1)]" in plan
    plan = _plan(docks.month_totals(read_table(spark, sf001, "dock_snapshots")))
    assert "ReadSchema: struct<total_council_district:bigint,data_file_month:bigint>" in plan


@pytest.mark.parametrize("waves", [[[5, 1, 3], [], [7], [9, 8, 20]], [[], [4]], [range(300), range(300, 301)]])
def test_successive_extracts_are_disjoint_and_complete(spark, scratch, waves):
    db = new_database(spark, "t_extract_waves")
    seen, exported = [], []
    for i, wave in enumerate(waves):
        seen += wave
        source = spark.createDataFrame([(k,) for k in seen], "k BIGINT")
        result = pipelines.incremental_extract(source, "k", f"{db}.ledger", scratch, "src",
                                               dt.datetime(2024, 1, 1 + i, tzinfo=dt.timezone.utc))
        rows = [r.k for r in read_csv(spark, result.folder, "k BIGINT").collect()] \
            if os.listdir(result.folder) else []
        assert sorted(rows) == sorted(wave)
        exported += rows
    assert sorted(exported) == sorted(seen)
