"""Run every job on the sample data, checking that its plans scale and that exact results match the DuckDB query."""

import re

import pytest

from plugatlas.cross_checks import has_cross_check
from plugatlas.jobs import discover_jobs
from tests.support import assert_matches_sql, physical_plan, recorded_plans

# Matches cross joins, row-wise Python UDFs and single-partition sorts.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|Sort .*\n.*Exchange SinglePartition"
)


@pytest.mark.parametrize("name", discover_jobs())
def test_job_has_scalable_plans_and_matches_reference_sql(spark, sample_dir, name):
    with recorded_plans() as plans:
        result_df = discover_jobs()[name](spark, sample_dir)
    assert not UNSCALABLE_PLAN_PATTERN.findall(
        "\n".join([*plans, physical_plan(result_df)])
    )
    if has_cross_check(name):
        assert_matches_sql(result_df, name, sample_dir)
