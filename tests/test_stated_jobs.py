"""Test that jobs match their reference SQL, where they have one, and that no job uses a cross join or row UDF."""

import pytest

from sitesieve import statements
from tests.support.world import JOBS, assert_same_rows


def parametrize_jobs(names):
    return pytest.mark.parametrize(
        "job", [pytest.param(name, marks=pytest.mark.job(name)) for name in names]
    )


@parametrize_jobs(statements.names())
def test_job_matches_reference_sql(world, job):
    actual = world.result(job)
    expected = world.stated(job)
    assert actual.columns == expected.columns
    assert_same_rows(actual.rows, expected.rows)


@parametrize_jobs(sorted(JOBS))
def test_job_has_no_cross_join_or_row_udf(world, job):
    plan = world.result(job).plan
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]


@pytest.mark.job("screening_run")
@pytest.mark.job("stream_screening")
def test_plan_includes_operators_upstream_of_checkpoints_and_writes(world):
    assert "MapInArrow" in world.result("screening_run").plan
    assert "ExistenceJoin" in world.result("stream_screening").plan
