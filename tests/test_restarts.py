"""Test that stateful jobs return the same result regardless of input batching, replays or failures."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from sitesieve.sources.store import PartitionedTable, StoredTable
from tests.support import awkward
from tests.support.world import (
    JobEnvironment,
    assert_same_rows,
    collect_rows,
    write_table,
    write_tables,
)

# Maps each job to its input feed and the last table it writes.
STATEFUL_JOBS = {
    "stream_screening": ("site_changes", "edit_verdicts"),
    "stream_upload_intake": ("site_uploads", "upload_tally"),
    "stream_municipality_daily": ("site_changes", "daily_edits"),
    "stream_verdict_totals": ("site_changes", "verdict_totals"),
    "stream_zone_transitions": ("site_changes", "zone_transitions"),
    "stream_competing_claims": ("site_changes", "state/claims"),
    "site_changes_merge": ("site_changes", "current_sites"),
    "layer_append": ("site_uploads", "layers/candidate_sites"),
    "incremental_rescreen": ("site_changes", "site_verdicts"),
    "zone_change_rescreen": ("zone_changes", "current_zones"),
}


class SimulatedFailure(Exception):
    pass


def run_in_instalments(spark, scratch, job, interruptions):
    """Run the job on its feed in two batches, failing the second one before, and then after, the job's last write."""
    feed, last_table = STATEFUL_JOBS[job]
    tables = awkward.tables()
    rows = tables.pop(feed)
    if job != "layer_append":
        random.Random(1).shuffle(rows)
    env = JobEnvironment(
        spark,
        write_tables(scratch / "tables", **tables, **{feed: rows[: len(rows) // 2]}),
        scratch,
    )
    env.run(job)
    write_table(
        env.folder / f"{feed}.parquet" / "1.parquet", feed, rows[len(rows) // 2 :]
    )
    for failure_point in ("before", "after"):
        interruptions[env.store(job).path, last_table] = failure_point
        with pytest.raises(
            (SimulatedFailure, StreamingQueryException), match="stopped on purpose"
        ):
            env.run(job)
    return env, env.run(job).rows


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    interruptions = {}
    original_write = StoredTable._write

    def write_with_fault_injection(table, *args):
        matching_keys = [
            key
            for key in list(interruptions)
            if table.path.startswith(key[0]) and table.path.endswith(key[1])
        ]
        failure_point = interruptions.pop(matching_keys[0]) if matching_keys else None
        result = None if failure_point == "before" else original_write(table, *args)
        if failure_point:
            raise SimulatedFailure("stopped on purpose")
        return result

    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        for table_cls in (StoredTable, PartitionedTable):
            patch.setattr(table_cls, "_write", write_with_fault_injection)
        yield {
            job: pool.submit(
                run_in_instalments,
                spark,
                tmp_path_factory.mktemp("job"),
                job,
                interruptions,
            )
            for job in selected_jobs
        }


@pytest.mark.parametrize(
    "job", [job for job in STATEFUL_JOBS if not job.endswith("rescreen")]
)
def test_batching_and_failures_do_not_change_result(outcomes, job):
    env, rows = outcomes[job].result()
    assert_same_rows(rows, env.stated(job).rows)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("incremental_rescreen", "site_verdicts"),
        ("zone_change_rescreen", "zone_verdicts"),
    ],
)
def test_incremental_verdicts_match_full_screening(outcomes, job, table):
    env, rerun_changes = outcomes[job].result()
    expected_verdicts = dict(env.sql("SELECT id, verdict FROM verdicts")) | {
        row.site_id: row.new_verdict for row in env.stated(job).rows
    }
    stored_df = (
        env.store(job)
        .state(table)
        .bucketed("site_id")
        .read()
        .select("site_id", "verdict")
        .dropna()
    )
    assert_same_rows(
        collect_rows(stored_df),
        [
            (site_id, verdict)
            for site_id, verdict in expected_verdicts.items()
            if verdict
        ],
    )
    assert rerun_changes == []


def test_reload_overwrites_layers_and_aborts_on_duplicate_key(made_up):
    made_up(substations=[(1, "old", 1.0, 1.0), (2, "refused", 500.0, 1.0)]).run(
        "layers_load"
    )
    reloaded_rows = made_up(substations=[(3, "new", None, 1.0)]).run("layers_load").rows
    assert [row[:4] for row in reloaded_rows] == [
        ("substations", 3, "new", "no_geometry")
    ]

    duplicate_key_env = made_up(exclusion_zones=[(1, "twice", None)] * 2)
    with pytest.raises(ValueError, match="unique"):
        duplicate_key_env.run("layers_load")
    assert collect_rows(
        duplicate_key_env.store("layers_load").layer("substations").read()
    ) == [(3, "new", None)]


def test_stream_with_empty_source_returns_no_rows_then_ingests_new_files(
    spark, tmp_path
):
    env = JobEnvironment(spark, write_tables(tmp_path / "tables"), tmp_path)
    env.folder = tmp_path / "feeds"
    (env.folder / "site_uploads.parquet").mkdir(parents=True)
    assert env.run("stream_upload_intake").rows == []
    for i in range(3):
        write_table(
            env.folder / "site_uploads.parquet" / f"{i}.parquet",
            "site_uploads",
            [(i, 9, None, None, None, None)],
        )
    assert env.run("stream_upload_intake", files_per_batch=2).rows == [(9, 3, 3, 0, 3)]
