"""Tests that a single-row batch reads and rewrites only one partition of the stored state, using synthetic data."""

import datetime
import re
from pathlib import Path

import pytest

from sitesieve.sources.store import PartitionedTable
from tests.support.geometry import box, polygon_wkt
from tests.support.world import write_table

START = datetime.datetime(2025, 1, 2, 12, tzinfo=datetime.UTC)
SITES = [(site_id, None, None, 1.0 + site_id % 5 * 10, -29.0) for site_id in range(40)]
ZONE = polygon_wkt(box(0.9, -29.1, 1.1, -28.9))


def edit(change_id, day_offset):
    timestamp = START + datetime.timedelta(days=day_offset)
    return change_id, change_id, "upsert", None, None, 1.0, -29.0, timestamp, timestamp


def parts_of(paths):
    return {re.search(r"stored_part=(-?\d+)", str(path))[1] for path in paths}


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("site_changes_merge", "layers/current_sites"),
        ("incremental_rescreen", "state/site_verdicts"),
        ("zone_change_rescreen", "state/zone_verdicts"),
        ("stream_verdict_totals", "state/site_states"),
        ("stream_zone_transitions", "state/site_whereabouts"),
        ("stream_competing_claims", "state/claims"),
    ],
)
def test_single_change_reads_and_rewrites_one_partition(
    made_up, monkeypatch, job, table
):
    initial_changes = (
        [edit(i, 9 * i) for i in range(8)] if job.startswith("stream") else []
    )
    env = made_up(
        candidate_sites=SITES,
        exclusion_zones=[(1, None, ZONE)],
        site_changes=initial_changes,
    )
    env.run(job)
    table_dir = Path(env.store(job).path, table)
    files_before = set(table_dir.rglob("*.parquet"))
    original_read = PartitionedTable.read
    files_read = []

    def read_spy(partitioned_table, *args, **kwargs):
        df = original_read(partitioned_table, *args, **kwargs)
        if partitioned_table.path == str(table_dir):
            files_read.append(df.inputFiles())
        return df

    monkeypatch.setattr(PartitionedTable, "read", read_spy)
    for feed, row in {
        "site_changes": edit(21, 18),
        "zone_changes": (1, 1, "delete", None, None, START),
    }.items():
        write_table(env.folder / f"{feed}.parquet" / "1.parquet", feed, [row])
    env.run(job)
    # Exclude the merge job's last read, which scans the whole layer to return it.
    batch_reads = files_read[:-1] if job == "site_changes_merge" else files_read
    assert len(parts_of(files_before)) >= 3
    assert (
        len(parts_of(sum(batch_reads, [])))
        == len(parts_of(set(table_dir.rglob("*.parquet")) - files_before))
        == 1
    )
