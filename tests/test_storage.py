"""Tests for stored tables, exports, shapefile folders and the CLI."""

import csv
import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sitesieve import cli
from sitesieve.sources.csv_export import read_csv, write_csv
from sitesieve.sources.store import StoredTable
from tests.support import awkward
from tests.support.world import assert_same_rows, collect_rows, clone_session


@pytest.fixture
def many_files(spark):
    """Return a session with AQE disabled, so small results span many partitions as large ones would."""
    return clone_session(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    )


def ids(table, **options):
    return sorted(row.id for row in table.read(**options).collect())


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path)).replace(spark.range(3))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(
            spark.range(9).select(
                F.when(F.col("id") < 8, F.col("id"))
                .otherwise(F.raise_error("stop"))
                .alias("id")
            )
        )
    assert ids(StoredTable(spark, str(tmp_path))) == [0, 1, 2]
    assert ids(table.append(spark.range(5, 6))) == [0, 1, 2, 5]
    assert ids(table.replace(table.read().where("id > 1"))) == [2, 5]


def test_replayed_batch_is_skipped_and_reads_pre_batch_snapshot(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for batch_id in (1, 2, 2):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert (ids(table), ids(table, before_batch=2)) == ([1, 2], [1])


def test_partitions_are_overwritten_truncated_and_compacted_independently(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path)).partitioned("id % 3")
    table.replace(spark.range(6))
    untouched_files = table.read({0}).inputFiles()
    table.replace(spark.range(10, 11), parts={1, 2})
    assert (ids(table), ids(table, parts={2})) == ([0, 3, 10], [])

    reopened_table = StoredTable(spark, str(tmp_path)).partitioned("id % 7")
    for batch_id in (*range(1, 18), 17):
        reopened_table.append(
            spark.range(10 + 3 * batch_id, 11 + 3 * batch_id), batch_id
        )
    assert ids(table, parts={1}) == list(range(10, 62, 3))
    assert ids(table, before_batch=2) == [0, 3, 10, 13]
    assert (table.read({0}).inputFiles(), len(table.read({1}).inputFiles())) == (
        untouched_files,
        2,
    )


def test_csv_round_trip_preserves_order_and_text_for_spark_and_other_readers(
    many_files, tmp_path
):
    rows = list(
        enumerate([*awkward.NAMES, "\r", "\t", " ", "name", "﻿x", "a\\", '"', "\0"])
    )
    folder = str(tmp_path / "export")
    write_csv(
        many_files.createDataFrame(rows, "no long, name string").orderBy("no"), folder
    )
    assert_same_rows(
        collect_rows(read_csv(many_files, folder, "no long, name string")), rows
    )

    files = sorted(Path(folder).glob("*.csv"))
    parsed_rows = []
    for file in files:
        with file.open(encoding="utf-8", newline="") as csv_file:
            parsed_rows += [
                (int(row["no"]), row["name"]) for row in csv.DictReader(csv_file)
            ]
    assert len(files) > 1 and parsed_rows == [
        (number, name or "") for number, name in rows
    ]


def test_bbox_read_skips_most_files_of_a_clustered_layer(made_up, many_files):
    world = made_up(
        candidate_sites=[
            (key, None, None, 20 + key * 37 % 64 / 8, -32 + key * 11 % 61 / 8)
            for key in range(3904)
        ]
    )
    world.spark = many_files
    result = world.run("layer_cluster", west=21.0, south=-31.0, east=21.2, north=-30.8)
    assert len(result.rows) == 4 and "GreaterThanOrEqual(geom.x,21.0)" in result.plan

    def stats_overlap_bbox(file):
        x_stats, y_stats = (
            pq.read_metadata(file).row_group(0).column(i).statistics for i in (3, 4)
        )
        return (
            x_stats.min <= 21.2
            and x_stats.max >= 21
            and y_stats.min <= -30.8
            and y_stats.max >= -31
        )

    files = list(
        Path(*world.store("layer_cluster").layer("clustered_sites").folders()).glob(
            "*.parquet"
        )
    )
    assert len(files) == 16 and sum(map(stats_overlap_bbox, files)) <= 3


def write_folder(folder, files):
    for path, content in files:
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


def test_cli_passes_options_and_saves_result(made_up, tmp_path):
    world = made_up(candidate_sites=[(1, "a", None, 1.26, -2.25)])
    cli.main(
        [
            "round_numeric",
            str(world.folder),
            "--places",
            "1",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert pq.read_table(tmp_path / "result").to_pylist() == [
        {"site_id": 1, "lon": 1.3, "lat": -2.3}
    ]
