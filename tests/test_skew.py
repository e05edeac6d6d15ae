"""Test jobs on skewed synthetic tables, where one location, site or polygon accounts for a large share of the rows.

The hot keys have so many rows that a self-join on them would not finish.
"""

import datetime

import pytest
from pyspark.sql import functions as F

from sitesieve.operators.lookup import BROADCAST_BYTES_CONF, LookupTable
from tests.support.geometry import box, polygon_wkt
from tests.support.world import assert_same_rows, clone_session

SKEWED_ROW_COUNT = 150_000
NOON = datetime.datetime(2025, 1, 1, 12, tzinfo=datetime.UTC)


@pytest.fixture
def piled_sites():
    """Return many co-located sites, plus one site 200 m north of them and one 20 km away."""
    colocated_sites = [
        (site_id, "Pile", None, 24.0, -29.0)
        for site_id in range(1, SKEWED_ROW_COUNT + 1)
    ]
    return [
        *colocated_sites,
        (-1, "Beside", None, 24.0, -28.9982),
        (-2, "Afar", None, 24.2, -29.0),
    ]


def test_colocated_sites_form_one_cluster(made_up, piled_sites):
    rows = made_up(candidate_sites=piled_sites).run("site_clusters").rows
    assert len(rows) == SKEWED_ROW_COUNT + 2
    assert {(min(site_id, 1), *rest) for site_id, *rest in rows} == {
        (1, -1, SKEWED_ROW_COUNT + 1),
        (-1, -1, SKEWED_ROW_COUNT + 1),
        (-2, -2, 1),
    }


def test_colocated_sites_are_counted_without_pairwise_join(made_up, piled_sites):
    rows = made_up(candidate_sites=piled_sites).run("site_crowding").rows
    assert len(rows) == SKEWED_ROW_COUNT + 2
    assert {
        (min(site_id, 1), neighbour_count) for site_id, neighbour_count in rows
    } == {(1, SKEWED_ROW_COUNT), (-1, SKEWED_ROW_COUNT), (-2, 0)}


def test_duplicate_zones_over_colocated_sites_are_indexed_once(made_up, piled_sites):
    duplicate_zones = [
        (zone_id, None, polygon_wkt(box(23.99, -29.01, 24.01, -28.999)))
        for zone_id in range(5, 5 + SKEWED_ROW_COUNT)
    ]
    env = made_up(candidate_sites=piled_sites, exclusion_zones=duplicate_zones)
    assert {row[2:] for row in env.run("zone_impact").rows} == {
        (SKEWED_ROW_COUNT, 0, 0)
    }
    assert {row[1:] for row in env.run("protected_complexes").rows} == {
        (5, SKEWED_ROW_COUNT, SKEWED_ROW_COUNT)
    }
    assert env.run("zone_setback").rows == [(-1, 5, 88.7, SKEWED_ROW_COUNT)]


def test_join_key_with_few_rows_but_high_fanout_is_salted(spark):
    spark_conf = {
        BROADCAST_BYTES_CONF: "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    session = clone_session(spark, spark_conf)
    lookup_table = LookupTable(
        session.range(6400).selectExpr("id div 6400 AS cell", "id AS edge"), ["cell"]
    )
    joined_df = lookup_table.join(
        session.range(4000).selectExpr("id div 4000 AS cell", "id"), ["id"]
    )
    partition_counts = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_counts) == 6400 * 4000 > 3 * max(partition_counts)


def test_hot_site_changes_are_paired_only_with_other_sites(made_up):
    def make_upserts(site_id, change_ids, lon):
        return [
            (change_id, site_id, "upsert", None, None, lon, -29.0, NOON, NOON)
            for change_id in change_ids
        ]

    one_hot_site_changes = make_upserts(
        1, range(1000, 1000 + SKEWED_ROW_COUNT), 24.0
    ) + make_upserts(2, [0], 24.0)
    two_hot_sites_changes = make_upserts(3, range(100, 200), 25.0) + make_upserts(
        4, range(200, 300), 25.0
    )
    rows = (
        made_up(site_changes=one_hot_site_changes + two_hot_sites_changes)
        .run("stream_competing_claims")
        .rows
    )
    expected = [
        (0, change_id, 2, 1) for change_id in range(1000, 1000 + SKEWED_ROW_COUNT)
    ]
    expected += [
        (first_id, second_id, 3, 4)
        for first_id in range(100, 200)
        for second_id in range(200, 300)
    ]
    assert_same_rows([row[:4] for row in rows], expected)
