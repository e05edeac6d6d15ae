"""Test the salted join, row numbering and graph operators."""

import random

import pytest
from pyspark.sql import functions as F

from sitesieve.operators.allocation import allocate
from sitesieve.operators.components import connected_components
from sitesieve.operators.lookup import BROADCAST_BYTES_CONF, LookupTable
from sitesieve.operators.ordering import (
    with_row_number,
    validate_primary_key,
    with_next_value,
)
from sitesieve.operators.shortest_paths import compute_shortest_paths
from sitesieve.sources.layers import point_layer
from tests.support import geometry, sequential
from tests.support.world import (
    assert_same_rows,
    collect_rows,
    get_executed_plan,
    clone_session,
)


def test_broadcasts_only_when_measured_size_is_below_threshold(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_CONF, "10000")

    def get_join_plan(payload_length):
        lookup_df = session.range(10).withColumn(
            "payload", F.array_repeat("id", payload_length)
        )
        return get_executed_plan(
            LookupTable(lookup_df, ["id"]).join(session.range(100), ["id"])
        )

    assert "SortMergeJoin" not in get_join_plan(payload_length=10)
    assert "SortMergeJoin" in get_join_plan(payload_length=1000)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_key_is_salted_without_changing_join_result(shuffling, how):
    session = clone_session(shuffling, {"spark.sql.adaptive.enabled": "false"})
    probe_df = session.range(3000).withColumn(
        "key",
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.nullif(F.col("id"), F.lit(1))),
    )
    lookup_df = session.range(40).select(
        (F.col("id") % 20).alias("key"), F.col("id").alias("value")
    )
    joined_df = LookupTable(lookup_df, ["key"]).join(probe_df, ["id"], how)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(probe_df.join(lookup_df, "key", how))
    )
    partition_ids = [
        row.task
        for row in collect_rows(joined_df.withColumn("task", F.spark_partition_id()))
        if row.key == 0
    ]
    assert max(map(partition_ids.count, set(partition_ids))) < 0.5 * len(partition_ids)


def test_row_numbers_are_consecutive_and_ordered_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "7")
    numbered_df = with_row_number(
        session.range(1000), "no", [-F.col("id")], start=2**40
    )
    assert numbered_df.rdd.getNumPartitions() == 7
    assert [tuple(row) for row in numbered_df.collect()] == [
        (999 - i, 2**40 + i) for i in range(1000)
    ]


def test_next_value_stays_within_group(spark):
    df = spark.createDataFrame(
        [(1, 5), (1, None), (2, 3), (1, 9), (2, 4)], "key long, at int"
    )
    result_df = with_next_value(df, "key", "at", "next")
    assert_same_rows(
        collect_rows(result_df),
        [(1, None, 5), (1, 5, 9), (1, 9, None), (2, 3, 4), (2, 4, None)],
    )


@pytest.mark.parametrize("keys", [[1, 2, 1], [1, None]])
def test_rejects_duplicate_and_null_primary_keys(spark, keys):
    with pytest.raises(ValueError, match="id must be unique"):
        validate_primary_key(
            spark.createDataFrame([(key,) for key in keys], "id long"), "id"
        )


def test_connected_components_on_path_star_and_random_graphs(either_way):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(300)] + [
        (-5, 2**40 + node) for node in range(200)
    ]
    edges += [tuple(rng.sample(range(1000, 1300), 2)) for _ in range(160)]
    labels_df = connected_components(
        either_way.createDataFrame([*edges, *edges, (7, 7)], "a long, b long")
    ).rows
    actual = collect_rows(
        labels_df.groupBy("component").agg(F.sort_array(F.collect_list("node")))
    )
    assert sorted(nodes for _, nodes in actual) == sorted(
        map(sorted, geometry.groups(sum(edges, ()), edges))
    )
    assert all(component in nodes for component, nodes in actual)


def test_shortest_paths_cross_blocks_and_break_ties_by_source_then_hops(spark):
    rng = random.Random(2)
    edges = [
        (node, node + rng.randint(1, 4), rng.randint(1, 3))
        for node in [*range(60), *range(60), 100]
    ]
    edges_df = spark.createDataFrame(edges, "a long, b long, length int").withColumn(
        "locality", F.col("a")
    )
    paths_df = compute_shortest_paths(
        edges_df,
        spark.createDataFrame([(3,), (8,), (8,)], "node long"),
        links_per_block=35,
    )
    assert_same_rows(collect_rows(paths_df), sequential.routes(edges, [3, 8]))


def test_allocation_matches_sequential_reference_under_cross_block_contention(spark):
    rng = random.Random(3)
    candidate_pairs = [
        (float(point // 7 + rng.randrange(9)), point, target)
        for point in range(2000)
        for target in range(4)
    ]
    targets_df = point_layer(
        spark.createDataFrame(
            [(target, 20.0 * (target // 3), 0.0) for target in range(4)],
            ["target", "lon", "lat"],
        )
    )
    allocated_df = allocate(
        spark.createDataFrame(
            candidate_pairs, "distance_m double, id long, target long"
        ),
        "id",
        targets_df,
        "target",
        400,
    )
    expected = [
        (point, *assignment)
        for point, assignment in sequential.allocate_with_capacity(
            candidate_pairs, 400
        ).items()
    ]
    assert_same_rows(
        collect_rows(allocated_df.select("id", "target", "distance_m")), expected
    )
