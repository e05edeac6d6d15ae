"""Tests that per-node and per-group tables are shuffled rather than broadcast unless tiny, using synthetic graphs."""

from pyspark.sql import functions as F

from sitesieve.operators.components import connected_components, with_component
from sitesieve.operators.lookup import (
    BROADCAST_BYTES_CONF,
    LookupTable,
    with_group_aggregates,
)
from tests.support.world import get_executed_plan, clone_session


def test_labels_and_aggregates_are_shuffled_below_lookup_broadcast_threshold(spark):
    session = clone_session(spark, {BROADCAST_BYTES_CONF: "100000"})
    labels = connected_components(
        session.range(0, 1000, 2).selectExpr("id AS a", "id + 1 AS b")
    )
    assert LookupTable(labels.rows, ["node"]).is_small and not labels.is_small
    labelled_df = with_component(session.range(1000), "id", labels)
    result_df = with_group_aggregates(
        labelled_df, ["component"], "id", first=F.min("id"), size=F.count("*")
    )
    assert get_executed_plan(result_df).count("SortMergeJoin") == 2
    assert sorted(map(tuple, result_df.drop("component").collect())) == [
        (i, i - i % 2, 2) for i in range(1000)
    ]
