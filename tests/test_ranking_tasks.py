"""Test how nearest-neighbour ranking is partitioned, using synthetic points."""

from pyspark.sql import functions as F

from sitesieve.operators.nearest import nearest_join
from sitesieve.sources.layers import point_layer
from tests.support.world import clone_session


def test_ranking_partition_count_scales_with_input_size(spark):
    session = clone_session(spark, {"spark.sql.shuffle.partitions": "1"})
    points_df = point_layer(
        session.range(250_000).selectExpr("id", "24D + id / 1e8 AS lon", "-29D AS lat")
    )
    targets_df = point_layer(
        session.range(4).selectExpr(
            "id AS target", "24.1D + id / 10 AS lon", "-29D AS lat"
        )
    )
    ranked_df = nearest_join(points_df, "id", targets_df, "target", 3).withColumn(
        "task", F.spark_partition_id()
    )
    counts = ranked_df.groupBy("task", "rank", "target").count().collect()
    assert {(row["rank"], row["target"]) for row in counts} == {(1, 0), (2, 1), (3, 2)}
    assert (
        sum(row["count"] for row in counts) == 750_000
        and max(row["count"] for row in counts) < 100_000
    )
