"""Tests for the shuffle behaviour of allocation passes, using synthetic links."""

from sitesieve.operators import allocation
from sitesieve.operators.ordering import top_rows
from sitesieve.sources.layers import point_layer
from tests.support import sequential
from tests.support.world import assert_same_rows, collect_rows


def test_only_links_of_oversubscribed_targets_are_shuffled_by_target(
    spark, monkeypatch
):
    session = spark.newSession()
    shuffled_targets = set()

    def top_rows_spy(df, keys, *args):
        if df.sparkSession is session and keys == ["target"]:
            shuffled_targets.update(
                row.target for row in df.select("target").distinct().collect()
            )
        return top_rows(df, keys, *args)

    monkeypatch.setattr(allocation, "top_rows", top_rows_spy)
    links = [
        (point + target / 2, point, target)
        for target, size in enumerate([5000, 50])
        for point in range(size)
    ]
    targets = point_layer(
        session.createDataFrame(
            [(0, 0.0, 0.0), (1, 40.0, 0.0)], ["target", "lon", "lat"]
        )
    )
    links_df = session.createDataFrame(links, "distance_m double, id long, target long")
    result_df = allocation.allocate(links_df, "id", targets, "target", 5)
    expected = [
        (point, *assignment)
        for point, assignment in sequential.allocate_with_capacity(links, 5).items()
    ]
    assert_same_rows(
        collect_rows(result_df.select("id", "target", "distance_m")), expected
    )
    assert shuffled_targets == {0}
