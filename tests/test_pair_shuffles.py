"""Tests for the columns shuffled by the grid pairs report, using synthetic layers."""

from sitesieve.plans import reports
from sitesieve.sources.layers import point_layer
from tests.support.plans import get_shuffle_columns


def test_grid_pairs_adds_substation_columns_after_shuffle_and_preserves_order(spark):
    def make_layer(name, rows):
        df = spark.createDataFrame(rows, f"{name}_id long, {name} string, lon double")
        return point_layer(df.selectExpr("*", "-29D AS lat"))

    sites = make_layer("site", [(1, None, 24.0), (2, "b", 24.0), (3, "A", 24.0)])
    substations = make_layer(
        "substation", [(7, "Far", 24.2), (7, "Near", 24.1), (None, "Unnamed", 24.1)]
    )
    pairs_df = reports.grid_pairs(sites, substations)
    (shuffled_columns,) = get_shuffle_columns(pairs_df, "rangepartitioning")
    assert set(shuffled_columns) == {"site_id", "site", "distance_km", "_station"}
    expected = [
        (site_id, name) for site_id in (3, 2, 1) for name in ("Near", "Unnamed", "Far")
    ]
    assert [(row.site_id, row.substation) for row in pairs_df.collect()] == expected
