"""Test catalog layers, which are loaded once, updated by separate jobs and screened in their current state. All rows are synthetic."""

import pytest
from sitesieve.plans import loading, runs
from sitesieve.plans.screen import PASS, REVIEW
from sitesieve.sources.register import LayerCatalog
from sitesieve.sources.store import Store
from tests.support.geometry import box, polygon_wkt
from tests.support.world import assert_same_rows, collect_rows

NO_GRID_REVIEW = REVIEW.format(km=30)


def test_append_assigns_sequential_ids_and_rejects_duplicate_source_ids(
    spark, made_up, tmp_path
):
    catalog = LayerCatalog(Store(spark, str(tmp_path / "store"))).load_missing(
        str(made_up().folder), "exclusion_zones"
    )
    wkt = polygon_wkt(box(1.0, 2.0, 3.0, 4.0))
    source_rows = [
        (30, "b", wkt),
        (10, "a", wkt),
        (20, "cut off", wkt[:-5]),
        (40, "c", None),
    ]
    source_df = spark.createDataFrame(
        source_rows, "source_id long, name string, wkt string"
    )
    assert_same_rows(
        [
            row[1:]
            for row in collect_rows(
                loading.append_to_layer(catalog, "exclusion_zones", source_df)
            )
        ],
        [
            (1, 10, "a", 5, 1.0, 2.0, 3.0, 4.0),
            (2, 30, "b", 5, 1.0, 2.0, 3.0, 4.0),
            (3, 40, "c", *[None] * 5),
        ],
    )
    with pytest.raises(ValueError, match="source_id must be unique"):
        loading.append_to_layer(catalog, "exclusion_zones", source_df.union(source_df))
