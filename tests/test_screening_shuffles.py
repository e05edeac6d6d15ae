"""Test the shuffle behaviour of extended screening when no layer can be broadcast, using synthetic layers."""

from sitesieve.plans import land
from tests.support.geometry import box, polygon_wkt
from tests.support.world import (
    assert_same_rows,
    collect_rows,
    get_executed_plan,
    write_tables,
)


def test_sites_are_shuffled_twice_for_five_large_layers(shuffling, tmp_path):
    tables_dir = write_tables(
        tmp_path,
        candidate_sites=[(1, None, None, 24.05, -28.95), (2, None, None, 24.2, -28.95)],
        land_parcels=[(1, "grazing", polygon_wkt(box(24, -29, 24.25, -28.9)))],
        grid_lines=[(1, None, None, 132, 1000, "LINESTRING(24 -29, 24.2 -29)")],
        terrain_tiles=[
            (1, 192, -232, [0] * 256),
            (2, 193, -232, [200 * (i % 16) for i in range(256)]),
        ],
    )
    screened_df = land.extended_screening(shuffling, str(tables_dir))
    assert get_executed_plan(screened_df).count("Exchange hashpartitioning(_join") == 2
    assert_same_rows(
        collect_rows(screened_df),
        [(1, land.PASS, False), (2, land.REVIEW_STEEP, False)],
    )
