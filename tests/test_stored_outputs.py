"""Test job outputs by reading the written files back independently of the library."""

import csv
import json
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import geometry
from tests.support.world import assert_same_rows, collect_rows

REJECTED_UPLOADS_SQL = (
    "SELECT upload_id, batch_id, name, tech, srid, wkt FROM uploads WHERE NOT accepted"
)


def read_in_file_order(table):
    [folder] = table.folders()
    return [
        row
        for file in sorted(Path(folder).glob("*.parquet"))
        for row in pq.read_table(file).to_pylist()
    ]


def name_sort_key(name):
    return name is None, (name or "").lower(), name or ""


def distance_order(row):
    return row["distance_km"] is None, row["distance_km"] or 0


def busiest_first(row):
    return -row["site_count"], name_sort_key(row["municipality"])


@pytest.mark.parametrize(
    ("job", "name"),
    [
        pytest.param(
            "layer_conform", "site_uploads", marks=pytest.mark.job("layer_conform")
        ),
        pytest.param(
            "stream_upload_intake",
            "upload_intake",
            marks=pytest.mark.job("stream_upload_intake"),
        ),
    ],
)
def test_each_upload_is_stored_in_the_layer_or_in_quarantine(world, job, name):
    world.result(job)
    layer_df = (
        world.store(job)
        .layer(name)
        .read()
        .select("upload_id", "name", "tech", "geom.x", "geom.y")
    )
    assert_same_rows(
        collect_rows(layer_df),
        world.sql("SELECT upload_id, name, tech, lon, lat FROM uploads WHERE accepted"),
    )
    statuses = {row.upload_id: row.status for row in world.stated("layer_conform").rows}
    rejected_rows = [
        (*row, statuses[row.upload_id]) for row in world.sql(REJECTED_UPLOADS_SQL)
    ]
    assert_same_rows(
        collect_rows(world.store(job).quarantine(name).read()), rejected_rows
    )


@pytest.mark.job("layer_append")
def test_append_quarantines_rejected_uploads(rows, world):
    quarantined_df = (
        world.store("layer_append").quarantine("delivered_candidate_sites").read()
    )
    assert_same_rows(
        collect_rows(quarantined_df.drop("status")), world.sql(REJECTED_UPLOADS_SQL)
    )


@pytest.mark.job("duplicate_sites")
def test_deduplication_removes_exactly_the_reported_duplicates(rows, world):
    duplicate_ids = {row.site_id for row in rows}
    expected = [
        row
        for row in world.sql("SELECT id, name, tech FROM candidate_sites")
        if row.id not in duplicate_ids
    ]
    stored_df = world.store("duplicate_sites").layer("distinct_sites").read()
    assert_same_rows(collect_rows(stored_df.select("id", "name", "tech")), expected)


@pytest.mark.parametrize(
    ("job", "report", "order"),
    [
        pytest.param(job, report, order, marks=pytest.mark.job(job), id=report)
        for job, report, order in [
            (
                "screening_run",
                "screening_report",
                lambda row: (row["verdict"], name_sort_key(row["site"])),
            ),
            (
                "stored_report",
                "stored_report",
                lambda row: (row["verdict"], name_sort_key(row["site"])),
            ),
            (
                "site_reports_run",
                "site_verdicts",
                lambda row: (row["verdict"], name_sort_key(row["site"])),
            ),
            (
                "site_reports_run",
                "grid_pairs",
                lambda row: (name_sort_key(row["site"]), row["distance_km"]),
            ),
            ("site_reports_run", "nearest_substation", distance_order),
            (
                "site_reports_run",
                "zone_conflicts",
                lambda row: name_sort_key(row["site"]),
            ),
            (
                "boundary_reports_run",
                "site_municipality",
                lambda row: name_sort_key(row["site"]),
            ),
            ("boundary_reports_run", "sites_per_municipality", busiest_first),
        ]
    ],
)
def test_reports_are_written_in_sort_order(rows, world, job, report, order):
    sort_keys = [
        order(row) for row in read_in_file_order(world.store(job).report(report))
    ]
    assert sort_keys == sorted(sort_keys)


def test_second_export_overwrites_the_first(made_up):
    for name in ("earlier", "later"):
        world = made_up(candidate_sites=[(1, name, None, 24.0, -29.0)])
        world.run("result_export")
    files = Path(world.store("result_export").path, "exports").rglob("*.csv")
    assert [
        row["site"]
        for file in files
        for row in csv.DictReader(file.read_text().splitlines())
    ] == ["later"]


@pytest.mark.job("map_layers_export")
def test_geojson_export_preserves_all_vertices_and_attributes(rows, world):
    def twice_signed_area(ring):
        x, y = (np.array(ring) - ring[0]).T
        return sum(x[:-1] * y[1:] - x[1:] * y[:-1])

    def orient_rings(polygon):
        rings = [[[vertex["x"], vertex["y"]] for vertex in ring] for ring in polygon]
        return [
            ring[::-1] if twice_signed_area(ring) * (-1 if i else 1) < 0 else ring
            for i, ring in enumerate(rings)
        ]

    point_sql = "if(lon IS NULL, NULL, [[[{x: lon, y: lat}]]]) AS geom"
    valid_geom_sql = "if(gid IN (SELECT id FROM border_edges), geom, NULL) AS geom"
    sources = {
        "candidate_sites": (
            "Point",
            f"SELECT id, name, tech, verdict, {point_sql} FROM verdicts",
        ),
        "substations": (
            "Point",
            f"SELECT id, name, {point_sql} FROM (SELECT $cleaned_position FROM substations)",
        ),
        "exclusion_zones": ("Polygon", "SELECT id, name, geom FROM zones"),
        "municipalities": (
            "MultiPolygon",
            f"SELECT * REPLACE (date::TEXT AS date, {valid_geom_sql}) FROM municipalities",
        ),
    }
    expected_summaries = []
    for layer, (geom_type, query) in sources.items():
        files = Path(
            world.store("map_layers_export").path, "exports", "map_layers", layer
        ).glob("part-*")
        lines = [line for file in files for line in file.read_bytes().splitlines()]
        features = sorted(map(json.loads, lines), key=lambda feature: feature["id"])
        for feature, row in zip(
            features, sorted(world.sql(query), key=lambda row: row[0]), strict=True
        ):
            properties = row._asdict()
            expected_geom = None
            geom_stats = [None] * 7
            if polygons := list(map(orient_rings, properties.pop("geom") or [])):
                coordinates = {"Point": polygons[0][0][0], "Polygon": polygons[0]}.get(
                    geom_type, polygons
                )
                expected_geom = {"type": geom_type, "coordinates": coordinates}
                rings = sum(polygons, [])
                vertices = np.concatenate(rings)
                clockwise_count = sum(
                    bool(twice_signed_area(ring) < 0) for ring in rings
                )
                geom_stats = [
                    geom_type,
                    clockwise_count,
                    len(vertices),
                    *vertices.min(axis=0),
                    *vertices.max(axis=0),
                ]
            assert feature == {
                "type": "Feature",
                "id": row[0],
                "geometry": expected_geom,
                "properties": properties,
            }
            name = properties.get("name", properties.get("municipality"))
            expected_summaries.append(
                (layer, row[0], name, properties.get("verdict"), *geom_stats)
            )
    assert_same_rows(rows, expected_summaries, tolerance=0)


@pytest.mark.job("buildable_patches")
def test_patches_are_connected_components_of_cells_that_pass_screening(rows, world):
    cells_sql = """
        SELECT 100000 * x + y AS id, '' AS name, '' AS tech, (x + 0.5) / 128 AS lon, (y + 0.5) / 128 AS lat
        FROM (SELECT DISTINCT 16 * tile_x + k % 16 AS x, 16 * tile_y + k // 16 AS y FROM terrain_tiles, range(256) r(k))
    """
    cell_world = world.with_view("candidate_sites", cells_sql)
    passing_ids = {
        site
        for site, verdict, gap in cell_world.stated("extended_screening").rows
        if "PASS" in verdict and not gap
    }
    attributes_sql = "SELECT id, lon, lat, slope_pct, $degree_lengths FROM sites JOIN slopes USING (id)"
    centres = [row for row in cell_world.sql(attributes_sql) if row.id in passing_ids]
    buildable = {
        (int(128 * row.lon - 0.5), int(128 * row.lat - 0.5)): row for row in centres
    }
    edges = [
        ((x, y), neighbour)
        for x, y in buildable
        for neighbour in ((x + 1, y), (x, y + 1))
        if neighbour in buildable
    ]
    site_counts = Counter(
        map(
            tuple,
            world.sql("SELECT floor(128 * lon)::INT, floor(128 * lat)::INT FROM sites"),
        )
    )
    patches = geometry.groups(buildable, edges)
    expected = [
        (
            *min(patch),
            len(patch),
            sum(buildable[cell].east_m * buildable[cell].north_m for cell in patch)
            / 128_000**2,
            np.mean([buildable[cell].slope_pct for cell in patch]),
            sum(site_counts[cell] for cell in patch),
        )
        for patch in patches
    ]
    assert_same_rows(rows, expected)
    stored_df = (
        world.store("buildable_patches")
        .layer("buildable_cells")
        .read()
        .drop("slope_pct")
    )
    patches_by_id = {min(patch): patch for patch in patches}
    assert_same_rows(
        collect_rows(stored_df),
        [
            (*cell, *patch_id)
            for patch_id, patch in patches_by_id.items()
            for cell in patch
        ],
    )
