"""Tests for the shapefile jobs and end-to-end runs against a single-process reference that reads the same files."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.support import geometry
from tests.support.shapefiles import read_shapefiles
from tests.support.world import assert_same_rows

LOADED_SITES_SQL = "SELECT id FROM candidate_sites WHERE NOT $is_refused"
LOADED_SUBSTATIONS_SQL = "SELECT id FROM substations WHERE NOT $is_refused"


@pytest.fixture(scope="session")
def delivery(world):
    return read_shapefiles(world.sql("FROM boundary_files"))


@pytest.fixture(scope="session")
def features(delivery):
    return delivery[1]


@pytest.fixture(scope="session")
def holders(world, features):
    """Map each site ID to the attributes of the shapefile features that contain the site."""
    sites = geometry.Points(
        world.sql("SELECT id, lon, lat FROM sites WHERE lon IS NOT NULL")
    )
    attributes_by_site = defaultdict(list)
    for feature in filter(lambda feature: feature["rings"], features):
        edges = np.concatenate(
            [np.hstack([ring[:-1], ring[1:]]) for ring in feature["rings"]]
        )
        for index in np.flatnonzero(
            geometry.points_in_polygon(edges, sites.lon, sites.lat)
        ):
            attributes_by_site[sites.ids[index]].append(feature["attributes"])
    return dict(attributes_by_site)


def outline(feature):
    hole_count = sum(feature["is_hole"])
    vertices = np.concatenate([np.empty((0, 2)), *feature["rings"]])
    bounds = (
        [*vertices.min(axis=0), *vertices.max(axis=0)] if len(vertices) else [None] * 4
    )
    return len(feature["rings"]) - hole_count, hole_count, len(vertices), *bounds


@pytest.mark.job("rename_column")
def test_renames_municname_to_municipality(rows, features):
    expected = [
        (f["set_name"], f["record_no"], f["attributes"]["municname"]) for f in features
    ]
    assert_same_rows(
        [(row.set_name, row.record_no, row.municipality) for row in rows], expected
    )


@pytest.mark.job("screening_run")
def test_screening_run(rows, world, holders):
    verdicts = world.sql(
        f"SELECT id, name, tech, verdict FROM verdicts WHERE id IN ({LOADED_SITES_SQL})"
    )
    expected = [
        (
            site_id,
            name,
            tech,
            attributes.get("cat_b"),
            attributes.get("municname"),
            verdict,
        )
        for site_id, name, tech, verdict in verdicts
        for attributes in holders.get(site_id, [{}])
    ]
    assert_same_rows(rows, expected)


@pytest.mark.job("boundary_reports_run")
def test_boundary_reports_run(rows, features, holders):
    feature_counts = Counter(feature["attributes"]["municname"] for feature in features)
    site_counts = Counter(
        attributes["municname"]
        for matches in holders.values()
        for attributes in matches
    )
    assert_same_rows(
        rows,
        [
            (name, count, site_counts[name], len(features))
            for name, count in feature_counts.items()
        ],
    )


@pytest.mark.job("site_reports_run")
def test_site_reports_run(rows, world):
    sources = {
        "grid_pairs": "in_range",
        "zone_conflicts": "site_zones",
        "site_verdicts": f"({LOADED_SITES_SQL})",
        "nearest_substation": f"({LOADED_SITES_SQL}) WHERE EXISTS ({LOADED_SUBSTATIONS_SQL})",
    }
    expected_counts = [
        world.sql(f"SELECT '{name}', count(*), count(DISTINCT id) FROM {source}")[0]
        for name, source in sources.items()
    ]
    assert_same_rows(rows, [*expected_counts, ("named_pair_distance", 1, None)])


@pytest.mark.job("uploads_to_lonlat")
def test_uploads_to_lonlat(rows, world):
    def convert_to_lonlat(srid, x, y):
        if x is None:
            return "no_point", None, None
        if srid in (None, 0, 4326):
            return (
                ("unchanged" if srid else "labelled", x, y)
                if abs(x) <= 180 and abs(y) <= 90
                else (
                    "out_of_range",
                    None,
                    None,
                )
            )
        if srid // 100 not in (326, 327) or not 1 <= srid % 100 <= 60:
            return "unsupported_srid", None, None
        if 1e5 <= x <= 9e5 and 0 <= y <= 1e7:
            return "transformed", *map(float, geometry.utm_to_lonlat(x, y, srid))
        return "out_of_range", None, None

    uploads = world.sql("SELECT upload_id, srid, lon, lat FROM uploads")
    assert_same_rows(
        rows,
        [(upload_id, *convert_to_lonlat(*point)) for upload_id, *point in uploads],
        tolerance=5e-12,
    )


@pytest.mark.job("uploads_to_lonlat")
@pytest.mark.job("upload_screening")
def test_only_uploads_with_coordinates_are_screened(world):
    reprojected = world.result("uploads_to_lonlat")
    positions = pa.Table.from_pylist(
        [row._asdict() for row in reprojected.rows], pa.schema(reprojected.columns)
    )
    query = """
        WITH points AS (SELECT upload_id AS id, * FROM positions)
        SELECT id, status, gid, CASE WHEN lon IS NOT NULL THEN $verdict END
        FROM ($screen) LEFT JOIN (SELECT id, min(gid) AS gid FROM ($inside_municipalities) GROUP BY id) USING (id)
    """
    assert_same_rows(
        world.result("upload_screening").rows, world.sql(query, positions=positions)
    )
