"""A small edge-case dataset. All names and places are fictional, and malformed strings are intentional."""

from __future__ import annotations

import datetime
import itertools
import math
import random

from tests.support.geometry import box, polygon_wkt
from tests.support.shapefiles import encode_dbf, make_shapefile_set

NAN = float("nan")
BIG_ID = 5_000_000_000
START = datetime.datetime(2025, 1, 1, tzinfo=datetime.UTC)

NAMES = [
    None,
    "",
    " padded ",
    "eTest",
    "Etest",
    'a,"b"\\',
    "two\nlines",
    "cr\r\nlf\r",
    "Ünï",
    "#1",
    "\\N",
    '""',
    "x" * 900,
]
TECHS = ["solar", "solar", "wind", " Solar ", "", None]
INVALID_COORDINATES = [
    (None, -29.0),
    (24.0, None),
    (NAN, NAN),
    (None, NAN),
    (500000.0, 6800000.0),
    (24.0, 95.0),
    (None, 200.0),
]


def _make_star_ring(
    rng: random.Random, lon: float, lat: float, radius: float, num_vertices: int
) -> list[tuple[float, float]]:
    angles = [2 * math.pi * step / num_vertices for step in range(num_vertices)]
    radii = [radius * rng.uniform(0.5, 1) for _ in angles]
    ring = [
        (round(lon + r * math.cos(a), 6), round(lat + r * math.sin(a), 6))
        for a, r in zip(angles, radii)
    ]
    return [*ring, ring[0]]


def _make_positions(rng: random.Random) -> list[tuple]:
    def sample_near(
        lon: float, lat: float, spread: float, count: int
    ) -> list[tuple[float, float]]:
        offsets = [
            (rng.uniform(-spread, spread), rng.uniform(-spread, spread))
            for _ in range(count)
        ]
        return [
            (round((lon + dx + 180) % 360 - 180, 6), round(lat + dy, 6))
            for dx, dy in offsets
        ]

    boundary_points = [
        (24.0, -29.0),
        (24.25, -29.125),
        (24.125, -29.0),
        (24.0625, -28.9375),
        (23.875, -29.125),
        (23.8125, -29.1875),
    ]
    outliers = [
        (0.0, 0.0),
        (-0.0, 0.0),
        (-29.1, 24.1),
        (24.1, 29.1),
        (180.0, -17.0),
        (-180.0, -17.0),
        (10.2, 120.2),
    ]
    polar = [(0.0, 89.9), (180.0, 89.95), (45.0, 89.9995), (-135.0, 89.9995)]
    chain = [(round(24.6 + step * 0.0022, 6), -28.55) for step in range(40)]
    scattered = (
        sample_near(24.2, -29.0, 0.7, 260)
        + sample_near(24.04, -28.9, 0.008, 160)
        + sample_near(180, -17, 0.01, 14)
    )
    return (
        scattered
        + boundary_points
        + outliers
        + polar
        + chain
        + INVALID_COORDINATES
        + [(24.3, -29.3)] * 8
    )


def _make_zones(rng: random.Random) -> list[str | None]:
    square = box(23.75, -29.25, 23.875, -29.125)
    return [
        polygon_wkt(square),
        polygon_wkt(square),
        polygon_wkt(box(23.875, -29.125, 23.9375, -29.0625)[::-1]),
        polygon_wkt(
            box(24.3125, -28.875, 24.5625, -28.625),
            box(24.375, -28.8125, 24.5, -28.6875),
        ),
        polygon_wkt(box(24.40625, -28.78125, 24.46875, -28.71875)),
        polygon_wkt(box(23.78125, -29.21875, 23.8125, -29.1875)),
        polygon_wkt(
            [
                (24.4, -29.2),
                (24.7, -29.0),
                (24.7, -29.25),
                (24.4, -29.03),
                (24.4, -29.2),
            ]
        ),
        polygon_wkt(box(23.6, -28.7, 23.7, -28.6), box(23.8, -28.7, 23.9, -28.6)),
        polygon_wkt(
            [(24.0, -29.5), (24.2, -29.5), (24.2, -29.5), (24.1, -29.4), (24.0, -29.5)]
        ),
        polygon_wkt(box(23.9, -29.0312, 24.35, -29.0171)),
        polygon_wkt(_make_star_ring(rng, 24.0, -28.9, 0.05, 300)),
        polygon_wkt(box(-60.0, -10.0, -1.0, 40.0)),
        polygon_wkt(box(179.995, -17.5, 180.0, -16.5)),
        " polygon (\n( 2.35e1 -29.6,\t+23.6 -29.6, 23.6 -295E-1 , 23.5 -29.6 ) ) ",
        polygon_wkt(box(24.6, -29.6, 24.7, -29.5)[:-1]),
        polygon_wkt([(24.0, -29.0), (24.1, -29.1), (24.0, -29.0)]),
        polygon_wkt(box(500000, 6800000, 500500, 6800400)),
        "POLYGON((24.7 -28.7, 24.8 -28.7, 24.8 -28.6, 24.7 -2",
        "MULTIPOLYGON(((23 -29, 23.1 -29, 23.1 -28.9, 23 -29)), ((22 -29, 22.1 -29, 22.1 -28.9, 22 -29)))",
        "LINESTRING(25 -29, 25.1 -29, 25.1 -28.9, 25 -29)",
        "POLYGON((1 1, 1 1, 1 1, 1 1))",
        "POLYGON((0 0, 1e999 0, 1 1, 0 0))",
        "POLYGON EMPTY",
        "POINT(24 -29)",
        "",
        None,
    ]


def _make_municipality_boundaries() -> list[list | None]:
    """Build a grid of square municipalities with a gap, a hole, an enclave, an island, overlaps and invalid geometries."""
    corners = [
        (23.5 + column / 4, -29.5 + row / 4) for row in range(4) for column in range(4)
    ]
    tiles = [[[box(x, y, x + 0.25, y + 0.25)]] for x, y in corners]
    enclave = box(24.0625, -28.9375, 24.125, -28.875)
    tiles[10][0].append(enclave[::-1])
    tiles[0][0].append(box(23.55, -29.45, 23.65, -29.35))
    tiles[3].append([box(24.6, -29.45, 24.65, -29.4)])
    tiles[7][0][0].reverse()
    tiles[5] = None
    jagged_edge = [
        (24.45 + step / 100, -28.95 + (step % 3) * (step % 7) / 3000)
        for step in range(30)
    ]
    overlapping = [*jagged_edge, (24.7, -28.6), (24.41, -28.7), jagged_edge[0]]
    invalid_geoms = [
        [],
        [[]],
        [None],
        [[None]],
        [[box(0, 0, 1, 1)[:-1]]],
        [[[(0, 0), (1, None), (1, 1), (0, 0)]]],
        [[box(0, 0, 1, 91)]],
    ]
    return [
        *tiles,
        [[enclave]],
        [[overlapping]],
        tiles[12],
        [[box(120, 10, 121, 11)]],
        [[box(-180, -17.2, -179.6, -16.9)]],
        *invalid_geoms,
    ]


def _make_municipalities() -> list[tuple]:
    names = ["Arrow", "arrow", "Bell", None, "Bell", "eMoor"]
    districts = ["D1", "D1", "D2", None, "D1"]
    rows = []
    for i, geom in enumerate(_make_municipality_boundaries()):
        code = None if i == 2 else f"M{min(i, 14):02d}"
        attributes = (
            ["P1", "P2", None][i // 4 % 3],
            "B",
            "Local",
            code,
            names[i % 6],
            None,
            None,
            districts[i % 5],
            None,
        )
        rows.append((3 * i + 1, i, *attributes, None, geom))
    return rows


def _make_boundary_files() -> list[tuple[str, bytes]]:
    def make_feature(
        code: str, name: str, *rings: list, **extra_attributes: object
    ) -> tuple[dict, tuple]:
        return {
            "OBJECTID": len(code + name),
            "CAT_B": code,
            "MUNICNAME": name,
            **extra_attributes,
        }, rings

    def make_shell(west: float, south: float) -> list:
        return box(west + 0.0011, south + 0.0011, west + 0.2511, south + 0.2511)[::-1]

    main_features = [
        make_feature(
            "M10",
            "Bell",
            box(24.07, -28.93, 24.12, -28.88),
            make_shell(23.5, -29.5),
            make_shell(24.0, -29.0),
            DATE="20250210",
        ),
        make_feature("M09", "gone", make_shell(23.75, -29.0), deleted=True),
        make_feature("M06", " Ürrow", make_shell(24.0, -29.25)),
        make_feature("N1", "Bell"),
        make_feature("", "", make_shell(24.25, -29.25)),
    ]
    other_features = [
        make_feature("M06", "Later", make_shell(24.1, -29.2)),
        make_feature("M03", "", make_shell(24.25, -29.5)),
        make_feature("A0", "New"),
    ]
    files = dict(make_shapefile_set("x", other_features))
    return [
        *make_shapefile_set("a/main.v2", main_features, 32734),
        *make_shapefile_set("b/plain", other_features, prj=None, cpg=None),
        *make_shapefile_set(
            "Z/north", [make_feature("M14", "Far", box(120, 10, 121, 11)[::-1])], 32651
        ),
        *make_shapefile_set("b/nothing", []),
        *make_shapefile_set("bad/no_table", other_features, dbf=None),
        *make_shapefile_set("bad/cut_shapes", other_features, shp=files["x.shp"][:-10]),
        *make_shapefile_set(
            "bad/cut_table", other_features, dbf=files["x.dbf"][:-10], prj=b"?"
        ),
        *make_shapefile_set("bad/uneven", other_features, dbf=encode_dbf([{}])),
        *make_shapefile_set("bad/projection", other_features, prj=b'GEOGCS["unknown"]'),
        *make_shapefile_set(
            "bad/text",
            other_features,
            dbf=files["x.dbf"].replace(b"Later", b"L\xffter"),
        ),
        ("a/main.v2.shp.xml", b"<metadata/>"),
        ("readme", b""),
    ]


def _make_uploads() -> list[tuple]:
    wkts = [
        *(
            "POINT(24.5 -29.25)",
            " point\t( +2.45e1\n-29.25 ) \n",
            "POINT(180 -90)",
            "POINT(180.1 0)",
            "POINT(1e999 0)",
        ),
        *(
            "POINT(500000 6800000)",
            "POINT(100000 5000000)",
            "POINT(99999 5000000)",
            "POINT(24,5 -29,2)",
            "POINT(NaN NaN)",
        ),
        *(
            "POINT(1 2 3)",
            "POINT(1 2",
            " multipoint((1 2))",
            "LINESTRING(1 2, 3 4)",
            "",
            None,
        ),
    ]
    wkt_srid_pairs = itertools.product(wkts, [4326, 0, None, 32735, 32601, 32661, 3857])
    return [
        (7 * i + 3, i % 4 * i % 5, NAMES[i % 13], TECHS[i % 6], srid, wkt)
        for i, (wkt, srid) in enumerate(wkt_srid_pairs)
    ]


def _make_site_changes(
    rng: random.Random, site_ids: list[int], positions: list[tuple]
) -> list[tuple]:
    rows = []
    for change_id in range(1, 330):
        site_id = (
            site_ids[300]
            if change_id % 3 == 0
            else rng.choice([*site_ids[::9], 77_001, 77_002, BIG_ID * 2])
        )
        changed_at = START + datetime.timedelta(hours=12 * rng.randrange(30))
        received_at = changed_at + datetime.timedelta(
            seconds=rng.choice([-5, 10, 3600, 3600.001, 500_000])
        )
        op = rng.choice(["upsert"] * 5 + ["delete", "DELETE"])
        state = (rng.choice(NAMES), rng.choice(TECHS), *rng.choice(positions[200:]))
        rows.append((change_id, site_id, op, *state, changed_at, received_at))
    return rows + rows[::11]


def _make_zone_changes(rng: random.Random, zones: list) -> list[tuple]:
    rows = []
    for change_id in range(1, 40):
        zone_id = rng.choice([2, 6, 8, 22, 22, 901, BIG_ID])
        op = rng.choice(["upsert", "upsert", "delete"])
        changed_at = START + datetime.timedelta(days=rng.randrange(1, 12))
        rows.append(
            (
                change_id,
                zone_id,
                op,
                "Redrawn",
                rng.choice(zones[:16] + zones[10:11] * 4),
                changed_at,
            )
        )
    return rows + rows[::7]


def _make_grid_lines() -> list[tuple]:
    return [
        (1, 1, 2, 400, 100, "LINESTRING(24.1 -28.95, 24.3 -29.3)"),
        (2, 2, 3, 132, 50, "linestring ( 24.3 -29.3,24.3 -29.3 , 24.6 -29.7)"),
        (3, 1, 3, None, 50, "LINESTRING(24.1 -28.95, 24.3 -29.3)"),
        (4, 3, 4, 66, 10, "LINESTRING(23.4 -29.9)"),
        (5, 2, 4, 66, 60, None),
        (6, 5, 5, 765, 5, "LINESTRING(179.9 -17, 179.99 -17.1)"),
        (7, 5, 6, None, 0, "LINESTRING(23.5 -28.4, 23.5 95)"),
        (8, 6, 999, 765, 5, "LINESTRING(0 89.8, 90 89.8"),
        (9, None, 7, 400, 5, "LINESTRING(-40 20, -20 28)"),
        (10, 4, 8, 66, None, ""),
        (11, 8, 9, 66, -4, None),
    ]


def _make_terrain(rng: random.Random) -> list[tuple]:
    def sample_elevation(x: int, y: int) -> int | None:
        elevation = 1000 + 700 * math.sin(x / 8) * math.cos(y / 6)
        return rng.choice([-9999, None]) if rng.random() < 0.02 else round(elevation)

    tile_coords = [
        (x, y)
        for x in range(190, 197)
        for y in range(-236, -228)
        if (x, y) != (193, -233)
    ]
    tiles = [
        (
            x,
            y,
            [sample_elevation(16 * x + k % 16, 16 * y + k // 16) for k in range(256)],
        )
        for x, y in tile_coords
    ]
    superseded = [(192, -232, [5] * 256)]
    malformed = [
        (*tiles[0][:2], tiles[0][2][:200]),
        (*tiles[1][:2], tiles[1][2] * 2),
        (0, 0, []),
    ]
    return [(i, *tile) for i, tile in enumerate(superseded + tiles + malformed)]


def tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    positions = _make_positions(rng)
    zones = _make_zones(rng)
    site_ids = [
        3 * i + 1 + (BIG_ID if i % 50 == 49 else 0) for i in range(len(positions))
    ]
    sites = [
        (site_id, rng.choice(NAMES), rng.choice(TECHS), *position)
        for site_id, position in zip(site_ids, positions)
    ]
    substations = [
        (24.1, -28.95),
        (24.3, -29.3),
        (24.3, -29.3),
        (24.62, -28.6),
        (179.9, -17.0),
        (None, None),
        (180.0, 89.9),
    ]
    substations += [(23.75, -29.0), (24.25, -29.0), (23.8, -29.15), (24.0, -999.0)]
    reviews = [
        (rng.choice([*site_ids, 2]), rng.choice([True, False, None]))
        for _ in range(400)
    ]
    return {
        "candidate_sites": [*sites, (0, "Ostrumel Solar", "solar", 24.2, -29.1)],
        "substations": [
            (i, "Ostrumel SS" if i == 4 else NAMES[i - 1], *position)
            for i, position in enumerate(substations, 1)
        ],
        "exclusion_zones": [
            (2 * i, NAMES[i % 13], wkt) for i, wkt in enumerate(zones, 1)
        ],
        "municipalities": _make_municipalities(),
        "boundary_files": _make_boundary_files(),
        "site_uploads": _make_uploads(),
        "site_changes": _make_site_changes(rng, site_ids, positions),
        "zone_changes": _make_zone_changes(rng, zones),
        "site_reviews": [
            (i, *review, START + datetime.timedelta(days=i % 3))
            for i, review in enumerate(reviews)
        ],
        "grid_lines": _make_grid_lines(),
        "land_parcels": [
            (i, [" Urban", "grazing", None, "", "WATER", "forest"][i % 6], wkt)
            for i, wkt in enumerate(
                zones[12:]
                + [
                    polygon_wkt(_make_star_ring(rng, *positions[i], 0.2, 7))
                    for i in range(24)
                ]
            )
        ],
        "terrain_tiles": _make_terrain(rng),
    }
