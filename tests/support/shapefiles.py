"""A shapefile writer and a reference reader for validating the distributed ingest."""

from __future__ import annotations

import datetime
import re
import struct
from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np

from tests.support import geometry

FIELDS = [
    ("OBJECTID", "N", 10),
    *(
        (name, "C", 40)
        for name in "PROVINCE CATEGORY CAT2 CAT_B MUNICNAME NAMECODE MAP_TITLE DISTRICT DISTRICT_N".split()
    ),
    ("DATE", "D", 8),
]


def encode_shp(shapes: Iterable[Sequence[Sequence[tuple[float, float]]]]) -> bytes:
    body = b""
    for record_no, rings in enumerate(shapes, 1):
        content = struct.pack("<i", 0)
        if rings:
            ring_offsets = np.cumsum([0, *map(len, rings)], dtype="<i4")
            content = (
                struct.pack("<i32x2i", 5, len(rings), ring_offsets[-1])
                + ring_offsets[:-1].tobytes()
            )
            content += np.concatenate(rings).astype("<f8").tobytes()
        body += struct.pack(">2i", record_no, len(content) // 2) + content
    return (
        struct.pack(">i20xi", 9994, 50 + len(body) // 2)
        + struct.pack("<2i64x", 1000, 5)
        + body
    )


def encode_dbf(
    records: Sequence[dict], fields: Sequence[tuple] = FIELDS, encoding: str = "utf-8"
) -> bytes:
    header = struct.pack(
        "<B3xIHH20x",
        3,
        len(records),
        33 + 32 * len(fields),
        1 + sum(width for *_, width in fields),
    )
    header += b"".join(
        struct.pack("<11sc4xB15x", name.encode(), field_type.encode(), width)
        for name, field_type, width in fields
    )
    body = b"".join(
        (b"*" if record.get("deleted") else b" ")
        + b"".join(
            str(record.get(name, "")).encode(encoding).ljust(width)
            for name, _, width in fields
        )
        for record in records
    )
    return header + b"\r" + body + b"\x1a"


def make_shapefile_set(
    name: str,
    features: Sequence[tuple[dict, Sequence]],
    srid: int = 32735,
    **overrides: bytes | None,
) -> list:
    """Build (path, content) rows from (attributes, lon/lat rings) features. ``overrides`` replaces files, or drops them if None."""
    shapes = [
        [np.column_stack(geometry.utm(*np.transpose(ring), srid)) for ring in rings]
        for _, rings in features
    ]
    files = {
        "shp": encode_shp(shapes),
        "dbf": encode_dbf([attributes for attributes, _ in features]),
        "prj": f'PROJCS["WGS 84 / UTM zone {srid % 100}{"S" if srid > 32700 else "N"}"]'.encode(),
        "cpg": b"UTF-8",
    }
    return [
        (f"{name}.{extension}", content)
        for extension, content in (files | overrides).items()
        if content is not None
    ]


def _parse_dbf(dbf: bytes) -> list[dict | None]:
    num_records, header_size, record_size = struct.unpack("<IHH", dbf[4:12])
    fields = [
        struct.unpack("<11sc4xB15x", dbf[offset : offset + 32])
        for offset in range(32, header_size - 1, 32)
    ]
    parsers = {
        b"C": str,
        b"N": int,
        b"D": lambda text: datetime.datetime.strptime(text, "%Y%m%d").date(),
    }
    record_format = "c" + "".join(f"{size}s" for *_, size in fields)
    rows = []
    for deletion_flag, *raw_values in struct.iter_unpack(
        record_format, dbf[header_size : header_size + num_records * record_size]
    ):
        texts = [raw_value.decode().strip(" ") for raw_value in raw_values]
        row = {
            name.strip(b"\0")
            .decode()
            .lower(): parsers[field_type](text) if text else None
            for (name, field_type, _), text in zip(fields, texts)
        }
        rows.append(None if deletion_flag == b"*" else row)
    return rows


def _parse_shp(shp: bytes) -> list[list[np.ndarray]]:
    shapes, remaining = [], shp[100:]
    while remaining:
        size = 8 + 2 * int.from_bytes(remaining[4:8])
        record = remaining[8:size]
        remaining = remaining[size:]
        num_rings = int.from_bytes(record[36:40], "little")
        vertices = np.frombuffer(record[44 + 4 * num_rings :]).reshape(-1, 2)
        shapes.append(
            np.split(vertices, np.frombuffer(record[48 : 44 + 4 * num_rings], "<i4"))
            if num_rings
            else []
        )
    return shapes


def _read_shapefile_set(name: str, files: dict[str, bytes]) -> tuple[tuple, list[dict]]:
    def reject(status: str) -> tuple[tuple, list]:
        return (name, len(files), status, None, None, None, None), []

    if not {"shp", "dbf"} <= files.keys():
        return reject("missing_file")
    num_records, header_size, record_size = struct.unpack("<IHH", files["dbf"][4:12])
    if (
        len(files["shp"]) < 2 * int.from_bytes(files["shp"][24:28])
        or len(files["dbf"]) < header_size + num_records * record_size
    ):
        return reject("truncated")
    shapes = _parse_shp(files["shp"])
    if len(shapes) != num_records:
        return reject("count_mismatch")
    try:
        rows = _parse_dbf(files["dbf"])
        [(zone, hemisphere)] = re.findall(
            rb"zone (\d+)([NS])", files.get("prj", b"zone 35S")
        )
    except ValueError:
        return reject("undecodable")
    srid = int(zone) + (32700 if hemisphere == b"S" else 32600)
    features = []
    for record_no, (row, rings) in enumerate(zip(rows, shapes), 1):
        if row is not None:
            is_hole = [
                bool(np.sum(np.diff(ring[:, 0]) * (ring[1:, 1] + ring[:-1, 1])) <= 0)
                for ring in rings
            ]
            lonlat_rings = [
                np.column_stack(geometry.utm_to_lonlat(*ring.T, srid)) for ring in rings
            ]
            features.append(
                {
                    "set_name": name,
                    "record_no": record_no,
                    "attributes": row,
                    "rings": lonlat_rings,
                    "is_hole": is_hole,
                }
            )
    num_null_shapes = sum(not feature["rings"] for feature in features)
    return (
        name,
        len(files),
        "ok",
        srid,
        num_records,
        num_records - len(features),
        num_null_shapes,
    ), features


def read_shapefiles(
    files: Iterable[tuple[str, bytes]],
) -> tuple[list[tuple], list[dict]]:
    """Return one audit row per shapefile set, and the non-deleted features of the valid sets in file order."""
    files_by_set = defaultdict(dict)
    for path, content in files:
        name, _, extension = path.rpartition(".")
        if extension in ("shp", "shx", "dbf", "prj", "cpg"):
            files_by_set[name][extension] = content
    results = [
        _read_shapefile_set(name, files_by_set[name]) for name in sorted(files_by_set)
    ]
    return [audit for audit, _ in results], [
        feature for _, features in results for feature in features
    ]
