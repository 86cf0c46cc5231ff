"""Shapefiles as a Spark data source: boundary layers and points exchanged with GIS tools.

A table is written as one shapefile, or as several of bounded size in one folder: ``.shp`` (shapes),
``.shx`` (their places), ``.dbf`` (columns), ``.prj`` (projection) and ``.cpg`` (text encoding). Both
indexes have records of fixed width, so readers share out a large file by ranges of records.

Polygons are nested arrays as everywhere in this library: parts, each with its shell first. Files
hold shells clockwise and holes the other way round, which is all that tells them apart there.
"""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from io import BufferedReader, BytesIO

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, InputPartition, WriterCommitMessage

from inmuebla import config

VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
POLYGONS = T.ArrayType(T.ArrayType(T.ArrayType(VERTEX)))

#: Shape types of the format.
NULL, POINT, POLYGON = 0, 1, 5
#: Text columns hold this many bytes at most.
TEXT_BYTES = 254
#: A file is closed when its shapes or its columns exceed this size; tasks hold one file in memory.
FILE_BYTES = 64 << 20
#: Records that one task reads.
TASK_RECORDS = 50_000

_GEOGRAPHIC = 'GEOGCS["{name}",DATUM["{datum}",SPHEROID["{spheroid}",{a},{inv_f}]],PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]]'
WGS_84 = _GEOGRAPHIC.format(name="GCS_WGS_1984", datum="D_WGS_1984", spheroid="WGS_1984", a=6378137.0, inv_f=298.257223563)
_LCC = config.LCC_6372
PROJECTED = (
    'PROJCS["Mexico_ITRF2008_LCC",' + _GEOGRAPHIC.format(name="GCS_Mexico_ITRF2008", datum="D_ITRF_2008", spheroid="GRS_1980", a=_LCC["a"], inv_f=_LCC["inv_f"])
    + ',PROJECTION["Lambert_Conformal_Conic"],'
    + ",".join(f'PARAMETER["{name}",{_LCC[key]}]' for name, key in (
        ("False_Easting", "false_easting"), ("False_Northing", "false_northing"), ("Central_Meridian", "lon0"),
        ("Standard_Parallel_1", "lat1"), ("Standard_Parallel_2", "lat2"), ("Latitude_Of_Origin", "lat0")))
    + ',UNIT["Meter",1.0]]')


def _located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


# ---------------------------------------------------------------------------------------------
# Shapes
# ---------------------------------------------------------------------------------------------

def _turn(ring: Sequence) -> float:
    """Twice the signed area of a closed ring: positive if it runs counter-clockwise."""
    x0, y0 = ring[0]
    return sum((a[0] - x0) * (b[1] - y0) - (b[0] - x0) * (a[1] - y0) for a, b in zip(ring, ring[1:]))


def _box(points: Sequence) -> tuple[float, float, float, float]:
    xs, ys = [p[0] for p in points], [p[1] for p in points]
    return min(xs), min(ys), max(xs), max(ys)


def encode_polygon(polygons: Sequence | None) -> tuple[bytes, tuple | None]:
    """A polygon's record and bounds. Rings turn as the format asks and keep their first vertex."""
    if polygons is None:
        return struct.pack("<i", NULL), None
    rings = []
    for part in polygons:
        for at, ring in enumerate(part):
            ring, shell = [tuple(v) for v in ring], at == 0
            if ring:
                rings.append(ring[::-1] if (_turn(ring) > 0) == shell else ring)
    points = [p for ring in rings for p in ring]
    box = _box(points) if points else None
    starts = [0]
    for ring in rings:
        starts.append(starts[-1] + len(ring))
    flat = [c for p in points for c in p]
    return struct.pack(f"<i4d2i{len(rings)}i{len(flat)}d", POLYGON, *(box or (0.0,) * 4), len(rings), len(points), *starts[:-1], *flat), box


def _holds(shell: Sequence, hole: Sequence) -> bool:
    """Whether a shell holds a hole, by the hole's first vertex that isn't one of the shell's."""
    corners = set(shell)
    x, y = next((p for p in hole if p not in corners), hole[0])
    inside = False
    for (x1, y1), (x2, y2) in zip(shell, shell[1:]):
        if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
            inside = not inside
    return inside


def decode_polygon(record: bytes) -> list | None:
    """The nested parts of a record, shells counter-clockwise. Holes go to the shell before them, or else to the least that holds them."""
    if struct.unpack_from("<i", record)[0] == NULL:
        return None
    n_rings, n_points = struct.unpack_from("<2i", record, 36)
    starts = [*struct.unpack_from(f"<{n_rings}i", record, 44), n_points]
    flat = struct.unpack_from(f"<{2 * n_points}d", record, 44 + 4 * n_rings)
    points = list(zip(flat[::2], flat[1::2]))
    parts, holes = [], []
    for start, end in zip(starts, starts[1:]):
        ring = points[start:end][::-1]
        if not parts or _turn(ring) >= 0:
            parts.append([ring])
        elif _holds(parts[-1][0], ring):
            parts[-1].append(ring)
        else:
            holes.append((len(parts) - 1, ring))
    for before, hole in holes:
        around = [p for p in parts if _holds(p[0], hole)]
        (min(around, key=lambda p: _turn(p[0])) if around else parts[before]).append(hole)
    return parts


def _encode_point(x: float | None, y: float | None) -> tuple[bytes, tuple | None]:
    if x is None or y is None:
        return struct.pack("<i", NULL), None
    return struct.pack("<i2d", POINT, x, y), (x, y, x, y)


def _decode_point(record: bytes) -> tuple[float | None, float | None]:
    return struct.unpack_from("<2d", record, 4) if struct.unpack_from("<i", record)[0] == POINT else (None, None)


# ---------------------------------------------------------------------------------------------
# Columns
# ---------------------------------------------------------------------------------------------

@dataclass(frozen=True)
class Field:
    """A column of the ``.dbf`` file: its name there, kind (C text, N number, L yes or no), width and decimals."""

    name: str
    kind: str
    width: int
    decimals: int = 0

    def encode(self, value) -> bytes:
        if value is None or value != value:
            return b"?" if self.kind == "L" else b" " * self.width
        if self.kind == "L":
            return b"T" if value else b"F"
        if self.kind == "N":
            return repr(value).encode().rjust(self.width)
        text = value.encode()
        # A cut in the middle of a character drops its first bytes too.
        text = text if len(text) <= self.width else text[:self.width].decode(errors="ignore").encode()
        return text.ljust(self.width)

    def decode(self, raw: bytes, encoding: str):
        if self.kind == "L":
            return {b"T": True, b"t": True, b"Y": True, b"y": True, b"?": None, b" ": None}.get(raw, False)
        text = raw.rstrip(b" \0").decode(encoding, errors="replace")
        if self.kind == "C":
            return text or None
        text = text.strip()
        if not text or text.startswith("*"):
            return None
        return int(text) if isinstance(self.type, T.LongType) else float(text)

    @property
    def type(self) -> T.DataType:
        if self.kind == "N" and not self.decimals and self.width <= 20:
            return T.LongType()
        return {"N": T.DoubleType(), "F": T.DoubleType(), "L": T.BooleanType()}.get(self.kind, T.StringType())


def fields_of(schema: T.StructType, widths: dict[str, int]) -> list[Field]:
    """The file's columns for a table's. Names are cut to ten bytes and numbered where that makes them equal."""
    out, taken = [], set()
    for column in schema:
        name, n = column.name.encode()[:10].decode(errors="ignore"), 1
        while name.lower() in taken:
            n += 1
            name = column.name.encode()[:10 - len(str(n))].decode(errors="ignore") + str(n)
        taken.add(name.lower())
        if isinstance(column.dataType, T.StringType):
            out.append(Field(name, "C", min(TEXT_BYTES, max(1, widths.get(column.name, TEXT_BYTES)))))
        elif isinstance(column.dataType, T.BooleanType):
            out.append(Field(name, "L", 1))
        elif isinstance(column.dataType, T.IntegralType):
            out.append(Field(name, "N", 20))
        elif isinstance(column.dataType, T.FractionalType) and not isinstance(column.dataType, T.DecimalType):
            out.append(Field(name, "N", 24, 15))
        else:
            raise ValueError(f"column {column.name}: shapefiles hold text, numbers and booleans, not {column.dataType.simpleString()}")
    return out


# ---------------------------------------------------------------------------------------------
# Writing
# ---------------------------------------------------------------------------------------------

class _OpenFile:
    """One shapefile in memory."""

    def __init__(self, fields: list[Field], kind: int):
        self.fields, self.kind, self.rows, self.box = fields, kind, 0, None
        self.shapes, self.places, self.columns = BytesIO(), BytesIO(), BytesIO()

    def add(self, shape: bytes, box: tuple | None, values: Sequence) -> None:
        self.rows += 1
        self.places.write(struct.pack(">2i", 50 + self.shapes.tell() // 2, len(shape) // 2))
        self.shapes.write(struct.pack(">2i", self.rows, len(shape) // 2) + shape)
        self.columns.write(b" " + b"".join(f.encode(v) for f, v in zip(self.fields, values)))
        if box:
            old = self.box or box
            self.box = (min(old[0], box[0]), min(old[1], box[1]), max(old[2], box[2]), max(old[3], box[3]))

    def full(self) -> bool:
        return max(self.shapes.tell(), self.columns.tell()) >= FILE_BYTES

    def save(self, files: fs.FileSystem, stem: str, projection: str) -> None:
        def head(body: BytesIO) -> bytes:
            return struct.pack(">7i", 9994, 0, 0, 0, 0, 0, 50 + body.tell() // 2) + struct.pack("<2i8d", 1000, self.kind, *(self.box or (0.0,) * 4), *(0.0,) * 4)

        table = struct.pack("<4BI2H20x", 3, 100, 1, 1, self.rows, 33 + 32 * len(self.fields), 1 + sum(f.width for f in self.fields))
        table += b"".join(struct.pack("<11sc4x2B14x", f.name.encode(), f.kind.encode(), f.width, f.decimals) for f in self.fields) + b"\r"
        for ending, parts in (("shp", (head(self.shapes), self.shapes)), ("shx", (head(self.places), self.places)),
                              ("dbf", (table, self.columns, b"\x1a")), ("prj", (projection.encode(),)), ("cpg", (b"UTF-8",))):
            with files.open_output_stream(f"{stem}.{ending}") as out:
                for part in parts:
                    out.write(part.getbuffer() if isinstance(part, BytesIO) else part)


@dataclass
class _Saved(WriterCommitMessage):
    """The files that a task saved, as pairs of folder and name."""

    files: list[tuple[str, str]]


class _Writer(DataSourceWriter):
    """Tasks save files in a folder of the run; only those of successful tasks move to their place."""

    def __init__(self, options: dict, schema: T.StructType):
        self.path, self.projection = options["path"].rstrip("/"), options.get("projection", WGS_84)
        self.by = json.loads(options.get("folders", "[]"))
        self.kind = POLYGON if "polygons" in schema.names else POINT
        shape = ["polygons"] if self.kind == POLYGON else ["x", "y"]
        self.columns = [c for c in schema.names if c not in (*shape, *self.by)]
        self.fields = fields_of(T.StructType([schema[c] for c in self.columns]), json.loads(options.get("widths", "{}")))
        self.run = f"{self.path}/_unfinished-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[T.Row]) -> _Saved:
        files, run = _located(self.run)
        files.create_dir(run, recursive=True)
        saved, current, folder = [], None, None

        def close():
            name = f"part-{uuid.uuid4().hex}"
            current.save(files, f"{run}/{name}", self.projection)
            saved.append((folder, name))

        for row in iterator:
            own = "/".join(f"{c}={row[c]}" for c in self.by)
            if current and (own != folder or current.full()):
                close()
                current = None
            current, folder = current or _OpenFile(self.fields, self.kind), own
            shape, box = encode_polygon(row["polygons"]) if self.kind == POLYGON else _encode_point(row["x"], row["y"])
            current.add(shape, box, [row[c] for c in self.columns])
        if current:
            close()
        return _Saved(saved)

    def commit(self, messages: list[_Saved | None]) -> None:
        files, run = _located(self.run)
        target = _located(self.path)[1]
        for folder, name in (f for m in messages if m for f in m.files):
            place = f"{target}/{folder}" if folder else target
            files.create_dir(place, recursive=True)
            for ending in ("dbf", "shx", "prj", "cpg", "shp"):
                files.move(f"{run}/{name}.{ending}", f"{place}/{name}.{ending}")
        if not any(m and m.files for m in messages):  # an empty table keeps its columns
            files.create_dir(target, recursive=True)
            _OpenFile(self.fields, self.kind).save(files, f"{target}/part-{uuid.uuid4().hex}", self.projection)
        self.abort(messages)

    def abort(self, messages: list[_Saved | None]) -> None:
        """Delete the run's own folder, with what failed tasks left in it."""
        files, run = _located(self.run)
        if files.get_file_info(run).type == fs.FileType.Directory:
            files.delete_dir(run)


# ---------------------------------------------------------------------------------------------
# Reading
# ---------------------------------------------------------------------------------------------

@dataclass
class _Records(InputPartition):
    """Records ``first`` to ``last`` (exclusive) of one shapefile, named without its ending."""

    stem: str
    first: int
    last: int


def _stems(path: str) -> list[str]:
    """The shapefiles at a path: a file itself, or all those in a folder and the folders in it."""
    files, place = _located(path)
    if place.lower().endswith(".shp"):
        return [place[:-4]]
    found = files.get_file_info(fs.FileSelector(place, recursive=True))
    return sorted(f.path[:-4] for f in found if f.path.lower().endswith(".shp") and "/_unfinished-" not in f.path)


def _table_head(files: fs.FileSystem, stem: str) -> tuple[int, int, int, list[Field]]:
    """Of a ``.dbf`` file: rows, bytes before the first, bytes of each, and the columns."""
    with files.open_input_file(f"{stem}.dbf") as table:
        rows, start, width = struct.unpack_from("<I2H", table.read(32), 4)
        raw = table.read(start - 32)
    fields = []
    for at in range(0, len(raw) - 31, 32):
        if raw[at] == 13:
            break
        name, kind, size, decimals = struct.unpack_from("<11sc4x2B", raw, at)
        fields.append(Field(name.split(b"\0")[0].decode(errors="replace"), kind.decode(), size, decimals))
    return rows, start, width, fields


def _encoding(files: fs.FileSystem, stem: str) -> str:
    """The text encoding that the ``.cpg`` file names; without one, the format's old default."""
    if files.get_file_info(f"{stem}.cpg").type != fs.FileType.File:
        return "latin-1"
    with files.open_input_file(f"{stem}.cpg") as page:
        name = page.read().decode().strip()
    return f"cp{name}" if name.isdigit() else name


class _Reader(DataSourceReader):
    def __init__(self, path: str, task_records: int):
        self.path, self.task_records = path, task_records

    def partitions(self) -> list[_Records]:
        files, out = _located(self.path)[0], []
        for stem in _stems(self.path):
            rows = _table_head(files, stem)[0]
            out += [_Records(stem, at, min(rows, at + self.task_records)) for at in range(0, rows, self.task_records)]
        return out

    def read(self, partition: _Records | None) -> Iterator[tuple]:
        if partition is None:  # no file has a row
            return
        files, stem = _located(self.path)[0], partition.stem
        _, start, width, fields = _table_head(files, stem)
        encoding = _encoding(files, stem)
        shapes, table = (BufferedReader(files.open_input_file(f"{stem}.{ending}"), 1 << 20) for ending in ("shp", "dbf"))
        with shapes, table, files.open_input_file(f"{stem}.shx") as index:
            shapes.seek(32)
            kind = struct.unpack("<i", shapes.read(4))[0]
            places = index.read_at(8 * (partition.last - partition.first), 100 + 8 * partition.first)
            table.seek(start + partition.first * width)
            for place, size in struct.iter_unpack(">2i", places):
                row = table.read(width)
                if row[:1] == b"*":  # marked as deleted
                    continue
                shapes.seek(2 * place + 8)
                shape = shapes.read(2 * size)
                values, offset = [], 1
                for field in fields:
                    values.append(field.decode(row[offset:offset + field.width], encoding))
                    offset += field.width
                yield (*values, decode_polygon(shape)) if kind == POLYGON else (*values, *_decode_point(shape))


class ShapefileSource(DataSource):
    """``spark.read.format("shapefile")`` and ``df.write.format("shapefile")``; see :func:`read_shapefile` and :func:`write_shapefile`."""

    @classmethod
    def name(cls) -> str:
        return "shapefile"

    def schema(self) -> T.StructType:
        files, stems = _located(self.options["path"])[0], _stems(self.options["path"])
        if not stems:
            raise FileNotFoundError(f"no shapefile at {self.options['path']}")
        with files.open_input_file(f"{stems[0]}.shp") as shapes:
            kind = struct.unpack("<i", shapes.read_at(4, 32))[0]
        if kind not in (POINT, POLYGON):
            raise ValueError(f"{stems[0]}.shp: shapes of type {kind} are neither points nor polygons")
        shape = [T.StructField("polygons", POLYGONS)] if kind == POLYGON else [T.StructField(c, T.DoubleType()) for c in ("x", "y")]
        return T.StructType([*[T.StructField(f.name, f.type) for f in _table_head(files, stems[0])[3]], *shape])

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return _Reader(self.options["path"], int(self.options.get("task_records", TASK_RECORDS)))

    def writer(self, schema: T.StructType, overwrite: bool) -> DataSourceWriter:
        if overwrite:
            raise ValueError("shapefiles are only added to a folder; name a new one instead of overwriting")
        return _Writer(dict(self.options), schema)


def read_shapefile(spark: SparkSession, path: str, task_records: int = TASK_RECORDS) -> DataFrame:
    """The rows of a shapefile, or of all in a folder, with ``polygons`` or ``x`` and ``y`` last.

    Shells run counter-clockwise and holes clockwise. Text loses spaces at its end; empty text is null.
    """
    spark.dataSource.register(ShapefileSource)
    return spark.read.format("shapefile").option("task_records", task_records).load(path)


def write_shapefile(df: DataFrame, path: str, projection: str = WGS_84, by: Sequence[str] = ()) -> str:
    """Add a stored table with ``polygons``, or ``x`` and ``y``, to the folder ``path``.

    Up to about 64 MB make one shapefile. ``by`` columns become folders (``source=A``). Column names
    are cut to ten bytes and text to 254, between characters.
    """
    text = [f.name for f in df.schema if isinstance(f.dataType, T.StringType) and f.name not in by]
    shape = F.size(F.flatten(F.flatten("polygons"))) if "polygons" in df.columns else F.lit(1)
    sizes = df.agg(F.count(F.lit(1)), F.sum(F.greatest(shape, F.lit(0))), *[F.max(F.octet_length(c)) for c in text]).first()
    widths = {c: min(TEXT_BYTES, n or 1) for c, n in zip(text, sizes[2:])}
    total = max(16 * (sizes[1] or 0) + 60 * sizes[0], sizes[0] * (sum(widths.values()) + 24 * len(df.columns)))
    rows = df.repartition(total // FILE_BYTES + 1) if total >= FILE_BYTES else df.coalesce(1)
    df.sparkSession.dataSource.register(ShapefileSource)
    (rows.sortWithinPartitions(*by) if by else rows).write.format("shapefile").mode("append").options(
        projection=projection, folders=json.dumps(list(by)), widths=json.dumps(widths)).save(path)
    return path
