"""Listing landed Parquet files and reading them under their own layouts.

Monthly files drift: a column may change type (int, bigint, double), letter
case or position, and columns come and go. Reading the folder as one table
fails or, worse, silently drops or swaps values. So the files are listed,
their footers are read on the executors, and the files are grouped by
layout. Each layout is scanned once with Spark's own Parquet reader and the
scans are stacked by name. The plan grows with the number of layouts, not
the number of files, and only file names and footers reach the driver.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def list_parquet_files(
    spark: SparkSession, folder: str, name_glob: str = "*.parquet", recursive: bool = False
) -> DataFrame:
    """List the Parquet files directly inside ``folder``.

    The listing is not recursive (unless asked) and the suffix test is
    case-sensitive, so ``X.PARQUET``, ``notes.txt`` and ``sub/x.parquet`` are
    not listed. Zero-byte files are: a failed copy leaves them, and reading one
    fails with its name instead of losing a month. ``folder`` may be a glob.
    A table that Spark wrote as a folder ``X.parquet`` counts as a landed file of
    that name: its part files are listed.
    Returns ``(path string, length bigint, modification_time timestamp)``.
    """
    if not recursive:
        found = _files_in(spark, folder, name_glob)
        return spark.createDataFrame(found, "path string, length long, modification_time timestamp")
    # Recursive lookup turns Spark's partition discovery off, which would otherwise
    # hide the folder's own files as soon as a key=value subfolder exists.
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", name_glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "length", F.col("modificationTime").alias("modification_time"))
    )


def _files_in(spark: SparkSession, folder: str, name_glob: str) -> list[tuple]:
    """Files directly in the folders that ``folder`` matches, by the storage's own listing."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    place = hadoop.Path(folder)
    filesystem = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not filesystem.globStatus(place):
        raise FileNotFoundError(f"no such folder: {folder}")
    found = []
    for landed in filesystem.globStatus(hadoop.Path(place, name_glob)) or ():
        as_folder = landed.isDirectory() and landed.getPath().getName().endswith(".parquet")
        for status in filesystem.listStatus(landed.getPath()) if as_folder else (landed,):
            if status.getPath().getName().startswith(("_", ".")):
                continue
            if status.isFile():
                changed = datetime.fromtimestamp(status.getModificationTime() / 1000, timezone.utc)
                found.append((status.getPath().toString(), status.getLen(), changed))
            elif as_folder:
                raise ValueError(f"{landed.getPath().toString()} has subfolders; land it without partitions")
    return found


def landed_name(path: str) -> str:
    """The name of the landed file that ``path`` belongs to: of a part file, that of its table's folder."""
    folder, name = f"/{path}".rsplit("/", 2)[-2:]
    return folder if folder.endswith(".parquet") else name


def empty_files(spark: SparkSession, folder: str, name_glob: str = "*.parquet") -> list[str]:
    """Paths of zero-byte files directly in ``folder``."""
    return [path for path, length, _ in _files_in(spark, folder, name_glob) if length == 0]


def _footer_reader():
    """Build the executor-side footer reader.

    It is a closure with its imports inside, so executors need nothing but
    pyarrow: the package itself does not have to be installed there.
    """

    def read_footers(batches):
        import json as _json

        import pandas as _pd
        import pyarrow.parquet as pq
        from pyarrow import fs

        def filesystem_of(uri):
            if uri.startswith("file:"):
                return fs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
            if uri.startswith(("s3a://", "s3n://")):
                uri = "s3://" + uri.split("://", 1)[1]
            if "://" not in uri:
                return fs.LocalFileSystem(), uri
            return fs.FileSystem.from_uri(uri)

        for pdf in batches:
            rows = []
            for path in pdf["path"]:
                filesystem, local = filesystem_of(path)
                try:
                    schema = pq.read_schema(local, filesystem=filesystem)
                except Exception as exc:
                    raise ValueError(f"unreadable Parquet file {path}: {exc}") from exc
                rows.append((path, _json.dumps([[f.name, str(f.type)] for f in schema])))
            yield _pd.DataFrame(rows, columns=["path", "layout"])

    return read_footers


def file_layouts(files: DataFrame) -> DataFrame:
    """Read the footer of every listed file on the executors.

    ``files`` needs a ``path`` column. Returns ``(path, layout)`` where
    layout is a JSON list of ``[name, arrow type]`` pairs in file order.
    An unreadable file fails the job with an error naming it.
    """
    return files.select("path").mapInPandas(_footer_reader(), "path string, layout string")


# Stores whose files pyarrow opens by itself. Any other is left to Spark's reader.
_ARROW_STORES = ("file:", "s3:", "s3a:", "s3n:")
# Footers that Spark's reader looks up at once.
_LOOKUPS = 16


def _layout_by_spark(spark: SparkSession, path: str) -> str:
    """A file's layout, as ``file_layouts`` gives it, from a store that only Spark can open."""
    try:
        schema = spark.read.option("ignoreCorruptFiles", "false").parquet(path).schema
    except Exception as exc:
        raise ValueError(f"unreadable Parquet file {path}: {exc}") from exc
    return json.dumps([[f.name, _ARROW_NAMES.get(f.dataType, f.dataType.simpleString())] for f in schema])


def _read_layouts(spark: SparkSession, paths: list[str]) -> dict[str, str]:
    """The layout of every file, by path."""
    others = [p for p in paths if "://" in p and not p.startswith(_ARROW_STORES)]
    with ThreadPoolExecutor(_LOOKUPS) as pool:
        read = dict(zip(others, pool.map(lambda p: _layout_by_spark(spark, p), others)))
    own = [(p,) for p in paths if p not in read]
    if own:
        # A local list is spread over the default parallelism without a shuffle.
        files = spark.createDataFrame(own, "path string")
        read |= {r["path"]: r["layout"] for r in file_layouts(files).collect()}
    return read


@dataclass(frozen=True)
class LayoutGroup:
    """Files that share one layout: same column names, order and types."""

    layout: tuple[tuple[str, str], ...]
    paths: tuple[str, ...]

    def spark_schema(self) -> StructType | None:
        """The layout as a Spark schema, or None when a type needs Spark's own inference."""
        fields = []
        for name, arrow_type in self.layout:
            spark_type = _spark_type(arrow_type)
            if spark_type is None:
                return None
            fields.append(StructField(name, spark_type, True))
        return StructType(fields)


# Arrow type names, as footers print them, of the column types Spark reads the
# same way whatever its settings. Other types leave the schema to Spark.
_SIMPLE_TYPES = {
    "bool": BooleanType(),
    "int8": ByteType(),
    "int16": ShortType(),
    "int32": IntegerType(),
    "int64": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "string": StringType(),
    "large_string": StringType(),
    "binary": BinaryType(),
    "large_binary": BinaryType(),
    "date32[day]": DateType(),
    "timestamp[us]": TimestampNTZType(),
    "timestamp[ms]": TimestampNTZType(),
}
# The other way round, the first name of each type.
_ARROW_NAMES = {spark_type: name for name, spark_type in reversed(_SIMPLE_TYPES.items())}


def _spark_type(arrow_type: str):
    if arrow_type in _SIMPLE_TYPES:
        return _SIMPLE_TYPES[arrow_type]
    if arrow_type.startswith("decimal128(") and arrow_type.endswith(")"):
        precision, scale = (int(x) for x in arrow_type[len("decimal128("):-1].split(","))
        return DecimalType(precision, scale) if precision <= 38 else None
    return None


# Footers already read, by (path, size, modification time): a file that changes
# gets a new key. Bounded so a long-lived session cannot grow it without limit.
_FOOTER_CACHE: dict[tuple, str] = {}
_FOOTER_CACHE_LIMIT = 200_000


def _listing(spark: SparkSession, paths: list[str] | DataFrame) -> list[tuple]:
    """``(path, length, modification_time)`` per file; sizes unknown for bare paths."""
    if isinstance(paths, DataFrame):
        cols = paths.columns
        if "length" in cols and "modification_time" in cols:
            return [tuple(r) for r in paths.select("path", "length", "modification_time").collect()]
        return [(r[0], None, None) for r in paths.select("path").collect()]
    return [(p, None, None) for p in paths]


def group_by_layout(spark: SparkSession, paths: list[str] | DataFrame) -> list[LayoutGroup]:
    """Group files by layout, groups ordered by their smallest path.

    The listing (one row per file) is metadata and comes to the driver; the
    footers of files not seen before are read on the executors in one job, or
    by Spark's reader where the files are in a store that only Spark can open.
    """
    listed = _listing(spark, paths)
    # What this call needs stays in its own dict, whatever happens to the cache meanwhile.
    known = {key[0]: _FOOTER_CACHE.get(key) for key in listed if key[1] is not None}
    layouts = {p: layout for p, layout in known.items() if layout is not None}
    unknown = [p for p, _, _ in listed if p not in layouts]
    if unknown:
        read = _read_layouts(spark, unknown)
        if len(_FOOTER_CACHE) + len(read) > _FOOTER_CACHE_LIMIT:
            _FOOTER_CACHE.clear()
        _FOOTER_CACHE.update({key: read[key[0]] for key in listed if key[1] is not None and key[0] in read})
        layouts |= read
    by_layout: dict[str, list[str]] = {}
    for p, _, _ in listed:
        by_layout.setdefault(layouts[p], []).append(p)
    groups = [
        LayoutGroup(tuple(tuple(x) for x in json.loads(layout)), tuple(sorted(ps)))
        for layout, ps in by_layout.items()
    ]
    return sorted(groups, key=lambda g: g.paths[0])


def scan_layout(spark: SparkSession, group: LayoutGroup) -> DataFrame:
    """Scan the files of one layout with Spark's Parquet reader.

    The schema comes from the footers, so Spark need not infer it again.
    Corrupt files are never skipped: a file that cannot be decoded fails the job.
    """
    reader = spark.read.option("ignoreCorruptFiles", "false").option("mergeSchema", "false")
    schema = group.spark_schema()
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*group.paths)


def scan_drifted(spark: SparkSession, paths: list[str] | DataFrame, name_files: bool = False) -> list[DataFrame]:
    """One DataFrame per layout, in order of each layout's smallest path.

    The publisher's files do not name themselves: with ``name_files``, a layout
    without a ``source_file`` column gets one, filled from the file's name.
    """
    groups = group_by_layout(spark, paths)
    return [_named(scan_layout(spark, g), g) if name_files else scan_layout(spark, g) for g in groups]


def _named(rows: DataFrame, group: LayoutGroup) -> DataFrame:
    if any(c.lower() == "source_file" for c in rows.columns):
        return rows
    name = F.col("_metadata.file_name")
    if any(landed_name(p) != p.rsplit("/", 1)[-1] for p in group.paths):
        folder = F.substring_index(F.substring_index("_metadata.file_path", "/", -2), "/", 1)
        # Paths are percent-encoded there, but a plus sign stands for itself.
        folder = F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B")))
        name = F.when(folder.endswith(".parquet"), folder).otherwise(name)
    return rows.select("*", name.alias("source_file"))


def arrow_filesystem(path: str):
    """``(pyarrow filesystem, path within it)`` for a local path or a storage URI."""
    from pyarrow import fs

    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    if "://" not in path:
        return fs.LocalFileSystem(), path
    if path.startswith(("s3a://", "s3n://")):
        path = "s3://" + path.split("://", 1)[1]
    return fs.FileSystem.from_uri(path)


def path_exists(path: str) -> bool:
    """Whether a file or folder exists; a metadata call on the driver."""
    from pyarrow import fs

    filesystem, local = arrow_filesystem(path)
    return filesystem.get_file_info(local).type != fs.FileType.NotFound


def move_path(source: str, target: str) -> None:
    """Rename a file or folder; a metadata call on the driver.

    Atomic where the store renames atomically (HDFS, local disks).
    """
    filesystem, src = arrow_filesystem(source)
    _, dst = arrow_filesystem(target)
    filesystem.create_dir(dst.rsplit("/", 1)[0], recursive=True)
    filesystem.move(src, dst)
