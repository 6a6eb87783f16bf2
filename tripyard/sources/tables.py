"""Catalog tables kept as files under one storage root, version by version.

A write never touches files that a table uses. It goes to a new folder; when
all rows are there, the catalog entry is pointed at it in one step, so readers
see the old rows or the new ones and a failed job changes nothing. A load can
also replace single partitions: all of them are repointed in one catalog call.

Every version is recorded below the root with its row count and folders. An
earlier one can be made current again without copying, and versions too old
to be needed can be retired. Parquet is the default format; a table format such
as Delta can be named where it is installed, per store or for the whole session
with ``spark.tripyard.tableFormat``.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripyard.session import run_folder


# Session setting that chooses the table format when a store names none.
TABLE_FORMAT_SETTING = "spark.tripyard.tableFormat"
# Session setting for the number of parts that a task writes side by side. With more, or none set, it sorts its rows by part.
OPEN_PARTS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_PARTS = 8
# Folder name of a partition whose value is NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Values of a table's partition columns, as text; of an unpartitioned table ().
Part = tuple[str, ...]


def sql_string(text: str) -> str:
    """A SQL string literal of ``text``, quotes and backslashes escaped."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Written:
    """Rows written for a table that no table shows yet."""

    folder: str
    schema: StructType
    partition_by: tuple[str, ...]
    parts: dict[Part, str]
    # The folder lies at a path given for the table, where readers expect the current rows only.
    at_path: bool = False


@dataclass(frozen=True)
class Version:
    """One state of a table: which folder holds each of its parts."""

    number: int
    rows: int
    parts: dict[Part, str] = field(repr=False)
    at_path: bool = False
    restored_from: int | None = None
    removed: bool = False


class TableStore:
    """Reads, replaces and restores the catalog tables of one deployment."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        raw_namespace: str = "raw",
        trusted_namespace: str = "trusted",
        table_format: str | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw_namespace = raw_namespace
        self.trusted_namespace = trusted_namespace
        # A deployment picks the format once, e.g. --conf spark.tripyard.tableFormat=delta.
        self.table_format = table_format or spark.conf.get(TABLE_FORMAT_SETTING, "parquet")
        # Most tasks have rows of few parts; sorting them would take memory that grows with the files.
        if spark.conf.get(OPEN_PARTS_SETTING, "0") == "0":
            spark.conf.set(OPEN_PARTS_SETTING, str(OPEN_PARTS))
        # Folders that this store wrote; only these does it ever delete.
        self._made: set[str] = set()

    @classmethod
    def fresh(cls, spark: SparkSession, **kwargs) -> "TableStore":
        """A store in a new folder under the shared storage root."""
        return cls(spark, run_folder(spark, "warehouse"), **kwargs)

    def raw(self, feed: str) -> str:
        return f"{self.raw_namespace}.{feed}"

    def trusted(self, table: str) -> str:
        return f"{self.trusted_namespace}.{table}"

    def location(self, name: str) -> str:
        namespace, table = name.split(".")
        return f"{self.root}/{namespace}/{table}"

    def ensure_namespace(self, namespace: str) -> None:
        location = sql_string(f"{self.root}/{namespace}.db")
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {location}")

    # Writing ------------------------------------------------------------------------------

    def replace(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        location: str | None = None,
    ) -> None:
        """Fully replace table ``name`` with the rows of ``df``.

        With ``location`` the table lives at that path, and reading the path
        shows the current rows only: folders of earlier versions are hidden
        there. Without it they stay visible, for jobs that still read them.
        """
        self.show({name: self.write(df, name, partition_by, location)})

    def write(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = (), location: str | None = None
    ) -> Written:
        """Write rows for ``name`` to a new folder; ``show`` makes them the table's."""
        folder = f"{(location or self.location(name)).rstrip('/')}/version={uuid.uuid4().hex}"
        writer = df.write.format(self.table_format)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(folder)
        self._made.add(folder)
        return self.written_in(folder, df.schema, partition_by, at_path=location is not None)

    def written_in(
        self, folder: str, schema: StructType, partition_by: Sequence[str] = (), at_path: bool = False
    ) -> Written:
        """What lies in a folder that Spark wrote for a table."""
        columns = [f for f in schema if f.name not in partition_by] + [schema[c] for c in partition_by]
        parts = dict(self._parts_in(folder, len(partition_by)))
        return Written(folder, StructType(columns), tuple(partition_by), parts, at_path)

    def read_written(self, written: Written) -> DataFrame:
        """Rows that no table shows yet, as the table will show them."""
        return self.spark.read.format(self.table_format).schema(written.schema).load(written.folder)

    def show(self, tables: dict[str, Written], replaced: dict[str, Iterable[Part]] | None = None) -> dict[str, Version]:
        """Make written rows those of their tables, all or none; each table changes in one step.

        ``replaced`` names, per table, the partitions to replace: one without
        new rows vanishes, and all others stay. A table it does not name is
        replaced as a whole.
        """
        states = {}
        for name, written in tables.items():
            self.ensure_namespace(name.split(".")[0])
            schema, parts = written.schema, written.parts
            if name in (replaced or {}) and self.exists(name):
                gone = set(replaced[name])
                parts = {p: path for p, path in self._current_parts(name).items() if p not in gone} | parts
                schema = self._with_columns_of(name, schema, written.partition_by)
            states[name] = schema, written.partition_by, Version(self._last(name) + 1, -1, parts, written.at_path)
        return self._switch(states)

    def _with_columns_of(self, name: str, schema: StructType, partition_by: Sequence[str]) -> StructType:
        """A table's columns and the new ones of ``schema``; a column of another type raises."""
        known = self._described(name)[0]
        for f in schema:
            if f.name in known.names and known[f.name].dataType != f.dataType:
                raise TypeError(f"{name}.{f.name} is {known[f.name].dataType.simpleString()}, not {f.dataType.simpleString()}")
        every = [*known, *(f for f in schema if f.name not in known.names)]
        return StructType([f for f in every if f.name not in partition_by] + [known[c] for c in partition_by])

    def _switch(self, states: dict[str, tuple[StructType, Sequence[str], Version]]) -> dict[str, Version]:
        """Point tables to recorded versions; if one fails, those already switched go back."""
        before = {name: (*self._described(name)[:2], self._current_parts(name)) for name in states if self.exists(name)}
        done: list[str] = []
        try:
            for name, (schema, partition_by, version) in states.items():
                done.append(name)
                # Recorded first: a version that was never shown does no harm, an unknown one could get lost.
                self._record(name, version)
                for path in version.parts.values():
                    self._unhide(path)
                self._point(name, schema, partition_by, version.parts)
        except Exception:
            for name in done:
                self._record(name, replace(states[name][2], removed=True))
                if name in before:
                    self._point(name, *before[name])
            raise
        for name, (_, _, version) in states.items():
            if version.at_path:
                self._hide_others(name, version)
        return {name: version for name, (_, _, version) in states.items()}

    # Reading ------------------------------------------------------------------------------

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(name)

    def read(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Scan a table; ``columns`` restores an order that partitioning moved."""
        df = self.spark.table(name)
        return df.select(*columns) if columns else df

    def partition_columns(self, name: str) -> tuple[str, ...]:
        return self._described(name)[1]

    def make_folder(self, path: str) -> None:
        """Create a folder if it is missing."""
        files, folder = self._files(path)
        files.mkdirs(folder)

    def files(self, name: str) -> dict[Part, dict[str, int]]:
        """Name and size of the data files in each part that the table shows now."""
        return {part: self._data_files(path) for part, path in self._current_parts(name).items()}

    def files_written(self, written: Written) -> dict[Part, dict[str, int]]:
        return {part: self._data_files(path) for part, path in written.parts.items()}

    def _data_files(self, path: str) -> dict[str, int]:
        files, folder = self._files(self._found(path))
        listed = ((s.getPath().getName(), s.getLen()) for s in files.listStatus(folder) if s.isFile())
        return {name: size for name, size in listed if not name.startswith(("_", "."))}

    def discard(self, written: Written) -> None:
        """Delete rows that this store wrote and no table has shown."""
        if written.folder in self._made:
            files, folder = self._files(written.folder)
            files.delete(folder, True)

    # Versions -----------------------------------------------------------------------------

    def versions(self, name: str) -> list[Version]:
        """Every recorded version of a table, oldest first."""
        files, folder = self._files(self._history(name))
        if not files.exists(folder):
            return []
        paths = sorted(status.getPath().toString() for status in files.listStatus(folder))
        return [self._read_version(p) for p in paths if p.endswith(".json")]

    def read_version(self, name: str, number: int) -> DataFrame:
        """The rows of a version that has not been removed, partition columns last."""
        version = self._version(name, number)
        schema, partition_by, _ = self._described(name)
        frames = []
        for part, path in version.parts.items():
            plain = StructType([f for f in schema if f.name not in partition_by])
            rows = self.spark.read.format(self.table_format).schema(plain).load(self._found(path))
            values = [F.lit(None if v == NULL_PARTITION else v).cast(schema[c].dataType).alias(c) for c, v in zip(partition_by, part)]
            frames.append(rows.select("*", *values))
        while len(frames) > 1:  # a balanced tree of unions keeps the plan shallow
            frames = [a.union(b[0]) if b else a for a, *b in (frames[i : i + 2] for i in range(0, len(frames), 2))]
        return frames[0] if frames else self.spark.createDataFrame([], schema)

    def restore(self, numbers: dict[str, int]) -> dict[str, Version]:
        """Take tables back to earlier versions, all of them or none.

        A restored state is a new version that shares the earlier one's
        folders, so nothing is copied.
        """
        states = {}
        for name, number in numbers.items():
            old = self._version(name, number)
            for path in old.parts.values():
                self._found(path)  # raises before anything is changed
            new = replace(old, number=self._last(name) + 1, restored_from=number)
            states[name] = *self._described(name)[:2], new
        return self._switch(states)

    def count_rows(self, name: str) -> int:
        """Count the current version's rows from the files' footers and record the number."""
        current = self.versions(name)[-1]
        return self._record(name, replace(current, rows=self.read(name).count())).rows

    def retire(self, name: str, keep: int = 3) -> list[str]:
        """Remove versions but for the newest ``keep``; return folders left for their owner to remove.

        A folder goes only if no kept version and no catalog entry uses it, so
        the current rows are safe whatever the records say. The store deletes
        what it wrote itself; folders that other runs wrote are returned.
        """
        versions = [v for v in self.versions(name) if not v.removed]
        old, kept = versions[:-keep], versions[-keep:]
        used = {path for v in kept for path in v.parts.values()} | set(self._current_parts(name).values())
        left = []
        for version in old:
            for path in set(version.parts.values()) - used:
                if any(path == made or path.startswith(f"{made}/") for made in self._made):
                    files, place = self._files(self._found(path, missing_ok=True))
                    files.delete(place, True)
                else:
                    left.append(path)
            self._record(name, replace(version, removed=True))
        return left

    # Records ------------------------------------------------------------------------------

    def _history(self, name: str) -> str:
        return f"{self.root}/_versions/{name}"

    def _last(self, name: str) -> int:
        return max((v.number for v in self.versions(name)), default=0)

    def _version(self, name: str, number: int) -> Version:
        for version in self.versions(name):
            if version.number == number and not version.removed:
                return version
        raise LookupError(f"{name} has no version {number} to go back to")

    def _record(self, name: str, version: Version) -> Version:
        files, path = self._files(f"{self._history(name)}/{version.number:09d}.json")
        values = asdict(version) | {"parts": [[list(part), folder] for part, folder in version.parts.items()]}
        out = files.create(path, True)
        try:
            out.write(bytearray(json.dumps(values).encode()))
        finally:
            out.close()
        return version

    def _read_version(self, path: str) -> Version:
        text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString
        files, place = self._files(path)
        stream = files.open(place)
        try:
            values = json.loads(text(stream, "UTF-8"))
        finally:
            stream.close()
        return Version(**values | {"parts": {tuple(part): folder for part, folder in values["parts"]}})

    # Files --------------------------------------------------------------------------------

    def _files(self, path: str):
        """``(file system, path)`` as the session's storage settings have them."""
        place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark._jsc.hadoopConfiguration()), place

    def _parts_in(self, folder: str, depth: int) -> list[tuple[Part, str]]:
        """Partition values and folders below a written folder."""
        found = [((), folder)]
        for _ in range(depth):
            files = self._files(folder)[0]
            found = [
                ((*part, unquote(child.getPath().getName().split("=", 1)[1])), f"{path}/{child.getPath().getName()}")
                for part, path in found
                for child in files.listStatus(self._files(path)[1])
                if child.isDirectory() and "=" in child.getPath().getName()
            ]
        return found

    @staticmethod
    def _hidden(path: str) -> str:
        parent, name = path.rsplit("/", 1)
        return f"{parent}/.{name}"

    def _found(self, path: str, missing_ok: bool = False) -> str:
        """Where a folder is now: at its path, or hidden beside it."""
        for place in (path, self._hidden(path)):
            files, found = self._files(place)
            if files.exists(found):
                return place
        if missing_ok:
            return path
        raise FileNotFoundError(f"{path} is gone")

    def _unhide(self, path: str) -> None:
        if self._found(path) != path:
            files, hidden = self._files(self._hidden(path))
            files.rename(hidden, self._files(path)[1])

    def _hide_others(self, name: str, current: Version) -> None:
        """Hide the folders of other versions from readers of the table's path."""
        shown = set(current.parts.values())
        for path in {p for v in self.versions(name) if not v.removed for p in v.parts.values()} - shown:
            files, visible = self._files(path)
            if files.exists(visible):
                files.rename(visible, self._files(self._hidden(path))[1])

    # Catalog ------------------------------------------------------------------------------

    def _catalog(self, name: str):
        state = self.spark._jsparkSession.sessionState()
        return state.catalog(), state.sqlParser().parseTableIdentifier(name)

    def _described(self, name: str) -> tuple[StructType, tuple[str, ...], str]:
        """Schema, partition columns and format of an existing table."""
        catalog, table = self._catalog(name)
        about = catalog.getTableMetadata(table)
        names = about.partitionColumnNames()
        partition_by = tuple(names.apply(i) for i in range(names.size()))
        return StructType.fromJson(json.loads(about.schema().json())), partition_by, about.provider().get()

    def _partitions(self, name: str, partition_by: Sequence[str]) -> dict[Part, object]:
        catalog, table = self._catalog(name)
        listed = catalog.listPartitions(table, self.spark._jvm.scala.Option.apply(None))
        found = [listed.apply(i) for i in range(listed.size())]
        return {tuple(p.spec().apply(c) or NULL_PARTITION for c in partition_by): p for p in found}

    def _current_parts(self, name: str) -> dict[Part, str]:
        """The folder of each part that readers of the table see now."""
        if not self.exists(name):
            return {}
        _, partition_by, _ = self._described(name)
        if partition_by and (sink := self._sink_folder(name)):
            return dict(self._parts_in(sink, len(partition_by)))
        if partition_by:
            found = {part: p.location() for part, p in self._partitions(name, partition_by).items()}
        else:
            catalog, table = self._catalog(name)
            found = {(): catalog.getTableMetadata(table).location()}
        recorded = {self._plain(path): path for v in self.versions(name) for path in v.parts.values()}
        places = {part: self._plain(unquote(uri.toString())) for part, uri in found.items()}
        return {part: recorded.get(place, place) for part, place in places.items()}

    def _sink_folder(self, name: str) -> str | None:
        """The folder of a table that a stream writes: readers follow the stream's log there, not the catalog's partitions."""
        catalog, table = self._catalog(name)
        folder = self._plain(unquote(catalog.getTableMetadata(table).location().toString()))
        files, log = self._files(f"{folder}/_spark_metadata")
        return folder if files.exists(log) else None

    @staticmethod
    def _plain(path: str) -> str:
        """A path without ``file:`` and with single slashes, to compare places."""
        return "/" + path.removeprefix("file:").lstrip("/") if path.startswith(("file:", "/")) else path

    def _point(self, name: str, schema: StructType, partition_by: Sequence[str], parts: dict[Part, str]) -> None:
        """Let table ``name`` show exactly ``parts``; readers see the change at once.

        A table whose columns change otherwise than by new ones is created anew
        and is missing for a moment.
        """
        if self.exists(name):
            known, known_parts, known_format = self._described(name)
            have, want = ({f.name: f.dataType for f in s} for s in (known, schema))
            same = (known_parts, known_format.lower()) == (tuple(partition_by), self.table_format.lower())
            if same and have.items() <= want.items():
                added = [f for f in schema if f.name not in have]
                if added:
                    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
                    self.spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({columns})")
                if partition_by:
                    self._repoint(name, partition_by, parts)
                    if self._sink_folder(name):
                        self.spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_string(self.location(name))}")
                else:
                    self.spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_string(parts[()])}")
                self.spark.sql(f"REFRESH TABLE {name}")
                return
            self.spark.sql(f"DROP TABLE {name}")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        split = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
        place = sql_string(parts[()] if not partition_by else self.location(name))
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING {self.table_format} {split} LOCATION {place}")
        if partition_by:
            self._add_partitions(name, partition_by, parts)

    @staticmethod
    def _spec(partition_by: Sequence[str], part: Part) -> str:
        values = ("null" if v == NULL_PARTITION else sql_string(v) for v in part)
        return f"PARTITION ({', '.join(f'`{c}` = {v}' for c, v in zip(partition_by, values))})"

    def _add_partitions(self, name: str, partition_by: Sequence[str], parts: dict[Part, str]) -> None:
        if parts:
            added = " ".join(f"{self._spec(partition_by, p)} LOCATION {sql_string(path)}" for p, path in parts.items())
            self.spark.sql(f"ALTER TABLE {name} ADD {added}")

    def _repoint(self, name: str, partition_by: Sequence[str], parts: dict[Part, str]) -> None:
        """Point all partitions to their new folders in one catalog call."""
        known = self._partitions(name, partition_by)
        nothing = f"{self.location(name)}/.nothing"
        gone = [part for part in known if part not in parts]
        new = {part: nothing for part in parts if part not in known}
        if gone or new:
            files, folder = self._files(nothing)
            files.mkdirs(folder)
        # New partitions join without rows, vanishing ones leave without; the call between moves the rows.
        self._add_partitions(name, partition_by, new)
        option = self.spark._jvm.scala.Option.apply
        changed = []
        for part, p in self._partitions(name, partition_by).items():
            old = p.storage()
            place = self._files(parts.get(part, nothing))[1].toUri()
            storage = old.copy(
                option(place), old.inputFormat(), old.outputFormat(), old.serde(), old.compressed(), old.properties()
            )
            changed.append(p.copy(p.spec(), storage, p.parameters(), p.createTime(), p.lastAccessTime(), option(None)))
        catalog, table = self._catalog(name)
        catalog.alterPartitions(table, self.spark._jvm.org.apache.spark.api.python.PythonUtils.toSeq(changed))
        if gone:
            dropped = ", ".join(self._spec(partition_by, part) for part in gone)
            self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {dropped}")
