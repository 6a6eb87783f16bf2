"""Landing large files in parts, so that a stopped copy goes on with the missing ones.

Every part is a byte range that a task of its own fetches, so one large file is
copied by many tasks. Parts wait in a folder of their own, named after the
version of the published file; when all are there, they are joined under a
temporary name and renamed. A file under its final name is always whole.
"""

from __future__ import annotations

import hashlib
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.plans.landing import REQUEST_TIMEOUT_S
from tripyard.session import run_folder
from tripyard.sources.files import arrow_filesystem
from tripyard.sources.published import CHUNK_BYTES, Published, look_up, read_range

PART_BYTES = 15 * 1024 * 1024
# A task copies about as many bytes whatever the part size, but no more than so many parts.
PARTS_PER_TASK = 8
SMALL_PARTS_PER_TASK = 256
FILES_PER_TASK = 4
# Folder below the landing root in which parts wait.
WAITING = "_parts"


def _waiting(root: str, key: str, version: str, part_bytes: int):
    """``(filesystem, folder)`` of the parts of one version of a file."""
    filesystem, path = arrow_filesystem(root)
    name = hashlib.sha256(f"{version} {part_bytes}".encode()).hexdigest()[:32]
    return filesystem, f"{path}/{WAITING}/{key.replace('/', '__')}/{name}"


def _parts_in(filesystem, folder: str) -> dict[int, list[tuple[str, str, int]]]:
    """Whole parts in a folder by number: path, the run that copied it, size."""
    from pyarrow import fs

    found: dict[int, list[tuple[str, str, int]]] = {}
    for info in filesystem.get_file_info(fs.FileSelector(folder, allow_not_found=True)):
        number, _, run = info.base_name.partition("-")
        if number.isdigit() and "." not in run:
            found.setdefault(int(number), []).append((info.path, run, info.size))
    return found


def _write(filesystem, path: str, chunks) -> int:
    """Write chunks to ``path`` through a temporary name, which a failure does not leave behind."""
    draft = f"{path}.{uuid.uuid4().hex}"
    try:
        with filesystem.open_output_stream(draft) as out:
            n = sum(out.write(chunk) or len(chunk) for chunk in chunks)
        filesystem.move(draft, path)
        return n
    except Exception:
        if filesystem.get_file_info(draft).is_file:
            filesystem.delete_file(draft)
        raise


def _looker(part_bytes: int, timeout_s: float):
    def look(batches):
        for files in batches:
            rows = []
            for url, key in zip(files["url"], files["landing_key"]):
                try:
                    found = look_up(url, timeout_s)
                    if found.n_bytes == 0:
                        raise OSError("empty body")
                    parts = -(-found.n_bytes // part_bytes) if found.ranges else 1
                    rows.append((url, key, found.version, found.n_bytes, found.ranges, parts, None))
                except Exception as error:  # One file's failure is that file's status.
                    rows.append((url, key, None, None, None, 0, f"{type(error).__name__}: {error}"))
            columns = ["url", "landing_key", "version", "n_bytes", "ranges", "parts", "error"]
            yield pd.DataFrame(rows, columns=columns).astype({"n_bytes": "Int64", "ranges": "boolean"})

    return look


def _lister(root: str, run: str, part_bytes: int):
    """The parts of each file that runs before ``run`` copied; a folder is listed once, however many tasks copy the rest."""

    def there(batches):
        for files in batches:
            rows = []
            for key, version in zip(files["landing_key"], files["version"]):
                found = _parts_in(*_waiting(root, key, version, part_bytes))
                rows += {(key, number, size) for number, copies in found.items() for _, by, size in copies if by != run}
            yield pd.DataFrame(rows, columns=["landing_key", "part", "size"])

    return there


def _copier(root: str, run: str, part_bytes: int, timeout_s: float):
    def copy(batches):
        for parts in batches:
            rows, folders = [], set()
            for p in parts.itertuples(index=False):
                filesystem, folder = _waiting(root, p.landing_key, p.version, part_bytes)
                if folder not in folders:
                    filesystem.create_dir(folder, recursive=True)
                    folders.add(folder)
                start, stop = (p.part * part_bytes, min((p.part + 1) * part_bytes, p.n_bytes)) if p.ranges else (0, None)
                error = None
                if not p.reused:
                    published = Published(p.version, None if pd.isna(p.n_bytes) else int(p.n_bytes), bool(p.ranges))
                    try:
                        chunks = read_range(p.url, published, start, stop, timeout_s)
                        _write(filesystem, f"{folder}/{p.part}-{run}", chunks)
                    except Exception as failure:  # The other parts are copied all the same.
                        error = f"{type(failure).__name__}: {failure}"
                rows.append((p.landing_key, p.part, bool(p.reused), error))
            yield pd.DataFrame(rows, columns=["landing_key", "part", "reused", "error"])

    return copy


def _joiner(root: str, part_bytes: int):
    def chunks_of(filesystem, paths):
        for path in paths:
            with filesystem.open_input_stream(path) as part:
                while chunk := part.read(CHUNK_BYTES):
                    yield chunk

    def join(batches):
        for files in batches:
            rows = []
            for key, version, parts in zip(files["landing_key"], files["version"], files["parts"]):
                filesystem, folder = _waiting(root, key, version, part_bytes)
                found = _parts_in(filesystem, folder)
                target = f"{arrow_filesystem(root)[1]}/{key}"
                filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
                rows.append((key, _write(filesystem, target, chunks_of(filesystem, [found[n][0][0] for n in range(parts)]))))
            yield pd.DataFrame(rows, columns=["landing_key", "landed_bytes"])

    return join


def _cleaner(root: str, runs: frozenset[str]):
    """Remove a landed file's parts, of every version, that the given runs copied."""

    def clean(batches):
        from pyarrow import fs

        for files in batches:
            for key in files["landing_key"]:
                filesystem, path = arrow_filesystem(root)
                own = f"{path}/{WAITING}/{key.replace('/', '__')}"
                for info in filesystem.get_file_info(fs.FileSelector(own, allow_not_found=True, recursive=True)):
                    if info.is_file and info.base_name.partition("-")[2] in runs:
                        filesystem.delete_file(info.path)
            yield files[["landing_key"]]

    return clean


class PartLanding:
    """Copies published files to ``<root>/<landing key>`` in parts of ``part_bytes``.

    A copy may stop at any point: the next one, by this object or another with
    the same ``root`` and part size, takes over the parts that are there if the
    published file is still the same. The object removes the parts that it copied
    once their file has landed. Parts of an earlier process are used and stay, as
    the library never removes what it did not write in the same run.
    """

    def __init__(self, spark: SparkSession, root: str, part_bytes: int = PART_BYTES, timeout_s: float = REQUEST_TIMEOUT_S):
        self.spark, self.root, self.part_bytes, self.timeout_s = spark, root.rstrip("/"), part_bytes, timeout_s
        self.runs: set[str] = set()

    def _stored(self, rows: DataFrame) -> DataFrame:
        folder = run_folder(self.spark, "part-landing")
        rows.write.parquet(folder)
        return self.spark.read.parquet(folder)

    def copy_parts(self, manifest: DataFrame, which: Column | None = None) -> tuple[DataFrame, DataFrame]:
        """Fetch the missing parts of the manifest's files (``url, landing_key``, no key twice).

        ``which`` limits a run to some parts, by ``part`` (from 0) and ``parts``.
        Returns the files as published and one row per part that is there or failed.
        """
        run = uuid.uuid4().hex
        self.runs.add(run)
        files = self._stored(
            manifest.select("url", "landing_key")
            .repartition(1 + manifest.count() // FILES_PER_TASK)
            .mapInPandas(
                _looker(self.part_bytes, self.timeout_s),
                "url string, landing_key string, version string, n_bytes long, ranges boolean, parts long, error string",
            )
        )
        n_parts = files.agg(F.coalesce(F.sum("parts"), F.lit(0))).first()[0]
        parts = files.where("parts > 0").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        # Only a file that can be read in ranges has a version that tells its parts belong to it.
        there = files.where("ranges AND parts > 0").select("landing_key", "version").mapInPandas(
            _lister(self.root, run, self.part_bytes), "landing_key string, part long, size long"
        )
        size = F.least(F.lit(self.part_bytes), F.col("n_bytes") - F.col("part") * self.part_bytes).cast("long")
        parts = (
            (parts if which is None else parts.where(which))
            .withColumn("size", size)
            .join(there.withColumn("reused", F.lit(True)), ["landing_key", "part", "size"], "left")
            .withColumn("reused", F.col("reused").isNotNull())
        )
        per_task = max(PARTS_PER_TASK, min(SMALL_PARTS_PER_TASK, PARTS_PER_TASK * PART_BYTES // self.part_bytes))
        copied = (
            parts.repartition(1 + n_parts // per_task)
            .mapInPandas(
                _copier(self.root, run, self.part_bytes, self.timeout_s), "landing_key string, part long, reused boolean, error string"
            )
        )
        return files, self._stored(copied)

    def land(self, manifest: DataFrame) -> DataFrame:
        """Land every file of the manifest and return one row for each.

        ``status`` is ``landed`` or ``failed`` with its ``error``; ``parts`` is the
        number of parts that the landed bytes fill, ``parts_reused`` how many of
        them an earlier run had copied. A file that failed keeps its parts.
        """
        files, copied = self.copy_parts(manifest)
        done = copied.groupBy("landing_key").agg(
            F.count_if(F.col("error").isNull()).alias("whole"), F.count_if("reused").alias("parts_reused"), F.min("error").alias("part_error")
        )
        files = files.join(done, "landing_key", "left")
        complete = files.where("parts > 0 AND whole = parts").select("landing_key", "version", "parts")
        joined = self._stored(
            complete.repartition(1 + complete.count() // FILES_PER_TASK).mapInPandas(
                _joiner(self.root, self.part_bytes), "landing_key string, landed_bytes long"
            )
        )
        joined.select("landing_key").mapInPandas(_cleaner(self.root, frozenset(self.runs)), "landing_key string").count()
        landed = F.col("landed_bytes").isNotNull()
        return files.join(joined, "landing_key", "left").select(
            "url",
            "landing_key",
            F.when(landed, "landed").otherwise("failed").alias("status"),
            F.col("landed_bytes").alias("n_bytes"),
            F.ceil(F.col("landed_bytes") / self.part_bytes).alias("parts"),
            F.when(landed, F.col("parts_reused")).alias("parts_reused"),
            F.coalesce("error", "part_error").alias("error"),
        )
