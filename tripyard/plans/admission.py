"""Admission of landed files: check every file before a build, set unfit ones aside, build from the rest.

One truncated or changed file would otherwise stop the build of its feed, or
change values without a word. Footers are read first, one row per file; then
every row group is decoded by a task of its own, so a file with most of the
rows is checked by many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.feeds import FEEDS, GREEN, YELLOW, Feed
from tripyard.operators.reconcile import order_columns, reconcile_feed
from tripyard.plans.build import SOURCE_FILE, by_file
from tripyard.session import run_folder
from tripyard.sources.files import arrow_filesystem, landed_name, list_parquet_files, scan_drifted
from tripyard.sources.tables import TableStore

# Row groups that one task decodes, about.
GROUPS_PER_TASK = 4
# Up to here a double holds every whole number.
WHOLE_DOUBLES = 2**53


def changes_as_double(values: pa.Array) -> bool:
    """Whether a whole number among ``values`` is equal to no double.

    Values that cannot be cast to double at all raise.
    """
    if pa.types.is_floating(values.type) or pa.types.is_null(values.type):
        return False
    if not pa.types.is_integer(values.type):
        values.cast(pa.float64())
        return pa.types.is_decimal(values.type) and any(
            v == int(v) and int(float(v)) != v for v in values.drop_null().unique().to_pylist()
        )
    whole = values.drop_null().to_numpy(zero_copy_only=False)
    large = whole[(whole > WHOLE_DOUBLES) | (whole < -WHOLE_DOUBLES)] if whole.dtype.itemsize == 8 else whole[:0]
    return any(int(float(v)) != v for v in np.unique(large).tolist())


def _open(path: str) -> pq.ParquetFile:
    filesystem, local = arrow_filesystem(path)
    return pq.ParquetFile(filesystem.open_input_file(local), page_checksum_verification=True)


def _read_footers(batches):
    for files in batches:
        rows = []
        for feed, path, length in zip(files["feed"], files["path"], files["length"]):
            readable, lacking, count, groups = False, None, None, 0
            if length:
                try:
                    with _open(path) as file:
                        names = [name.lower() for name in file.schema_arrow.names]
                        # Spark refuses names that differ only in letter case.
                        readable = len({*names}) == len(names)
                        lacking = not {c.lower() for c in FEEDS[feed].core_columns} <= {*names}
                        count, groups = file.metadata.num_rows, file.num_row_groups
                except (pa.ArrowException, OSError, UnicodeDecodeError):
                    readable = False
            rows.append((feed, path, length, readable, lacking, count, groups if readable else 0))
        columns = ["feed", "path", "length", "readable", "lacking", "row_count", "row_groups"]
        yield pd.DataFrame(rows, columns=columns).astype({"row_count": "Int64", "lacking": "boolean"})


def _read_groups(batches):
    for groups in batches:
        rows = []
        for feed, path, group in zip(groups["feed"], groups["path"], groups["row_group"]):
            numeric, decoded, inexact = {c.lower() for c in FEEDS[feed].numeric_columns}, True, False
            try:
                with _open(path) as file:
                    for batch in file.iter_batches(row_groups=[int(group)]):
                        for name, values in zip(batch.schema.names, batch.columns):
                            if name.lower() in numeric:
                                inexact |= changes_as_double(values)
            except (pa.ArrowException, OSError, UnicodeDecodeError):
                decoded = False
            rows.append((feed, path, decoded, inexact))
        yield pd.DataFrame(rows, columns=["feed", "path", "decoded", "inexact"])


def check_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """The verdict on every file of ``files`` (``feed, path, length``), and its number of rows.

    The first that applies: ``empty``, no bytes; ``unreadable``, not all values
    can be read; ``missing_column``, a core column of the feed is absent, letter
    case ignored; ``inexact``, a numeric column holds a whole number that would
    change as a double; else ``admitted``. ``row_count`` is NULL for empty and
    unreadable files.
    """
    folder = run_folder(spark, "admission")
    files.select("feed", "path", "length").mapInPandas(
        _read_footers,
        "feed string, path string, length long, readable boolean, lacking boolean, row_count long, row_groups int",
    ).write.parquet(folder)
    footers = spark.read.parquet(folder)
    n_groups = footers.agg(F.coalesce(F.sum("row_groups"), F.lit(0))).first()[0]
    groups = (
        footers.where("row_groups > 0")
        .select("feed", "path", F.explode(F.sequence(F.lit(0), F.col("row_groups") - 1)).alias("row_group"))
        .repartition(1 + n_groups // GROUPS_PER_TASK)
        .mapInPandas(_read_groups, "feed string, path string, decoded boolean, inexact boolean")
        .groupBy("feed", "path")
        .agg(F.bool_and("decoded").alias("decoded"), F.bool_or("inexact").alias("inexact"))
    )
    readable = F.col("readable") & F.coalesce("decoded", F.lit(True))
    verdict = (
        F.when(F.col("length") == 0, "empty")
        .when(~readable, "unreadable")
        .when(F.col("lacking"), "missing_column")
        .when(F.col("inexact"), "inexact")
        .otherwise("admitted")
    )
    return footers.join(groups, ["feed", "path"], "left").select(
        "feed", "path", verdict.alias("verdict"), F.when(readable, F.col("row_count")).alias("row_count")
    )


def _mover(quarantine: str):
    """Move files to ``<quarantine>/<feed>/``; a repeated task finds them moved already."""

    def move(batches):
        for files in batches:
            for feed, path in zip(files["feed"], files["path"]):
                filesystem, source = arrow_filesystem(path)
                folder, name = f"{arrow_filesystem(quarantine)[1]}/{feed}", source.rsplit("/", 1)[1]
                if landed_name(source) != name:  # part files of two tables may have the same name
                    folder = f"{folder}/{landed_name(source)}"
                filesystem.create_dir(folder, recursive=True)
                if filesystem.get_file_info(source).is_file:
                    filesystem.move(source, f"{folder}/{name}")
            yield files[["path"]]

    return move


def admit_and_build(
    spark: SparkSession,
    store: TableStore,
    folders: dict[str, str],
    quarantine: str,
    feeds: tuple[Feed, ...] = (YELLOW, GREEN),
) -> DataFrame:
    """Check the files in each feed's folder, move unfit ones away and write ``raw.<feed>`` from the others.

    Unfit files go unchanged to ``<quarantine>/<feed>/``, on the same storage as
    ``folders``; name a new quarantine for every run, so that none replaces an
    earlier one of the same name. A feed without any admitted file keeps its
    earlier table. Returns ``feed, file_name, verdict, row_count`` of every file.
    """
    listed = {f.name: list_parquet_files(spark, folders[f.name]) for f in feeds}
    files = [rows.withColumn("feed", F.lit(name)) for name, rows in listed.items()]
    for more in files[1:]:
        files[0] = files[0].union(more)
    report = run_folder(spark, "admission")
    check_files(spark, files[0]).write.parquet(report)
    checked = spark.read.parquet(report)
    checked.where("verdict != 'admitted'").mapInPandas(_mover(quarantine.rstrip("/")), "path string").count()
    for feed in feeds:
        fit = checked.where((F.col("verdict") == "admitted") & (F.col("feed") == feed.name))
        frames = scan_drifted(spark, listed[feed.name].join(fit, "path", "left_semi"), name_files=True)
        if frames:
            rows = order_columns(reconcile_feed(frames, feed), (*feed.layout, SOURCE_FILE))
            name = store.raw(feed.name)
            store.replace(rows, name, by_file(rows), store.location(name))
    return checked.select("feed", F.regexp_extract("path", "([^/]*[.]parquet/)?[^/]*$", 0).alias("file_name"), "verdict", "row_count")
