"""Compaction: merge the many small files that piecemeal loads leave in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.operators.checksums import row_checksum
from tripyard.plans.build import UNIFIED
from tripyard.sources.tables import Part, TableStore

TARGET_BYTES = 128 << 20


def pack(sizes: dict[str, int], target: int) -> list[list[str]]:
    """Deal files into bins of up to ``target`` bytes, largest first, each into the first bin with room.

    No two bins fit into one: the later one began with a file that the earlier had no room for.
    """
    bins: list[tuple[int, list[str]]] = []
    for name, size in sorted(sizes.items(), key=lambda item: (-item[1], item[0])):
        for i, (used, names) in enumerate(bins):
            if used + size <= target:
                bins[i] = used + size, [*names, name]
                break
        else:
            bins.append((size, [name]))
    return [names for _, names in bins]


def compact(store: TableStore, name: str, target: int = TARGET_BYTES) -> dict[Part, tuple[int, int]]:
    """Rewrite the parts of a partitioned table that have files to merge; return files before and after per part.

    Afterwards no two files of a part would together fit into ``target`` bytes,
    so a second run finds nothing to do. A merged file can turn out smaller
    than its sources; what then fits together is merged again. The new files
    replace the old ones only if they hold the same rows.
    """
    before = store.files(name)
    partition_by = store.partition_columns(name)
    crowded = {part: sizes for part, sizes in before.items() if len(pack(sizes, target)) < len(sizes)}
    if crowded:
        parts = store.spark.createDataFrame([part for part in crowded], [f"_{c}" for c in partition_by])
        same = [F.col(c).cast("string").eqNullSafe(F.col(f"_{c}")) for c in partition_by]
        rows = store.read(name).join(parts, same, "left_semi")
        wanted, written, files = row_checksum(rows), None, crowded
        while any(len(pack(sizes, target)) < len(sizes) for sizes in files.values()):
            source = rows if written is None else store.read_written(written)
            merged = store.write(_dealt(source, files, partition_by, target), name, partition_by)
            if written is not None:
                store.discard(written)
            written, files = merged, store.files_written(merged)
        if row_checksum(store.read_written(written)) != wanted:
            store.discard(written)
            raise RuntimeError(f"compacting {name} would change its rows; the table stays as it is")
        store.show({name: written}, {name: crowded})
    after = store.files(name)
    return {part: (len(before[part]), len(after[part])) for part in before}


def _dealt(rows: DataFrame, files: dict[Part, dict[str, int]], partition_by: tuple[str, ...], target: int) -> DataFrame:
    """Rows with those of each bin of files in one task, which writes them as one file."""
    bins = [(part, names) for part, sizes in files.items() for names in pack(sizes, target)]
    listed = [(*part, name, number) for number, (part, names) in enumerate(bins) for name in names]
    places = rows.sparkSession.createDataFrame(listed, [*(f"_{c}" for c in partition_by), "_file", "_bin"])
    same = [F.col(c).cast("string").eqNullSafe(F.col(f"_{c}")) for c in partition_by]
    named = rows.select("*", F.col("_metadata.file_name").alias("_name"))
    placed = named.join(places, [*same, F.col("_name") == F.col("_file")])
    return placed.repartitionById(len(bins), F.col("_bin").cast("int")).select(*rows.columns)


def compact_facts(store: TableStore, target: int = TARGET_BYTES) -> DataFrame:
    """Compact the unified fact; return trips and files before and after per feed and month."""
    name = store.trusted(UNIFIED)
    files = [(feed, int(month), *counts) for (feed, month), counts in compact(store, name, target).items()]
    counted = store.spark.createDataFrame(files, "cab_type string, month int, files_before long, files_after long")
    trips = store.read(name).groupBy("cab_type", "month").agg(F.count(F.lit(1)).alias("trips"))
    return trips.join(counted, ["cab_type", "month"]).select("cab_type", "month", "trips", "files_before", "files_after")
