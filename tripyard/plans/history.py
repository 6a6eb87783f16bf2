"""Versions of the built tables: keep a few, go back to one, compare two."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.feeds import GREEN, YELLOW
from tripyard.operators.checksums import changed_rows
from tripyard.operators.unify import FACT_COLUMNS
from tripyard.plans.build import MART, MART_COLUMNS, UNIFIED
from tripyard.sources.tables import TableStore

# Versions of each table that are kept, the current one included.
KEPT_VERSIONS = 3


def built_tables(store: TableStore) -> dict[str, tuple[str, ...] | None]:
    """The tables that a build writes and the columns they promise; None for all of them."""
    feeds = (YELLOW, GREEN)
    return (
        {store.raw(f.name): None for f in feeds}
        | {store.trusted(f.name): f.core_columns for f in feeds}
        | {store.trusted(UNIFIED): FACT_COLUMNS, store.trusted(MART): MART_COLUMNS}
    )


def close_build(store: TableStore, keep: int = KEPT_VERSIONS) -> list[str]:
    """After a build: record how many rows each table has and remove versions too old to be needed.

    Returns folders of old versions that other runs wrote, for their owner to remove.
    """
    left = []
    for name in built_tables(store):
        store.count_rows(name)
        left += store.retire(name, keep)
    return left


def restore_build(store: TableStore, version: int, keep: int = KEPT_VERSIONS) -> None:
    """Take all built tables back to an earlier version, or none if one of them cannot go."""
    store.restore({name: version for name in built_tables(store)})
    close_build(store, keep)


def version_list(store: TableStore) -> DataFrame:
    """One row per built table and version: rows when it was made, where it came from, and its state."""
    rows = []
    for name in built_tables(store):
        versions = store.versions(name)
        current = max(v.number for v in versions if not v.removed)
        for v in versions:
            state = "removed" if v.removed else "current" if v.number == current else "kept"
            rows.append((name, v.number, v.rows, v.restored_from, state))
    return store.spark.createDataFrame(
        rows, "table_name string, version int, row_count long, restored_from int, state string"
    )


def compare_builds(store: TableStore, before: int, after: int) -> DataFrame:
    """Per built table, how many rows the later version lost and added, repeated rows included.

    The rows themselves go to ``changes.<namespace>_<table>`` with their numbers.
    """
    found = []
    for name, columns in built_tables(store).items():
        old, new = (store.read_version(name, n).select(*(columns or "*")) for n in (before, after))
        table = f"changes.{name.replace('.', '_')}"
        store.replace(changed_rows(old, new), table)
        sums = store.read(table).agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows_removed", "rows_added")))
        counts = [df.agg(F.count(F.lit(1)).alias(c)) for df, c in ((old, "rows_before"), (new, "rows_after"))]
        found.append(counts[0].join(counts[1]).join(sums).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.union, found)
