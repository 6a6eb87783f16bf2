"""Reconcile the layouts of a feed's files into one raw table.

Columns are matched by name ignoring letter case. The numeric columns are
cast to double and take the configured spelling; any other column keeps the
spelling of the first file that has it. Files are stacked by name, a column
missing from a file becomes NULL for its rows, and the column order is that
of the first file followed by new columns in order of appearance.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tripyard.feeds import NUMERIC_COLUMNS, Feed


def canonical_names(frames: list[DataFrame], numeric_columns: tuple[str, ...] = NUMERIC_COLUMNS) -> dict[str, str]:
    """Map each lower-cased column name to the spelling the raw table uses."""
    names = {c.lower(): c for c in numeric_columns}
    for df in frames:
        for c in df.columns:
            names.setdefault(c.lower(), c)
    return names


def conform_names(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """Rename columns to their canonical spelling."""
    mapping = {c: names[c.lower()] for c in df.columns if names.get(c.lower(), c) != c}
    return df.withColumnsRenamed(mapping) if mapping else df


def normalize_numeric(df: DataFrame, numeric_columns: tuple[str, ...] = NUMERIC_COLUMNS) -> DataFrame:
    """Cast the listed columns that are present to double, in one projection.

    Names match ignoring case; absent columns are not added.
    """
    wanted = {c.lower() for c in numeric_columns}
    casts = {c: F.col(c).cast("double") for c in df.columns if c.lower() in wanted}
    return df.withColumns(casts) if casts else df


def wall_clock_timestamps(df: DataFrame, zone: str) -> DataFrame:
    """Turn zone-adjusted timestamp columns into wall-clock ``timestamp_ntz`` in ``zone``.

    The instant's microseconds are first laid on the UTC wall clock and then
    moved to ``zone``, so the session time zone plays no part.
    """
    utc_epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    conversions = {
        f.name: F.convert_timezone(
            F.lit("UTC"), F.lit(zone), F.timestamp_add("MICROSECOND", F.unix_micros(F.col(f.name)), utc_epoch)
        )
        for f in df.schema.fields
        if isinstance(f.dataType, TimestampType)
    }
    return df.withColumns(conversions) if conversions else df


def stack_by_name(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name; a column missing from a frame is NULL there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def stack_by_position(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by column position, names from the first frame, types widened.

    For files whose columns were renamed but kept their places. Frames with
    different column counts raise.
    """
    return reduce(lambda a, b: a.union(b), frames)


def reconcile(
    frames: list[DataFrame],
    numeric_columns: tuple[str, ...] = NUMERIC_COLUMNS,
    by: str = "name",
    wall_clock_zone: str | None = None,
) -> DataFrame:
    """One DataFrame per layout in, the reconciled raw rows out.

    ``by="position"`` stacks by column position instead, taking the names of
    the first layout, for files whose columns were renamed in place. With
    ``wall_clock_zone``, zone-adjusted timestamps become wall-clock ones there.
    """
    if wall_clock_zone:
        frames = [wall_clock_timestamps(df, wall_clock_zone) for df in frames]
    if by == "position":
        stacked = conform_names(stack_by_position(frames), canonical_names(frames[:1], numeric_columns))
        return normalize_numeric(stacked, numeric_columns)
    if by != "name":
        raise ValueError(f"stack by 'name' or 'position', not {by!r}")
    names = canonical_names(frames, numeric_columns)
    conformed = [normalize_numeric(conform_names(df, names), numeric_columns) for df in frames]
    return stack_by_name(conformed)


def order_columns(df: DataFrame, layout: tuple[str, ...]) -> DataFrame:
    """Put the layout's columns first, in its order, then the others as they come."""
    by_lower = {c.lower(): c for c in df.columns}
    first = [by_lower[c.lower()] for c in layout if c.lower() in by_lower]
    rest = [c for c in df.columns if c not in first]
    return df.select(*first, *rest)


def reconcile_feed(frames: list[DataFrame], feed: Feed, by: str = "name") -> DataFrame:
    """Reconcile a feed's layouts with its numeric columns and wall-clock zone."""
    return reconcile(frames, feed.numeric_columns, by, feed.wall_clock_zone)
