"""Telling whether two tables hold the same rows without comparing them row by row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_checksum(rows: DataFrame) -> tuple:
    """Number of rows and two sums of row hashes: equal for equal bags of rows, in whatever order.

    A lost, added or repeated row changes all three; a changed one both sums.
    Tasks send one row each, nothing else is shuffled. Columns count in name order.
    """
    columns = sorted(rows.columns)
    sums = [F.sum(F.xxhash64(F.lit(seed), *_told_apart(columns)).cast("decimal(38,0)")) for seed in (1, 2)]
    return tuple(rows.agg(F.count(F.lit(1)), *sums).first())


def _told_apart(columns: list[str]) -> list:
    # A hash passes over NULLs, so (NULL, 1) would equal (1, NULL) without the flags.
    return [part for c in columns for part in (F.col(c).isNull(), F.col(c))]


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows that occur more or less often after, with ``rows_removed`` and ``rows_added``.

    NULL equals NULL, NaN equals NaN and 0 equals -0. Each task first counts its
    own copies, so a row repeated any number of times crosses the shuffle once per task.
    A column that only one side has is NULL on the other.
    """
    sides = [df.withColumn("_before", F.lit(n)) for df, n in ((before, 1), (after, -1))]
    both = sides[0].unionByName(sides[1], allowMissingColumns=True)
    net = both.groupBy(*(c for c in both.columns if c != "_before")).agg(F.sum("_before").alias("_net")).where("_net <> 0")
    return net.withColumns(
        {"rows_removed": F.greatest("_net", F.lit(0)), "rows_added": F.greatest(-F.col("_net"), F.lit(0))}
    ).drop("_net")
