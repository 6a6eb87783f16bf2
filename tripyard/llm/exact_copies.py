"""Exact duplicates by an exchange of compressed fingerprints.

1. Each partition takes a 64-bit fingerprint of every normalised text, keeps
   the distinct ones, sorts them, cuts them into ranges and sends each range to
   its owner as Golomb-coded gaps: a few bits where a fingerprint has 64.
2. An owner decodes what it was sent for its range and answers every partition
   with a bitmap: bit i is set if the partition's i-th fingerprint occurs more
   than once anywhere.
3. Only texts under a marked fingerprint are suspects. Their bytes are compared
   by grouping on the whole text.

A text with a third of all rows is one fingerprint per partition in the first
exchange and one partly aggregated row per task in the comparison.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.batches import checkpointed, free_prefix

# Fingerprints per owner, on average; the number of owners follows the input.
FINGERPRINTS_PER_OWNER = 1_000_000


def normalised(text: str) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    # A single space already is what it should be, so only other runs are replaced.
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def golomb_encode(gaps: np.ndarray, width: int) -> bytes:
    """Rice code of non-negative gaps: the quotient by 2^width in unary, then ``width`` bits."""
    if not len(gaps):
        return b""
    gaps = gaps.astype(np.uint64)
    quotients = (gaps >> np.uint64(width)).astype(np.int64)
    ends = np.cumsum(quotients + 1 + width)
    bits = np.zeros(int(ends[-1]), np.uint8)
    for k in range(width):
        bits[ends - 1 - k] = (gaps >> np.uint64(k)) & np.uint64(1)
    stops = ends - width - 1
    # Unary part: ones, then a zero.
    starts = stops - quotients
    marks = np.zeros(len(bits) + 1, np.int64)
    np.add.at(marks, starts, 1)
    np.add.at(marks, stops, -1)
    bits |= np.cumsum(marks[:-1]).astype(np.uint8)
    return np.packbits(bits).tobytes()


def golomb_decode(data: bytes, count: int, width: int) -> np.ndarray:
    """The gaps that ``golomb_encode`` was given."""
    gaps = np.zeros(count, np.uint64)
    if not count:
        return gaps
    bits = np.unpackbits(np.frombuffer(data, np.uint8))
    zeros = np.flatnonzero(bits == 0).tolist()
    at, where, stops = 0, 0, []
    starts = []
    for _ in range(count):
        while zeros[where] < at:
            where += 1
        starts.append(at)
        stops.append(zeros[where])
        at = zeros[where] + 1 + width
    starts, stops = np.array(starts), np.array(stops)
    gaps += (stops - starts).astype(np.uint64)
    for k in range(width):
        gaps = (gaps << np.uint64(1)) | bits[stops + 1 + k]
    return gaps


def _send(owners: int):
    """Code one partition's distinct fingerprints for their owners."""

    def run(own: pd.DataFrame) -> pd.DataFrame:
        prints, counts = np.unique(own["fingerprint"].to_numpy().astype(np.uint64), return_counts=True)
        part = own["part"].iloc[0]
        owner = _owner(prints, owners)
        cuts = np.searchsorted(owner, np.arange(owners + 1))
        rows = []
        for k in np.unique(owner).tolist():
            own = prints[cuts[k] : cuts[k + 1]]
            gaps = np.diff(own, prepend=own[:1])
            width = max(0, int(np.log2(max(1.0, float(gaps.mean())))))
            repeated = np.packbits(counts[cuts[k] : cuts[k + 1]] > 1).tobytes()
            # pandas has no unsigned column that Spark takes, so the first value goes as bytes.
            rows.append((part, k, len(own), own[0].tobytes(), width, golomb_encode(gaps, width), repeated))
        return pd.DataFrame(rows, columns=["part", "owner", "count", "first", "width", "gaps", "repeated"])

    return run


def _owner(prints: np.ndarray, owners: int) -> np.ndarray:
    """Equal ranges of the fingerprint space, by its upper 32 bits."""
    return ((prints >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int64)


def _answer(sent: pd.DataFrame) -> pd.DataFrame:
    """One owner's bitmaps: which of each partition's fingerprints occur more than once."""
    prints, repeated = [], []
    for row in sent.itertuples():
        gaps = golomb_decode(row.gaps, row.count, row.width)
        prints.append(np.frombuffer(row.first, np.uint64)[0] + np.cumsum(gaps, dtype=np.uint64))
        repeated.append(np.unpackbits(np.frombuffer(row.repeated, np.uint8), count=row.count).astype(bool))
    every, where, counts = np.unique(np.concatenate(prints), return_inverse=True, return_counts=True)
    several = counts > 1
    several[where[np.concatenate(repeated)]] = True
    marks = np.split(several[where], np.cumsum([len(x) for x in prints])[:-1])
    return pd.DataFrame({"part": sent["part"], "owner": sent["owner"], "marks": [np.packbits(x).tobytes() for x in marks]})


def _marked(owners: int):
    """A partition reads its bitmaps: the fingerprints that are suspects."""

    def run(own: pd.DataFrame, bitmaps: pd.DataFrame) -> pd.DataFrame:
        prints = np.unique(own["fingerprint"].to_numpy().astype(np.uint64))
        owner = _owner(prints, owners)
        found = []
        for row in bitmaps.itertuples():
            mine = prints[owner == row.owner]
            found.append(mine[np.unpackbits(np.frombuffer(row.marks, np.uint8), count=len(mine)).astype(bool)])
        return pd.DataFrame({"fingerprint": np.concatenate(found or [prints[:0]]).astype(np.int64)})

    return run


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One small row per document, written once: key, row number, partition, digest, fingerprint."""
    texts = docs.select(F.col(key).alias("key"), normalised(text).alias("content"))
    return checkpointed(
        texts.select(
            "key",
            F.monotonically_increasing_id().alias("row"),
            F.spark_partition_id().alias("part"),
            F.sha2("content", 256).alias("digest"),
            F.xxhash64("content").alias("fingerprint"),
        )
    )


def suspects(prints: DataFrame) -> DataFrame:
    """The distinct fingerprints that more than one row has, by the exchange."""
    owners = 1 + prints.count() // FINGERPRINTS_PER_OWNER
    own = prints.select("part", "fingerprint").groupBy("part")
    sent = own.applyInPandas(
        _send(owners),
        "part int, owner long, count long, first binary, width int, gaps binary, repeated binary",
    )
    bitmaps = sent.groupBy("owner").applyInPandas(_answer, "part int, owner long, marks binary")
    return own.cogroup(bitmaps.groupBy("part")).applyInPandas(_marked(owners), "fingerprint long").distinct()


def copy_groups(docs: DataFrame, prints: DataFrame, text: str = "text") -> DataFrame:
    """Texts that more than one row has: digest, group size and the row that stays.

    The suspects' whole texts are grouped, so a group is equal byte for byte.
    """
    texts = docs.select(normalised(text).alias("content")).withColumn("fingerprint", F.xxhash64("content"))
    equal = (
        texts.join(suspects(prints), "fingerprint", "left_semi")
        .groupBy("content")
        .agg(F.count(F.lit(1)).alias("size"))
        .where("size > 1")
        .select(F.sha2("content", 256).alias("digest"), "size")
    )
    first = F.min(F.struct(F.col("key").isNull().alias("unkeyed"), "key", "row"))
    stays = prints.groupBy("digest").agg(first.alias("first"))
    return checkpointed(equal.join(stays, "digest").select("digest", "size", "first.key", "first.row"))


def find_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with the row that stands for its text.

    Returns ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    Texts are equal when they are so after white-space runs became one space; a
    null text equals an empty one. The smallest key stays, a null key only if
    no row has another; among rows that repeat key and text, one stays.
    """
    prints = fingerprints(docs, key, text)
    groups = copy_groups(docs, prints, text).select(
        "digest", "size", F.col("key").alias("keep"), F.col("row").alias("keep_row")
    )
    alone = F.col("size").isNull()
    return prints.join(groups, "digest", "left").select(
        F.col("key").alias(key),
        F.when(alone, F.col("key")).otherwise(F.col("keep")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without the copies that ``find_copies`` marks, all columns kept."""
    digest, keep, several = (free_prefix(docs) + name for name in ("digest", "keep", "twins"))
    prints = fingerprints(docs, key, text)
    groups = copy_groups(docs, prints, text)
    # Rows that stay are told by digest and key. Where several rows of a group have
    # the key that stays, one of them is taken.
    twins = (
        prints.join(groups.select("digest", F.col("key").alias("keep")), "digest")
        .where(F.col("key").eqNullSafe(F.col("keep")))
        .groupBy("digest")
        .agg((F.count(F.lit(1)) > 1).alias(several))
    )
    marks = checkpointed(
        groups.join(twins, "digest").select(F.col("digest").alias(digest), F.col("key").alias(keep), several)
    )
    marked = docs.withColumn(digest, F.sha2(normalised(text), 256)).join(marks, digest, "left")
    stays = marked.where(F.col(several).isNull() | (~F.col(several) & F.col(key).eqNullSafe(F.col(keep))))
    if not marks.where(several).isEmpty():
        again = marked.where(F.col(several) & F.col(key).eqNullSafe(F.col(keep)))
        stays = stays.unionByName(again.dropDuplicates([digest]))
    return stays.drop(digest, keep, several)
