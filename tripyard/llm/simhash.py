"""Near-duplicates by SimHash fingerprints, compared exactly in tiles.

Every text gets a 64-bit fingerprint of its word shingles. Distinct
fingerprints are packed into tiles by the number of bits set in each of their
four 16-bit quarters. Two fingerprints within ``radius`` bits have quarter
counts that differ by ``radius`` in all at most, so a tile meets only the tiles
whose counts lie that near: about one pair of fingerprints in a hundred is
compared, none that could match is missed. A pair of tiles is compared at once
with numpy's exclusive-or and bit count.

From a pair of tiles come links that connect what the matches connect, at most
one per fingerprint, never all pairs of a group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.batches import checkpointed, free_prefix, map_texts
from tripyard.llm.components import components

SHINGLE_WORDS = 3
RADIUS = 2
TILE = 1024
QUARTERS = 4


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is set if over half of its shingles' XXH64 have it."""
    parts = text.lower().split()  # bytes: ASCII letters and white space only
    if not parts:
        return 0
    line, ends = b" ".join(parts), np.cumsum([len(p) + 1 for p in parts]).tolist()
    starts = [0, *ends]
    digest = xxhash.xxh64_digest
    stops = ends[words - 1 :] or ends[-1:]
    hashes = b"".join([digest(line[a : b - 1], 42) for a, b in zip(starts, stops)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(bits)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS, name: str = "bits") -> DataFrame:
    """Add each text's fingerprint as a signed long; no words (or null) gives zero."""

    def compute(texts):
        return {name: pa.array(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))}

    return map_texts(docs, text, compute, f"`{name}` long")


def _near_counts(radius: int) -> list[list[int]]:
    """Differences of quarter counts within ``radius`` in all, one of each pair of opposites."""
    found = []
    for code in range((2 * radius + 1) ** QUARTERS):
        step = [code // (2 * radius + 1) ** k % (2 * radius + 1) - radius for k in range(QUARTERS)]
        if sum(map(abs, step)) <= radius and step >= [0] * QUARTERS:
            found.append(step)
    return found


def _pack(batches):
    """Pack sorted fingerprints of equal quarter counts into tiles."""
    held, place = [], None
    number = 0

    def tile():
        return pd.DataFrame(
            {"counts": [list(place)], "tile": [number], "bits": [np.array(held, np.int64).tobytes()]}
        )

    for batch in batches:
        for counts, bits in zip(map(tuple, batch["counts"]), batch["bits"]):
            if held and (counts != place or len(held) == TILE):
                yield tile()
                number = number + 1 if counts == place else 0
                held = []
            place = counts
            held.append(bits)
    if held:
        yield tile()


def tile_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of two tiles which matches connect."""
    near = np.bitwise_count(left[:, None] ^ right[None, :]) <= radius
    rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
    if not len(rows):
        return left[:0], right[:0]
    near = near[np.ix_(rows, columns)]
    label = np.arange(len(rows))
    while True:  # the smallest row number spreads along the matches
        across = np.where(near, label[:, None], len(rows)).min(axis=0)
        spread = np.where(near, across[None, :], len(rows)).min(axis=1)
        if (spread == label).all():
            break
        label = spread
    root = left[rows]
    return np.concatenate([root, right[columns]]), np.concatenate([root[label], root[across]])


def _compare(radius: int):
    def run(batches):
        for batch in batches:
            made = []
            for own, other in zip(batch["bits"], batch["other"]):
                a, b = tile_links(np.frombuffer(own, np.uint64), np.frombuffer(other, np.uint64), radius)
                made.append(np.stack([a, b], 1)[a != b])
            pairs = np.unique(np.concatenate(made or [np.empty((0, 2), np.uint64)]), axis=0).view(np.int64)
            yield pd.DataFrame(pairs, columns=["a", "b"])

    return run


def fingerprint_links(bits: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links between distinct fingerprints (column ``bits``) that differ in up to ``radius`` bits."""
    quarters = F.array(*(F.bit_count(F.col("bits").bitwiseAND(F.lit(m))) for m in _quarter_masks()))
    tiles = checkpointed(
        bits.select(quarters.alias("counts"), "bits")
        .repartition("counts")
        .sortWithinPartitions("counts", "bits")
        .mapInPandas(_pack, "counts array<int>, tile long, bits binary")
    )
    steps = F.explode(F.array(*(F.array(*map(F.lit, s)) for s in _near_counts(radius)))).alias("step")
    meets = tiles.select("counts", F.col("tile").alias("own"), "bits", steps).select(
        F.zip_with("counts", "step", lambda c, s: c + s).alias("counts"),
        "own",
        "bits",
        F.forall("step", lambda s: s == 0).alias("same"),
    )
    other = tiles.select("counts", "tile", F.col("bits").alias("other"))
    pairs = meets.join(other, "counts").where("not same or own <= tile")
    return pairs.select("bits", "other").mapInPandas(_compare(radius), "a long, b long")


def _quarter_masks() -> list[int]:
    masks = [0xFFFF << (16 * k) for k in range(QUARTERS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _grouped(prints: DataFrame, radius: int) -> DataFrame:
    """Per distinct fingerprint its group: the smallest key, the fingerprint and number of rows that have it."""
    rows = prints.groupBy("bits", "key").agg(F.count(F.lit(1)).alias("rows"))
    first = F.min(F.struct(F.col("key").isNull().alias("unkeyed"), "key", "bits", "rows"))
    smallest = checkpointed(rows.groupBy("bits").agg(first.alias("first")))
    roots = components(fingerprint_links(smallest.select("bits"), radius)).toDF("bits", "root")
    rooted = smallest.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    least = rooted.groupBy("root").agg(F.min("first").alias("stays"))
    return rooted.join(least, "root").select("bits", "stays")


def _prints(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("content"))
    return checkpointed(with_fingerprints(texts, "content", words).drop("content"))


def near_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """One row per document: ``key``, ``bits`` and ``component`` (the smallest key it is linked to).

    Links join documents whose fingerprints differ in up to ``radius`` bits,
    through other documents too. Texts without words share fingerprint zero.
    A null key stands for a group only if the group has no other.
    """
    prints = _prints(docs, key, text, words)
    groups = _grouped(prints, radius).select("bits", F.col("stays.key").alias("component"))
    return prints.join(groups, "bits", "left").select(F.col("key").alias(key), "bits", "component")


def drop_near_copies(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """The documents with one of each group of near-duplicates, all columns kept.

    The document with the group's smallest key stays; of rows that repeat both
    this key and its fingerprint, one does.
    """
    own, bits, least, twins = (free_prefix(docs) + name for name in ("own", "bits", "key", "twins"))
    stays = _grouped(_prints(docs, key, text, words), radius).select("stays.*").distinct()
    stays = checkpointed(
        stays.select(F.col("bits").alias(bits), F.col("key").alias(least), (F.col("rows") > 1).alias(twins))
    )
    marked = with_fingerprints(docs, text, words, own).join(
        stays, (F.col(own) == F.col(bits)) & F.col(key).eqNullSafe(F.col(least))
    )
    kept = marked.where(~F.col(twins))
    if not stays.where(twins).isEmpty():
        kept = kept.unionByName(marked.where(twins).dropDuplicates([bits]))
    return kept.drop(own, bits, least, twins)
