"""Quality scores of documents by gradient-boosted trees.

A text becomes a row of statistics: how its characters, words and lines are
spread and how much they repeat. Histogram gradient boosting learns from
labelled rows where the job starts; the trees are flattened into arrays, which
the tasks walk for all documents of a batch at once. Language, source, key and
labels are never inputs.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.batches import crc_remainder, free_prefix, map_texts

# The most labelled rows that training uses; a larger set is sampled by a hash of the key.
TRAINING_ROWS = 20_000
KEEP_SCORE = 0.3

_KINDS = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n\r\x0b\x0c",
    b".",
    b",;:",
    b"!?",
    b"'\"-()",
    b"#$%&*@^~=+",
    b"|<>[]{}\\/_`",
    bytes(range(0, 9)) + bytes(range(14, 32)) + b"\x7f",
    bytes(range(128, 192)),
    bytes(range(192, 256)),
)
_SHARES = np.zeros((256, len(_KINDS)))
for _k, _kind in enumerate(_KINDS):
    _SHARES[list(_kind), _k] = 1


def statistics(text: bytes) -> list[float]:
    """Statistics of one text; an empty one has zeros."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size = max(1, len(text))
    shares = counts[counts > 0] / size
    words, lines = text.split(), text.split(b"\n")
    tally, pairs = Counter(words), set(zip(words, words[1:]))
    n, letters = max(1, len(words)), max(1, int(counts @ (_SHARES[:, 0] + _SHARES[:, 1])))
    top = [c for _, c in tally.most_common(5)]
    return [
        *(counts @ _SHARES / size).tolist(),
        np.log1p(len(text)),
        np.log1p(len(words)),
        len(text) / n,
        float(counts[65:91].sum()) / letters,
        float(-(shares * np.log2(shares)).sum()),
        len(zlib.compress(text, 1)) / size,
        len(tally) / n,
        sum(top[:1]) / n,
        sum(top) / n,
        len(pairs) / max(1, len(words) - 1),
        len(set(lines)) / len(lines),
        len(text) / len(lines),
        sum(1 for w in tally if len(w) == 1) / max(1, len(tally)),
        max(map(len, tally), default=0),
    ]


@dataclass(frozen=True)
class Trees:
    """Complete binary trees side by side: one row of ``features``, ``cuts`` and ``leaves`` per tree."""

    base: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row of statistics."""
        total, each = np.full(len(rows), self.base), np.arange(len(rows))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(rows), np.int64)
            while node.size and node[0] < len(features):
                node = 2 * node + 1 + (rows[each, features[node]] > cuts[node])
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-total))


def fit(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 120,
    depth: int = 4,
    rate: float = 0.15,
    bins: int = 48,
    least: float = 4.0,
) -> Trees:
    """Boost trees on the logistic loss, choosing cuts from histograms of gradients.

    ``least`` is the smallest sum of second derivatives in a leaf and the
    weight that pulls leaves towards zero. With no rows, or one label only, the
    trees say little more than the share of label 1.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    inner, width = 2**depth - 1, rows.shape[1]
    edges = [np.unique(np.quantile(rows[:, k], np.linspace(0, 1, bins + 1)[1:-1])) if len(rows) else np.zeros(0) for k in range(width)]
    place = np.stack([np.searchsorted(e, rows[:, k], "left") for k, e in enumerate(edges)], 1)
    total = np.full(len(rows), base)
    made = []
    for _ in range(trees if len(rows) else 0):
        p = 1 / (1 + np.exp(-total))
        slope, curve = labels - p, p * (1 - p)
        features, cuts = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            where = (((node - first)[:, None] * width + np.arange(width)) * bins + place).ravel()
            shape = (nodes, width, bins)
            g = np.bincount(where, np.repeat(slope, width), nodes * width * bins).reshape(shape).cumsum(2)
            h = np.bincount(where, np.repeat(curve, width), nodes * width * bins).reshape(shape).cumsum(2)
            sum_g, sum_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + least) + (sum_g - g) ** 2 / (sum_h - h + least) - sum_g**2 / (sum_h + least)
            gain[(h < least) | (sum_h - h < least)] = 0
            best = gain.reshape(nodes, -1).argmax(1)
            for k in np.flatnonzero(gain.reshape(nodes, -1).max(1) > 1e-6):
                feature, cut = divmod(int(best[k]), bins)
                features[first + k], cuts[first + k] = feature, edges[feature][cut]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), features[node]] > cuts[node])
        leaf = node - inner
        leaves = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + least)
        total += leaves[leaf]
        made.append((features, cuts, leaves))
    kinds = [np.array([m[k] for m in made]) for k in range(3)] if made else [np.zeros((0, inner))] * 3
    return Trees(base, *kinds)


def _statistics_of(texts: list[bytes]) -> np.ndarray:
    return np.array([statistics(t) for t in texts], float).reshape(len(texts), -1)


def train(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    rows: int = TRAINING_ROWS,
) -> Trees:
    """Learn from the labelled documents, at most ``rows`` of them.

    The sample is the same on every run: the keys with the smallest hashes.
    Rows with a null key or label are not used.
    """
    order = F.xxhash64("_key", F.lit(7))
    sample = (
        labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
        .dropna()
        .dropDuplicates(["_key"])
        .orderBy(order)
        .limit(rows)
    )
    # At most `rows` pairs of numbers, so every task can hold them.
    chosen = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(sample), "_key")

    def compute(texts):
        return {"_row": pa.array(list(_statistics_of(texts)), pa.list_(pa.float64()))}

    found = map_texts(chosen, "_text", compute, "_row array<double>")
    got = found.select("_row", "_label", order.alias("_at")).orderBy("_at", "_row").limit(rows).toPandas()
    width = len(statistics(b""))
    return fit(np.array(got["_row"].tolist(), float).reshape(-1, width), got["_label"].to_numpy(float))


def with_scores(docs: DataFrame, trees: Trees, text: str = "text", name: str = "score") -> DataFrame:
    """Add each whole text's probability of being good; null counts as empty. All rows and columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def compute(texts):
        return {name: pa.array(shared.value.probability(_statistics_of(texts)))}

    return map_texts(docs, text, compute, f"`{name}` double")


def held_out(key: str = "doc_id"):
    """Rows whose labels training never sees: a fifth, by a checksum of the key."""
    return crc_remainder(key, 5) == 0


def drop_poor(docs: DataFrame, labels: DataFrame, text: str = "text", least: float = KEEP_SCORE) -> DataFrame:
    """The documents that score ``least`` or more, all columns kept."""
    trees = train(docs, labels.where(~held_out()), text=text)
    score = free_prefix(docs) + "score"
    return with_scores(docs, trees, text, score).where(F.col(score) >= least).drop(score)
