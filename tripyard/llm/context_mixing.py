"""Language-model scores by logistic mixing of hashed-context bit predictors.

A text is coded byte by byte; a byte is a path of yes-or-no decisions in a
fixed binary tree with short paths for common characters. Several predictors
look at different contexts (the last one, two or three bytes, the word so far).
Each has a table, addressed by a hash of its context, of how often the corpus
took each decision there. Their predictions are combined in the logistic
domain with weights chosen by how much the longer contexts know. The weights
start equal for every text and are refined as the text goes on, each block of
decisions by the errors in the one before. The sum of the decisions' costs is
the text's probability; nothing ahead of a decision is used for it.

The tables are summed over all training texts. So are the counts of tokens,
which the job keeps whole, however many tokens there are: the most frequent
ones are sent to every task, the rest meet their texts in a join.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.batches import checkpointed, slices, utf8

PREDICTORS = 4
CONTEXT_BITS = 13
CONTEXTS = 1 << CONTEXT_BITS
END = 256
SYMBOLS = 257
# Log-odds are kept as whole numbers of this step.
STEP = np.float32(1 / 12)
# The tables are cut into so many shares, each summed by a task of its own.
SHARES = 32
# A word's last so many bytes are its context. What is coded starts behind as many bytes of what precedes it.
BEFORE = 24
# Texts are worked on so many bytes at a time, which keeps the arrays in the processor's cache. No result depends on it.
CHUNK = 1 << 15
RATE = np.float32(0.8)
# Decisions between changes of a text's weights: often at first, then ever more rarely.
BLOCKS = (256, 256, 512, 1024, 2048, 4096, 8192)
FREQUENT_TOKENS = 100_000
# Tokens counted in a task before they are handed on.
HELD_TOKENS = 300_000
END_TOKEN = b" "

# Characters from common to rare in European text; other bytes follow in their natural order.
_COMMON = b" etaonrishdlcugmfbw.pv,yk\nzjqx-\xc3'!0123456789"


def _code() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The decision tree: per symbol where its path starts and how long it is; all paths' nodes and decisions."""
    symbols = [*_COMMON, *sorted({*range(257)} - {*_COMMON})]
    heap = [(1 / (rank + 2) ** 1.6, symbol, (symbol,)) for rank, symbol in enumerate(symbols)]
    heapq.heapify(heap)
    paths: dict[int, list[tuple[int, int]]] = {s: [] for s in symbols}
    for node in range(256):
        (a, _, left), (b, name, right) = heapq.heappop(heap), heapq.heappop(heap)
        for symbol in left:
            paths[symbol].append((node, 0))
        for symbol in right:
            paths[symbol].append((node, 1))
        heapq.heappush(heap, (a + b, name, left + right))
    lengths = np.array([len(paths[s]) for s in range(257)])
    flat = np.array([step for s in range(257) for step in reversed(paths[s])])
    return np.cumsum(lengths) - lengths, lengths, flat[:, 0].copy(), flat[:, 1].astype(np.int8)


_START, _LENGTH, _NODE, _YES = _code()
_ODD, _MIX = np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B)
_POWERS = np.cumprod(np.full(CHUNK + (1 << 12), 0x01000193, np.uint32), dtype=np.uint32)
_BACK = np.cumprod(np.full(CHUNK + (1 << 12), pow(0x01000193, -1, 1 << 32), np.uint32), dtype=np.uint32)


def _words_so_far(data: np.ndarray) -> np.ndarray:
    """A hash of the letters directly before each position, ``BEFORE`` of them at most."""
    sums = np.zeros(len(data) + 1, np.uint32)
    np.cumsum((data + np.uint32(1)) * _POWERS[: len(data)], dtype=np.uint32, out=sums[1:])
    letter = ((data >= 97) & (data <= 122)) | (data >= 128)
    start = np.zeros(len(data) + 1, np.int64)
    np.maximum.accumulate(np.where(letter, 0, np.arange(1, len(data) + 1)), out=start[1:])
    np.maximum(start, np.arange(len(start)) - BEFORE, out=start)
    return ((sums - sums[start]) * _BACK[start])[:-1]


class Part(NamedTuple):
    """A stretch of a text: the bytes before it, its own, and whether the text ends with it."""

    before: bytes
    body: bytes
    last: bool

    def symbols(self) -> int:
        return len(self.body) + self.last


def parts_of(text: bytes) -> list[Part]:
    """A text in parts that fit into a chunk, each with the context that the one before leaves."""
    limit = CHUNK - BEFORE - 1
    return [
        Part(text[max(at - BEFORE, 0) : at], text[at : at + limit], at + limit >= len(text))
        for at in range(0, max(len(text), 1), limit)
    ]


def contexts(parts: list[Part]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte and text end: its context in each predictor's table, and the symbol itself.

    ``parts`` hold about ``CHUNK`` bytes in all at most; see ``pieces``.
    """
    joined = b"".join(p.before.rjust(BEFORE, b"\0") + p.body + b"\0" * p.last for p in parts)
    data = np.frombuffer(joined, np.uint8).astype(np.uint32)
    sizes = np.array([(BEFORE, p.symbols()) for p in parts])
    coded = np.repeat(np.tile([False, True], len(parts)), sizes.ravel())
    symbols = data.astype(np.int32)
    symbols[np.cumsum(sizes.sum(axis=1))[[p.last for p in parts]] - 1] = END
    one = np.zeros(len(data), np.uint32)
    one[1:] = data[:-1]
    two, three = one.copy(), one.copy()
    two[2:] |= data[:-2] << np.uint32(8)
    three[3:] = two[3:] | data[:-3] << np.uint32(16)
    places = np.empty((PREDICTORS, int(coded.sum())), np.int32)
    for k, context in enumerate([one, two, three, _words_so_far(data)]):
        spread = (context[coded] + np.uint32(k + 1)) * _ODD
        spread ^= spread >> np.uint32(15)
        places[k] = (spread * _MIX) >> np.uint32(32 - CONTEXT_BITS)
    return places, symbols[coded]


def pieces(parts: list[Part]) -> list[list[int]]:
    """Numbers of neighbouring parts that fit into one chunk."""
    groups: list[list[int]] = []
    size = CHUNK
    for i, part in enumerate(parts):
        own = BEFORE + part.symbols()
        if size + own > CHUNK:
            groups.append([])
            size = 0
        groups[-1].append(i)
        size += own
    return groups


def count_symbols(texts: list[bytes], counts: np.ndarray) -> None:
    """Add the texts to the tables ``counts[predictor, context * SYMBOLS + symbol]``."""
    parts = [part for text in texts for part in parts_of(text)]
    found = [contexts([parts[i] for i in group]) for group in pieces(parts)]
    symbols = np.concatenate([symbols for _, symbols in found])
    for k in range(PREDICTORS):
        places = np.concatenate([places[k] for places, _ in found])
        counts[k] += np.bincount(places * np.int32(SYMBOLS) + symbols, minlength=counts.shape[1])


def predictions(counts: np.ndarray) -> np.ndarray:
    """Tables of log-odds ``[predictor, context * 256 + node]`` in units of ``STEP``.

    A decision's counts are those of the symbols below it on either side. One
    that was never seen in a context says nothing.
    """
    sides = np.zeros((2, SYMBOLS, 256), np.float32)
    symbol = np.repeat(np.arange(SYMBOLS), _LENGTH)
    sides[_YES, symbol, _NODE] = 1
    made = np.empty((PREDICTORS, CONTEXTS * 256), np.int8)
    for k in range(PREDICTORS):
        no, yes = (counts[k].reshape(CONTEXTS, SYMBOLS).astype(np.float32) @ side + np.float32(0.4) for side in sides)
        made[k] = np.clip(np.rint(np.log(yes / no) / STEP), -127, 127).ravel()
    return made


class Mixer:
    """Weights of one text, refined block by block; a block may span several calls.

    There are two sets: the first for decisions that the word so far says
    nothing about, its sum with the second for the others.
    """

    def __init__(self):
        self.weights = np.zeros((2, PREDICTORS), np.float32)
        self.weights[0] = 1.4 / PREDICTORS
        self.errors = np.zeros((2, PREDICTORS), np.float32)
        self.block = self.seen = 0

    def cost(self, inputs: np.ndarray, yes: np.ndarray) -> float:
        """Natural-log cost of decisions given the predictors' log-odds."""
        total, at = 0.0, 0
        while at < len(yes):
            size = BLOCKS[min(self.block, len(BLOCKS) - 1)]
            part = slice(at, at + size - self.seen)
            x, side = inputs[:, part], 1 - 2 * yes[part].astype(np.float32)
            gate = (x[3] != 0).astype(np.float32)
            plain, known = self.weights @ x
            known *= gate
            plain += known
            plain *= side
            odds = np.exp(np.minimum(plain, np.float32(60), out=plain), out=plain)
            above = odds + 1
            wrong = odds / above
            wrong *= side
            total += float(np.log(above, out=above).sum(dtype=np.float64))
            at, self.seen = at + len(side), self.seen + len(side)
            self.errors[0] += x @ wrong
            self.errors[1] += x @ (wrong * gate)
            if self.seen == size:
                self.weights -= RATE / size * self.errors
                self.errors[:] = 0
                self.block, self.seen = self.block + 1, 0
        return total


def text_costs(texts: list[bytes], tables: np.ndarray) -> list[float]:
    """Bits that each text costs; the text's end is part of it."""
    parts, owner = [], []
    for i, text in enumerate(texts):
        own = parts_of(text)
        parts += own
        owner += [i] * len(own)
    mixers, costs = [None] * len(texts), [0.0] * len(texts)
    for group in pieces(parts):
        places, symbols = contexts([parts[i] for i in group])
        # Every index below is within bounds; "clip" spares numpy's own check and copy.
        lengths = _LENGTH.take(symbols, mode="clip")
        stops = np.cumsum(lengths)
        byte = np.repeat(np.arange(len(symbols)), lengths)
        step = (_START.take(symbols, mode="clip") - (stops - lengths)).take(byte, mode="clip")
        step += np.arange(len(byte))
        node, yes = _NODE.take(step, mode="clip"), _YES.take(step, mode="clip")
        inputs = np.empty((PREDICTORS, len(byte)), np.float32)
        for k, context in enumerate(places.astype(np.intp) * 256):
            cells = context.take(byte, mode="clip")
            cells += node
            np.multiply(tables[k].take(cells, mode="clip"), STEP, out=inputs[k])
        ends = stops[np.cumsum([parts[i].symbols() for i in group]) - 1]
        start = 0
        for i, end in zip(group, ends.tolist()):
            text = owner[i]
            mixers[text] = mixers[text] or Mixer()
            costs[text] += mixers[text].cost(inputs[:, start:end], yes[start:end]) / np.log(2)
            start = end
    return costs


def _gather(batches):
    """Counts of one task's training texts: tokens, and the predictors' tables."""
    tokens, tables = Counter(), np.zeros((PREDICTORS, CONTEXTS * SYMBOLS), np.int64)

    def counted():
        return pd.DataFrame({"token": list(tokens.keys()), "count": list(tokens.values()), "share": -1, "table": None})

    for batch in slices(batches, "content"):
        texts = [t.lower() for t in utf8(batch.column("content"))]
        count_symbols(texts, tables)
        for text in texts:
            tokens.update(text.split())
        tokens[END_TOKEN] += len(texts)
        if len(tokens) > HELD_TOKENS:
            yield pa.RecordBatch.from_pandas(counted(), _GATHERED, preserve_index=False)
            tokens.clear()
    yield pa.RecordBatch.from_pandas(counted(), _GATHERED, preserve_index=False)
    for k, table in enumerate(tables.reshape(SHARES, -1)):
        data = pd.DataFrame({"token": [None], "count": [0], "share": [k], "table": [zlib.compress(table.tobytes(), 1)]})
        yield pa.RecordBatch.from_pandas(data, _GATHERED, preserve_index=False)


_GATHERED = pa.schema({"token": pa.binary(), "count": pa.int64(), "share": pa.int32(), "table": pa.binary()})


def _add_tables(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum one share of the tables over all tasks, one at a time."""
    total = np.zeros(PREDICTORS * CONTEXTS * SYMBOLS // SHARES, np.int64)
    for batch in batches:
        for table in batch.column("table"):
            total += np.frombuffer(zlib.decompress(table.as_buffer()), np.int64)
    yield pa.RecordBatch.from_pydict({"share": pa.array([key[0].as_py()], pa.int32()), "table": [zlib.compress(total.tobytes(), 1)]})


def with_scores(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text by a model of the texts for which ``training`` holds.

    Returns ``key``, ``training``, ``n_bytes``, ``bits`` (what the text costs
    the mixing model), ``n_tokens``, ``n_known`` (tokens that training texts
    have), ``train_tokens``, ``train_vocabulary`` and ``token_score`` (log10
    probability by token counts with one added to each). Letters A-Z count as
    a-z; a text's end is a token. A null text is an empty one, a null
    ``training`` is false.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("content"), F.coalesce(training, F.lit(False)).alias("training"))
    gathered = checkpointed(
        source.where("training").select("content").mapInArrow(_gather, "token binary, count long, share int, table binary")
    )
    counts = checkpointed(gathered.where("share < 0").groupBy("token").agg(F.sum("count").alias("count")))
    size, vocabulary = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    summed = gathered.where("share >= 0").groupBy("share").applyInArrow(_add_tables, "share int, table binary")
    shares = np.zeros((SHARES, PREDICTORS * CONTEXTS * SYMBOLS // SHARES), np.int64)
    for row in summed.collect():
        shares[row["share"]] = np.frombuffer(zlib.decompress(row["table"]), np.int64)
    tables = shares.reshape(PREDICTORS, -1)
    frequent = counts.orderBy(F.desc("count"), "token").limit(FREQUENT_TOKENS).toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(
        (predictions(tables), dict(zip(frequent["token"].to_pylist(), frequent["count"].to_pylist())))
    )

    def score(batches):
        tables, known = shared.value
        logs = {token: float(np.log10(count + 1)) for token, count in known.items()}
        for batch in slices(batches, "content"):
            texts = [t.lower() for t in utf8(batch.column("content"))]
            made = {"n_bytes": list(map(len, texts)), "bits": text_costs(texts, tables)}
            rows = []
            for text in texts:
                words = Counter(text.split())
                words[END_TOKEN] += 1
                rare = [(w, n) for w, n in words.items() if w not in logs]
                total = sum(words.values())
                common = total - sum(n for _, n in rare)
                weight = sum(logs[w] * n for w, n in words.items() if w in logs)
                rows.append((total, common, weight, [{"token": w, "times": n} for w, n in rare]))
            n_tokens, n_frequent, frequent_log, rare = zip(*rows)
            made |= {"n_tokens": n_tokens, "n_frequent": n_frequent, "frequent_log": frequent_log}
            columns = [batch.column("key"), batch.column("training"), *(pa.array(v) for v in made.values())]
            columns.append(pa.array(rare, pa.list_(pa.struct({"token": pa.binary(), "times": pa.int64()}))))
            yield pa.RecordBatch.from_arrays(columns, names=["key", "training", *made, "rare"])

    kind = docs.schema[key].dataType.simpleString()
    scored = checkpointed(
        source.mapInArrow(
            score,
            f"key {kind}, training boolean, n_bytes long, bits double, n_tokens long, n_frequent long, "
            "frequent_log double, rare array<struct<token: binary, times: bigint>>",
        ).withColumn("row", F.monotonically_increasing_id())
    )
    # Tokens beyond the frequent ones; those without a count in training texts add log10(1) = 0.
    rare = scored.select("row", F.inline("rare")).join(counts, "token")
    found = rare.groupBy("row").agg(
        F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(F.col("count") + 1)).alias("rare_log")
    )
    none = F.lit(float(np.log10(size + vocabulary + 1)))
    return scored.drop("rare").join(found, "row", "left").select(
        F.col("key").alias(key),
        "training",
        "n_bytes",
        "bits",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(size).cast("long").alias("train_tokens"),
        F.lit(vocabulary).cast("long").alias("train_vocabulary"),
        (F.col("frequent_log") + F.coalesce("rare_log", F.lit(0.0)) - F.col("n_tokens") * none).alias("token_score"),
    )
