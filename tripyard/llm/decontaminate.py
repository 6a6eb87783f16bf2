"""Benchmark passages in training texts, found through suffix arrays.

The training texts are cut into shards. In a shard, the word positions at which
a match could start (their first words occur in this order in the benchmark)
are sorted by the words that follow: a sparse suffix array. Every suffix of
every benchmark item is looked up in it by binary search; the range it falls
into holds all places where its next words stand verbatim.

The benchmark is the stated query set. It is read in blocks of bounded size;
the texts pass the blocks one after the other, so neither side has to fit into
memory as a whole and no row is moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.batches import free_prefix, map_texts

WINDOW = 10
BLOCK_WORDS = 2_000_000
# Words compared before sorting: positions whose first words are not in the benchmark are left out.
LEAD = 3

# ASCII letters in lower case, digits and all bytes above ASCII stay; the rest separates words.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    """A text's words: runs of ASCII letters and digits and of all other characters beyond ASCII."""
    return text.translate(_FOLD).split()


class QueryBlock:
    """Benchmark items with all their windows, ready to be looked up."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.items = [item for item, _ in items]
        self.numbers: dict[bytes, int] = {}
        keys, owner, places = [], [], []
        for i, (_, words) in enumerate(items):
            own = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words]
            for start in range(max(1, len(own) - window + 1)):
                part = own[start : start + window]
                keys.append(part + [0] * (window - len(part)))
                owner.append(i)
                places.append(start)
        self.keys = np.array(keys, np.int64).reshape(-1, window)
        self.owner, self.places = np.array(owner, np.int64), np.array(places, np.int64)
        self.lengths = (self.keys > 0).sum(axis=1)
        self.leads = np.unique(self._lead(self.keys[:, :LEAD]))
        self.short = np.unique(self.keys[self.lengths < LEAD, 0])

    def _lead(self, first: np.ndarray) -> np.ndarray:
        base, code = np.int64(len(self.numbers) + 1), np.zeros(len(first), np.int64)
        for k in range(first.shape[1]):
            code = code * base + first[:, k]
        return code

    def starts(self, numbers: np.ndarray) -> np.ndarray:
        """Positions at which a window may start; ``numbers`` ends with enough zeros."""
        at = np.flatnonzero(numbers[: len(numbers) - self.window])
        codes = self._lead(np.stack([numbers[at + k] for k in range(min(LEAD, self.window))], 1))
        return at[np.isin(codes, self.leads) | np.isin(numbers[at], self.short)]

    def find(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(window, position)`` of every place in a shard where a window's words stand."""
        at = self.starts(numbers)
        rows = np.stack([numbers[at + k] for k in range(self.window)], 1)
        # Big-endian words compare as bytes do, so a suffix is one fixed-length key.
        suffixes = _as_keys(rows)
        order = np.argsort(suffixes, kind="stable")
        suffixes, at = suffixes[order], at[order]
        low = np.searchsorted(suffixes, _as_keys(self.keys), "left")
        ahead = self.keys.copy()
        ahead[np.arange(self.window) >= self.lengths[:, None]] = (1 << 31) - 1
        high = np.searchsorted(suffixes, _as_keys(ahead), "right")
        counts = high - low
        window = np.repeat(np.arange(len(counts)), counts)
        inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return window, at[np.repeat(low, counts) + inside]


def _as_keys(rows: np.ndarray) -> np.ndarray:
    wide = np.ascontiguousarray(rows.astype(">u4"))
    return wide.view(f"S{4 * rows.shape[1]}").ravel() if len(wide) else np.empty(0, f"S{4 * rows.shape[1]}")


def blocks(benchmark: DataFrame, key: str, text: str, window: int, block_words: int) -> Iterator[QueryBlock]:
    """The benchmark's items with words, a bounded number of words at a time; one empty block if none."""
    held, size, blocks_made = [], 0, 0
    for item, content in benchmark.select(F.col(key).cast("string"), text).toLocalIterator():
        words = words_of((content or "").encode("utf-8"))
        if words:
            if held and size + len(words) > block_words:
                yield QueryBlock(held, window)
                held, size, blocks_made = [], 0, blocks_made + 1
            held.append((item or "", words))
            size += len(words)
    if held or not blocks_made:
        yield QueryBlock(held, window)


def _spans(hit: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0, append=0))
    return [{"first": a, "last": b - 1} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]


def _search(shared, name: str):
    """Look one block up in a slice of texts, which is one shard."""

    def compute(texts):
        block: QueryBlock = shared.value
        get, shards, offsets = block.numbers.get, [], [0]
        for text in texts:
            words = words_of(text)
            shards.append(np.fromiter(map(get, words, repeat(0)), np.int64, len(words)))
            # A zero stands between texts, so no match crosses them.
            offsets.append(offsets[-1] + len(words) + 1)
        numbers = np.zeros(offsets[-1] + block.window + LEAD, np.int64)
        for start, own in zip(offsets, shards):
            numbers[start : start + len(own)] = own
        window, at = block.find(numbers)
        marks = np.zeros(len(numbers) + 1, np.int64)
        np.add.at(marks, at, 1)
        np.add.at(marks, at + block.lengths[window], -1)
        hit = np.cumsum(marks) > 0
        doc = np.searchsorted(offsets, at, "right") - 1
        longest = _longest(block, window, at, doc, offsets)
        items: dict[int, set[str]] = {}
        for d, i in np.unique(np.stack([doc, block.owner[window]], 1), axis=0).tolist():
            items.setdefault(d, set()).add(block.items[i])
        made = [
            {
                "n_words": len(own),
                "spans": _spans(hit[start : start + len(own)]) if i in items else [],
                "items": sorted(items.get(i, ())),
                "longest": longest.get(i),
            }
            for i, (start, own) in enumerate(zip(offsets, shards))
        ]
        return {name: pa.array(made, _arrow_type())}

    return compute


def _longest(block, window, at, doc, offsets) -> dict[int, dict]:
    """Per text its longest verbatim match: windows in a row of one item, at places in a row."""
    if not len(at):
        return {}
    item, place = block.owner[window], block.places[window]
    order = np.lexsort((at, at - place, item))
    item, place, at, doc, size = item[order], place[order], at[order], doc[order], block.lengths[window][order]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(place) != 1) | (np.diff(item) != 0) | (np.diff(doc) != 0)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    length = at[last] - at[first] + size[last]
    found = {}
    for k in np.lexsort((at[first], -length)).tolist():
        f = first[k]
        found.setdefault(
            int(doc[f]),
            {
                "item": block.items[item[f]],
                "item_word": int(place[f]),
                "word": int(at[f] - offsets[doc[f]]),
                "words": int(length[k]),
            },
        )
    return found


MATCHES = (
    "struct<n_words: bigint, spans: array<struct<first: bigint, last: bigint>>, items: array<string>, "
    "longest: struct<item: string, item_word: bigint, word: bigint, words: bigint>>"
)


def _arrow_type() -> pa.DataType:
    number = pa.int64()
    return pa.struct(
        {
            "n_words": number,
            "spans": pa.list_(pa.struct({"first": number, "last": number})),
            "items": pa.list_(pa.string()),
            "longest": pa.struct({"item": pa.string(), "item_word": number, "word": number, "words": number}),
        }
    )


# Joins spans that touch; only needed where several blocks found some.
_JOIN_SPANS = """aggregate({spans}, cast(array() as array<struct<first: bigint, last: bigint>>), (done, s) ->
    if(size(done) > 0 and s.first <= element_at(done, -1).last + 1,
       concat(slice(done, 1, size(done) - 1), array(named_struct('first', element_at(done, -1).first,
              'last', greatest(element_at(done, -1).last, s.last)))),
       concat(done, array(s))))"""


def _combined(columns: list[str]) -> Column:
    if len(columns) == 1:
        return F.col(columns[0])

    def each(field: str) -> str:
        return ", ".join(f"`{c}`.{field}" for c in columns)

    return F.struct(
        F.col(columns[0])["n_words"].alias("n_words"),
        F.expr(_JOIN_SPANS.format(spans=f"array_sort(concat({each('spans')}))")).alias("spans"),
        F.expr(f"array_sort(array_distinct(concat({each('items')})))").alias("items"),
        F.expr(
            f"get(array_sort(filter(array({each('longest')}), m -> m is not null), "
            "(a, b) -> cast(sign(b.words - a.words) as int)), 0)"
        ).alias("longest"),
    )


def with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    name: str = "matches",
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Add what of the benchmark stands verbatim in each text; all rows and columns stay.

    ``matches`` holds ``n_words``, the matched ``spans`` of words, the ``items``
    found and the ``longest`` match with its places. A match is ``window`` words
    in a row, or a whole item if it is shorter. Items without words match
    nothing; a null text has no words.
    """
    context, found, columns = docs.sparkSession.sparkContext, docs, []
    for block in blocks(benchmark, item, item_text, window, block_words):
        columns.append(f"{free_prefix(docs)}{name}_{len(columns)}")
        search = _search(context.broadcast(block), columns[-1])
        found = map_texts(found, text, search, f"`{columns[-1]}` {MATCHES}")
    return found.withColumn(name, _combined(columns)).drop(*columns)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents in which no benchmark passage stands, all columns kept."""
    matches = free_prefix(docs) + "matches"
    found = with_matches(docs, benchmark, text, name=matches, **options)
    return found.where(F.size(f"{matches}.items") == 0).drop(matches)
