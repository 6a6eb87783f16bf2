"""Removing long passages that stand anywhere earlier, by a distributed sort of suffixes.

A byte is removed if a string of ``length`` bytes that covers it also starts
earlier in the corpus. Sorting a suffix per byte would move the corpus a
hundred times over, so suffixes are taken at anchors: of the 32-byte strings in
each window the one with the smallest hash. Equal windows have equal anchors,
and neighbouring windows mostly share theirs. What one anchor's windows cover
is a segment.

1. Tasks send the hashes of their anchors to owners, packed and sorted; owners
   answer which occur more than once. Most of the corpus is done with here.
2. The other segments are range-partitioned by their suffixes' leading bytes.
   The splitters come from a sample, and suffixes with the same 32 leading
   bytes are never separated, so no match spans two buckets.
3. A bucket sorts its segments by multikey quicksort. Of equal segments the
   first stays; different ones under one anchor are compared window by window.
4. Where a passage of very many texts ends, each goes on differently. Segments
   of such frequent anchors are not sent: digests of their windows are, each to
   the bucket that the digest names, where the earliest of equal ones stays.

Texts are spread over blocks of bounded size by a hash. A segment that a block
holds many times leaves it once, so a passage in a third of all texts is one
row per block. The same holds for a window of a frequent anchor.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.batches import checkpointed, slices, utf8

LENGTH = 100
ANCHOR = 32
BLOCK_BYTES = 12 << 20
# An anchor that occurs more often has its windows spread over all buckets.
FREQUENT = 2000
# Windows that a bucket compares at once; those of one anchor are always compared together.
COMPARED = 50_000
# Texts are read in steps of so many windows; a window's anchor is told by the lower 24 bits.
STEP = 1 << 18
PLACE = np.uint64((1 << 24) - 1)
LAST = np.iinfo(np.int64).max
# A window of a frequent anchor: its digest and where it stands.
WINDOW = np.dtype([("high", "<u8"), ("low", "<u8"), ("place", "<i8"), ("number", "<u4"), ("start", "<u4")])


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the 32 bytes from each position on."""
    h = data.astype(np.uint64)
    for size in (1, 2, 4):
        h = h[:-size] | h[size:] << np.uint64(8 * size)
    for size, odd in ((8, 0x9E3779B97F4A7C15), (16, 0xC2B2AE3D27D4EB4F)):
        h = h * np.uint64(odd)
        h ^= h >> np.uint64(29)
        h = h[:-size] * np.uint64(3) + h[size:]
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def segments(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A text's anchors: hash, place, and the first and last start of a window that has each."""
    found = []
    for start in range(0, len(text) - length + 1, STEP):
        data = np.frombuffer(text, np.uint8, min(len(text) - start, STEP + length - 1), start)
        hashes = anchor_hashes(data)
        least = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64)
        span, size = length - ANCHOR + 1, 1
        while 2 * size <= span:
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        least = np.minimum(least[: len(data) - length + 1], least[span - size :])
        at = (least & PLACE).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        last = np.append(first[1:], len(at)) - 1
        found.append((hashes[at[first]], at[first] + start, first + start, last + start))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)


def multikey_order(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows of words; returns the order and, in it, a number per distinct row.

    Quicksort by the first word splits the rows into runs of equal words. Only
    within runs of two or more does the next word count.
    """
    order = np.argsort(rows[:, 0], kind="stable")
    run = np.cumsum(np.diff(rows[order, 0], prepend=rows[order[:1], 0]) != 0)
    for k in range(1, rows.shape[1]):
        sizes = np.bincount(run)
        open_rows = np.flatnonzero(sizes[run] > 1)
        if not len(open_rows):
            break
        part = order[open_rows]
        inner = np.lexsort((rows[part, k], run[open_rows]))
        order[open_rows] = part[inner]
        new = np.diff(run, prepend=run[:1]) != 0
        words = rows[order, k]
        same_run = np.zeros(len(order), bool)
        same_run[open_rows] = True
        new[1:] |= (words[1:] != words[:-1]) & same_run[1:] & same_run[:-1]
        run = np.cumsum(new)
    return order, run


def _words(strings: np.ndarray) -> np.ndarray:
    """Rows of bytes as rows of big-endian words, which sort as the bytes do."""
    padded = np.zeros((len(strings), -(-strings.shape[1] // 8) * 8), np.uint8)
    padded[:, : strings.shape[1]] = strings
    return padded.view(">u8").astype(np.uint64)


def _first_of(run: np.ndarray, order: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each element whether it comes first, by ``places``, among those of its run."""
    label = np.empty(len(order), np.int64)
    label[order] = run
    by_place = np.lexsort((*places.T[::-1], label))
    first = np.zeros(len(order), bool)
    first[by_place[np.flatnonzero(np.diff(label[by_place], prepend=-1))]] = True
    return first


def repeated_windows(texts: list[bytes], before: np.ndarray, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``(segment, start in it)`` of windows that stand earlier in another segment or place.

    ``places`` orders the segments: its last column is the start in the text.
    """
    if not texts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    starts = np.cumsum(sizes) - sizes
    whole = np.zeros((len(texts), sizes.max() + 8), np.uint8)
    whole[:, :-8][np.arange(sizes.max()) < sizes[:, None]] = data
    whole[:, -8:] = np.stack([sizes, before], 1).astype(">u4").view(np.uint8).reshape(-1, 8)
    order, run = multikey_order(_words(whole))
    first = _first_of(run, order, places)
    counts = sizes - length + 1
    copies = np.flatnonzero(~first)
    # Segments that are the first of their kind meet the others with the same anchor.
    own = np.flatnonzero(first)
    leads = np.lib.stride_tricks.sliding_window_view(data, ANCHOR)[(starts + before)[own]]
    lead_order, lead_run = multikey_order(_words(leads))
    several = np.bincount(lead_run)[lead_run] > 1
    groups, runs = own[lead_order[several]], lead_run[several]
    found = [(np.repeat(copies, counts[copies]), _inside(counts[copies]))]
    # Bounded steps that never cut through the segments of one anchor.
    cuts = np.flatnonzero(np.diff(runs, prepend=-1)) if len(runs) else np.zeros(0, np.int64)
    step = np.cumsum(counts[groups])[cuts] // COMPARED if len(cuts) else cuts
    strings = np.lib.stride_tricks.sliding_window_view(data, length)
    for a, b in _spans_of(step, cuts, len(groups)):
        part = groups[a:b]
        segment, inside = np.repeat(part, counts[part]), _inside(counts[part])
        own_order, own_run = multikey_order(_words(strings[starts[segment] + inside]))
        where = places[segment].copy()
        where[:, -1] += inside
        again = ~_first_of(own_run, own_order, where)
        found.append((segment[again], inside[again]))
    return tuple(map(np.concatenate, zip(*found)))


def _inside(counts: np.ndarray) -> np.ndarray:
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _spans_of(step: np.ndarray, cuts: np.ndarray, end: int) -> list[tuple[int, int]]:
    edges = cuts[np.flatnonzero(np.diff(step, prepend=-1))].tolist()
    return list(zip(edges, [*edges[1:], end]))


def _send(owners: int, length: int):
    """The anchor hashes of a task's texts, by owner, with the blocks that have them.

    Rows of owner -1 are a sample of leading bytes: those of the smallest hashes.
    """
    schema = pa.schema({"owner": pa.int64(), "hashes": pa.binary(), "blocks": pa.binary(), "rank": pa.int64()})

    def run(batches):
        for batch in slices(batches, "content"):
            hashes, blocks, leads = [], [], []
            for text, block in zip(utf8(batch.column("content")), batch.column("block").to_pylist()):
                own, at, _, _ = segments(text, length)
                hashes.append(own)
                blocks.append(np.full(len(own), block, np.uint32))
                for k in np.argsort(own)[:2].tolist():
                    leads.append((int(own[k] >> np.uint64(1)), text[at[k] : at[k] + ANCHOR]))
            every, where = np.concatenate(hashes), np.concatenate(blocks)
            order = np.argsort(every)
            every, where = every[order], where[order]
            cuts = np.searchsorted(every >> np.uint64(32), np.arange(owners + 1) * (1 << 32) // owners)
            used = [k for k in range(owners) if cuts[k] < cuts[k + 1]]
            sample = sorted(leads)[:16]
            rows = {
                "owner": [*used, *[-1] * len(sample)],
                "hashes": [every[cuts[k] : cuts[k + 1]].tobytes() for k in used] + [lead for _, lead in sample],
                "blocks": [where[cuts[k] : cuts[k + 1]].tobytes() for k in used] + [b""] * len(sample),
                "rank": [*[0] * len(used), *[rank for rank, _ in sample]],
            }
            yield pa.RecordBatch.from_pydict(rows, schema)

    return run


def _answer(frequent: int):
    """An owner tells every block which of its anchors occur more than once, and which more than ``frequent`` times."""

    def run(sent: pd.DataFrame) -> pd.DataFrame:
        hashes = np.concatenate([np.frombuffer(x, np.uint64) for x in sent["hashes"]])
        blocks = np.concatenate([np.frombuffer(x, np.uint32) for x in sent["blocks"]])
        order = np.lexsort((hashes, blocks)) if len(hashes) else np.zeros(0, np.int64)
        _, where, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        order = order[counts[where[order]] > 1]
        often = counts[where[order]] > frequent
        blocks, hashes = blocks[order], hashes[order]
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(blocks) != 0) | (np.diff(hashes) != 0)
        blocks, hashes, often = blocks[new], hashes[new], often[new]
        each, cuts = np.unique(blocks, return_index=True)
        parts = [slice(a, b) for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(blocks)])]
        return pd.DataFrame(
            {
                "block": each.astype(np.int64),
                "hashes": [hashes[p].tobytes() for p in parts],
                "frequent": [hashes[p][often[p]].tobytes() for p in parts],
            }
        )

    return run


def _numbered(own: pd.DataFrame) -> pd.DataFrame:
    """A block's texts in corpus order; rows that share a key are ordered by their text."""
    own = own.assign(content=[x or b"" for x in own["content"]])
    return own.sort_values(["place", "content"], kind="stable", ignore_index=True)


def _hashes_in(column: pd.Series) -> np.ndarray:
    return np.unique(np.concatenate([np.frombuffer(x, np.uint64) for x in column] or [np.zeros(0, np.uint64)]))


def _first_windows(windows: np.ndarray, *before: np.ndarray) -> np.ndarray:
    """Which windows come first among those with the same digest; ``before`` orders equal places."""
    order = np.lexsort((windows["start"], windows["number"], *before, windows["place"], windows["low"], windows["high"]))
    high, low = windows["high"][order], windows["low"][order]
    new = np.ones(len(order), bool)
    new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    first = np.zeros(len(order), bool)
    first[order[new]] = True
    return first


def _joined(texts: np.ndarray, starts: np.ndarray, stops: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of bytes as ``(text, start, stop)``, those of one text that touch as one; ``texts`` has a row per span."""
    order = np.lexsort((starts, *texts.T[::-1]))
    texts, starts, stops = texts[order], starts[order], stops[order]
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(texts, axis=0) != 0).any(axis=1) | (np.diff(starts) > length)
    first = np.flatnonzero(new)
    return texts[first], starts[first], np.maximum.reduceat(stops, first) if len(first) else stops


def _candidates(splitters: list[bytes], length: int):
    """Segments of a block's texts whose anchors occur more than once, each distinct one once.

    Of frequent anchors, the windows: a row has all those for one bucket, and start -1.
    """
    edges = np.array(splitters, f"S{ANCHOR}")
    buckets = len(edges) + 1

    def run(own: pd.DataFrame, repeated: pd.DataFrame) -> pd.DataFrame:
        own = _numbered(own)
        known, frequent = _hashes_in(repeated["hashes"]), _hashes_in(repeated["frequent"])
        rows, seen = [], set()
        digests, runs = bytearray(), []
        for number, (place, block, text) in enumerate(zip(own["place"], own["block"], own["content"])):
            hashes, at, first, last = segments(text, length)
            place_in = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
            due = np.flatnonzero(known[place_in] == hashes) if len(known) else np.zeros(0, np.int64)
            often = np.isin(hashes[due], frequent)
            covered = None
            for a, b, c, spread in zip(at[due].tolist(), first[due].tolist(), last[due].tolist(), often.tolist()):
                part = text[b : c + length]
                name = (a - b, part)
                if name in seen:  # earlier in this block: all its windows are repeats
                    if covered and b <= covered[4] + covered[5] + length:
                        covered[5] = c - covered[4]
                    else:
                        covered = [-1, place, block, number, b, c - b, None]
                        rows.append(covered)
                    continue
                seen.add(name)
                if spread:
                    for k in range(c - b + 1):
                        digests += blake2b(part[k : k + length], digest_size=16).digest()
                    runs.append((place, number, b, c - b + 1))
                else:
                    rows.append((0, place, block, number, b, a - b, part))
        if runs:
            windows, again = _windows(digests, runs, length)
            block = own["block"].iloc[0]
            rows += [(-1, LAST, block, number, start, last, None) for number, start, last in again]
        made = pd.DataFrame(rows, columns=["bucket", "place", "block", "number", "start", "before", "part"])
        fresh = made["bucket"] == 0
        leads = np.array([p[b : b + ANCHOR] for p, b in zip(made.loc[fresh, "part"], made.loc[fresh, "before"])], f"S{ANCHOR}")
        made.loc[fresh, "bucket"] = np.searchsorted(edges, leads, "right")
        # Repeats that are known already are spread evenly.
        made.loc[~fresh, "bucket"] = made.loc[~fresh, "number"] % buckets
        if runs:
            bucket = (windows["high"] % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            each, cuts = np.unique(bucket[order], return_index=True)
            packed = [(k, 0, block, 0, -1, 0, windows[p].tobytes()) for k, p in zip(each.tolist(), np.split(order, cuts[1:]))]
            made = pd.concat([made, pd.DataFrame(packed, columns=made.columns)], ignore_index=True)
        return made

    return run


def _windows(digests: bytearray, runs: list[tuple[int, int, int, int]], length: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """A block's windows, each distinct one where it stands first, and ``(text, first start, further starts)`` of the others.

    ``runs`` are neighbouring windows: place and number of their text, first start, count.
    """
    place, number, start, counts = (np.array(column, np.int64) for column in zip(*runs))
    windows = np.empty(len(digests) // 16, WINDOW)
    windows["high"], windows["low"] = np.frombuffer(digests, "<u8").reshape(-1, 2).T
    windows["place"], windows["number"] = np.repeat(place, counts), np.repeat(number, counts)
    windows["start"] = np.repeat(start, counts) + _inside(counts)
    first = _first_windows(windows)
    starts = windows["start"][~first].astype(np.int64)
    texts, starts, stops = _joined(windows["number"][~first].astype(np.int64)[:, None], starts, starts + length, length)
    return windows[first], list(zip(texts[:, 0].tolist(), starts.tolist(), (stops - starts - length).tolist()))


def _compare(length: int):
    """Find a bucket's repeats; returns removed spans of bytes per text."""

    def run(batches):
        frames = list(batches)
        rows = pd.concat(frames, ignore_index=True) if frames else None
        if rows is None or rows.empty:
            return
        done, packed = rows["part"].isna(), rows["start"] < 0
        old, spread, rows = rows[done], rows[packed], rows[~done & ~packed].reset_index(drop=True)
        places = rows[["place", "block", "number", "start"]].to_numpy(np.int64)
        segment, inside = repeated_windows(rows["part"].tolist(), rows["before"].to_numpy(np.int64), places, length)
        parts = [np.frombuffer(x, WINDOW) for x in spread["part"]]
        windows = np.concatenate(parts or [np.zeros(0, WINDOW)])
        blocks = np.repeat(spread["block"].to_numpy(np.int64), [len(x) for x in parts])
        later = ~_first_windows(windows, blocks)
        texts = [places[segment][:, 1:3], old[["block", "number"]].to_numpy(np.int64)]
        texts.append(np.stack([blocks[later], windows["number"][later].astype(np.int64)], 1))
        starts = [places[segment][:, 3] + inside, old["start"].to_numpy(np.int64), windows["start"][later].astype(np.int64)]
        stops = np.concatenate([starts[0], (old["start"] + old["before"]).to_numpy(np.int64), starts[2]]) + length
        texts, starts, stops = _joined(np.concatenate(texts), np.concatenate(starts), stops, length)
        yield pd.DataFrame({"block": texts[:, 0], "number": texts[:, 1], "start": starts, "stop": stops})

    return run


def _cut(own: pd.DataFrame, spans: pd.DataFrame) -> pd.DataFrame:
    """Take the spans out of a block's texts."""
    own = _numbered(own)
    by_text = {number: part[["start", "stop"]].to_numpy() for number, part in spans.groupby("number")}
    rows = []
    for number, (key, text) in enumerate(zip(own["place"], own["content"])):
        at, kept, removed = 0, [], []
        for start, stop in sorted(by_text.get(number, np.zeros((0, 2), np.int64)).tolist()):
            if removed and start <= removed[-1]["stop"]:
                removed[-1]["stop"] = max(stop, removed[-1]["stop"])
            else:
                removed.append({"start": start, "stop": stop})
        for span in removed:
            kept.append(text[at : span["start"]])
            at = span["stop"]
        kept.append(text[at:])
        rows.append((key, len(text), removed, b"".join(kept)))
    return pd.DataFrame(rows, columns=["place", "n_bytes", "removed", "kept"])


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Every text without the bytes that a string of ``length`` bytes standing earlier covers.

    Returns ``key``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes
    (which may cut a character). Earlier means a smaller key, or an earlier
    start in the same text; matches never cross texts, and what counts is the
    input, not what is left of it. ``key`` is a whole number; null keys come
    last and rows that share a key in the order of their texts. A null text is
    empty. ``length`` is at least 40.
    """
    # Null keys take the largest number, so that pandas keeps the column as whole numbers.
    place = F.coalesce(F.col(key).cast("long"), F.lit(LAST)).alias("place")
    source = docs.select(place, F.col(text).cast("binary").alias("content"))
    total = source.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    source = source.withColumn("block", F.pmod(F.xxhash64("place", "content"), F.lit(blocks)))
    sent = checkpointed(
        source.select("block", "content").mapInArrow(_send(blocks, length), "owner long, hashes binary, blocks binary, rank long")
    )
    sample = sent.where("owner < 0").orderBy("rank", "hashes").limit(100 * blocks).select("hashes").collect()
    leads = sorted(bytes(r["hashes"]) for r in sample)
    splitters = sorted({leads[len(leads) * k // blocks] for k in range(1, blocks)}) if leads else []
    repeated = sent.where("owner >= 0").groupBy("owner").applyInPandas(
        _answer(FREQUENT), "block long, hashes binary, frequent binary"
    )
    candidates = (
        source.groupBy("block")
        .cogroup(repeated.groupBy("block"))
        .applyInPandas(
            _candidates(splitters, length),
            "bucket int, place long, block long, number long, start long, before long, part binary",
        )
    )
    spans = candidates.repartitionById(len(splitters) + 1, "bucket").mapInPandas(
        _compare(length), "block long, number long, start long, stop long"
    )
    cut = source.groupBy("block").cogroup(spans.groupBy("block")).applyInPandas(
        _cut, "place long, n_bytes long, removed array<struct<start: bigint, stop: bigint>>, kept binary"
    )
    return cut.select(F.nullif("place", F.lit(LAST)).alias(key), "n_bytes", "removed", "kept")
