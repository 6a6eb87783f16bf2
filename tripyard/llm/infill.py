"""Fill-in-middle transformation of texts through indexable skip lists.

A text is a list of units (a word with the white space before it; white space
at the end is a unit of its own). The list has express lanes: every lane skips
over ``STEP`` links of the lane below, and each link carries how many units,
code points and bytes it spans. Going down the lanes by accumulated widths
reaches a cut at any rank in a few steps, and says exactly how many code points
and bytes stand before it, so no cut ever splits a word or a character.

Where the cuts lie, and in which order the parts are written, follows from a
digest of the seed and the document's key alone: the same on every run.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripyard.llm.batches import free_prefix, slices, utf8

SEED = 42
# Of a hundred texts, how many are rearranged; of a hundred of those, how many with the suffix first.
RATE = 50
SUFFIX_FIRST = 80
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
STEP = 16
FIELDS = "n_units long, form string, prefix_chars long, middle_chars long, output string"

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def unit_ends(text: bytes) -> np.ndarray:
    """Where each unit of a text ends, in bytes."""
    space = _SPACE[np.frombuffer(text, np.uint8)]
    if not len(space):
        return np.empty(0, np.int64)
    # A unit ends where a word does; what white space is left ends with the text.
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.append(ends, len(text))


class UnitList:
    """The units of a text as a skip list that finds places by rank."""

    def __init__(self, text: bytes, ends: np.ndarray):
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        # Bytes 10xxxxxx continue a code point.
        first = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
        lane = np.stack([np.ones(len(ends), np.int64), np.add.reduceat(first, starts, dtype=np.int64), ends - starts], 1)
        self.lanes = [lane]
        while len(lane) > STEP:
            lane = np.add.reduceat(lane, np.arange(0, len(lane), STEP))
            self.lanes.append(lane)

    def before(self, rank: int) -> tuple[int, int]:
        """Code points and bytes that stand before the unit at ``rank``."""
        units = chars = size = link = 0
        for lane in reversed(self.lanes):
            for width, points, length in lane[link : link + STEP].tolist():
                if units + width > rank:
                    break
                units, chars, size, link = units + width, chars + points, size + length, link + 1
            link *= STEP
        return chars, size


def rearrange(text: bytes, key: str, seed: int = SEED, rate: int = RATE, suffix_first: int = SUFFIX_FIRST) -> tuple:
    """``(units, form, code points of the prefix, of the middle, output)`` of one text."""
    ends = unit_ends(text)
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    one, other, chosen, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    n = len(ends)
    if not n or chosen % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    units = UnitList(text, ends)
    (a_chars, a), (b_chars, b) = sorted(units.before(draw % (n + 1)) for draw in (one, other))
    prefix, middle, suffix = PREFIX + text[:a], MIDDLE + text[a:b], SUFFIX + text[b:]
    if order % 100 < suffix_first:
        return n, "spm", a_chars, b_chars - a_chars, suffix + prefix + middle
    return n, "psm", a_chars, b_chars - a_chars, prefix + suffix + middle


def with_infill(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    seed: int = SEED,
    rate: int = RATE,
    suffix_first: int = SUFFIX_FIRST,
) -> DataFrame:
    """Add the struct ``infill``: number of units, form, lengths in code points and the output text.

    Form is ``psm`` or ``spm`` after the order of prefix, suffix and middle, or
    ``plain`` where the text stays as it is: texts left out by ``rate``, empty
    ones (null counts as empty) and those that contain a marker. A null key
    draws like an empty one; rows that share key and text get the same output.
    Other columns pass through, but for one named ``infill``.
    """
    docs = docs.drop("infill")
    drawn = free_prefix(docs) + "key"
    docs = docs.withColumn(drawn, F.coalesce(F.col(key).cast("string"), F.lit("")))
    fields = StructType.fromDDL(FIELDS)

    def run(batches):
        for batch in slices(batches, text):
            keys = batch.column(drawn).to_pylist()
            made = [rearrange(t, k, seed, rate, suffix_first) for t, k in zip(utf8(batch.column(text)), keys)]
            n, form, prefix, middle, output = zip(*made)
            columns = [
                pa.array(n, pa.int64()),
                pa.array(form, pa.string()),
                pa.array(prefix, pa.int64()),
                pa.array(middle, pa.int64()),
                pa.array(output, pa.binary()).cast(pa.string()),
            ]
            infill = pa.StructArray.from_arrays(columns, names=fields.names)
            yield pa.RecordBatch.from_arrays([*batch.columns, infill], names=[*batch.schema.names, "infill"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields]).add("infill", fields)).drop(drawn)


def restored(infill: str = "infill") -> Column:
    """The original text, rebuilt from output and form alone."""
    output, form = F.col(f"{infill}.output"), F.col(f"{infill}.form")
    parts = F.split(output, "<[PSM]>")
    psm = F.concat(parts[1], parts[3], parts[2])
    spm = F.concat(parts[2], parts[3], parts[1])
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
