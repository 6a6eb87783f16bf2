"""Byte-level BPE encoding and decoding by prefix dynamic programming.

Byte-pair encoding of every prefix of a byte string ends in one token, and that
token alone fixes the rest: what precedes it is the encoding of the shorter
prefix. So the encoder stores one last token per prefix. A token may end a
prefix when the token before it would stay apart from it, which the ranks of
their merges decide. Appending bytes extends the list; after an edit only the
prefixes near it are computed again.

``encode`` adds the ids of each text and ``decode`` turns ids back into bytes.
The vocabulary is a file of ranks (one base64 token and its rank per line). It
is read where the job starts and sent to the tasks, so executors need no copy.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.batches import map_texts

# The published split pattern of the rank files: each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NEVER = 1 << 60
# Distinct pieces kept per task; a full cache is emptied, which changes no result.
CACHED_PIECES = 400_000


def read_ranks(path: str) -> bytes:
    """The rank file's bytes, read where the job starts."""
    with open(path, "rb") as file:
        return file.read()


def ranks_in(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The named rank file of a vocabulary folder (default: ``TOKENIZER_DIR``)."""
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


class PrefixEncoder:
    """Encodes byte strings under one vocabulary.

    A *state* is the list of last tokens: ``state[i]`` ends the encoding of the
    first ``i + 1`` bytes.
    """

    def __init__(self, rank_file: bytes):
        self.ranks = {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token
        }
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.parts: dict[int, tuple[int, int]] = {}
        automaton = ahocorasick.Automaton()
        for rank, token in sorted(self.tokens.items()):
            parts = self._merge_down(token, rank)
            if len(token) > 1:
                if len(parts) != 2:  # no sequence of merges makes this token
                    continue
                self.parts[rank] = (parts[0], parts[1])
            automaton.add_word(token.decode("latin-1"), (len(token), rank))
        automaton.make_automaton()
        self.automaton = automaton
        self.longest = max(map(len, self.ranks))
        self._apart: dict[int, bool] = {}

    def _merge_down(self, token: bytes, below: int) -> list[int]:
        """Merge a token's bytes by the ranks under its own."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def apart(self, left: int, right: int) -> bool:
        """Whether two tokens in a row stay two tokens.

        Merges happen in order of rank, equal ranks from left to right. Going
        back in time from the two tokens, the later merge is undone first; at
        each moment the two pieces that touch must not have merged before one
        of them went into a longer piece.
        """
        key, answer = left << 32 | right, True
        left_until = right_until = NEVER
        while True:
            joint = self.ranks.get(self.tokens[left] + self.tokens[right])
            if joint is not None and joint < left_until and joint <= right_until:
                answer = False
                break
            if left in self.parts and (left > right or right not in self.parts):
                left_until, left = left, self.parts[left][1]
            elif right in self.parts:
                right_until, right = right, self.parts[right][0]
            else:
                break
        if len(self._apart) > CACHED_PIECES:
            self._apart.clear()
        self._apart[key] = answer
        return answer

    def extend(self, data: bytes, state: list[int] | None = None) -> list[int]:
        """The state of ``data``, given the state of one of its prefixes."""
        state = list(state or ())
        done = len(state)
        start = max(0, done - self.longest)
        known, put = self._apart.get, state.append
        # Matches come in order of their ends, the longest first.
        for end, match in self.automaton.iter(data[start:].decode("latin-1")):
            if end + start == done:
                length, token = match
                before = done - length
                if before >= 0:
                    apart = known(state[before] << 32 | token)
                    if apart is None:
                        apart = self.apart(state[before], token)
                    if not apart:
                        continue
                elif before < -1:
                    continue
                put(token)
                done += 1
        if done < len(data):
            raise ValueError("the vocabulary does not cover every byte")
        return state

    def edit(self, data: bytes, state: list[int], start: int, stop: int, new: bytes) -> tuple[bytes, list[int]]:
        """Replace ``data[start:stop]`` by ``new``; returns the new bytes and their state.

        Once as many last tokens in a row as the longest token has bytes are
        what they were before the edit, all later ones are too.
        """
        changed = data[:start] + new + data[stop:]
        fresh, shift = state[:start], len(changed) - len(data)
        while len(fresh) < len(changed):
            ahead = min(len(changed), len(fresh) + 4 * self.longest)
            fresh = self.extend(changed[:ahead], fresh)
            tail = ahead - self.longest
            if tail - self.longest >= start + len(new) and fresh[tail:] == state[tail - shift : ahead - shift]:
                return changed, fresh + state[ahead - shift :]
        return changed, fresh

    def ids(self, data: bytes, state: Sequence[int] | None = None) -> list[int]:
        """The tokens of ``data``, read backwards from the last prefix."""
        state = self.extend(data) if state is None else state
        found, at = [], len(state)
        while at:
            found.append(state[at - 1])
            at -= len(self.tokens[state[at - 1]])
        return found[::-1]


@lru_cache(maxsize=2)
def _encoder(rank_file: bytes) -> PrefixEncoder:
    return PrefixEncoder(rank_file)


@lru_cache(maxsize=2)
def _pieces(rank_file: bytes) -> dict[str, tuple[int, ...]]:
    return {}


def encode(
    docs: DataFrame, rank_file: bytes, text: str = "text", ids: str = "ids", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add the token ids of each whole text as ``ids array<int>``.

    Every match of ``pattern`` is encoded by itself; no special tokens. A null
    or empty text has no ids. All other columns pass through and every row
    stays. The work is one pass without a shuffle.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(rank_file)

    def compute(texts):
        encoder, known, find = _encoder(ranks.value), _pieces(ranks.value), regex.compile(pattern).findall
        values, offsets = [], [0]
        for data in texts:
            pieces = find(data.decode("utf-8"))
            for piece in set(pieces).difference(known):
                if len(known) > CACHED_PIECES:
                    break
                known[piece] = tuple(encoder.ids(piece.encode("utf-8")))
            if len(known) > CACHED_PIECES:
                known.clear()
                own = {piece: tuple(encoder.ids(piece.encode("utf-8"))) for piece in set(pieces)}
            else:
                own = known
            found = np.fromiter(chain.from_iterable(map(own.__getitem__, pieces)), np.int32)
            values.append(found)
            offsets.append(offsets[-1] + len(found))
        flat = pa.array(np.concatenate(values) if values else np.empty(0, np.int32))
        return {ids: pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)}

    return map_texts(docs, text, compute, f"`{ids}` array<int>")


def decode(encoded: DataFrame, rank_file: bytes, ids: str = "ids", data: str = "decoded") -> DataFrame:
    """Add the bytes of each row's ids as ``decoded binary`` (no ids or null: empty)."""
    from pyspark.sql.types import BinaryType, StructField, StructType

    ranks = encoded.sparkSession.sparkContext.broadcast(rank_file)

    def run(batches):
        tokens = _encoder(ranks.value).tokens
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                column = part.column(ids)
                flat = column.flatten().to_numpy(zero_copy_only=False).tolist()
                made, at = [], 0
                for length in column.value_lengths().fill_null(0).to_pylist():
                    made.append(b"".join(map(tokens.__getitem__, flat[at : at + length])))
                    at += length
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(made, pa.binary())], names=[*part.schema.names, data]
                )

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField(data, BinaryType())]))


def round_trip_digests(docs: DataFrame, rank_file: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per text the number of tokens and digests of its ids and of the decoded bytes."""
    coded = decode(encode(docs.select(key, text), rank_file, text).drop(text), rank_file)
    return coded.select(
        key,
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
