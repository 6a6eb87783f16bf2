"""Documents that share most of their word shingles: an exact Jaccard join with signature trees.

1. A document whose shingles do not occur in other documents to the extent that
   the similarity asks for has no partner. Tasks send their shingle hashes,
   packed, to owners of hash ranges, which answer how many of each document's
   shingles others have as well. About one document in ten is left.
2. Of those, documents that could be similar share one of their rarest shingles
   (a set has so few others that similar sets cannot miss it). What is connected
   through such shingles makes a neighbourhood; no link leaves it.
3. A neighbourhood is packed into blocks of bounded size. Over the sets of a
   block stands a signature tree: each node holds the OR of its sets' token
   bitmaps and the range of their sizes. Two trees are descended together,
   leaving out pairs of nodes whose sets cannot overlap enough; sets that
   remain are compared exactly. A block meets itself and the neighbourhood's
   first block; after that only blocks that are not connected yet meet.

Shingles and sets are known by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripyard.llm.batches import checkpointed, slices, small_side, utf8
from tripyard.llm.components import components

SHINGLE_WORDS = 5
# Sets link if their intersection has this share of their union, in hundredths.
SIMILARITY = 80
# Hashes that a task gathers before it sends them, and that an owner gets, about.
SENT_HASHES = 500_000
OWNED_BYTES = 16 << 20
# A block of a neighbourhood holds at most so many sets, and hashes unless one set alone has more.
BLOCK_SETS = 512
BLOCK_HASHES = 500_000
FANOUT = 8
# Words of bitmaps that are compared at once.
COMPARED_WORDS = 1 << 20
# Distinct words whose hashes a task keeps.
KNOWN_WORDS = 200_000

_ODD = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64
)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def _distinct(values: np.ndarray) -> np.ndarray:
    """Where sorted values begin anew."""
    return np.concatenate([[True], values[1:] != values[:-1]]) if len(values) else np.empty(0, bool)


def shingles(text: bytes, hashes: dict, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a shorter text has one, an empty one none."""
    parts = text.lower().split()  # bytes: ASCII letters and white space only
    if not parts:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(hashes.__getitem__, parts), np.uint64, len(parts))
    n = max(len(each) - words + 1, 1)
    total = np.full(n, len(parts) if len(parts) < words else words, np.uint64)
    for i in range(min(words, len(each))):  # each place in the shingle mixes in its own way
        total = (total ^ each[i : i + n]) * _ODD[i % len(_ODD)]
        total ^= total >> np.uint64(32)
    total.sort()
    return total[_distinct(total)]


def set_id(hashes: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(hashes)).astype(np.int64))


# 1. What documents share ------------------------------------------------------------------

_SENT = "set long, n_shingles long, shared long, owner int, tokens binary, places binary, senders binary"
_ANSWERED = "set long, n_shingles long, shared long, home long, sets binary, counts binary"
_NOBODY = np.uint64(0)
# Documents' own rows are dealt to so many groups for each owner of hashes.
SPREAD = 64


def _planes(values: np.ndarray) -> bytes:
    """Whole numbers byte by byte, equal places together: leading zeros then compress away."""
    return np.ascontiguousarray(values, np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _values(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _messages(held: dict[int, np.ndarray], owners: int):
    """What to send of some sets: rows ``(set, shared, owner, tokens, places, senders)``.

    A hash that several of the sets have counts as shared at once and goes to
    its owner without a sender, so a very frequent one costs a single entry.
    """
    if not held:
        return
    senders = np.append(np.fromiter(held, np.int64, len(held)).view(np.uint64), _NOBODY)
    place = np.repeat(np.arange(len(held)), [len(s) for s in held.values()])
    token = np.concatenate(list(held.values())) >> np.uint64(16)
    order = np.argsort(token, kind="stable")
    token, place = token[order], place[order]
    starts = np.flatnonzero(_distinct(token))
    several = np.diff(np.append(starts, len(token))) > 1
    own = np.bincount(place[np.repeat(several, np.diff(np.append(starts, len(token))))], minlength=len(held))
    for at in np.flatnonzero(own):
        yield int(senders[at].astype(np.int64)), int(own[at]), ~(int(at) % (SPREAD * owners)), None, None, None
    token, place = token[starts], np.where(several, len(held), place[starts])
    ends = np.searchsorted((token >> np.uint64(16)) * np.uint64(owners) >> np.uint64(32), np.arange(owners + 1))
    for owner in np.flatnonzero(np.diff(ends)):
        part = slice(ends[owner], ends[owner + 1])
        used, at = np.unique(place[part], return_inverse=True)
        steps = np.diff(token[part], prepend=np.uint64(0))
        yield None, None, int(owner), _planes(steps), _planes(at), senders[used].tobytes()


def _send(owners: int, words: int, sent_hashes: int):
    names = StructType.fromDDL(_SENT).names

    def rows(found, key_type):
        columns = dict(zip(("set", "shared", "owner", "tokens", "places", "senders"), zip(*found)))
        types = dict(set=pa.int64(), shared=pa.int64(), owner=pa.int32())
        arrays = [
            pa.array(columns[n], types.get(n, pa.binary())) if n in columns else pa.nulls(len(found), pa.int64())
            for n in names
        ]
        return pa.RecordBatch.from_arrays([pa.nulls(len(found), key_type), *arrays], names=["key", *names])

    def run(batches):
        known, held, size, key_type = _WordHashes(), {}, 0, None
        dealt = TaskContext.get().partitionId() * SPREAD
        for batch in slices(batches, "content"):
            key_type = batch.column(0).type
            sets, counts = [], []
            for text in utf8(batch.column(1)):
                found = shingles(text, known, words)
                counts.append(len(found))
                sets.append(set_id(found) if len(found) else None)
                if len(found) and sets[-1] not in held:
                    held[sets[-1]] = found
                    size += len(found)
            n = len(sets)
            owner = pa.array((~((np.arange(n) + dealt) % (SPREAD * owners))).astype(np.int32))
            nothing = pa.nulls(n, pa.binary())
            own = [pa.array(sets, pa.int64()), pa.array(counts, pa.int64()), pa.nulls(n, pa.int64()), owner]
            yield pa.RecordBatch.from_arrays([batch.column(0), *own, *[nothing] * 3], names=["key", *names])
            dealt += n
            if size > sent_hashes:
                yield rows(list(_messages(held, owners)), key_type)
                held, size = {}, 0
        if held:
            yield rows(list(_messages(held, owners)), key_type)

    return run


def _answer(homes: int):
    """Of an owner's hashes, how many of each set's are in other sets too; other rows pass through.

    The counts are packed, one row for each of ``homes`` groups of sets, where those of all owners meet.
    """

    def run(table: pa.Table) -> pa.Table:
        plain = table.filter(table["tokens"].is_null()).select(["key", "set", "n_shingles", "shared"])
        for name, kind in (("home", pa.int64()), ("sets", pa.binary()), ("counts", pa.binary())):
            plain = plain.append_column(name, pa.nulls(plain.num_rows, kind))
        sent = table.filter(table["tokens"].is_valid())
        if not sent.num_rows:
            return plain
        token = np.concatenate([np.cumsum(_values(t), dtype=np.uint64) for t in sent["tokens"].to_pylist()])
        pairs = zip(sent["senders"].to_pylist(), sent["places"].to_pylist())
        sender = np.concatenate([np.frombuffer(s, np.uint64)[_values(p).astype(np.int64)] for s, p in pairs])
        order = np.lexsort((sender, token))
        token, sender = token[order], sender[order]
        once = _distinct(token) | _distinct(sender)  # copies of a set in several tasks count once
        token, sender = token[once], sender[once]
        starts = np.flatnonzero(_distinct(token))
        length = np.diff(np.append(starts, len(token)))
        shared = np.repeat(length > 1, length) & (sender != _NOBODY)
        sets, counts = np.unique(sender[shared], return_counts=True)
        home = (sets % np.uint64(homes)).astype(np.int64)
        order = np.argsort(home, kind="stable")
        found, starts = np.unique(home[order], return_index=True)
        packed = [[v.tobytes() for v in np.split(x[order], starts[1:])][: len(found)] for x in (sets, counts.astype(np.int64))]
        values = {"home": pa.array(found, pa.int64())} | {n: pa.array(v, pa.binary()) for n, v in zip(("sets", "counts"), packed)}
        rows = [values.get(f.name, pa.nulls(len(found), f.type)) for f in plain.schema]
        return pa.concat_tables([plain, pa.Table.from_arrays(rows, schema=plain.schema)])

    return run


def _total(table: pa.Table) -> pa.Table:
    """The sums of all owners' counts, one row per set."""
    sets, counts = (np.concatenate([np.frombuffer(v, np.int64) for v in table[c].to_pylist()]) for c in ("sets", "counts"))
    order = np.argsort(sets)
    sets, counts = sets[order], counts[order]
    starts = np.flatnonzero(_distinct(sets))
    return pa.table({"set": sets[starts], "shared": np.add.reduceat(counts, starts)})


def _shared_counts(texts: DataFrame, words: int) -> DataFrame:
    """Rows ``(key, set, n_shingles)`` of documents, and ``(set, shared)`` whose sums say what sets share, or more."""
    size = texts.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    owners = 1 + size // OWNED_BYTES
    key = StructType([texts.schema["key"]])
    sent = texts.mapInArrow(_send(owners, words, SENT_HASHES), StructType([*key, *StructType.fromDDL(_SENT)]))
    answers = sent.groupBy("owner").applyInArrow(_answer(owners), StructType([*key, *StructType.fromDDL(_ANSWERED)]))
    answers = checkpointed(answers)
    totals = answers.where("home is not null").groupBy("home").applyInArrow(_total, "set long, shared long")
    plain = answers.where("home is null").select("key", "set", "n_shingles", "shared")
    return plain.unionByName(totals, allowMissingColumns=True)


# 2. Neighbourhoods ------------------------------------------------------------------------


def _neighbourhoods(sets: DataFrame, similarity: int) -> DataFrame:
    """``(set, hood)``: sets connected through their rarest shingles; a set without any is left out.

    Shingles are ordered by the number of sets that have them. Similar sets
    share one of the first ``n - least + 1``, ``least`` being the overlap they
    need; those that no other set has come first and connect nothing.
    """
    each = sets.select("set", "n", F.explode("tokens").alias("token"))
    common = each.groupBy("token").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    ranked = each.join(common, "token").groupBy("set", "n").agg(F.sort_array(F.collect_list(F.struct("sets", "token"))).alias("common"))
    least = F.ceil(F.col("n") * similarity / 100)
    rare = F.greatest(F.col("n") - least + 1 - (F.col("n") - F.size("common")), F.lit(0)).cast("int")
    first = ranked.select("set", F.explode(F.slice("common", F.lit(1), rare)).alias("rare")).select("set", "rare.token")
    first = checkpointed(first)
    heads = first.groupBy("token").agg(F.min("set").alias("head"), F.max("set").alias("last")).where("head < last")
    return components(first.join(heads, "token").select("set", "head")).toDF("set", "hood")


# 3. Signature trees -----------------------------------------------------------------------

_BLOCK = {
    "hood": "long", "block": "long", "sets": "array<long>", "roots": "array<long>", "sizes": "array<int>", "tokens": "binary",
}


def _pack(most_sets: int, most_hashes: int):
    """Pack sets that follow each other and are dealt to the same block, or to several if they are many."""
    longs = pa.list_(pa.int64())
    types = [pa.int64(), pa.int64(), longs, longs, pa.list_(pa.int32()), pa.binary()]

    def block(hood, number, held):
        sets, roots, tokens = zip(*held)
        values = [hood, number, list(sets), list(roots), [len(t) for t in tokens], np.concatenate(tokens).tobytes()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names=list(_BLOCK))

    def run(batches):
        number = TaskContext.get().partitionId() << 32
        held, place, size = [], None, 0
        for batch in batches:
            for hood, dealt, one, root, tokens in zip(*(batch.column(i) for i in range(5))):
                here, tokens = (hood.as_py(), dealt.as_py()), tokens.values.to_numpy()
                if held and (here != place or len(held) == most_sets or size + len(tokens) > most_hashes):
                    yield block(place[0], number, held)
                    held, size, number = [], 0, number + 1
                place = here
                held.append((one.as_py(), root.as_py(), tokens))
                size += len(tokens)
        if held:
            yield block(place[0], number, held)

    return run


def _blocks(members: DataFrame) -> DataFrame:
    """Blocks of sets ``(hood, set, root, tokens)`` of the same neighbourhood, as few as their bounds allow.

    A component that fills blocks has some to itself. Sets are dealt to a
    neighbourhood's blocks by hash, so that a large one is packed by many tasks.
    """
    sizes = members.groupBy("hood", "root").agg(F.count(F.lit(1)).alias("sets"))
    large = small_side(sizes.where(F.col("sets") >= BLOCK_SETS).select("hood", "root", F.lit(True).alias("own")))
    owner = F.when(F.col("own"), F.col("root")).alias("owner")
    members = members.join(large, ["hood", "root"], "left").select("hood", "set", "root", "tokens", owner)
    sizes = sizes.join(large, ["hood", "root"], "left").groupBy("hood", owner).agg(F.sum("sets").alias("sets"))
    several = sizes.where(F.col("sets") > BLOCK_SETS).select(F.col("hood").alias("h"), F.col("owner").alias("o"), "sets")
    placed = members.join(small_side(several), (F.col("hood") == F.col("h")) & F.col("owner").eqNullSafe(F.col("o")), "left")
    blocks = F.coalesce(F.ceil(F.col("sets") / BLOCK_SETS), F.lit(1))
    dealt = F.xxhash64("owner", F.pmod(F.xxhash64("set"), blocks)).alias("dealt")
    rows = placed.select("hood", dealt, "set", "root", "tokens").repartition("hood", "dealt")
    rows = rows.sortWithinPartitions("hood", "dealt", F.element_at("tokens", 1))
    return checkpointed(rows.mapInArrow(_pack(BLOCK_SETS, BLOCK_HASHES), ", ".join(map(" ".join, _BLOCK.items()))))


class SignatureTree:
    """Sets under nodes that hold OR-combined bitmaps, ranges of sizes and of components.

    ``levels[0]`` are the sets; a node of the next level stands over ``FANOUT`` of them, and so on.
    """

    def __init__(self, tokens: list[np.ndarray], roots: np.ndarray, bits: int):
        sizes = np.array([len(t) for t in tokens])
        marks = np.zeros((len(tokens), bits), bool)
        marks[np.repeat(np.arange(len(tokens)), sizes), np.concatenate(tokens).view(np.uint64) % np.uint64(bits)] = True
        words = np.packbits(marks, axis=1).view(np.uint64)
        # Tokens beyond the first on a bit: an overlap may exceed the common bits by so many.
        extra = sizes - marks.sum(axis=1)
        self.levels = [(words, sizes, sizes, extra, roots, roots)]
        while len(words) > FANOUT:
            words, low, high, extra, first, last = self.levels[-1]
            at = np.arange(0, len(words), FANOUT)
            words = np.bitwise_or.reduceat(words, at)
            low, first = np.minimum.reduceat(low, at), np.minimum.reduceat(first, at)
            high, extra, last = (np.maximum.reduceat(x, at) for x in (high, extra, last))
            self.levels.append((words, low, high, extra, first, last))


def _may_link(one: tuple, other: tuple, a: np.ndarray, b: np.ndarray, similarity: int) -> np.ndarray:
    """Which pairs of nodes could hold a link that is not known yet."""
    (words_a, low_a, high_a, extra_a, first_a, last_a), (words_b, low_b, high_b, extra_b, first_b, last_b) = one, other
    sized = (high_a[a] * 100 >= low_b[b] * similarity) & (high_b[b] * 100 >= low_a[a] * similarity)
    known = (first_a[a] == last_a[a]) & (first_b[b] == last_b[b]) & (first_a[a] == first_b[b])
    left = np.flatnonzero(sized & ~known)
    a, b = a[left], b[left]
    step = max(COMPARED_WORDS // words_a.shape[1], 1)
    common = [
        np.bitwise_count(words_a[a[i : i + step]] & words_b[b[i : i + step]]).sum(axis=1, dtype=np.int64)
        for i in range(0, len(a), step)
    ]
    most = np.concatenate([*common, np.empty(0, np.int64)]) + np.minimum(extra_a[a], extra_b[b])
    most = np.minimum(most, np.minimum(high_a[a], high_b[b]))
    # An overlap of x in sets of m and n tokens is a share of x / (m + n - x).
    enough = most * (100 + similarity) >= (low_a[a] + low_b[b]) * similarity
    return left[enough]


def candidate_pairs(one: SignatureTree, other: SignatureTree, similarity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sets of two trees that may be similar, by descending both trees together."""
    a_level, b_level = len(one.levels) - 1, len(other.levels) - 1
    a, b = (x.ravel() for x in np.indices((len(one.levels[-1][1]), len(other.levels[-1][1]))))
    while True:
        keep = _may_link(one.levels[a_level], other.levels[b_level], a, b, similarity)
        a, b = a[keep], b[keep]
        if a_level == b_level == 0:
            return a, b
        if a_level >= b_level:
            a_level -= 1
            a, b = _children(a, b, len(one.levels[a_level][1]))
        else:
            b_level -= 1
            b, a = _children(b, a, len(other.levels[b_level][1]))


def _children(nodes: np.ndarray, partners: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    below = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
    inside = below < count
    return below[inside], np.repeat(partners, FANOUT)[inside]


def similar(one: np.ndarray, other: np.ndarray, similarity: int) -> bool:
    both = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * both >= similarity * (len(one) + len(other) - both)


def block_links(one: tuple, other: tuple | None, similarity: int) -> list[tuple[int, int]]:
    """Links that connect the sets of two blocks (or of one with itself) as far as similar ones do.

    A block is ``(set ids, components known so far, token arrays)``. Sets that
    are already connected are not compared, so there is less than one link per set.
    """
    blocks = [one] if other is None else [one, other]
    longest = max(len(t) for _, _, tokens in blocks for t in tokens)
    bits = min(max(1 << (2 * longest - 1).bit_length(), 1024), 1 << 16)
    trees = [SignatureTree(tokens, np.asarray(roots), bits) for _, roots, tokens in blocks]
    parent: dict[int, int] = {}

    def root(x):
        while (up := parent.get(x, x)) != x:
            parent[x] = x = parent.get(up, up)
        return x

    found = []
    (ids, roots, tokens), (other_ids, other_roots, other_tokens) = blocks[0], blocks[-1]
    for i, j in zip(*(x.tolist() for x in candidate_pairs(trees[0], trees[-1], similarity))):
        if other is None and i >= j:
            continue
        a, b = root(roots[i]), root(other_roots[j])
        if a != b and similar(tokens[i], other_tokens[j], similarity):
            parent[max(a, b)] = min(a, b)
            found.append((ids[i], other_ids[j]))
    return found


def _compare(similarity: int):
    def block(row, prefix):
        if f"{prefix}sizes" not in row:
            return None
        tokens = np.split(np.frombuffer(row[prefix + "tokens"], np.int64), np.cumsum(row[prefix + "sizes"])[:-1])
        return row[prefix + "sets"], row[prefix + "roots"], tokens

    def run(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                found = block_links(block(row, ""), block(row, "other_"), similarity)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([link[k] for link in found], pa.int64()) for k in (0, 1)], names=["a", "b"]
                )

    return run


def _met(blocks: DataFrame, pairs: DataFrame) -> DataFrame:
    """The data of pairs ``(block, other)`` of blocks, side by side."""
    pairs, data = small_side(pairs), blocks.drop("hood")
    others = data.select(*(F.col(c).alias("other" if c == "block" else f"other_{c}") for c in data.columns))
    others = others.join(small_side(pairs.select("other").distinct()), "other", "left_semi")
    return data.join(pairs, "block").join(others, "other").drop("block", "other")


def _links(rows: DataFrame, similarity: int) -> DataFrame:
    """Links ``(a, b)`` within blocks, or between blocks that stand side by side."""
    return rows.mapInArrow(_compare(similarity), "a long, b long")


def _set_links(sets: DataFrame, similarity: int) -> DataFrame:
    """Links that connect what similar sets ``(set, n, tokens)`` connect."""
    members = sets.join(small_side(_neighbourhoods(sets, similarity)), "set")
    blocks = _blocks(members.withColumn("root", F.col("set")))
    heads = blocks.groupBy("hood").agg(F.min("block").alias("other"), F.max("block").alias("last")).where("other < last")
    to_head = blocks.join(heads, "hood").where("block > other").select("block", "other")
    links = checkpointed(_links(blocks, similarity).union(_links(_met(blocks, to_head), similarity)))
    if heads.isEmpty():
        return links
    # Neighbourhoods of several blocks that are not one component yet.
    roots = components(links).toDF("set", "root")
    members = members.join(heads, "hood").join(roots, "set", "left").withColumn("root", F.coalesce("root", "set"))
    several = members.groupBy("hood").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    blocks = _blocks(members.join(several.select("hood"), "hood"))
    about = blocks.select(
        "hood",
        "block",
        F.array_min("roots").alias("low"),
        F.array_max("roots").alias("high"),
        F.array_min("sizes").alias("least"),
        F.array_max("sizes").alias("most"),
    )
    one, other = about.alias("one"), about.alias("other")
    meets = (
        (F.col("one.hood") == F.col("other.hood"))
        & (F.col("one.block") > F.col("other.block"))
        & ((F.col("one.low") != F.col("other.high")) | (F.col("one.high") != F.col("other.low")))
        & (F.col("one.most") * 100 >= F.col("other.least") * similarity)
        & (F.col("other.most") * 100 >= F.col("one.least") * similarity)
    )
    pairs = one.join(other, meets).select("one.block", F.col("other.block").alias("other"))
    return links.union(_links(blocks, similarity)).union(_links(_met(blocks, pairs), similarity))


def similar_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    words: int = SHINGLE_WORDS,
    similarity: int = SIMILARITY,
) -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` and ``component`` (the smallest key it is linked to).

    Documents link if the intersection of their sets of word shingles has
    ``similarity`` hundredths of the union or more; ``component`` follows links
    through other documents. A text with fewer words than a shingle is one
    shingle; one without words, or null, is linked with nothing and keeps its
    own key. A null key stands for a component only if it has no other.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("content"))
    counts = _shared_counts(texts, words)
    rows = counts.where("n_shingles is not null").select("key", "set", "n_shingles")
    likely = (
        counts.where("set is not null")
        .groupBy("set")
        .agg(F.min("key").alias("key"), F.max("n_shingles").alias("n"), F.sum("shared").alias("shared"))
        .where(F.col("shared") * 100 >= F.col("n") * similarity)
        .select("key")
        .distinct()
    )
    likely = small_side(checkpointed(likely))
    few = texts.alias("t").join(likely.alias("l"), F.col("t.key").eqNullSafe(F.col("l.key")), "left_semi")

    def sets_of(batches):
        known = _WordHashes()
        for batch in slices(batches, "content"):
            found = [s for s in (shingles(t, known, words) for t in utf8(batch.column(0))) if len(s)]
            columns = [
                pa.array([set_id(s) for s in found], pa.int64()),
                pa.array([len(s) for s in found], pa.int64()),
                pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["set", "n", "tokens"])

    sets = few.select("content").mapInArrow(sets_of, "set long, n long, tokens array<long>")
    sets = checkpointed(sets.dropDuplicates(["set"]))
    roots = components(_set_links(sets, similarity)).toDF("set", "root")
    rooted = rows.join(roots, "set", "left").withColumn("root", F.coalesce("root", "set"))
    least = rooted.where("root is not null").groupBy("root").agg(F.min("key").alias("component"))
    component = F.when(F.col("root").isNull(), F.col("key")).otherwise(F.col("component"))
    return rooted.join(least, "root", "left").select(F.col("key").alias(key), "n_shingles", component.alias("component"))
