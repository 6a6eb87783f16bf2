"""Groups of similar documents against comparing every pair."""

import random
from collections import Counter

import numpy as np
import pytest

from tripyard.llm import similar_sets
from pyspark.sql import functions as F

random.seed(6)


def _texts():
    """Made-up texts: chains of edits, copies, a common passage, short and empty ones."""
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t", "one two", "ONE  two", "one two three four five", "Déjà vu", "dÉjà vu"]
    for _ in range(8):
        text = random.choices(words, k=random.choice([30, 60, 200]))
        for _ in range(14):  # each differs a little from the one before
            text = list(text)
            text[random.randrange(len(text))] = random.choice(words)
            texts.append(" ".join(text))
    passage = " ".join(random.choices(words, k=80))
    texts += [passage + " " + " ".join(random.choices(words, k=k)) for k in range(0, 60, 3)]
    return texts + random.sample(texts, 30) + [" ".join(random.choices(words, k=30_000))] * 2


def _shingles(text):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))) if words else frozenset()


def _brute(rows):
    sets = [_shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and other and 100 * len(one & other) >= 80 * len(one | other) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    keys = {}
    for (key, _), g in zip(rows, group):
        keys.setdefault(g, []).append(key)
    least = {g: min((k for k in ks if k is not None), default=None) for g, ks in keys.items()}
    return Counter((key, len(s), least[g]) for (key, _), s, g in zip(rows, sets, group))


@pytest.mark.parametrize("block_sets,sent_hashes,owned_bytes", [(512, 4_000_000, 48 << 20), (3, 500, 60_000)])
def test_groups_are_those_of_all_pairs(spark, monkeypatch, block_sets, sent_hashes, owned_bytes):
    monkeypatch.setattr(similar_sets, "BLOCK_SETS", block_sets)
    monkeypatch.setattr(similar_sets, "SENT_HASHES", sent_hashes)
    monkeypatch.setattr(similar_sets, "OWNED_BYTES", owned_bytes)
    rows = list(enumerate(_texts())) + [(None, "one two"), (None, "nobody else has these words"), (5, "another text of key five")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, key int").repartition(4)
    found = similar_sets.similar_groups(docs).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component) for r in found) == _brute(rows)


def test_empty_and_single_documents(spark):
    docs = spark.createDataFrame([("a", "only one text here")], "doc_id string, text string")
    assert [tuple(r) for r in similar_sets.similar_groups(docs).collect()] == [("a", 1, "a")]
    assert similar_sets.similar_groups(docs.limit(0)).count() == 0


def test_trees_lose_no_pair_and_leave_out_most():
    drawn = np.random.default_rng(3)
    base = [np.unique(drawn.integers(0, 1 << 62, 200)) for _ in range(40)]
    near = [np.unique(np.concatenate([b[drawn.integers(0, 60) :], drawn.integers(0, 1 << 62, 10)])) for b in base for _ in range(3)]
    trees = [similar_sets.SignatureTree(s, np.arange(len(s)) + at, 1024) for s, at in ((base, 0), (near, 1000))]
    pairs = set(zip(*(x.tolist() for x in similar_sets.candidate_pairs(*trees, 80))))
    want = {(i, j) for i, a in enumerate(base) for j, b in enumerate(near) if similar_sets.similar(a, b, 80)}
    assert want and want <= pairs and len(pairs) < len(base) * len(near) / 10


def test_each_set_gets_one_answer_from_all_owners(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "OWNED_BYTES", 2000)
    # Made up for the test: every text of the first task has a near copy in the second.
    words = F.transform(F.sequence(F.lit(0), F.lit(99)), lambda j: F.concat(F.lit("w"), F.col("id") % 20 * 1000 + j))
    texts = spark.range(0, 40, 1, 2).select(F.expr("nullif(id, -1)").alias("key"), F.concat_ws(" ", words, F.col("id")).alias("content"))
    rows = similar_sets._shared_counts(texts, 5).collect()
    assert sorted(r.shared for r in rows if r.shared) == [96] * 40 and len(rows) == 80

