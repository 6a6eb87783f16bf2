"""Benchmark passages, quality trees and the whole corpus pipeline against plain versions, on made-up texts."""

import random
import re

import numpy as np
import pytest

import corpus_pipeline
from tripyard.llm import decontaminate, quality, simhash

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("block_words", [10_000, 40])
def test_every_word_in_a_benchmark_window_is_hit(spark, block_words):
    own = random.Random(8)
    items = [(f"i{n}", " ".join(own.choices("abcdef", k=own.choice([3, 9, 10, 11, 25])))) for n in range(12)]
    items += [("again", items[0][1].upper()), ("none", " - "), ("null", None)]
    texts = [None, "", "a b c"]
    for _ in range(60):
        text = own.choices("abcdefgh", k=own.randint(0, 30))
        for _, passage in own.sample(items[:12], 2):
            words = passage.split()
            cut = own.randint(0, 4)
            # Whole items, and items that begin or end too late or early; they overlap where one follows itself.
            text += words[cut:] + words[: len(words) - cut]
        texts.append(", ".join(text))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    want = {}
    for key, text in enumerate(texts):
        words, hit, found = _words(text), set(), set()
        for name, passage in items:
            whole = _words(passage)
            size = min(10, len(whole))
            windows = {tuple(whole[i : i + size]) for i in range(len(whole) - size + 1)} if whole else set()
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    found.add(name)
        want[key] = (len(words), sorted(hit), sorted(found))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    matches = decontaminate.with_matches(docs, benchmark, block_words=block_words).collect()
    assert {
        r.doc_id: (r.matches.n_words, [w for s in r.matches.spans for w in range(s["first"], s["last"] + 1)], list(r.matches["items"]))
        for r in matches
    } == want
    assert any(len(hit) > 10 for _, hit, _ in want.values())


def test_flattened_trees_equal_a_plain_walk():
    own = np.random.default_rng(3)
    rows = own.normal(size=(400, 5)).round(1)
    labels = ((rows[:, 0] > 0) ^ (rows[:, 3] > 0.5)).astype(float)
    trees = quality.fit(rows, labels, trees=30, depth=3)
    assert ((trees.probability(rows) > 0.5) == labels).mean() > 0.95
    for row, found in zip(rows, trees.probability(rows)):
        total = trees.base
        for features, cuts, leaves in zip(trees.features, trees.cuts, trees.leaves):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > cuts[node] else 1)
            total += leaves[node - len(features)]
        assert found == pytest.approx(1 / (1 + np.exp(-total)))


def test_whole_pipeline_on_odd_rows(spark, scratch):
    own = random.Random(1)
    vocabulary = [f"word{i}" for i in range(500)]
    clean = [" ".join(own.choices(vocabulary, k=300)) for _ in range(6)]
    prints = simhash.fingerprint(clean[0].encode())
    near = next(
        text
        for i in range(300)
        if 0 < (simhash.fingerprint((text := re.sub(r"\S+", lambda m, n=iter(range(300)): "new" if next(n) == i else m[0], clean[0])).encode()) ^ prints).bit_count() <= 2
    )
    passage = " ".join(own.choices(vocabulary, k=14))
    texts = [*clean, clean[1].replace(" ", "\n"), near, clean[2] + " " + passage + " end", None, "", " \t", clean[3]]
    rows = [(i, text, None if i % 3 else "kept", float(i)) for i, text in enumerate(texts)]
    # Columns named like those that the stages add on the way.
    spark.createDataFrame(rows, "doc_id long, text string, matches string, score double").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(len(texts))], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("one", passage), ("two", None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    # " \t" is one space, a text of its own for exact copies, but like an empty one it has no shingles.
    assert sorted(found) == [0, 1, 2, 3, 4, 5, 9]
    assert all((r.text, r.matches, r.score) == rows[i][1:] for i, r in found.items())
    assert found[9].n_tokens == 0 and found[1].n_tokens == len(found[1].ids) > 300
