"""Every operator on empty tables, and the filtering ones on rows full of nulls and clashing names."""

import pytest
from pyspark.sql import functions as F

from tripyard.llm import byte_pairs, context_mixing, decontaminate, exact_copies, licenses, main_text, quality, repeats, simhash

# Texts made up for the tests. "good" ones read like prose, the last is long.
GOOD = "The river was low that summer and the boats lay on the sand near {0}. Nobody minded much, said number {0}."
ROWS = [(i, GOOD.format(i * 7919) + f" Word{i} tells line {i} apart from {i * i}.") for i in range(20)]
ROWS += [(3, ROWS[3][1]), (3, ROWS[3][1]), (None, None), (None, None), (40, ""), (41, "all the king's horses " * 30_000)]
BENCHMARK = [("a", "all the king's horses"), (None, "no such words anywhere"), ("b", None), ("b", "")]


@pytest.fixture(scope="module")
def docs(spark):
    plain = spark.createDataFrame(ROWS, "doc_id long, text string")
    # Names that the operators use for their own columns.
    names = "key content bits ids score matches licenses row digest _key _bits _own _twins _digest _keep _score _matches __score".split()
    return plain.select("*", *(F.col("doc_id").cast("string").alias(n) for n in names)).repartition(3)


def _same_columns(kept, docs):
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert all(r["_key"] == r["key"] == r["__score"] == (None if r.doc_id is None else str(r.doc_id)) for r in rows)
    return sorted((r.doc_id if r.doc_id is not None else -1) for r in rows)


def test_exact_copies_keep_clashing_columns(docs):
    # One of three equal rows stays; of the three rows without text, the one with a key.
    assert _same_columns(exact_copies.drop_copies(docs), docs) == [*range(20), 40, 41]


def test_near_copies_keep_clashing_columns(docs):
    kept = _same_columns(simhash.drop_near_copies(docs), docs)
    groups = {r.component for r in simhash.near_groups(docs).collect()}
    assert kept == sorted(groups) and {40, 41} <= groups


def test_decontamination_keeps_clashing_columns(spark, docs):
    items = spark.createDataFrame(BENCHMARK, "item_id string, text string")
    assert _same_columns(decontaminate.drop_contaminated(docs, items), docs) == [-1, -1, *sorted([*range(20), 3, 3]), 40]


def test_quality_keeps_clashing_columns(spark, docs):
    labels = spark.createDataFrame([(i, 1) for i in range(20)] + [(40, 0), (None, 0), (41, None)], "doc_id long, quality int")
    assert set(range(20)) <= set(_same_columns(quality.drop_poor(docs, labels), docs))


def test_added_columns_replace_those_of_their_name(docs):
    coded = byte_pairs.encode(docs, byte_pairs.ranks_in())
    assert coded.columns.count("ids") == 1 and dict(coded.dtypes)["ids"] == "array<int>"
    assert coded.where("size(ids) = 0").count() == 3
    assert licenses.with_licenses(docs).select("licenses.n_words").where("n_words = 0").count() == 3


def test_all_take_empty_tables(spark, docs):
    none, items = docs.limit(0), spark.createDataFrame([], "item_id string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    made = [
        licenses.with_licenses(none), context_mixing.with_scores(none, F.lit(True)), exact_copies.drop_copies(none),
        simhash.drop_near_copies(none), repeats.without_repeats(none), byte_pairs.encode(none, byte_pairs.ranks_in()),
        main_text.with_main_text(pages), decontaminate.drop_contaminated(none, items), quality.drop_poor(none, labels),
    ]
    assert [df.count() for df in made] == [0] * len(made)
    # Without any benchmark item, every document stays.
    assert decontaminate.drop_contaminated(docs, items).count() == len(ROWS)
