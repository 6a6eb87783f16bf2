"""The text operators against brute force, on rows made up for the tests."""

import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from tripyard.llm import byte_pairs, context_mixing, decontaminate, exact_copies, main_text, quality, repeats, simhash

random.seed(5)
BASE = "".join(random.choice("abcdé \n") for _ in range(2000))
TEXTS = [(None, "null key"), (3, None), (4, ""), (5, " \t "), (6, " "), (7, "Same  text"), (8, "Same\ttext"), (8, "Same text")]
TEXTS += [(8, "Same text"), (9, "ab" * 300), (10, "a" * 700)]
for _i in range(30):
    _a = random.randint(0, 1500)
    TEXTS.append((20 + _i, "".join(random.choice("xyz ") for _ in range(80)) + BASE[_a : _a + random.choice([60, 100, 101, 400])]))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en", "clash") for k, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, digest string").repartition(4)


def test_exact_copies(docs):
    groups = defaultdict(list)
    for key, text in TEXTS:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(key)
    found = exact_copies.find_copies(docs).collect()
    assert sum(r.kept for r in found) == len(groups) == exact_copies.drop_copies(docs).count()
    sizes = Counter((min((k for k in g if k is not None), default=None), len(g)) for g in groups.values() for _ in g)
    assert Counter((r.keep_id, r.group_size) for r in found) == sizes
    assert exact_copies.drop_copies(docs).columns == docs.columns


def test_near_copies(spark):
    words = [random.choice("the of and to in on at by".split()) + str(i % 90) for i in range(400)]
    texts = [(1, " ".join(words)), (2, " ".join([*words[:-1], "changed"])), (3, " ".join(reversed(words))), (4, ""), (5, None), (5, "")]
    near = spark.createDataFrame(texts, "doc_id long, text string")
    prints = [simhash.fingerprint((t or "").encode()) for _, t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    want = sorted((k, min(texts[j][0] for j in range(len(texts)) if root[j] == root[i])) for i, (k, _) in enumerate(texts))
    assert sorted((r.doc_id, r.component) for r in simhash.near_groups(near).collect()) == want
    assert simhash.drop_near_copies(near).count() == len(set(root))


@pytest.mark.parametrize("frequent", [2000, 3, 1])
def test_repeated_passages(docs, monkeypatch, frequent):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(repeats, "FREQUENT", frequent, raising=False)
    seen, want = set(), []
    for key, text in sorted((repeats.LAST if k is None else k, (t or "").encode()) for k, t in TEXTS):
        gone = bytearray(len(text))
        for at in range(len(text) - 99):
            if text[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(text[at : at + 100])
        want.append((key, bytes(c for c, g in zip(text, gone) if not g)))
    found = repeats.without_repeats(docs).collect()
    assert sorted((repeats.LAST if r.doc_id is None else r.doc_id, bytes(r.kept)) for r in found) == sorted(want)


def test_different_ends_of_a_common_passage_are_spread(spark, monkeypatch):
    """One bucket must not get what follows a passage in every text that has it."""
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 100_000)
    total, squares, compare = spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0), repeats._compare

    def counting(length):
        def run(batches):
            frames = list(batches)
            held = sum(len(part or b"") for frame in frames for part in frame["part"])
            total.add(held)
            squares.add(held**2)
            yield from compare(length)(frames)

        return run

    own = random.Random(3)
    passage = "".join(own.choices("abcdefgh ", k=120))
    rows = [(i, passage + "".join(own.choices("abcdefgh ", k=130))) for i in range(6000)]
    monkeypatch.setattr(repeats, "_compare", counting)
    kept = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "kept").collect()
    seen, want = set(), {}
    for key, text in rows:
        again = [at for at in range(len(text) - 99) if text[at : at + 100] in seen]
        seen.update(text[at : at + 100] for at in range(len(text) - 99))
        want[key] = text[: again[0]] + text[again[-1] + 100 :] if again else text
    assert {r.doc_id: bytes(r.kept).decode() for r in kept} == want
    # Even shares of 16 buckets give a sixteenth; a bucket with half of all bytes gives a quarter or more.
    assert 0 < squares.value < total.value**2 / 8


def test_benchmark_passages(spark, docs):
    items = spark.createDataFrame([(1, "same TEXT"), (2, ""), (3, None), (4, "null")], "item_id long, text string")
    for block_words in (1_000, 1):
        found = decontaminate.with_matches(docs, items, block_words=block_words).collect()
        assert Counter(tuple(r.matches["items"]) for r in found if r.matches["items"]) == {("1",): 4, ("4",): 1}
    assert decontaminate.drop_contaminated(docs, items).count() == len(TEXTS) - 5


def test_byte_pairs_round_trip(docs):
    import tiktoken

    ranks = byte_pairs.ranks_in()
    encoder = byte_pairs.PrefixEncoder(ranks)
    other = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    for row in byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).collect():
        assert row.ids == other.encode_ordinary(row.text or "") and bytes(row.decoded) == (row.text or "").encode()
    state = encoder.extend(data := BASE.encode()[:900])
    assert encoder.extend(data, state[:300]) == state
    changed, edited = encoder.edit(data, state, 100, 104, b"the")
    assert edited == encoder.extend(changed)


def test_language_model_counts(docs, monkeypatch):
    from pyspark.sql import functions as F

    monkeypatch.setattr(context_mixing, "FREQUENT_TOKENS", 3)
    split = [((t or "").lower().encode().split() + [b" "], k is not None and k < 25, k) for k, t in TEXTS]
    counts = Counter(w for words, training, _ in split if training for w in words)
    total = sum(counts.values())
    want = sorted(round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words), 6) for words, _, _ in split)
    found = context_mixing.with_scores(docs, F.col("doc_id") < 25).collect()
    assert sorted(round(r.token_score, 6) for r in found) == pytest.approx(want)
    assert all(r.bits > 0 and r.train_tokens == total for r in found)


def test_quality_learns_and_empty_labels_do(spark):
    rows = [(i, ("good plain words here " if i % 2 else "BAD!! ##### ") * (1 + i % 7)) for i in range(200)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, quality int")
    held = [r for r in quality.with_scores(texts, quality.train(texts, labels.where("doc_id < 150"))).collect() if r.doc_id >= 150]
    assert all((r.score >= 0.5) == bool(r.doc_id % 2) for r in held)
    assert quality.with_scores(texts, quality.train(texts, labels.limit(0))).count() == 200


def test_main_text(spark):
    # A page made up for the test, with furniture around and inside the article.
    page = (
        "<html><body><header>Site</header><ul class=menu><li>Home</ul><div class='cookie-notice'>Cookies</div><article>"
        "<h1>A &amp; b {0}</h1><p>One   <b>x{0}</b><p>Two{0}<div class=comments><p>Nice</div></article><aside>S</aside><footer>F</footer>"
    )
    rows = [(i, "http://h.example/x", page.format(i)) for i in range(9)] + [(10, None, None), (11, "", "a < b")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.with_main_text(pages).collect()}
    assert found == {**{i: f"A & b {i}\nOne x{i}\nTwo{i}" for i in range(9)}, 10: "", 11: "a < b"}


def _prose(seed):
    """Three paragraphs of made-up words."""
    own = random.Random(seed)
    return ["".join(own.choices("abcdefgh ", k=200)).strip().replace("  ", " ").replace("  ", " ") for _ in range(3)]


@pytest.mark.parametrize(
    "around",
    [
        "<form id=aspnetForm>{}</form>",
        "<div class='site has-sidebar'>{}</div>",
        "<article class='post tag-social-media'>{}</article>",
        "<article class=teaser><p>Short</p></article><div class=sidebar-left>{}</div>",
    ],
)
@pytest.mark.parametrize("count", [1, 2, 6])
def test_names_do_not_drop_the_text_that_varies(around, count):
    texts = [_prose(i) for i in range(count)]
    pages = ["<body><nav><a href=/>Home</a></nav>" + around.format("".join(f"<p>{p}</p>" for p in t)) for t in texts]
    for text, got in zip(texts, main_text.extract(pages)):
        assert [" ".join(p.split()) for p in text] == [line for line in got.split("\n") if line != "Short"]


def test_near_copies_of_an_article_are_no_template():
    page = "<body><div>Our town since 1900</div><h1>{}</h1>{}"
    first, second = ("".join(f"<p>{p}</p>" for p in _prose(i)) for i in (1, 2))
    copies = [page.format(f"Printed {i}", first) for i in range(20)]
    own = [" ".join(p.split()) for p in _prose(1)]
    for got in main_text.extract(copies):
        assert got.split("\n")[-3:] == own
    *many, other = main_text.extract([*copies, page.format("Other", second)])
    assert [got.split("\n") for got in many] == [[f"Printed {i}", *own] for i in range(20)]
    assert "Our town" not in other and other.startswith("Other\n")


@pytest.mark.parametrize("tag", ['<a href="x"">', "<a title=it's>", '<a title="1 > 0" rel=\'>\'>', "<a b='c'd\">"])
def test_stray_quotes_in_tags_neither_show_nor_swallow(tag):
    page = f"<body><p>One {tag}two</a> three.</p><p>It's four, isn't it?</p>"
    assert main_text.extract([page]) == ["One two three.\nIt's four, isn't it?"]


def test_articles_keep_a_paragraph_they_share():
    intro = "This is a part of our series on made-up towns."
    page = "<body><div>Our town since 1900</div><article>{}</article><div>Write to us</div>"
    for title in ("", "<h1>Part {}</h1>"):
        pages = [page.format(title.format(i) + f"<p>{intro}</p>" + "".join(f"<p>{p}</p>" for p in _prose(i))) for i in (1, 2)]
        for text in main_text.extract(pages):
            assert intro in text and "Our town" not in text and "Write to us" not in text


def test_two_pages_make_a_template():
    page = "<body><div>Our town since 1900</div>{}<div>Write to us</div>"
    found = main_text.extract([page.format("".join(f"<p>{p}</p>" for p in _prose(i))) for i in (1, 2)])
    assert [got.split("\n") for got in found] == [[" ".join(p.split()) for p in _prose(i)] for i in (1, 2)]


def test_empty_tables(docs):
    from pyspark.sql import functions as F

    none = docs.limit(0)
    assert exact_copies.find_copies(none).count() == exact_copies.drop_copies(none).count() == 0
    assert simhash.near_groups(none).count() == repeats.without_repeats(none).count() == 0
    assert context_mixing.with_scores(none, F.lit(True)).count() == 0


def test_repeated_windows_are_compared_in_little_memory():
    # 1,000 anchors with two made-up segments each, which differ at their end: 136,000 windows.
    rng = np.random.default_rng(3)
    leads = [rng.integers(0, 256, 130, np.uint8).tobytes() for _ in range(1000)]
    texts = [lead + bytes([end]) + rng.integers(0, 256, 36, np.uint8).tobytes() for lead in leads for end in range(2)]
    places = np.array([(n, 0, n, 0) for n in range(len(texts))])
    tracemalloc.start()
    try:
        segment, inside = repeats.repeated_windows(texts, np.zeros(len(texts), np.int64), places, 100)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sorted(zip(segment.tolist(), inside.tolist())) == [(n, k) for n in range(1, 2000, 2) for k in range(31)]
    assert peak < 60e6
