"""Fill-in-middle output against a plain reading of the text, and back."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tripyard.llm import infill

random.seed(8)
UNIT = re.compile("[\x20\x09-\x0d]*[^\x20\x09-\x0d]+|[\x20\x09-\x0d]+")
# Texts made up for the test: odd white space, several bytes a character, markers, and a long one.
TEXTS = [None, "", " ", "one", " one", "one \n", "a b c", "naïve 漢字 😀 end\t", "with <S> inside", "<P>"]
TEXTS += ["".join(random.choices(["a", "é", "漢", " ", "\n", "b "], k=k)) for k in range(1, 300, 7)]
TEXTS += ["wörter und 😀 " * 40_000]


def _plain(key, text):
    """``(units, form, prefix and middle length, output)`` by cutting a list of units."""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    a, b, chosen, order = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or chosen % 100 >= 50:
        return len(units), "plain", None, None, text
    first, last = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:first], units[first:last], units[last:]))
    if order % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_text_is_cut_as_read_and_comes_back(spark):
    rows = [(key, text, "kept") for key, text in enumerate(TEXTS)] + [(None, "no key here", "kept"), (3, "one", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _key string").withColumn("infill", F.lit("replaced"))
    found = infill.with_infill(docs).withColumn("back", infill.restored()).collect()
    assert len(found) == len(rows) and {r["_key"] for r in found} == {"kept"}
    for row in found:
        text = row.text or ""
        assert tuple(row.infill) == _plain("" if row.doc_id is None else row.doc_id, text)
        assert row.back == text
    assert {r.infill.form for r in found} == {"plain", "psm", "spm"}
    assert infill.with_infill(docs.limit(0)).count() == 0


def test_ranks_are_found_at_every_place():
    text = TEXTS[-2].encode() + " 漢字 x".encode() * 700
    units = UNIT.findall(text.decode())
    found = infill.UnitList(text, infill.unit_ends(text))
    assert len(found.lanes) > 2
    for rank in range(len(units) + 1):
        before = "".join(units[:rank])
        assert found.before(rank) == (len(before), len(before.encode()))
