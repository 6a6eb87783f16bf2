import re
from itertools import product
from re import _parser

from tripyard.llm import licenses

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _scan(text):
    return licenses.Scanner(licenses.default_rules()).scan(text.encode())


def _labels(text):
    return sorted({d["label"] for d in _scan(text)["detections"] if d["kept"]})


def test_rules_are_many_and_their_keywords_can_occur():
    rules = licenses.default_rules()
    assert len(rules) > 200
    for rule in rules:
        assert rule.keywords and 1 <= rule.strength <= 9


def _examples(parsed):
    """Texts that fit an expression: one for every alternative, and with and without every optional part."""
    parts = []
    for kind, value in parsed:
        match str(kind):
            case "LITERAL":
                parts.append([chr(value)])
            case "IN":
                parts.append([{"CATEGORY": "1", "RANGE": "2"}.get(str(k)) or chr(v) for k, v in value])
            case "ANY":
                parts.append(["x"])
            case "SUBPATTERN":
                parts.append(_examples(value[-1]))
            case "BRANCH":
                parts.append([e for branch in value[1] for e in _examples(branch)])
            case "MAX_REPEAT" | "MIN_REPEAT":
                parts.append([""] * (value[0] == 0) + [e * max(value[0], 1) for e in _examples(value[2])])
            case "ASSERT":
                pass
            case _:
                raise ValueError(kind)
    return ["".join(chosen) for chosen in product(*parts)]


def test_keywords_block_no_wording_that_the_expression_accepts():
    for rule in licenses.default_rules():
        scanner = licenses.Scanner([rule])
        for example in _examples(_parser.parse(rule.pattern.pattern)):
            text = example.encode("latin1")
            assert rule.pattern.search(b" " + text + b" "), text
            assert scanner.scan(text)["detections"], (rule.keywords, text)


def test_other_wordings_and_spellings():
    assert _labels("Creative Commons Attribution-NonCommercial-NoDerivs 3.0") == ["cc-by-nc-nd"]
    assert _labels("the beerware license") == _labels("Beer-Ware Licence") == ["beerware"]
    assert _labels("It may not be used to train AI models.") == ["no-ai-training"]
    assert _labels("the Apache licence") == ["apache"]


def test_stronger_rule_wins_and_inner_one_goes():
    assert _labels("Licensed under the Apache License, Version 2.0 (the License)") == ["apache-2.0"]
    assert _labels("SPDX-License-Identifier: GPL-2.0-or-later") == ["gpl-2.0-or-later"]
    assert _labels("CC BY-NC 4.0") == ["cc-by", "cc-by-nc"]
    assert _labels("the GNU General Public License v3") == ["gpl", "gpl-3.0"]
    assert _labels("an apache helicopter") == []


def test_resolve():
    assert licenses.resolve([(5, 0, 9), (5, 2, 4), (7, 8, 10), (3, 20, 21)]) == [False, True, True, True]
    assert licenses.resolve([]) == []


def test_phrases_match_a_plain_search(spark):
    texts = [
        "All rights reserved. ALL RIGHTS RESERVED, all rights reservedly",
        "cc-by cc by; CC_BY é cc bye",
        "The GNU General  Public\nLicense and general public license",
        "", None, "©", "by cc by cc by " * 500, "\x00all\x7frights{reserved}",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, licenses_ string")
    for row in licenses.with_licenses(docs).collect():
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in row.text or "")
        words, want = WORD.findall(lower), []
        for phrase, label in licenses.PHRASES.items():
            n = len(phrase.split())
            want += [(i, label) for i in range(len(words)) if words[i : i + n] == phrase.split()]
        got = [(d["first"], d["label"]) for d in row.licenses["detections"] if d["phrase"]]
        assert row.licenses["n_words"] == len(words) and sorted(got) == sorted(want)
