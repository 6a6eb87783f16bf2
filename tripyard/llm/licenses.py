"""Licence detection by signature rules.

``license_rules.txt`` holds the rules: a regular expression, the keywords that
must occur before it is tried, a label and a strength. A text's words decide
which expressions run at all. Where detections overlap, the stronger rule wins;
of equally strong ones, a detection inside another is dropped. A few plain
phrases are always reported, whatever overlaps them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripyard.llm.batches import map_texts
from tripyard.llm.decontaminate import words_of

# Phrases whose places are always reported, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
PHRASE_STRENGTH = 5

DETECTIONS = (
    "struct<n_words: bigint, detections: array<struct<label: string, rule: int, strength: int, "
    "first: bigint, last: bigint, phrase: boolean, kept: boolean>>>"
)


@dataclass(frozen=True)
class Rule:
    label: str
    strength: int
    keywords: frozenset[bytes]
    pattern: re.Pattern[bytes]
    phrase: bool = False


def read_rules(text: str) -> list[Rule]:
    """Rules from lines of ``label ; strength ; keywords ; expression``; ``#`` starts a comment line."""
    rules = []
    for line in text.splitlines():
        if line.strip() and not line.startswith("#"):
            label, strength, keywords, pattern = (part.strip() for part in line.split(" ; ", 3))
            rules.append(_rule(label, int(strength), keywords, pattern))
    return rules


def _rule(label: str, strength: int, keywords: str, pattern: str, phrase: bool = False) -> Rule:
    # A match starts at a word and ends with one.
    whole = re.compile(b"(?<= )(?:" + pattern.encode() + b")(?= )")
    return Rule(label, strength, frozenset(keywords.encode().split()), whole, phrase)


def default_rules() -> list[Rule]:
    """The always-reported phrases, then the rules of ``license_rules.txt``."""
    phrases = [_rule(label, PHRASE_STRENGTH, phrase, phrase, True) for phrase, label in PHRASES.items()]
    return phrases + read_rules(files("tripyard.llm").joinpath("license_rules.txt").read_text("utf-8"))


def resolve(found: list[tuple[int, int, int]]) -> list[bool]:
    """Which of the detections ``(strength, first word, last word)`` stay.

    From the strongest down: a detection goes if a stronger one that stays
    shares a word with it, or if it lies inside an equally strong one.
    """
    kept = [False] * len(found)
    taken = bytearray(max((last for _, _, last in found), default=-1) + 1)
    order = sorted(range(len(found)), key=lambda i: (-found[i][0], found[i][1], -found[i][2]))
    start = 0
    while start < len(order):
        stop, reach = start, -1
        while stop < len(order) and found[order[stop]][0] == found[order[start]][0]:
            _, first, last = found[order[stop]]
            if last > reach and taken.find(1, first, last + 1) < 0:
                kept[order[stop]], reach = True, last
            stop += 1
        for i in order[start:stop]:
            if kept[i]:
                _, first, last = found[i]
                taken[first : last + 1] = b"\x01" * (last + 1 - first)
        start = stop
    return kept


class Scanner:
    """Runs the rules whose keywords a text has."""

    def __init__(self, rules: list[Rule]):
        self.rules = rules
        self.by_word: dict[bytes, list[int]] = {}
        for i, rule in enumerate(rules):
            self.by_word.setdefault(max(rule.keywords, key=lambda w: (len(w), w)), []).append(i)
        self.words = frozenset(self.by_word)

    def scan(self, text: bytes) -> dict:
        words = words_of(text)
        due = self.words.intersection(words)
        found: list[tuple[int, int, int]] = []
        if due:
            own, line = set(words), b" " + b" ".join(words) + b" "
            matches = [
                (i, m.start(), m.end())
                for i in sorted(i for w in due for i in self.by_word[w])
                if self.rules[i].keywords <= own
                for m in self.rules[i].pattern.finditer(line)
            ]
            if matches:
                spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
                first = np.searchsorted(spaces, [m[1] for m in matches]) - 1
                last = np.searchsorted(spaces, [m[2] for m in matches]) - 1
                found = list(zip([m[0] for m in matches], first.tolist(), last.tolist()))
        rules = [self.rules[i] for i, _, _ in found]
        kept = resolve([(rule.strength, a, b) for rule, (_, a, b) in zip(rules, found)])
        return {
            "n_words": len(words),
            "detections": [
                {
                    "label": rule.label,
                    "rule": i,
                    "strength": rule.strength,
                    "first": a,
                    "last": b,
                    "phrase": rule.phrase,
                    "kept": stays or rule.phrase,
                }
                for rule, (i, a, b), stays in zip(rules, found, kept)
            ],
        }


@lru_cache(maxsize=1)
def _default_scanner() -> Scanner:
    return Scanner(default_rules())


def with_licenses(docs: DataFrame, text: str = "text", name: str = "licenses", rules: list[Rule] | None = None) -> DataFrame:
    """Add the licence detections of each whole text; all rows and columns stay.

    ``licenses`` holds ``n_words`` and the ``detections`` with their first and
    last words (from 0) and whether overlap resolution kept them. A null or
    empty text has none. One pass, no shuffle.
    """
    number = pa.int64()
    detection = pa.struct(
        {
            "label": pa.string(),
            "rule": pa.int32(),
            "strength": pa.int32(),
            "first": number,
            "last": number,
            "phrase": pa.bool_(),
            "kept": pa.bool_(),
        }
    )
    kind = pa.struct({"n_words": number, "detections": pa.list_(detection)})

    def compute(texts):
        scanner = Scanner(rules) if rules is not None else _default_scanner()
        return {name: pa.array([scanner.scan(t) for t in texts], kind)}

    return map_texts(docs, text, compute, f"`{name}` {DETECTIONS}")
