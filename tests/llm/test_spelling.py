"""Spelling variants against brute force. All words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from plancast.llm import spelling
from plancast.llm.spelling import letter_runs, spelling_variants


def is_near(a, b):
    """Whether one inserted, deleted or replaced character makes a into b."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    return any(a[:k] + a[k + (len(a) == len(b)):] == b[:k] + b[k + 1:] for k in range(len(b)))


def by_brute_force(words, shortest):
    n = {w: c for w, c in Counter(words).items() if w and len(w) >= shortest and c >= 3}
    near = {w: [v for v in n if is_near(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("frequent, block", [(spelling.FREQUENT, spelling.BLOCK_WORDS), (3, 8)])
@pytest.mark.parametrize("shortest", [3, 5])
def test_variants_equal_brute_force(spark, monkeypatch, frequent, block, shortest):
    """Words over few letters have many near ones; some occur very often, one is very long."""
    monkeypatch.setattr(spelling, "FREQUENT", frequent)
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    pick = random.Random(3)
    words = ["".join(pick.choices("abé", k=pick.randint(1, 9))) for _ in range(5000)]
    words += ["maison"] * 900 + ["maisn"] * 30 + ["mason"] * 31 + ["aaaaa"] * 5 + ["aaaaaa"] * 80 + ["ab" * 3000] * 3 + [None, ""] * 4
    found = spelling_variants(spark.createDataFrame([(w, 1, "x") for w in words], "word string, n int, form string").repartition(4),
                              shortest).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == by_brute_force(words, shortest)


def test_runs_of_letters(spark, documents):
    rows = spark.createDataFrame([("Don't STOP: ÉTÉ, naïve_x2y ",), (None,), ("",), ("日本",)], "text string")
    assert [r[0] for r in rows.select(letter_runs(rows.text)).collect()] == [
        ["don", "t", "stop", "ÉtÉ", "naïve", "x", "y"], [], [], []]
    assert spelling_variants(documents.limit(0).withColumnRenamed("text", "word")).count() == 0


def test_bounds_are_checked(documents):
    with pytest.raises(ValueError):
        spelling_variants(documents, shortest=2, word_column="text")
