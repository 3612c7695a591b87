"""Phrases and their ranks against a plain count, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from lodestone.llm import collocations
from lodestone.llm.collocations import top_collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, f int, words string"


def _expected(rows: list, least: int, top: int) -> list[tuple]:
    counts, words_of = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            counts.update((lang, *words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = []
    candidates = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    for (lang, *words), a in candidates.items():
        longer = [
            b for (other, *more), b in candidates.items()
            if other == lang and len(more) > len(words) and any(more[i : i + len(words)] == words for i in range(len(more)))
        ]
        if any(100 * b >= 80 * a for b in longer):
            continue
        cuts = [(k, counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, x, y in cuts)
        found.append((lang, -score, -a, " ".join(words).encode(), left, right))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, words_of[lang], -score))
    return out


def _rows() -> list[tuple]:
    rng = random.Random(9)
    vocabulary = ["the", "of", "a b", "É", "é", "😀", "ﬁx", "to", "and", "cat", "New", "york", "city", "'s", "-"]
    weights = [9, 7, 1, 2, 2, 1, 1, 5, 4, 2, 1, 1, 1, 2, 1]
    rows = []
    for i in range(120):
        words = []
        for _ in range(rng.randint(0, 80)):
            words += ["new", "York", "City"] if rng.random() < 0.04 else ["in", "Spite", "of", "the"] if rng.random() < 0.04 else rng.choices(vocabulary, weights)
        text = "".join(w + rng.choices([" ", "  ", "\t", ". ", ",", "\n", "\x0b", " ; "], [30, 2, 1, 2, 1, 1, 1, 1])[0] for w in words)
        rows.append((i, text, ("en", "fr", None, "und")[i % 4], "x", 1, "y"))
    return rows + [rows[1]] * 3 + [(500, None, "en", None, None, None), (None, "new york city " * 40, None, None, None, None), (501, "", "xx", None, None, None)]


@pytest.mark.parametrize("sampled", ["usual", "nothing proposed", "little room"])
def test_phrases_match_a_plain_count(spark, monkeypatch, sampled):
    if sampled == "nothing proposed":  # then every frequent phrase is found by expansion
        monkeypatch.setattr(collocations, "SAMPLE_COUNT", 1_000_000)
    if sampled == "little room":
        monkeypatch.setattr(collocations, "TABLE_BITS", 8)
    rows = _rows()
    got = top_collocations(spark.createDataFrame(rows, SCHEMA).repartition(4), least=6, top=25)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in got.collect()) == _expected(rows, 6, 25)


def test_counts_are_passed_on_in_parts(monkeypatch):
    monkeypatch.setattr(collocations, "HELD_PHRASES", 3)
    tally, total = collocations._Tally(), Counter()
    slices = [[1, 1, 2], [2, 3], [2**63, 1], [4], [4]]
    batches = [b for s in slices for b in tally.add(np.array(s, dtype=np.uint64))] + list(tally.rest())
    for batch in batches:
        total.update(dict(zip(batch["hash"].to_pylist(), batch["times"].to_pylist(), strict=True)))
    assert len(batches) > 1 and total == {1: 3, 2: 2, 3: 1, 4: 2, -(2**63): 1}


def test_nothing_frequent(spark):
    assert top_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert top_collocations(spark.createDataFrame([(1, None, None, None, None, None), (2, "a b", "en", None, None, None)], SCHEMA)).count() == 0
