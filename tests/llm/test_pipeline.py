"""Each stage of the corpus pipeline on a few documents made up for the test, with repeated rows and odd names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from corpus_pipeline import good_quality, mixed, one_of_each_group, packed, without_repeats

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, part string, _text string"


def _prose(seed: int, count: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(count))


def _rows(texts: list) -> list[tuple]:
    return [(i, t, "en", ("web", "book")[(i or 0) % 2], len(t or ""), f"p{i}", "t") for i, t in texts]


@pytest.fixture
def stage(spark):
    return lambda run, texts: run(spark, spark.createDataFrame(_rows(texts), SCHEMA), "").collect()


def test_rejected_documents_go(stage):
    good = [(i, _prose(i)) for i in range(6)]
    got = stage(good_quality, [*good, good[1], (7, "too short"), (8, "again and " * 80), (9, None), (10, "")])
    assert sorted(tuple(r) for r in got) == sorted(_rows([*good, good[1]]))


def test_one_of_each_group_stays(stage):
    text = _prose(1)
    near = text.rsplit(" ", 1)[0] + " other"
    got = stage(one_of_each_group, [(5, text), (5, text), (5, text), (3, near), (8, text.upper()), (9, _prose(2)), (9, _prose(2)), (None, _prose(3)), (1, None), (2, None)])
    assert sorted(r.doc_id or 0 for r in got) == [0, 1, 2, 3, 9]


def test_later_passages_go(stage):
    passage = "é" + _prose(4, 15)
    got = {r.doc_id: r for r in stage(without_repeats, [(1, f"{passage} first"), (2, f"before {passage}"), (3, None), (4, "short")])}
    assert got[1].text == f"{passage} first" and got[4].text == "short" and not got[3].text
    assert got[2].text.startswith("before") and len(got[2].text) < 12 and got[2].n_chars == len(got[2].text)
    assert got[2].part == "p2" and got[2]["_text"] == "t"


def test_mix_takes_whole_documents(stage):
    texts = [(i, _prose(i, 40 + i)) for i in range(60)]
    got = stage(mixed, texts)
    assert got and {(r.doc_id, r.text) for r in got} <= set(texts) and all(r.n_chars == len(r.text) and r.part == f"p{r.doc_id}" for r in got)


def test_every_token_is_packed(stage):
    got = stage(packed, [(i, _prose(i, 700)) for i in range(5)] + [(9, None)])
    total: dict = {}
    for r in got:
        total.setdefault(r.doc_id, [0, r.doc_tokens])[0] += r.length
    assert len(total) == 6 and all(found == wanted for found, wanted in total.values()) and total[9] == [1, 1]


def test_stages_keep_their_order():
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality rules", "near copies", "repeated passages", "source mix", "packing"]
