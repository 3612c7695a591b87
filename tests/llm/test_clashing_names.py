"""Tables whose columns are named like those the operators use inside keep them unchanged."""

from __future__ import annotations

import pytest

from lodestone.llm import mixture, quality, repeats

INNER = ["_doc", "_text", "_copies", "_part", "_pass", "row", "host", "failed", "stats", "_host", "_id", "_source", "_digest", "part", "chunk"]


@pytest.mark.parametrize("operator", [mixture.take_mixture, quality.keep_good_documents, repeats.remove_repeats])
def test_columns_stay(spark, operator):
    words = " ".join(f"word{i}" for i in range(60))
    rows = [(i, f"{words} {i}", "web", *(f"{c}{i}" for c in INNER)) for i in range(8)]
    schema = "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in INNER)
    got = operator(spark.createDataFrame(rows, schema)).collect()
    assert got
    for r in got:
        assert r.source == "web" and r.text == f"{words} {r.doc_id}" and all(r[c] == f"{c}{r.doc_id}" for c in INNER)
