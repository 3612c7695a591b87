"""Whitening against plain integer arithmetic and numpy, on small vectors made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from lodestone.llm.whitening import BLOCK_ROWS, products_from_bit_planes, whiten

SCHEMA = "vec_id long, embedding array<float>, width string, white int"


def test_products_are_exact():
    rng = np.random.default_rng(1)
    for low, high, rows in ((0, 2, 1), (-5, 900, 70), (99_000, 101_000, 300), (-(1 << 45), 1 << 45, 130), (7, 8, 64)):
        x = rng.integers(low, high, size=(rows, 5))
        want = [[sum(int(a) * int(b) for a, b in zip(x[:, i], x[:, j], strict=True)) for j in range(5)] for i in range(5)]
        assert products_from_bit_planes(x).tolist() == want
    full = np.full((BLOCK_ROWS, 1), (1 << 45) - 1)
    full[0] = -(1 << 45)
    assert products_from_bit_planes(full)[0, 0] == sum(int(v) ** 2 for v in full[:, 0])


def _vectors():
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 1 + d) for d in range(6)], "a", 1) for i in range(200)]
    rows += [rows[5], rows[5], (None, rows[7][1], None, None)]
    unusable = [(900, None, "a", 1), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0], "a", 1), (902, [math.nan] * 6, "a", 1), (903, [math.inf] + [0.0] * 5, "a", 1), (904, [], "a", 1)]
    return rows, unusable


def test_whitened_vectors(spark):
    rows, unusable = _vectors()
    got = whiten(spark.createDataFrame(rows + unusable, SCHEMA).repartition(5), components=4).collect()
    assert len(got) == 4 * len(rows) and {r.vec_id for r in got} == {r[0] for r in rows}
    x = np.array([[math.floor(1024 * float(np.float32(c))) + 100_000 for c in r[1]] for r in rows])
    n, sums = len(x), x.sum(axis=0)
    covariance = np.cov(x.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    deviation = {r[0]: sum((n * int(c) - int(s)) ** 2 for c, s in zip(v, sums, strict=True)) for r, v in zip(rows, x, strict=True)}
    white = {r[0]: (v - sums / n) @ vectors[:, ::-1] / np.sqrt(values[::-1]) for r, v in zip(rows, x, strict=True)}
    for r in got:
        at = r.component - 1
        assert r.n == n and int(r.deviation) == deviation[r.vec_id] and r.identity_error < 1e-9
        assert abs(r.whitened) == pytest.approx(abs(white[r.vec_id][at]), rel=1e-6, abs=1e-9)
        assert r.explained == pytest.approx(values[::-1][at] / values.sum())


def test_lengths_constants_and_huge_components(spark):
    rows = [(1, [1.0, 2.0], "", 1), (2, [1.0, 4.0], "", 1), (3, [5.0], "", 1), (4, [5.0], "", 1), (5, [1e30, 0.0, 1.0], "", 1), (6, [-1e30, 1.0, 1.0], "", 1)]
    got = {(r.vec_id, r.component): r for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == 12
    assert {abs(got[i, 1].whitened) for i in (1, 2)} == {1.0} and got[1, 2].whitened is None and got[1, 2].explained == 0
    assert got[3, 1].n == 2 and got[3, 1].whitened is None and got[3, 1].explained is None and got[3, 1].deviation == 0
    assert abs(got[5, 1].whitened) == pytest.approx(1) and got[5, 1].deviation > 2**90


def test_nothing_to_whiten(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, None, "", 1), (2, [], "", 1)], SCHEMA)).count() == 0
