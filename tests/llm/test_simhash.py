"""Fingerprints and their groups against brute force, on texts made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from lodestone.llm import simhash
from lodestone.llm.simhash import fingerprint, golay_keys, groups_in_runs, link_fingerprints, near_codewords

SCHEMA = "doc_id long, text string, fingerprint string, print int, component long"


def _plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints: dict) -> dict:
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def _texts() -> list[str | None]:
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 8))) for _ in range(300)]
    base = [rng.choices(vocabulary, k=rng.choice((5, 40, 300, 900))) for _ in range(25)]
    near = []
    for words in base:
        for _ in range(5):
            changed = list(words)
            changed[rng.randrange(len(changed))] = "New"
            near.append(" ".join(changed))
    odd = [None, "", " \n", "one", "ONE", "one two", "a\tb\x0bc\x0c\rd", "é É", "x" * 5000, "one\xa0two three four"]
    return [" ".join(w) for w in base] + near + odd + [" ".join(base[0]).upper()]


def test_segments_a_bit_apart_share_a_codeword():
    rng = np.random.default_rng(2)
    words = np.append(rng.integers(0, 1 << 23, 3000), [0, (1 << 23) - 1])
    near = near_codewords(words)
    assert set((near >= 0).sum(axis=1)) == {1, 6}
    for bit in range(23):
        other = near_codewords(words ^ (1 << bit))
        assert all(set(a[a >= 0]) & set(b[b >= 0]) for a, b in zip(near, other, strict=True))


def test_two_changed_bits_leave_a_common_key():
    rng = np.random.default_rng(4)
    value = rng.integers(0, 1 << 63, 1, dtype=np.uint64)[0]
    own = set(golay_keys(np.array([value]))[0].tolist())
    for a in range(64):
        for b in range(a, 64):
            other = value ^ np.uint64(1 << a | 1 << b)
            assert own & set(golay_keys(np.array([other]))[0].tolist())


def test_runs_are_linked_like_all_pairs():
    rng = random.Random(6)
    runs, prints = [], []
    for run in range(6):
        centre = rng.getrandbits(64)
        found = {centre ^ (1 << rng.randrange(12)) ^ (1 << rng.randrange(12)) ^ (rng.random() < 0.4) * (1 << 50 | 1 << 51 | 1 << 52) for _ in range(run * 9 + 1)}
        runs += [run] * len(found)
        prints += found
    a, b = groups_in_runs(np.array(runs), np.array(prints, dtype=np.uint64))
    links = {p: p for p in prints}
    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        links[x] = y
    want = _components({(r, p): p for r, p in zip(runs, prints, strict=True)})
    assert len(set(links.values())) == len(set(want.values()))


def test_groups_match_brute_force(spark, monkeypatch):
    texts = {i * 2: t for i, t in enumerate(_texts())}
    prints = {i: _plain_fingerprint(t) for i, t in texts.items()}
    assert {i: fingerprint(t and t.encode()) for i, t in texts.items()} == prints
    want = _components(prints)
    df = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in texts.items()], SCHEMA).repartition(5)
    for block in (4096, 2):
        monkeypatch.setattr(simhash, "BLOCK_FINGERPRINTS", block)
        got = link_fingerprints(df).collect()
        assert {r.doc_id: int(r.fingerprint, 16) for r in got} == prints and len(got) == len(texts)
        assert all(len(r.fingerprint) == 16 for r in got)
        assert {r.doc_id: r.component_id for r in got} == want


def test_null_ids_repeated_rows_and_empty_tables(spark):
    rows = [(None, "a b c", None, None, None), (4, "a b c", None, None, None), (4, "a b c", None, None, None), (None, "other", None, None, None), (1, None, None, None, None)]
    got = link_fingerprints(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 4), (1, 1), (4, 4), (4, 4)]
    assert link_fingerprints(spark.createDataFrame([], SCHEMA)).count() == 0
