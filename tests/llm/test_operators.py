"""The corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lodestone.llm import backoff_model, language, mixture, packing, quality, repeats, tokens, topk, warc
from lodestone.llm.chunks import pack, unpack

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, stats string, removed string"


def _texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgéß", k=rng.randint(1, 9))) for _ in range(400)]
    base = [" ".join(rng.choices(vocabulary, k=rng.randint(60, 200))) for _ in range(12)]
    near = []
    for text in base[:6]:
        for _ in range(4):
            words = text.split()
            words[rng.randrange(len(words))] = "changed"
            near.append(" ".join(words).upper() if rng.random() < 0.2 else " ".join(words))
    passage = " ".join(rng.choices(vocabulary, k=60))
    joined = [f"{rng.choice(base)[:80]} {passage} {i}" for i in range(4)]
    odd = [None, "", " \n\t", "one", "one", "a b a b a b a b\na b\na b\n\n", "x" * 3000, "😀 " * 70, "### $$$ " * 40, "a b <|endoftext|> c"]
    return base + near + joined + base[:3] + odd + [" ".join(rng.choices(vocabulary, k=3000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, ("en", "fr", None)[i % 3], ("b", "a", "a", None)[i % 4], 1, "s", "r") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id").cache()


@pytest.fixture(scope="module")
def texts():
    return {i * 3: t for i, t in enumerate(_texts())}


@pytest.fixture(scope="module")
def vocabulary():
    return os.environ["TOKENIZER_DIR"]


def test_word_statistics(docs, texts):
    got = {r.doc_id: r for r in quality.judge_documents(docs).collect()}
    for doc, text in texts.items():
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
        s = got[doc].stats
        want = (len(words), sum(map(len, words)), sum((text or "").count(c) for c in quality.SYMBOLS), len(lines) - len(set(lines)), len(repeated))
        assert tuple(s)[:5] == want, doc
        assert s.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_small_hosts_are_judged_by_the_usual_rate(spark):
    rows = [("bad", i < 95) for i in range(100)] + [(f"good{h}", i < 5) for h in range(9) for i in range(100)] + [("small", True), ("small", False), (None, True)]
    got = {r.host: r for r in quality.host_verdicts(spark.createDataFrame(rows, "h string, f boolean"), "h", "f").collect()}
    assert not got["bad"].host_ok and got["small"].host_ok and got["small"].failure_rate < 0.5 and got["good1"].host_ok and None not in got


def test_token_counts_equal_the_library(docs, texts, vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(f"{vocabulary}/word_bpe_49k.json")
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in tokens.count_tokens(docs, f"{vocabulary}/word_bpe_49k.json").collect()}
    assert got == {d: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for d, t in texts.items()}


def test_packing_holds_every_token_once(docs, texts, vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(f"{vocabulary}/byte_bpe_50k.json")
    pieces = packing.pack_documents(docs, f"{vocabulary}/byte_bpe_50k.json").collect()
    for doc, text in texts.items():
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.tokens) for p in own), dtype="<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
    fill = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == fill[p.sequence_id]
        fill[p.sequence_id] += p.length
    padded = sum(n if n & (n - 1) == 0 else 1024 for n in fill.values())
    assert max(fill.values()) <= 1024 and padded < 1.05 * sum(fill.values())


def test_mix_comes_near_its_targets(docs, texts):
    rows = mixture.mix_sources(docs).collect()
    sizes = {d: len(WORD.findall(t or "")) for d, t in texts.items()}
    assert {r.doc_id: r.size for r in rows} == sizes and all(0 <= r.taken <= 2 * r.size for r in rows)
    assert {r.doc_id: r.taken for r in rows} == {r.doc_id: r.taken for r in mixture.mix_sources(docs.repartition(5)).collect()}
    targets = {r.source: (r.target, r.source_size) for r in rows}
    assert abs(sum(t for t, _ in targets.values()) - 1.5 * sum(sizes.values())) < 1e-6
    for source, (target, size) in targets.items():
        longest = max(r.size for r in rows if r.source == source)
        assert target <= 2 * size and abs(sum(r.taken for r in rows if r.source == source) - target) <= longest
    taken = mixture.take_mixture(docs)
    assert taken.columns == docs.columns
    assert taken.select(F.sum(mixture.word_count(F.col("text")))).first()[0] == sum(r.taken for r in rows)


def test_mix_takes_whole_documents(spark):
    rng = random.Random(4)
    sizes = [rng.choice((40, 300, 700, 1500)) for _ in range(400)] + [9000, 9001, 9002]
    rows = [(i, " ".join(f"{i}w{k}" for k in range(n)), "abc"[i % 3]) for i, n in enumerate(sizes)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = {r.doc_id: r for r in mixture.mix_sources(docs).collect()}
    # 3:1:2 of one and a half times all words, where no source is asked for more than twice its own
    words = {s: sum(n for i, n in enumerate(sizes) if "abc"[i % 3] == s) for s in "abc"}
    left = 1.5 * sum(sizes) - 2 * words["a"]
    want = {"a": 2 * words["a"], "b": left / 3, "c": left * 2 / 3}
    assert 1.5 * sum(sizes) / 2 > want["a"] and want["c"] < 2 * words["c"]
    copies = Counter((r.doc_id, r.text) for r in mixture.take_mixture(docs).collect())
    assert copies == {(i, t): mixed[i].copies for i, t, _ in rows if mixed[i].copies}
    for source, target in want.items():
        own = [r for r in mixed.values() if r.source == source]
        assert {round(r.target, 3) for r in own} == {round(target, 3)}
        assert abs(sum(r.taken for r in own) - target) <= max(r.size for r in own) / 2
        assert {r.copies for r in own} <= {int(target // words[source]), int(-(-target // words[source]))}


def test_repeats_equal_brute_force(docs, texts):
    got = {r.doc_id: (len(r.removed), bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()}
    seen = set()
    for doc in sorted(texts):
        data = (texts[doc] or "").encode()
        windows = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = {i + k for i, w in enumerate(windows) if w in seen for k in range(50)}
        seen.update(windows)
        assert got[doc] == (sum(i - 1 not in gone for i in gone), bytes(b for i, b in enumerate(data) if i not in gone)), doc


def test_strings_around_a_crowded_anchor_are_shared_out(docs, texts, monkeypatch):
    rng = random.Random(6)
    passage = "".join(rng.choices("abcdefgh", k=200))
    rows = ["".join(rng.choices("abcdefgh", k=60)) + passage + "".join(rng.choices("abcdefgh", k=60)) for _ in range(300)]
    text = repeats.ChunkText(pa.table({"doc": pa.array(range(300), pa.int64()), "text": rows}))
    runs = repeats.AnchoredRuns(text, 50)
    keys, holders = runs.anchors()
    asked = pa.table({"chunk": ["c"], "part": pa.array([0], pa.int32()), "keys": [pack(keys, 6)], "holders": [pack(holders)]})
    kinds = unpack(repeats._anchor_answers(100)((0,), asked)["several"][0].as_py(), np.uint8)
    assert set(kinds) == {0, 1, 2}
    found, dealt_by, whole, *_ = runs.passages(kinds)
    assert max(Counter(dealt_by[:whole].tolist()).values()) <= 101 and {len(t) for t in found[whole:]} == {50}
    assert max(Counter(dealt_by[whole:].tolist()).values()) == 1 and len(found) - whole > 300
    monkeypatch.setattr(repeats, "CROWDED", 0)
    test_repeats_equal_brute_force(docs, texts)


def _chance(counts, context, word, tokens, types):
    """Probability of a word after a context by the plain definition of the smoothed model."""
    if not context:
        return (counts[word,] + 1) / (tokens + types + 1)
    shorter = _chance(counts, context[1:] if context != ("<s>",) else (), word, tokens, types)
    return (counts[*context, word] + backoff_model.PRIOR * shorter) / (counts[context] + backoff_model.PRIOR)


def test_scores_equal_a_plain_model(docs, texts):
    got = {r.doc_id: r for r in backoff_model.score_texts(docs, "doc_id % 2 = 0").collect()}
    low = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = {d: [*WORD.findall((t or "").translate(low)), "</s>"] for d, t in texts.items()}
    counts = Counter()
    for doc, own in words.items():
        if doc % 2 == 0:
            started = ["<s>", *own]
            counts.update(tuple(started[i : i + n]) for n in (1, 2, 3) for i in range(len(started) - n + 1))
    types = sum(len(k) == 1 for k in counts) - 1
    total = sum(n for k, n in counts.items() if len(k) == 1) - counts["<s>",]
    for doc, own in words.items():
        base = sum(np.log10((counts[w,] + 1) / (total + types + 1)) for w in own)
        started = ["<s>", *own]
        score = sum(np.log10(_chance(counts, tuple(started[max(0, i - 2) : i]), started[i], total, types)) for i in range(1, len(started)))
        r = got[doc]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w,] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score == pytest.approx(score), doc


def test_arcs_of_every_state_add_up_to_one():
    tokens = backoff_model.ChunkTokens(["a b a c", "b a b", "unseen"])
    trained = np.arange(len(tokens.words)) < tokens.offsets[2]
    totals = []
    for keys, places, _ in tokens.sequences():
        totals.append(np.bincount(np.unique(keys, return_inverse=True)[1], trained[places]))
    model = backoff_model.BackoffAutomaton(tokens, totals, train_tokens=9, types=4)
    every = np.arange(5)  # a, b, c, the end, and a word never seen
    states = {0, 1}
    for _ in range(3):
        for state in sorted(states):
            after, chances = model.follow(np.full(5, state), every)
            assert chances.sum() == pytest.approx(1)
            states.update(int(s) for s, w in zip(after, every, strict=True) if w != model.word[tokens.offsets[1] - 1])
    assert len(states) > 6


def test_archived_pages_come_back(spark, tmp_path):
    same = "é" * 600
    pages = [(1, "http://a/ b", same), (5, None, same), (9, "u", same), (2, "u", "short"), (3, "u", "short"), (4, "u", None), (6, "u", "<p>\r\n\r\n" + "z" * 2_000_000)]
    index = warc.write_bundles(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/web")
    got = {r.record_id: r for r in warc.read_bundles(index).collect()}
    for page, _, html in pages:
        r, data = got[str(page)], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", "9") if page in (1, 5) else ("response", None))
        assert page in (1, 5) or bytes(r.payload) == data
    assert warc.read_bundles(index.limit(0)).count() == 0
    place = index.where("record_id = '2'").first()
    frame = warc.BundleReader(place.bundle).frame(place.frame)
    assert next(warc.parse_records(frame[place.offset : place.offset + place.length]))[6] == b"short"


def test_archives_are_read_back_by_several_tasks(spark, tmp_path, monkeypatch):
    pages = spark.range(60).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.repeat(F.sha2(F.col("id").cast("string"), 256), 5000).alias("html"))
    index = warc.write_bundles(pages.repartition(3), f"{tmp_path}/web")
    monkeypatch.setattr(warc, "READ_BYTES", 1 << 20)
    read = warc.read_bundles(index)
    tasks = read.select("record_id", F.spark_partition_id().alias("task")).collect()
    assert sorted(int(r.record_id) for r in tasks) == list(range(60)) and len({r.task for r in tasks}) > 4


def test_language_of_unseen_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    unseen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = language.predict_language(docs.where(unseen), language.fit_language_model(docs.where(~unseen)))
    right = found.join(docs.select("doc_id", "lang"), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    odd = spark.createDataFrame([(1, None), (2, "12 ½ !"), (3, "é")], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in language.predict_language(odd, language.fit_language_model(docs)).orderBy("doc_id").collect()] == [True, True, False]


def test_rare_languages_are_learnt(spark):
    rng = random.Random(2)
    # made-up languages with letters of their own; the second has 3 of 2000 texts
    rows = [(i, " ".join("".join(rng.choices("абвгд" if i % 700 == 5 else "abcde", k=5)) for _ in range(30)), "rare" if i % 700 == 5 else "common") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.predict_language(docs, language.fit_language_model(docs, rows=60)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {i: lang for i, _, lang in rows}


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(size=8).round(1).tolist() for i in range(300)}
    odd = [(300, None), (301, [None] * 8), (302, [float("nan")] * 8), (350, [1.0]), (None, [1.0] * 8)]
    frame = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    got = [tuple(r) for r in topk.top_k_products(frame, "vec_id % 50 = 0").orderBy("query_id", "rank").collect()]
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors.items()}
    want = []
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert got == want
