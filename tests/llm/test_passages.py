"""Filling in the middle, hard negatives and repeated passages against plain Python versions."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm import hard_negatives, repeated_passages
from paddock.llm.fill_in_middle import ExceptionIndex, fill_in_middle, restored
from paddock.llm.hard_negatives import mine_hard_negatives
from paddock.llm.repeated_passages import COVER, PERIOD, remove_repeated_passages


def expected_form(doc, text, plain=10, suffix_first=20):
    digest = hashlib.sha256(f"1:{doc}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 100 - plain:
        return len(text), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_exception_index_converts_both_ways():
    text = "aé漢z🙂🙂 b́x"
    index = ExceptionIndex(text.encode())
    chars = np.arange(len(text) + 1)
    offsets = np.array([len(text[:i].encode()) for i in chars])
    assert (index.to_bytes(chars) == offsets).all() and (index.to_chars(offsets) == chars).all()
    assert ExceptionIndex(b"").to_bytes(np.array([0])).tolist() == [0]


def test_fill_in_middle_equals_slicing_and_can_be_undone(spark):
    rng = random.Random(2)
    rows = [(i, "".join(rng.choices("abé漢🙂 <\n", k=rng.choice([1, 2, 30, 300])))) for i in range(300)]
    rows += [(1000, None), (1001, ""), (1002, "a <P> b"), (1003, "<M>"), (1004, "<P<S" * 9), (1005, "é" * 200_000), (1006, ">" * 50)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id int, text string, output string")
    out = fill_in_middle(docs).withColumn("back", restored(F.col("form"), F.col("output")))
    got = {r.doc_id: r for r in out.collect()}
    assert len(got) == len(rows) and {r.form for r in got.values()} == {"plain", "psm", "spm"}
    for doc, text in rows:
        r = got[doc]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected_form(doc, text or "") and r.back == (text or "")
    assert fill_in_middle(docs.limit(0)).collect() == []


def expected_negatives(rows, anchors):
    whole = {i: [int(np.floor(256 * float(x))) for x in v] for i, v, label in rows
             if v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v)}
    labels = {i: label for i, _, label in rows}
    out = set()
    for a in anchors & whole.keys():
        scores = {i: sum(x * y for x, y in zip(whole[a], v)) for i, v in whole.items() if i != a}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in ranked if labels[i] == labels[a]][:5]:
            fit = [i for i in ranked if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            out |= {(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(fit[:10], 1)}
    return out


@pytest.mark.parametrize("block", [40, 8192])
def test_hard_negatives_equal_full_search(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "STEP", 16)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 6))
    rows = [(i, (centres[i % 6] + rng.normal(size=6) * (i % 3) * 0.3).round(1).tolist(), i % 4) for i in range(400)]  # many ties
    rows += [(900, None, 1), (901, [0.1, None], 1), (902, [float("nan")] * 6, 1), (903, [1.0] * 6, None), (904, [float("inf")] * 6, 2),
             (905, [0.0] * 6, 2), (906, [-1.0] * 6, 77)]
    vectors = spark.createDataFrame([(*r, 5) for r in rows], "vec_id int, embedding array<float>, label int, score int")
    rows = [(r.vec_id, r.embedding, r.label) for r in vectors.collect()]
    anchors = {i for i in range(0, 910, 9)} | {900, 903, 905, 906, 5000}
    got = mine_hard_negatives(vectors, spark.createDataFrame([(i,) for i in anchors], "vec_id int"))
    assert {tuple(r) for r in got.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()} \
        == expected_negatives(rows, anchors)
    assert mine_hard_negatives(vectors.limit(0), vectors).collect() == []


def expected_cut(rows, length):
    texts = {i: (t or "").encode() for i, t in rows}
    seen = Counter(t[k:k + length] for t in texts.values() for k in range(len(t) - length + 1))
    out = {}
    for i, t in texts.items():
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if seen[t[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        out[i] = (len(t), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), bytes(b for b, g in zip(t, gone) if not g))
    return out


def test_cover_reaches_every_distance():
    assert {int(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize(("length", "piece"), [(141, 4 << 20), (200, 3000)])
def test_repeated_passages_equal_counting_all_strings(spark, monkeypatch, length, piece):
    monkeypatch.setattr(repeated_passages, "PIECE", piece)
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 9000)
    rng = random.Random(length)
    text = lambda n: "".join(rng.choices("abcdefgh é", k=n))
    shared = [text(rng.choice([length - 1, length, length + 1, 400, 900, 3000])) for _ in range(12)]
    rows = []
    for i in range(90):
        parts = []
        for _ in range(rng.randint(0, 3)):
            piece_ = rng.choice(shared)
            cut = rng.choice([0, 0, rng.randrange(len(piece_))])
            parts += [text(rng.randint(0, 300)), piece_[cut:]]
        rows.append((i * 3 - 50, "".join(parts)))
    rows += [(1000, None), (1001, ""), (1002, "x" * 700), (1003, "ab" * 400), (1004, shared[5]), (1005, shared[5]), (1006, text(length))]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id int, text string, doc int, kept string")
    got = {r.doc_id: (r.n_bytes, sum(s.length for s in r.removed), len(r.removed), bytes(r.kept))
           for r in remove_repeated_passages(docs, length=length).collect()}
    assert got == expected_cut(rows, length)


def test_repeated_passages_of_nothing(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id int, text string")).collect() == []
