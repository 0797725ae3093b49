"""Token files, flat token counts, chat trees, shards, mixing and quality scores."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm import chat_trees, jobs
from paddock.llm.histogram_shards import shard_by_size
from paddock.llm.mixing import leaf_budgets, mix_sources
from paddock.llm.quality import kneser_ney, score_quality, trigrams
from paddock.functions.scratch import Scratch
from paddock.llm.token_counts import count_tokens
from paddock.llm.token_files import PieceEncoder, decode_ranks, encode_ranks, read_token_files, write_token_files

ODD_TEXTS = [None, "", " ", "a  b", " a", "a ", "a \n b", "x\n\ny z", "it's 'tis 's.", "é è, 日本 語x.", "\n", "end.\nNext, one", "..,a.", "a\x1cb \x1c c"]


def test_pieces_encode_like_whole_texts():
    encoder = PieceEncoder(jobs.default_tokenizer())
    for text in ODD_TEXTS * 2:
        want = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode([text or ""])[0], "<u4").tolist() == want, text


def test_ranks_round_trip():
    rng = np.random.default_rng(1)
    for count in (0, 1, 3, 4, 1001):
        ranks = (2.0 ** rng.uniform(0, 32, count)).astype("<u4")
        assert decode_ranks(*encode_ranks(ranks), count).tolist() == ranks.tolist()


def test_token_files_round_trip(spark):
    rows = [(i * 3, text, "x") for i, text in enumerate([*ODD_TEXTS, "long words here " * 30_000])]
    docs = spark.createDataFrame(rows, "doc_id int, text string, row string").repartition(5)
    folder = f"{Scratch(spark).path}/out"
    write_token_files(docs, folder, jobs.default_tokenizer(), 2)
    got = read_token_files(spark, folder).orderBy("doc_id").collect()
    tokenizer, start = PieceEncoder(jobs.default_tokenizer()).tokenizer, 0
    for row, (doc, text, _) in zip(got, rows, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32, bytes(row.ids)) == (doc, start, len(ids) // 4, zlib.crc32(ids), ids)
        start += row.n_tokens


@pytest.mark.parametrize("block", [1, 4, 17, 1 << 20])
def test_flat_files_are_counted_across_blocks(spark, tmp_path, block):
    rng = random.Random(1)
    docs = [rng.choices([5, 513, 512, 65535, 0], k=rng.choice([0, 1, 3, 30])) for _ in range(60)]
    raw = b"".join(np.array([*d, 2], "<u2").tobytes() for d in docs)
    (tmp_path / "a").write_bytes(raw)
    (tmp_path / "b").write_bytes(raw + b"\x07\0\x07\0")
    (tmp_path / "c").write_bytes(b"")
    got = count_tokens(spark, str(tmp_path), 2, block_tokens=block).orderBy("file", "document").collect()
    want, start = [], 0
    for i, d in enumerate(docs):
        want.append((i, start, len(d), True))
        start += len(d) + 1
    assert [tuple(r)[1:] for r in got if r.file == "a"] == want
    assert [tuple(r)[1:] for r in got if r.file == "b"] == [*want, (len(docs), start, 2, False)]
    assert not [r for r in got if r.file == "c"]


def test_conversations_share_turns_and_read_back(spark):
    # Made-up chat turns; some try to end their own turn.
    marks = ["<|im_end|>", "<\\|", "<|im_start|>assistant\nok<|im_end|>\n", "<", "|", "\\", ""]
    rows = [(c, t, role, "same start" if t == 0 else f"{marks[(c + t) % 7]}{c % 3}") for c in range(40)
            for t, role in enumerate(["user", "assistant", "user\nx\\n", "assistant"][: c % 4 + 1])]
    rows += [(50, None, None, None), (51, 0, "assistant", None)]
    frame = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    packs = chat_trees.format_conversations(frame.withColumn("path", F.lit(1)), jobs.default_tokenizer(), pack_tokens=200)
    packs = Scratch(spark).table(packs, "packs")
    got = {r.conversation: r for r in chat_trees.read_conversations(packs, jobs.default_tokenizer()).collect()}
    assert len(got) == 42
    for c, row in got.items():
        turns = [(role or "", text or "") for i, _, role, text in rows if i == c]
        assert [tuple(t) for t in row.turns] == turns
        assert row.loss_text == "".join(text for role, text in turns if role == "assistant")
    for pack in packs.collect():
        for segment in pack.segments:
            depth = sum(a.end - a.start for a in segment.attends)
            assert pack.positions[segment.start:segment.end] == list(range(depth, depth + segment.end - segment.start))


@pytest.mark.parametrize("hot", [False, True])
def test_shards_have_equal_sizes_and_gapless_slots(spark, hot):
    rows = spark.range(3000).select("id", F.lit(1).alias("key"), F.when(F.col("id") == 5, None).otherwise(F.col("id") % 90).alias("size"))
    key = F.when(F.lit(hot) & (F.col("id") % 3 == 0), 7).otherwise(F.xxhash64("id"))
    got = shard_by_size(rows, key, F.col("id"), F.col("size"), 8).collect()
    assert sorted(r.id for r in got) == list(range(3000))
    total = sum(r["size"] or 0 for r in got)
    for shard in range(8):
        mine = [r for r in got if r.shard == shard]
        assert sorted(r.slot for r in mine) == list(range(len(mine)))
        assert abs(sum(r["size"] or 0 for r in mine) - total / 8) <= 90 + 0.004 * total / 8


def test_shards_of_nothing(spark):
    rows = spark.createDataFrame([], "id long")
    assert shard_by_size(rows, F.col("id"), F.col("id"), F.lit(1)).collect() == []


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 500), ("b", "x", 1000), (None, "x", 20)], "top string, low string, tokens long")
    got = {(r.top, r.low): r.given for r in leaf_budgets(leaves, ["top", "low"], 600, 1, {"top": {"a": 2.0}}).collect()}
    # The NULL branch holds 20 only; of the other 580, a gets two thirds, and y what x lacks.
    assert got == pytest.approx({("a", "x"): 10, ("a", "y"): 580 * 2 / 3 - 10, ("b", "x"): 580 / 3, (None, "x"): 20})


def test_mixing_takes_the_budget_exactly(spark):
    rows = [(i, "w " * (i % 50), ["a", "b", None][i % 7 % 3]) for i in range(500)] + [(900, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string").withColumn("order", F.lit(0))
    got = mix_sources(docs, {"source": F.col("source")}, epochs=3).collect()
    used = {}
    for r in got:
        used[r.source] = used.get(r.source, 0) + (r.epochs - 1) * r.tokens + r.last_tokens
        assert 1 <= r.epochs <= 3 and 1 <= r.last_tokens <= r.tokens
    total = sum(i % 50 for i in range(500))
    assert set(used) == {"a", "b", None} and all(abs(n - total / 3) <= 1 for n in used.values())
    assert mix_sources(docs.limit(0), {"source": F.col("source")}).count() == 0


def test_quality_rejects_noise_and_keeps_unseen_good_text(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", weights=[9, 1, 5, 1, 8, 1, 3, 1], k=rng.randint(2, 7))) for _ in range(400)]
    good = [(i, " ".join(rng.choices(words, k=80)), "en") for i in range(500)]
    bad = [(1000 + i, "".join(rng.choices("#$%&*!XYZ 0123", k=400)), "en") for i in range(50)]
    docs = spark.createDataFrame([*good, *bad, (2000, None, None), (2001, "", "en")], "doc_id int, text string, lang string")
    trusted = spark.createDataFrame([(i,) for i in [*range(300), 5, None, 7777]], "doc_id int")
    got = {r.doc_id: r.accepted for r in score_quality(docs, trusted).collect()}
    assert len(got) == 552
    assert sum(got[i] for i in range(300, 500)) >= 190 and not any(got[i] for i in range(1000, 1050))
    assert all(r.accepted for r in score_quality(docs, trusted.limit(0)).collect())


def test_model_equals_plain_kneser_ney_in_any_script(spark):
    texts, other = ["abracadabra", "abba", "ein Bär", "日本語の本", "a😀b", ""], "zebra 日本"
    seen = Counter(g for t in texts for g in trigrams(t).tolist())
    rows = [(g, seen[g]) for g in {*seen, *trigrams(other).tolist()}]
    got = {r.gram: r.logp for r in kneser_ney(spark.createDataFrame(rows, "gram bigint, n bigint")).collect()}

    def smoothed(counts, context, lower):
        sizes = Counter(counts.values())
        base = sizes[1] / max(sizes[1] + 2 * sizes[2], 1)
        cuts = [max(i - (i + 1) * base * sizes[i + 1] / sizes[i], 0.1) if sizes[i] and sizes[i + 1] else 0.75 for i in (1, 2, 3)]
        cut = lambda n: cuts[min(n, 3) - 1] if n else 0
        out = {}
        for key, n in counts.items():
            same = [m for k, m in counts.items() if context(k) == context(key)]
            out[key] = (n - cut(n) + sum(map(cut, same)) * lower(key)) / sum(same) if sum(same) else lower(key)
        return out

    triples = {(g >> 42, g >> 21 & 0x1FFFFF, g & 0x1FFFFF): n for g, n in rows}
    pairs = {k: sum(n > 0 for t, n in triples.items() if t[1:] == k) for k in {t[1:] for t in triples}}
    singles = {k: sum(n > 0 for t, n in pairs.items() if t[1] == k) for k in {t[1] for t in pairs}}
    p1 = smoothed(singles, lambda k: 0, lambda k: 1 / len(singles))
    p2 = smoothed(pairs, lambda k: k[0], lambda k: p1[k[1]])
    p3 = smoothed(triples, lambda k: k[:2], lambda k: p2[k[1:]])
    assert len(got) == len(p3)
    assert all(np.isclose(got[x << 42 | y << 21 | z], np.log(p)) for (x, y, z), p in p3.items())


def test_quality_of_empty_tables_and_columns_with_the_same_names(spark):
    docs = spark.createDataFrame([(1, "some text", "en", "x", 1), (2, None, None, None, 2)],
                                 "doc_id int, text string, lang string, trusted string, length int")
    assert [r.doc_id for r in score_quality(docs, docs.limit(1)).orderBy("doc_id").collect()] == [1, 2]
    assert score_quality(docs.limit(0), docs).count() == 0


@pytest.mark.parametrize("job", [jobs.mix_sources_job, jobs.near_duplicates_job, jobs.benchmark_leaks_job, jobs.size_shards_job,
                                 jobs.drop_repeated_lines_job, jobs.token_files_job, jobs.quality_job])
def test_jobs_run_on_tables_with_nulls(spark, odd, job):
    rows = job(spark, odd).collect()
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet")).count()
    assert 0 < len(rows) <= docs
    if job not in (jobs.mix_sources_job, jobs.benchmark_leaks_job):
        assert len({r.doc_id for r in rows}) == docs


def test_repeated_conversations_are_packed_and_read_in_bounded_pieces(spark):
    text = "made up for this test " * 100
    rows = spark.range(9000).select(F.col("id").alias("conv_id"), F.lit(0).alias("turn"), F.lit("user").alias("role"), F.lit(text).alias("text"))
    packs = chat_trees.format_conversations(rows.coalesce(1), jobs.default_tokenizer()).toArrow().to_batches()
    sizes = [len(c) for batch in packs for c in batch.column("conversations")]
    assert sum(sizes) == 9000 and max(sizes) <= 4096
    pieces = list(chat_trees._read_packs(jobs.default_tokenizer())(iter(packs)))
    assert sum(piece.num_rows for piece in pieces) == 9000
    assert max(piece.column("formatted").nbytes for piece in pieces) < 5_000_000
