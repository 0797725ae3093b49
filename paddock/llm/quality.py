"""Quality classifier: perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney trigram model over characters of any
script, trained on trusted documents.  It grows with the text: every trigram of the corpus has
its row.  Counts leave each task already summed, and joins turn them first into
probabilities and then into the perplexity of each document.

A document is rejected when its perplexity exceeds what is usual in its language by a larger
factor than nearly all trusted documents of about its length do.  A fifth of these is not
trained on, so that the thresholds allow for good text that the model has never seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.scratch import ARROW_ROWS, Scratch, broadcast_if_small

QUANTILE = 0.999  # share of trusted documents that the thresholds keep at least
MARGIN = 1.05  # perplexity may exceed the quantile by this factor
HELD_OUT = 5  # one in so many trusted documents only sets thresholds and does not train the model
MODEL_ROWS = 1 << 21  # a model of at most so many rows of 16 bytes is sent to every executor; a larger one joins by shuffle
_BITS = 21  # of a code point
_EDGE = 0


def trigrams(text: str | None) -> np.ndarray:
    """Codes of the trigrams that end at each character and at the end of the text: three code points in one number."""
    s = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    s = np.concatenate([[_EDGE, _EDGE], s, [_EDGE]]).astype(np.int64)
    return (s[:-2] << 2 * _BITS) | (s[1:-1] << _BITS) | s[2:]


def _corpus_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigrams of a batch of texts with their number in the texts to train on."""
    for whole in batches:
        for at in range(0, whole.num_rows, ARROW_ROWS):
            batch = whole.slice(at, ARROW_ROWS)
            codes = [trigrams(text.as_py()) for text in batch.column(0)]
            train = np.repeat(batch.column(1).to_numpy(zero_copy_only=False), [len(c) for c in codes])
            used, which = np.unique(np.concatenate(codes), return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(np.bincount(which[train], minlength=len(used)))], ["gram", "n"])


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, ARROW_ROWS):
            batch = whole.slice(at, ARROW_ROWS)
            found = [np.unique(trigrams(text.as_py()), return_counts=True) for text in batch.column(1)]
            ends = np.cumsum([0, *(len(codes) for codes, _ in found)], dtype=np.int32)
            grams = pa.StructArray.from_arrays([pa.array(np.concatenate(part)) for part in zip(*found)], ["gram", "n"])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends), grams)], ["doc", "grams"])


def _discounts(counts: DataFrame) -> list[float]:
    """What to take off an entry seen once, twice and more often, from how many entries were seen once to four times."""
    seen = counts.agg(*[F.count(F.when(F.col("n") == i, 1)) for i in (1, 2, 3, 4)]).first()
    base = seen[0] / max(seen[0] + 2 * seen[1], 1)
    return [max(i - (i + 1) * base * seen[i] / seen[i - 1], 0.1) if seen[i - 1] and seen[i] else 0.75 for i in (1, 2, 3)]


def _smoothed(counts: DataFrame, context: list[str], lower: Column) -> DataFrame:
    """Adds ``p`` to ``counts(..., n)``: the discounted share of ``n`` in its context plus what the discounts free times ``lower``."""
    once, twice, more = _discounts(counts)
    cut = F.when(F.col("n") == 1, once).when(F.col("n") == 2, twice).when(F.col("n") > 2, more).otherwise(0.0)
    window = Window.partitionBy(*context) if context else Window.partitionBy(F.lit(0))
    total = F.sum("n").over(window)
    return counts.withColumn("p", F.when(total > 0, (F.col("n") - cut + F.sum(cut).over(window) * lower) / total).otherwise(lower))


def kneser_ney(counts: DataFrame) -> DataFrame:
    """Interpolated modified Kneser-Ney: ``(gram, logp)`` for every trigram of ``counts(gram, n)``; ``n`` counts trusted text and may be 0."""
    last = (1 << _BITS) - 1
    grams = counts.select("gram", F.shiftright("gram", 2 * _BITS).alias("x"), F.shiftright("gram", _BITS).bitwiseAND(last).alias("y"),
                          F.col("gram").bitwiseAND(last).alias("z"), "n")
    # Lower orders count in how many contexts a symbol was seen, not how often.
    pairs = grams.groupBy("y", "z").agg(F.count(F.when(F.col("n") > 0, 1)).alias("n"))
    singles = pairs.groupBy("z").agg(F.count(F.when(F.col("n") > 0, 1)).alias("n"))
    # One task sees all symbols, of which there are no more than code points.
    singles = _smoothed(singles, [], 1 / F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))).select("z", F.col("p").alias("p1"))
    pairs = _smoothed(pairs.join(singles, "z"), ["y"], F.col("p1")).select("y", "z", F.col("p").alias("p2"))
    grams = _smoothed(grams.join(pairs, ["y", "z"]), ["x", "y"], F.col("p2"))
    return grams.select("gram", F.log("p").alias("logp"))


def _per_document(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Perplexity per symbol of each document: its trigram counts joined with the model."""
    grams = docs.select("doc", "text").mapInArrow(_document_counts, "doc bigint, grams array<struct<gram: bigint, n: bigint>>")
    grams = grams.select("doc", F.inline("grams"))
    scored = grams.join(broadcast_if_small(model, MODEL_ROWS), "gram").groupBy("doc").agg(
        F.sum("n").alias("symbols"), F.sum(F.col("n") * F.col("logp")).alias("logp"))
    return scored.select("doc", "symbols", F.exp(-F.col("logp") / F.col("symbols")).alias("perplexity"))


def _thresholds(rows: DataFrame, quantile: float) -> DataFrame:
    """Adds ``threshold`` to scored ``rows``.

    It is the usual perplexity of the language's trusted documents times the factor by which trusted
    documents of about that length exceed theirs.  A rare language so needs few documents of its own.
    """
    trusted = rows.where("trusted")
    usual = trusted.groupBy(F.col("lang").alias("known")).agg(F.percentile_approx("perplexity", F.lit(0.5), F.lit(10_000)).alias("usual"))
    usual = broadcast_if_small(usual)
    rows = rows.join(usual, F.col("lang").eqNullSafe(F.col("known")), "left").drop("known")
    factor = F.col("perplexity") / F.col("usual")
    trusted = rows.where("trusted")
    factors = trusted.groupBy("length").agg(F.percentile_approx(factor, F.lit(quantile), F.lit(10_000)).alias("factor"))  # at most 13 rows
    # The shorter a text, the further it can stray, so few documents of one length can't set a lower bound than longer ones.
    factors = factors.select("length", F.max("factor").over(Window.orderBy(F.desc("length"))).alias("factor"))
    widest = trusted.agg(F.max("usual"), F.max(factor)).first()  # for languages and lengths without a trusted document
    rows = rows.join(F.broadcast(factors), "length", "left")
    usual, factor = (F.coalesce(name, F.lit(other).cast("double")) for name, other in zip(("usual", "factor"), widest))
    return rows.withColumn("threshold", usual * factor * MARGIN)


def score_quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", quantile: float = QUANTILE, scratch: Scratch | None = None) -> DataFrame:
    """One row per document: ``doc_id, lang, perplexity, threshold, accepted``.

    ``trusted`` holds the ids of documents known to be good in its first column; ids that
    ``docs`` lacks, repeated and NULL ids do not matter.  NULL and empty texts are scored as an
    empty text and NULL is a language of its own.  Other columns of ``docs`` are ignored, whatever their
    names.  Without any trusted document nothing can be judged: thresholds are NULL and every
    document is accepted.
    """
    scratch = scratch or Scratch(docs.sparkSession)
    good = trusted.select(F.col(trusted.columns[0]).cast("bigint").alias("doc")).distinct().withColumn("trusted", F.lit(True))
    good = broadcast_if_small(scratch.table(good, "trusted"))  # else the texts would be shuffled for a mark
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    marked = docs.join(good, "doc", "left").withColumn("trusted", F.col("trusted").isNotNull())
    counts = marked.select("text", (F.col("trusted") & (F.pmod(F.xxhash64("doc"), F.lit(HELD_OUT)) != 0)).alias("train")).mapInArrow(_corpus_counts, "gram bigint, n bigint")
    counts = scratch.table(counts.groupBy("gram").agg(F.sum("n").alias("n")), "counts")
    model = scratch.table(kneser_ney(counts), "model")
    scores = scratch.table(_per_document(docs, model), "scores")
    length = F.floor(F.least(F.log2("symbols"), F.lit(12.0))).alias("length")
    rows = marked.select("doc", "lang", "trusted").join(scores, "doc").select("doc", "lang", "trusted", "perplexity", length)
    return _thresholds(scratch.table(rows, "rows"), quantile).select(
        F.col("doc").alias("doc_id"), "lang", "perplexity", "threshold",
        F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)).alias("accepted"))
