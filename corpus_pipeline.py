"""From raw documents to token files: filter, deduplicate, decontaminate, mix, tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is written as
Parquet and read again as the next stage's ``docs``.  All but the last return the columns of
``documents``; texts are never changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.llm import decontamination, jobs, mixing, near_duplicates, quality, token_files
from paddock.functions.scratch import Scratch, broadcast_if_small
from paddock.sources.tables import read_table

SIMILAR = 80  # percent of shared shingles from which documents count as near duplicates
KEPT_SHARE = 0.9  # of all tokens; what overweight sources have beyond their share goes


def _without(docs: DataFrame, gone: DataFrame, scratch: Scratch) -> DataFrame:
    """``docs`` but for the ids in ``gone``, which is settled first so that texts are read once more only."""
    return docs.join(broadcast_if_small(scratch.table(gone.select("doc_id").distinct(), "gone")), "doc_id", "left_anti").select(docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like trusted text of their language."""
    scratch = Scratch(spark)
    scores = quality.score_quality(docs, jobs.trusted_documents(spark, sf_dir), scratch=scratch)
    return _without(docs, scores.where("not accepted"), scratch)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    scratch = Scratch(spark)
    groups = near_duplicates.near_duplicate_groups(docs, percent=SIMILAR, scratch=scratch)
    return _without(docs, groups.where("not kept"), scratch)


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark questions."""
    scratch = Scratch(spark)
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"), scratch=scratch)
    return _without(docs, leaks, scratch)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each source's share of the token budget, every document at most once and whole; texts without tokens go."""
    scratch = Scratch(spark)
    chosen = mixing.mix_sources(docs, jobs.mixing_levels(), KEPT_SHARE, 1, jobs.LANGUAGE_WEIGHTS, scratch=scratch)
    chosen = scratch.table(chosen.select("doc_id"), "chosen")
    return _without(docs, docs.select("doc_id").join(chosen, "doc_id", "left_anti"), scratch)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token files' own account of every document: where it starts, its length and a checksum of its ids."""
    scratch = Scratch(spark)
    folder = f"{scratch.path}/token-files"
    token_files.write_token_files(docs, folder, jobs.default_tokenizer(), jobs.END_ID, scratch=scratch)
    return token_files.read_token_files(spark, folder).drop("ids")


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", remove_leaks),
    ("mixing to target weights", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``."""
    scratch = Scratch(spark)
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.table(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
