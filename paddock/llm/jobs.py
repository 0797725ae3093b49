"""The operators applied to a folder of stored tables: ``documents``, ``benchmark`` and ``labels``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import (
    decontamination, fill_in_middle, histogram_shards, line_dedup, mixing, near_duplicates, quality, repeated_passages, token_files,
)
from paddock.functions.scratch import Scratch
from paddock.sources.tables import read_table

SHARDS = 8
END_ID = 2  # closes a document in token files
SOURCES_PER_DOMAIN = 5
LANGUAGE_WEIGHTS = {"lang": {"en": 2.0}}  # English twice as much as any other language


def mixing_levels() -> dict[str, Column]:
    """Domain, language and source of a document; numbered sources form domains of five."""
    number = F.regexp_extract("source", r"(\d+)$", 1).try_cast("int")
    return {"domain": F.floor(number / SOURCES_PER_DOMAIN).cast("string"), "lang": F.col("lang"), "source": F.col("source")}


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents to train on, and how often, so that domains, languages and sources get their target shares."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"), mixing_levels(), weights=LANGUAGE_WEIGHTS)


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are copies of each other but for small edits, and the one to keep of each."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark questions found in documents, word for word or with other names and numbers."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def size_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes with equal texts side by side, and each document's slot in its shard.

    The split follows sizes, not keys, so there is no shard a document would move to if one were added.
    """
    docs = read_table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.lit("bytes").alias("law"), F.xxhash64(text).alias("text_hash"))
    out = histogram_shards.shard_by_size(rows, F.col("text_hash"), F.col("doc_id"), F.col("size"), SHARDS)
    return out.select("doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def drop_repeated_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one already has."""
    return line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents"))


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files and returns what a reader finds in them."""
    scratch = Scratch(spark)
    folder = f"{scratch.path}/token-files"
    token_files.write_token_files(read_table(spark, data_dir, "documents"), folder, default_tokenizer(), END_ID, scratch=scratch)
    return token_files.read_token_files(spark, folder).drop("ids")


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether its language's threshold accepts it."""
    return quality.score_quality(read_table(spark, data_dir, "documents"), trusted_documents(spark, data_dir))


def fill_in_middle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document was rearranged for filling in its middle, with digests of the result and of the text restored from it."""
    out = fill_in_middle.fill_in_middle(read_table(spark, data_dir, "documents"))
    restored = fill_in_middle.restored(F.col("form"), F.col("output"))
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored, 256).alias("restored_sha256"))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes and more that stand elsewhere too."""
    out = repeated_passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, run: total + run.length)
    return out.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
