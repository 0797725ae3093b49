"""How far the model's inputs have moved since the seasons it was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.running import running_totals, score_bucket
from paddock.plans import datasets
from paddock.schemas import CATEGORICAL_FEATURES, MODEL_INPUTS


def feature_drift(training: DataFrame) -> DataFrame:
    """One row per model input: ``feature, kind, distance, unseen_share`` between development and out-of-time seasons.

    ``distance`` is the largest gap between the two cumulative distributions of a number, with NULL below
    every number, and half the summed gap between the shares of a text's values.  Both measures are NULL
    when either side has no rows.
    """
    split = datasets.temporal_split(training)
    dev, oot = (F.count_if(F.col("base") == b) for b in ("dev", "oot"))
    sizes = split.agg(dev.alias("dev"), oot.alias("oot")).first()
    values = F.array(*[F.struct(
        F.lit(c).alias("feature"), F.lit("text" if c in CATEGORICAL_FEATURES else "number").alias("kind"),
        (F.lit(None) if c in CATEGORICAL_FEATURES else F.col(c)).cast("double").alias("number"),
        (F.col(c) if c in CATEGORICAL_FEATURES else F.lit(None)).cast("string").alias("text")) for c in MODEL_INPUTS])
    counts = split.select("base", F.inline(values)).groupBy("feature", "kind", "number", "text").agg(dev.alias("dev"), oot.alias("oot"))
    # A side without rows gives NULL.
    dev_rows, oot_rows = F.lit(sizes.dev or None).cast("double"), F.lit(sizes.oot or None).cast("double")
    gap = lambda a, b: F.abs(F.col(a) / dev_rows - F.col(b) / oot_rows)
    known = counts.where("number is not null")
    sums = running_totals(score_bucket("number", ["feature"], known), ["feature"], "_bucket", [F.col("number")], ["dev", "oot"])
    below = counts.where("kind = 'number' and number is null").select("feature", F.col("dev").alias("no_dev"), F.col("oot").alias("no_oot"))
    sums = sums.join(F.broadcast(below), "feature", "left").select(
        "feature", (F.col("cum_dev") + F.coalesce("no_dev", F.lit(0))).alias("a"), (F.col("cum_oot") + F.coalesce("no_oot", F.lit(0))).alias("b"))
    sums = sums.union(below)
    numbers = sums.groupBy("feature").agg(F.max(gap("a", "b")).alias("number_gap"))
    unseen = F.sum(F.when(F.col("dev") == 0, F.col("oot")).otherwise(0))
    out = counts.groupBy("feature", "kind").agg((F.sum(gap("dev", "oot")) / 2).alias("text_gap"), unseen.alias("unseen"))
    share = F.when(dev_rows.isNotNull(), F.col("unseen") / oot_rows)
    return out.join(numbers, "feature", "left").select(
        "feature", "kind", F.when(F.col("kind") == "text", F.col("text_gap")).otherwise(F.col("number_gap")).alias("distance"),
        share.alias("unseen_share"))


def feature_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_drift(datasets.training_frame(spark, data_dir))
