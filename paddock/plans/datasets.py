"""Training table, out-of-time and stratified splits, folds and dataset profiles.

The stratified split is exact and reproducible: rows are ranked within their
class by ``md5(seed, row)`` and the first ``round(0.8 n)`` (half up) of each
class train.  Ranking a whole class in one window would put half the data in
one task, so the rank is a bucketed running count: the first four hex digits
of the hash give 65,536 ordered buckets per class; a small per-bucket count
table gives each bucket's offset and a window inside each bucket adds the
local rank.  The result does not depend on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.digest import table_digest
from paddock.functions.running import running_totals
from paddock.operators import evaluation
from paddock.operators.form import results_history_frame
from paddock.schemas import MODEL_INPUTS, TRAINING_COLUMNS

OOT_FROM_SEASON = 2022
TRAIN_SHARE_TENTHS = 8
SEED = 42
FOLDS = 3
HASH_PREFIX_DIGITS = 4
SPLIT_KEYS = ["Series", "Season", "Round", "DriverID", "win"]


def training_table(history: DataFrame) -> DataFrame:
    """History rows with the ``win`` label; outcomes dropped; speed as a double.

    ``win`` is 1 only for a first place with known driver, season and round.
    Speed text that is not a number fails the job instead of becoming NULL.
    """
    known = F.col("DriverID").isNotNull() & F.col("Season").isNotNull() & F.col("Round").isNotNull()
    win = F.when(known & (F.col("Position") == 1), 1).otherwise(0).cast("bigint")
    speed_text = F.col("AverageSpeed")
    speed = F.when(
        speed_text.isNotNull() & speed_text.try_cast("double").isNull(),
        F.raise_error(F.concat(F.lit("AverageSpeed is not a number: "), speed_text)),
    ).otherwise(speed_text.try_cast("double"))
    return history.withColumn("win", win).withColumn("AverageSpeed", speed.cast("double")).select(*TRAINING_COLUMNS)


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_table(results_history_frame(spark, data_dir))


def temporal_split(training: DataFrame, cutoff: int = OOT_FROM_SEASON) -> DataFrame:
    """Adds ``base``: 'dev' before the cutoff season, 'oot' from it."""
    return training.withColumn("base", F.when(F.col("Season") < cutoff, "dev").otherwise("oot"))


def _canonical_text(columns: list[str], seed: int) -> Column:
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(c).cast("string"), F.lit("\u0002")) for c in columns]
    return F.concat_ws("\u0001", *parts)


# Columns hashed for the split: all inputs except the double (its text form differs across engines).
_HASHED = ["Series", "Season", "Round"] + [c for c in MODEL_INPUTS if c != "AverageSpeed"] + ["win"]


def class_ranks(rows: DataFrame, label: str = "win", seed: int = SEED,
                digits: int = HASH_PREFIX_DIGITS) -> DataFrame:
    """Adds ``class_rank`` (1..n within the label class, by seeded hash then all columns) and ``class_n``."""
    hashed = rows.withColumn("_h", F.md5(_canonical_text(_HASHED, seed)))
    hashed = hashed.withColumn("_bucket", F.conv(F.substring("_h", 1, digits), 16, 10).cast("bigint"))
    hashed = hashed.withColumn("_one", F.lit(1))
    order = [F.col("_h").asc()] + [F.col(c).asc_nulls_first() for c in rows.columns]
    ranked = running_totals(hashed, [label], "_bucket", order, ["_one"], prefix="_cum", whole_prefix="_whole")
    return ranked.select(*rows.columns, F.col("_cum_one").cast("bigint").alias("class_rank"),
                         F.col("_whole_one").cast("bigint").alias("class_n"))


def stratified_split(dev: DataFrame, label: str = "win", seed: int = SEED) -> DataFrame:
    """Adds ``base``: per class exactly round(0.8 n) half-up rows 'train', the rest 'test'."""
    ranked = class_ranks(dev, label, seed)
    cut = F.floor((F.col("class_n") * TRAIN_SHARE_TENTHS + 5) / 10)
    return ranked.withColumn("base", F.when(F.col("class_rank") <= cut, "train").otherwise("test"))


def stratified_folds(split: DataFrame, k: int = FOLDS) -> DataFrame:
    """Assigns 'train' rows to ``k`` folds by class rank; fold sizes within a class differ by at most one."""
    train = split.where(F.col("base") == "train")
    return train.withColumn("fold", ((F.col("class_rank") - 1) % k).cast("bigint"))


def development_split(training: DataFrame, cutoff: int = OOT_FROM_SEASON, seed: int = SEED) -> DataFrame:
    """All training rows with ``base`` in train / test / oot and the class rank columns."""
    dev = training.where(F.col("Season") < cutoff)
    oot = training.where(F.col("Season") >= cutoff)
    split = stratified_split(dev, seed=seed)
    oot = oot.withColumn("class_rank", F.lit(None).cast("bigint")).withColumn("class_n", F.lit(None).cast("bigint")) \
        .withColumn("base", F.lit("oot"))
    return split.unionByName(oot)


def response_rate(split: DataFrame) -> DataFrame:
    return split.groupBy("base").agg(F.count(F.lit(1)).alias("rows"), F.avg("win").alias("rate"))


def profile_dataset(training: DataFrame) -> DataFrame:
    """Row count, cell count over the 23 model inputs, and an order-independent digest."""
    d = table_digest(training, TRAINING_COLUMNS)
    return d.select(F.col("rows").cast("bigint"), (F.col("rows") * len(MODEL_INPUTS)).cast("bigint").alias("cells"),
                    "digest")


def split_report(split: DataFrame, score: Column | None = None) -> DataFrame:
    """One row per base (Train, Test, Oot): accuracy, AUC of hard predictions, precision, recall."""
    s = score if score is not None else F.lit(1.0) / (F.col("Grid").cast("double") + F.lit(0.5))
    scored = split.select(
        F.initcap("base").alias("base"), F.col("win").alias("label"),
        F.when(s > 0.5, 1).otherwise(0).cast("bigint").alias("prediction"),
    )
    m = evaluation.classification_metrics(scored, ["base"])
    a = evaluation.label_auc(scored, ["base"])
    return m.join(a, ["base"]).select(
        "base", "accuracy", F.coalesce("auc_label", F.lit(0.0)).alias("roc_auc"), "precision", "recall"
    )


# --- jobs ------------------------------------------------------------------------------------

_OUT = ["Series", "Season", "Round", "DriverID", "win", "base"]


def build_training_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_frame(spark, data_dir)


def temporal_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return temporal_split(training_frame(spark, data_dir)).select(*_OUT)


def stratified_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    dev = training_frame(spark, data_dir).where(F.col("Season") < OOT_FROM_SEASON)
    return stratified_split(dev).select(*_OUT)


def stratified_folds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    dev = training_frame(spark, data_dir).where(F.col("Season") < OOT_FROM_SEASON)
    return stratified_folds(stratified_split(dev)).select("Series", "Season", "Round", "DriverID", "win", "fold")


def response_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return response_rate(development_split(training_frame(spark, data_dir)))


def profile_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_dataset(training_frame(spark, data_dir))


def split_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_report(development_split(training_frame(spark, data_dir)))


# --- SQL statements of the same tables, for checking ---------------------------------------

TRAINING_TABLE_SQL = """
WITH h AS (__HISTORY__)
SELECT Series, Season, Round, CircuitID, country, ConstructorName, constructorId, ConstructorNationality,
       DriverID, DriverName, DriverNationality, Nationality, Grid, Status, DifferenceGridPosition,
       WonLastRace, WonLast2Races, WonLast3Races, WonLast4Races, WonLast5Races, WonLast6Races,
       WonLast7Races, WonLast10Races, Top3Last5Races, Top5Last10Races,
       CAST(AverageSpeed AS DOUBLE) AS AverageSpeed,
       CAST(CASE WHEN Position = 1 AND DriverID IS NOT NULL AND Season IS NOT NULL AND Round IS NOT NULL
            THEN 1 ELSE 0 END AS BIGINT) AS win
FROM h
"""

TEMPORAL_SPLIT_SQL = """
SELECT Series, Season, Round, DriverID, win, CASE WHEN Season < 2022 THEN 'dev' ELSE 'oot' END AS base
FROM (__TRAINING__)
"""

_RANKED_SQL = """
WITH t AS (SELECT * FROM (__TRAINING__) WHERE Season < 2022),
h AS (
  SELECT *, md5(concat_ws(chr(1), '42', __HASHED__)) AS _h FROM t
)
SELECT *, row_number() OVER (PARTITION BY win ORDER BY _h, __ORDER__) AS class_rank,
       count(*) OVER (PARTITION BY win) AS class_n
FROM h
"""

STRATIFIED_SPLIT_SQL = """
SELECT Series, Season, Round, DriverID, win,
       CASE WHEN class_rank <= (class_n * 8 + 5) // 10 THEN 'train' ELSE 'test' END AS base
FROM (__RANKED__)
"""

STRATIFIED_FOLDS_SQL = """
SELECT Series, Season, Round, DriverID, win, CAST((class_rank - 1) % 3 AS BIGINT) AS fold
FROM (__RANKED__) WHERE class_rank <= (class_n * 8 + 5) // 10
"""

RESPONSE_RATE_SQL = """
WITH s AS (
  SELECT win, CASE WHEN class_rank <= (class_n * 8 + 5) // 10 THEN 'train' ELSE 'test' END AS base FROM (__RANKED__)
  UNION ALL
  SELECT win, 'oot' FROM (__TRAINING__) WHERE Season >= 2022
)
SELECT base, count(*) AS rows, avg(win) AS rate FROM s GROUP BY base
"""

SPLIT_REPORT_SQL = """
WITH s AS (
  SELECT win, Grid, CASE WHEN class_rank <= (class_n * 8 + 5) // 10 THEN 'Train' ELSE 'Test' END AS base FROM (__RANKED__)
  UNION ALL
  SELECT win, Grid, 'Oot' FROM (__TRAINING__) WHERE Season >= 2022
), p AS (
  SELECT base, win AS y, CASE WHEN 1.0 / (Grid + 0.5) > 0.5 THEN 1 ELSE 0 END AS yhat FROM s
), c AS (
  SELECT base, sum(y * yhat) AS tp, sum((1 - y) * yhat) AS fp, sum(y * (1 - yhat)) AS fn,
         sum((1 - y) * (1 - yhat)) AS tn FROM p GROUP BY base
)
SELECT base, (tp + tn) * 1.0 / (tp + fp + fn + tn) AS accuracy,
       CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp * 1.0 / (tp + fn) + tn * 1.0 / (tn + fp)) / 2 ELSE 0.0 END AS roc_auc,
       CASE WHEN tp + fp > 0 THEN tp * 1.0 / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp * 1.0 / (tp + fn) ELSE 0.0 END AS recall
FROM c
"""


def _fill_sql() -> None:
    from paddock.operators.form import RESULTS_HISTORY_SQL

    hashed = ", ".join(f"coalesce(CAST({c} AS VARCHAR), chr(2))" for c in _HASHED)
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in TRAINING_COLUMNS)
    g = globals()
    g["TRAINING_TABLE_SQL"] = g["TRAINING_TABLE_SQL"].replace("__HISTORY__", RESULTS_HISTORY_SQL)
    ranked = _RANKED_SQL.replace("__HASHED__", hashed).replace("__ORDER__", order)
    for name in ("TEMPORAL_SPLIT_SQL", "STRATIFIED_SPLIT_SQL", "STRATIFIED_FOLDS_SQL", "RESPONSE_RATE_SQL",
                 "SPLIT_REPORT_SQL"):
        g[name] = g[name].replace("__RANKED__", ranked)
    for name in ("TEMPORAL_SPLIT_SQL", "STRATIFIED_SPLIT_SQL", "STRATIFIED_FOLDS_SQL", "RESPONSE_RATE_SQL",
                 "SPLIT_REPORT_SQL"):
        g[name] = g[name].replace("__TRAINING__", g["TRAINING_TABLE_SQL"])


_fill_sql()
