"""Model jobs: train, tune, save and reload bundles, score races, record runs, backtest.

A *bundle* is a folder with the fitted ``PipelineModel`` (``model/``) and three
small Parquet tables: ``features`` (the model's input columns in order),
``metrics`` (the split report) and ``info`` (train time, parameters).  Scoring
jobs read the feature list from the bundle, never from code.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.config import new_run_id, table_location
from paddock.operators import evaluation
from paddock.operators.winners import pick_winner
from paddock.plans import datasets
from paddock.plans.training import (
    FULL_GRID, QUICK_GRID, TRACKED_GRID, ForestParams, fit_forest, grid_candidates, tune_forest, win_probability,
)
from paddock.schemas import MODEL_INPUTS
from paddock.sources.tables import append_table, path_exists, replace_table

SCORING_SEASON = 2024
SCORING_FROM_ROUND = 16
SPOT_SEASON = 2024
SPOT_ROUND = 12
KEYS = ["Series", "Season", "Round", "DriverID"]


def scope(data_dir: str) -> str:
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def runs_path(spark: SparkSession, data_dir: str) -> str:
    return table_location(spark, f"runs/{scope(data_dir)}/records")


def bundle_path(spark: SparkSession, data_dir: str, name: str = "winner") -> str:
    return table_location(spark, f"models/{scope(data_dir)}/{name}")


# --- bundles ---------------------------------------------------------------------------------

def save_bundle(spark: SparkSession, model: PipelineModel, path: str, features: list[str], metrics: DataFrame,
                info: dict) -> None:
    model.write().overwrite().save(f"{path}/model")
    spark.createDataFrame([(i, c) for i, c in enumerate(features)], "position int, feature string") \
        .coalesce(1).write.mode("overwrite").parquet(f"{path}/features")
    metrics.coalesce(1).write.mode("overwrite").parquet(f"{path}/metrics")
    spark.createDataFrame([(k, json.dumps(v)) for k, v in info.items()], "key string, value string") \
        .coalesce(1).write.mode("overwrite").parquet(f"{path}/info")


def load_bundle(spark: SparkSession, path: str) -> tuple[PipelineModel, list[str]]:
    model = PipelineModel.load(f"{path}/model")
    feats = [r.feature for r in spark.read.parquet(f"{path}/features").orderBy("position").collect()]
    return model, feats


def score_with_bundle(model: PipelineModel, features: list[str], rows: DataFrame, keep: list[str]) -> DataFrame:
    """Scores ``rows`` using only the bundle's input columns; adds probability_win and predicted."""
    inputs = rows.select(*dict.fromkeys(keep + features))
    return win_probability(model, inputs)


# --- training --------------------------------------------------------------------------------

def split_metrics(scored: DataFrame) -> DataFrame:
    """Split report from hard predictions: one row per base (Train, Test, Oot).  Rows are scored once for all metrics."""
    s = scored.select(F.initcap("base").alias("base"), F.col("win").alias("label"), F.col("predicted").alias("prediction")).persist()
    try:
        m = evaluation.classification_metrics(s, ["base"])
        a = evaluation.label_auc(s, ["base"])
        report = m.join(a, ["base"]).select("base", "accuracy", F.coalesce("auc_label", F.lit(0.0)).alias("roc_auc"),
                                            "precision", "recall")
        return scored.sparkSession.createDataFrame(report.collect(), report.schema)
    finally:
        s.unpersist()


def prepared_split(spark: SparkSession, data_dir: str) -> DataFrame:
    training = datasets.training_frame(spark, data_dir)
    split = datasets.development_split(training)
    folds = split.where(F.col("base") == "train").withColumn("fold", ((F.col("class_rank") - 1) % datasets.FOLDS).cast("int"))
    rest = split.where(F.col("base") != "train").withColumn("fold", F.lit(None).cast("int"))
    return folds.unionByName(rest).drop("class_rank", "class_n")


@contextmanager
def kept_split(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    """The prepared split, computed once for all passes inside the block."""
    split = prepared_split(spark, data_dir).persist()
    try:
        yield split
    finally:
        split.unpersist()


def train_winner_model(spark: SparkSession, data_dir: str, grid: dict = QUICK_GRID, parallelism: int | None = None,
                       bundle: str = "winner") -> tuple[DataFrame, PipelineModel, list, int]:
    """Tunes on three stratified folds by class-1 F1, refits the best, reports and saves the bundle."""
    t0 = time.time()
    split = prepared_split(spark, data_dir).persist()
    candidates = grid_candidates(grid)
    model, scores, best = tune_forest(split.where(F.col("base") == "train"), candidates, parallelism=parallelism)
    scored = win_probability(model, split)
    metrics = split_metrics(scored)
    save_bundle(spark, model, bundle_path(spark, data_dir, bundle), MODEL_INPUTS, metrics, {
        "trained_at": dt.datetime.now(dt.timezone.utc).isoformat(),
        "train_seconds": round(time.time() - t0, 3),
        "best_params": candidates[best].__dict__,
        "grid": grid,
    })
    split.unpersist()
    return metrics, model, scores, best


def ensure_bundle(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, list[str]]:
    path = bundle_path(spark, data_dir)
    if not path_exists(spark, f"{path}/model"):
        train_winner_model(spark, data_dir)
    return load_bundle(spark, path)


def train_winner_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics, _, _, _ = train_winner_model(spark, data_dir)
    return metrics


def tune_forest_job(spark: SparkSession, data_dir: str, grid: dict = FULL_GRID) -> DataFrame:
    """One row per grid candidate with its mean three-fold class-1 F1; best = 1 for exactly one."""
    candidates = grid_candidates(grid)
    with kept_split(spark, data_dir) as split:
        _, scores, best = tune_forest(split.where(F.col("base") == "train"), candidates)
    rows = [(p.min_leaf, p.trees, p.impurity, p.max_depth, p.max_features, float(s), 1 if i == best else 0)
            for i, (p, s) in enumerate(scores)]
    return spark.createDataFrame(rows, "min_leaf bigint, trees bigint, impurity string, max_depth bigint, "
                                       "max_features string, mean_f1 double, best bigint")


def fit_forest_job(spark: SparkSession, data_dir: str, params: ForestParams = ForestParams()) -> DataFrame:
    """Fits the forest on the stratified 'train' rows; scores every 'test' row."""
    with kept_split(spark, data_dir) as split:
        model = fit_forest(split.where(F.col("base") == "train"), params)
    test = win_probability(model, split.where(F.col("base") == "test"))
    return test.select(*KEYS, F.col("probability_win").alias("probability"), F.col("predicted").alias("prediction"))


def predict_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    model, feats = ensure_bundle(spark, data_dir)
    split = prepared_split(spark, data_dir)
    scored = score_with_bundle(model, feats, split, KEYS + ["base"])
    return scored.select(*KEYS, F.initcap("base").alias("base"), F.col("predicted").alias("prediction"))


def predict_probability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    model, feats = ensure_bundle(spark, data_dir)
    training = datasets.training_frame(spark, data_dir)
    scored = score_with_bundle(model, feats, training, KEYS)
    return scored.select(*KEYS, F.col("probability_win").alias("prob_victory"))


def predict_race_winners(model: PipelineModel, features: list[str], training: DataFrame,
                         season: int = SCORING_SEASON, from_round: int = SCORING_FROM_ROUND) -> DataFrame:
    return score_races(model, features, training.where((F.col("Season") == season) & (F.col("Round") >= from_round)))


def score_races(model: PipelineModel, features: list[str], rows: DataFrame) -> DataFrame:
    """Every entrant with its probability of winning and one predicted winner for each race."""
    scored = score_with_bundle(model, features, rows, KEYS + ["CircuitID", "country"])
    picked = pick_winner(scored.withColumnRenamed("probability_win", "prob_victory"), "prob_victory")
    return picked.select("Series", "Season", "Round", "CircuitID", "country", "DriverID", "predicted_winner", "prob_victory")


def predict_race_winners_job(spark: SparkSession, data_dir: str) -> DataFrame:
    model, feats = ensure_bundle(spark, data_dir)
    return predict_race_winners(model, feats, datasets.training_frame(spark, data_dir))


def spot_check_race_job(spark: SparkSession, data_dir: str, series: int | None = None,
                        season: int = SPOT_SEASON, rnd: int = SPOT_ROUND) -> DataFrame:
    """Train / Test as usual and one held-out race as 'Oot'; writes the race's confusion counts and ROC points."""
    model, feats = ensure_bundle(spark, data_dir)
    split = prepared_split(spark, data_dir)
    if series is None:
        series = split.agg(F.min("Series")).first()[0]
    race = split.where((F.col("Series") == series) & (F.col("Season") == season) & (F.col("Round") == rnd)) \
        .withColumn("base", F.lit("oot"))
    rows = split.where(F.col("base") != "oot").unionByName(race)
    scored = score_with_bundle(model, feats, rows, KEYS + ["base", "win"]).persist()
    report = split_metrics(scored)
    oot = scored.where(F.col("base") == "oot").select(
        F.lit("Oot").alias("base"), F.col("win").alias("label"), F.col("predicted").alias("prediction"),
        F.col("probability_win").alias("score"))
    side = table_location(spark, f"models/{scope(data_dir)}/spot_check")
    replace_table(evaluation.confusion_matrix(oot, ["base"]), f"{side}/confusion")
    replace_table(evaluation.roc_points(oot, ["base"]), f"{side}/roc_points")
    return report


def model_bundle_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits, saves a bundle, reloads it and scores every training row with both models."""
    path = bundle_path(spark, data_dir, "roundtrip")
    with kept_split(spark, data_dir) as split:
        model = fit_forest(split.where(F.col("base") == "train"), ForestParams(trees=30, max_depth=18))
        metrics = split_metrics(win_probability(model, split))
        save_bundle(spark, model, path, MODEL_INPUTS, metrics, {"trained_at": dt.datetime.now(dt.timezone.utc).isoformat()})
    reloaded, feats = load_bundle(spark, path)
    training = datasets.training_frame(spark, data_dir)
    # Both models score the same rows in one pass, so the pairing needs no row ids.
    before = win_probability(model, training).withColumnRenamed("probability_win", "prob_before").drop("predicted")
    after = score_with_bundle(reloaded, feats, before, KEYS + ["prob_before"])
    return after.select(*KEYS, "prob_before", F.col("probability_win").alias("prob_after"))


# --- run records -----------------------------------------------------------------------------

RUN_SCHEMA = "run_id string, kind string, name string, value string"


def record_run(spark: SparkSession, target: str, params: dict, metrics: dict, started: dt.datetime,
               ended: dt.datetime, run_id: str | None = None) -> str:
    """Appends one run's parameters, metrics and times; earlier runs are never rewritten."""
    rid = run_id or new_run_id()
    rows = [(rid, "param", k, v if isinstance(v, str) else json.dumps(v)) for k, v in params.items()]
    rows += [(rid, "metric", k, repr(float(v))) for k, v in metrics.items()]
    rows += [(rid, "time", "start", started.isoformat()), (rid, "time", "end", ended.isoformat())]
    append_table(spark.createDataFrame(rows, RUN_SCHEMA).coalesce(1), target)
    return rid


def training_run_metrics(scored_train: DataFrame) -> dict[str, float]:
    """Metrics of a run on its training rows, as a tracking tool would log them.  Rows are scored once for all metrics."""
    s = scored_train.select(F.col("win").alias("label"), F.col("predicted").alias("prediction"),
                            F.col("probability_win").alias("score"), F.col("probability_win").alias("probability"),
                            F.lit(1).alias("g")).persist()
    try:
        c = evaluation.classification_metrics(s, ["g"]).first()
        f = evaluation.f1_metrics(s, ["g"]).first()
        auc = evaluation.score_auc(s, ["g"]).first()
        ll = evaluation.log_loss(s, ["g"]).first()
    finally:
        s.unpersist()
    return {
        "training_accuracy_score": c.accuracy,
        "training_precision_score": f.weighted_precision,
        "training_recall_score": f.weighted_recall,
        "training_f1_score": f.weighted_f1,
        "training_score": f.f1_pos,
        "training_roc_auc": auc.auc_score if auc.auc_score is not None else 0.5,
        "training_log_loss": ll.log_loss,
    }


def train_winner_model_tracked_job(spark: SparkSession, data_dir: str, grid: dict = TRACKED_GRID) -> DataFrame:
    """Trains with the tracked grid and appends the run's parameters, metrics and input profile."""
    started = dt.datetime.now(dt.timezone.utc)
    metrics, model, scores, best = train_winner_model(spark, data_dir, grid, bundle="winner_tracked")
    with kept_split(spark, data_dir) as split:
        train = split.where(F.col("base") == "train")
        values = training_run_metrics(win_probability(model, train))
        profile = datasets.profile_dataset(train.select(*datasets.TRAINING_COLUMNS)).first()
    best_params = grid_candidates(grid)[best]
    params = {**{f"classifier__{k}": v for k, v in best_params.__dict__.items()}, "grid": grid,
              "input_rows": profile.rows, "input_cells": profile.cells, "input_digest": profile.digest}
    target = runs_path(spark, data_dir)
    rid = record_run(spark, target, params, values, started, dt.datetime.now(dt.timezone.utc))
    return spark.read.parquet(target).where((F.col("run_id") == rid) & (F.col("kind") == "metric")) \
        .select("run_id", "name", F.col("value").cast("double").alias("value"))


def record_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits one forest, records its parameters and metrics, and returns every recorded run."""
    started = dt.datetime.now(dt.timezone.utc)
    params = ForestParams(trees=30, max_depth=18)
    with kept_split(spark, data_dir) as split:
        train = split.where(F.col("base") == "train")
        model = fit_forest(train, params)
        values = training_run_metrics(win_probability(model, train))
    target = runs_path(spark, data_dir)
    record_run(spark, target, {f"classifier__{k}": v for k, v in params.__dict__.items()}, values, started,
               dt.datetime.now(dt.timezone.utc))
    return spark.read.parquet(target)


# --- walk-forward backtest -------------------------------------------------------------------

def rolling_backtest(training: DataFrame, seasons: list[int], params: ForestParams) -> DataFrame:
    """For each test season: train on all earlier seasons, pick one winner per race, count hits."""
    spark = training.sparkSession
    out = []
    for season in seasons:
        train = training.where(F.col("Season") < season)
        test = training.where(F.col("Season") == season)
        model = fit_forest(train, params)
        scored = win_probability(model, test).withColumnRenamed("probability_win", "prob_victory")
        picked = pick_winner(scored, "prob_victory").where(F.col("predicted_winner") == 1)
        out.append(picked.agg(
            F.lit(season).cast("bigint").alias("Season"), F.count(F.lit(1)).alias("races"),
            F.sum("win").cast("bigint").alias("hits"), F.avg("win").alias("hit_rate"),
        ).withColumn("train_rows", F.lit(train.count()).cast("bigint")))
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result


def rolling_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtests every season that has earlier seasons with both classes to train on."""
    training = datasets.training_frame(spark, data_dir).persist()
    by_season = training.groupBy("Season").agg(F.sum("win").alias("wins"), F.count(F.lit(1)).alias("rows")) \
        .orderBy("Season").collect()
    seasons, wins_before, rows_before = [], 0, 0
    for r in by_season:
        if wins_before > 0 and rows_before > wins_before:
            seasons.append(r.Season)
        wins_before += r.wins
        rows_before += r.rows
    return rolling_backtest(training, seasons, ForestParams(trees=30, max_depth=12))
