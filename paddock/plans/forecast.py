"""Winner forecasts from what is known before the start.

An entry's inputs are its place on the grid, circuit, team and driver, this season's form, and
the driver's and team's record up to the race before.  No outcome of the race itself or of a
later one enters them, so the measured quality is that of a real forecast.

New races are forecast from the landed qualifying page.  Their entries join the stored results
as rows without an outcome, and the same windows that serve training give them their record.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.config import table_location
from paddock.functions.scratch import Scratch
from paddock.operators import evaluation, form, history, refresh
from paddock.operators.winners import pick_winner
from paddock.plans import datasets, models, training
from paddock.plans.sparse_forest import SparseForestClassifier
from paddock.schemas import CATEGORICAL_FEATURES, ENTRY_KEY, FLAG_COLUMNS, RESULTS_COLUMNS
from paddock.sources import extract
from paddock.sources.tables import path_exists, read_table, replace_table

TEXTS = [c for c in CATEGORICAL_FEATURES if c != "Status"]
STRENGTHS = [0.01, 0.001]  # of the penalty, tried when a forecast model is trained
PIT_LANE = 40  # starting slot that Grid 0 stands for, behind any grid
_START = f"SELECT *, ln(CASE WHEN Grid > 0 THEN Grid ELSE {PIT_LANE} END) AS start FROM __THIS__"


def _records(results: DataFrame, qualifying: DataFrame) -> list[tuple[list[str], DataFrame]]:
    """Statistics before each race with the columns that they are keyed by."""
    team_key = [*ENTRY_KEY[:3], "ConstructorName"]
    team = history.constructor_win_stats(results)
    return [
        (ENTRY_KEY, history.driver_win_stats(results)),
        (team_key, team.select(*team_key, *[F.col(c).alias(f"team_{c}") for c in team.columns if c not in team_key])),
        (ENTRY_KEY, history.pole_stats(qualifying)),
        (ENTRY_KEY, history.qualifying_form(qualifying)),
        (ENTRY_KEY, history.circuit_form(results)),
        (ENTRY_KEY, history.win_streak(results)),
        (ENTRY_KEY, history.recent_win(results)),
        (ENTRY_KEY, history.recent_top_k(results)),
    ]


def with_record(entries: DataFrame, results: DataFrame, qualifying: DataFrame) -> tuple[DataFrame, list[str]]:
    """``entries`` with the record of driver and team before the race, and the names of the added columns."""
    added = []
    for key, stats in _records(results, qualifying):
        added += [c for c in stats.columns if c not in key]
        entries = entries.join(stats, key, "left")
    return entries, added


def examples(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Every training row with its label, split, fold and inputs, and the names of the inputs."""
    rows, added = with_record(models.prepared_split(spark, data_dir), read_table(spark, data_dir, "results"),
                              read_table(spark, data_dir, "qualifying_results"))
    inputs = [*TEXTS, "Grid", *FLAG_COLUMNS, *added]
    return rows.select(*dict.fromkeys([*ENTRY_KEY, "win", "base", "fold", *inputs])), inputs


def fit_best(train: DataFrame, inputs: list[str], estimator: Estimator, settings: list[dict]) -> tuple[PipelineModel, list[float]]:
    """``estimator`` with the setting of the highest mean AUC over the folds, fitted on all rows, and the means of all settings."""
    start = SQLTransformer(statement=_START)
    numbers = ["start", *[c for c in inputs if c not in TEXTS and c != "Grid"]]
    prep = training.fit_preprocessing(start.transform(train), numbers, TEXTS, absent=0.0)
    stages = [start, *prep.stages]
    prepared = PipelineModel(stages=stages).transform(training.with_order(train))
    data = training.model_input(
        prepared.withColumns({"win": F.col("win").cast("double"), "fold": F.col("fold").cast("int")}), ["features", "win", "fold"])
    try:
        auc = BinaryClassificationEvaluator(labelCol="win", rawPredictionCol="probability", numBins=0)
        search = CrossValidator(estimator=estimator, estimatorParamMaps=settings, evaluator=auc, numFolds=datasets.FOLDS, foldCol="fold",
                                parallelism=train.sparkSession.sparkContext.defaultParallelism)
        found = search.fit(data)
        return PipelineModel(stages=[*stages, found.bestModel]), list(found.avgMetrics)
    finally:
        data.unpersist()


def _report(scored: DataFrame) -> DataFrame:
    """Quality of the win probability for each base, beside that of the starting order."""
    slot = F.when(F.col("Grid") > 0, F.col("Grid")).otherwise(PIT_LANE * 1000)
    s = scored.select(F.initcap("base").alias("base"), F.col("win").alias("label"), F.col("predicted").alias("prediction"),
                      F.col("probability_win").alias("score"), F.col("probability_win").alias("probability"), (-slot).cast("double").alias("order"))
    grid = evaluation.score_auc(s, ["base"], score="order").withColumnRenamed("auc_score", "grid_auc")
    rows = s.groupBy("base").agg(F.count(F.lit(1)).alias("rows"))
    parts = [evaluation.score_auc(s, ["base"]).withColumnRenamed("auc_score", "roc_auc"), evaluation.log_loss(s, ["base"]), grid,
             evaluation.classification_metrics(s, ["base"])]
    for part in parts:
        rows = rows.join(part, "base")
    return rows


def _logistic() -> LogisticRegression:
    return LogisticRegression(labelCol="win", regParam=0.01, maxIter=40, standardization=False)


def train_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tunes a logistic regression, saves it as the bundle ``forecast`` and returns its quality by base."""
    started = time.time()
    scratch = Scratch(spark)
    rows, inputs = examples(spark, data_dir)
    rows = scratch.table(rows, "examples")
    estimator = _logistic()
    model, means = fit_best(rows.where("base = 'train'"), inputs, estimator, [{estimator.regParam: s} for s in STRENGTHS])
    scored = scratch.table(models.win_probability(model, rows).select("base", "win", "Grid", "probability_win", "predicted"), "scored")
    report = scratch.table(_report(scored).select("base", "rows", "roc_auc", "log_loss", "grid_auc"), "report")
    models.save_bundle(spark, model, models.bundle_path(spark, data_dir, "forecast"), inputs, report, {
        "trained_at": dt.datetime.now(dt.timezone.utc).isoformat(), "train_seconds": round(time.time() - started, 3),
        "fold_auc": dict(zip(map(str, STRENGTHS), means))})
    return report


def classifier_kinds() -> dict[str, Estimator]:
    """One setting for each kind of classifier that is compared."""
    return {
        "decision_tree": SparseForestClassifier(labelCol="win", numTrees=1, bootstrap=False, featureSubsetStrategy="all", maxDepth=6,
                                                minInstancesPerNode=20, seed=training.SEED),
        "logistic_regression": _logistic(),
        "random_forest": SparseForestClassifier(labelCol="win", numTrees=40, maxDepth=8, minInstancesPerNode=5, seed=training.SEED),
    }


def compare_winner_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits every kind of classifier on the same rows and folds, records each as a run and saves the best."""
    scratch = Scratch(spark)
    rows, inputs = examples(spark, data_dir)
    rows = scratch.table(rows, "examples")
    fitted, reports = {}, []
    for name, estimator in sorted(classifier_kinds().items()):
        started = dt.datetime.now(dt.timezone.utc)
        model, (cv_auc,) = fit_best(rows.where("base = 'train'"), inputs, estimator, [{}])
        scored = scratch.table(models.win_probability(model, rows).select("base", "win", "Grid", "probability_win", "predicted"), f"scored-{name}")
        report = scratch.table(_report(scored).select(
            F.lit(name).alias("model"), "base", "accuracy", "precision", "recall", "roc_auc", "log_loss", F.lit(cv_auc).alias("cv_auc")), f"report-{name}")
        settings = {param.name: value for param, value in estimator.extractParamMap().items()}
        values = {f"{r.base}_{c}": r[c] for r in report.collect() for c in report.columns[2:] if r[c] is not None}
        models.record_run(spark, models.runs_path(spark, data_dir), {"model": name, **settings}, values, started, dt.datetime.now(dt.timezone.utc))
        fitted[name] = (cv_auc, model, report)
        reports.append(report)
    best = min(fitted, key=lambda name: (-fitted[name][0], name))
    models.save_bundle(spark, fitted[best][1], models.bundle_path(spark, data_dir, "compared"), inputs, fitted[best][2],
                       {"trained_at": dt.datetime.now(dt.timezone.utc).isoformat(), "model": best})
    out = reports[0]
    for report in reports[1:]:
        out = out.union(report)
    return out.withColumn("best", (F.col("model") == best).cast("bigint"))


def entries_to_forecast(results: DataFrame, qualified: DataFrame, landed: DataFrame) -> DataFrame:
    """Entries of races after the last stored one, as results rows without an outcome, with ``gap``.

    ``gap`` counts the driver's earlier forecast races that have no result in ``landed``.  Entries of
    one ``gap`` can share a history: none of them would count there as a race that another one's driver ran.
    """
    new = refresh.after_cursor(qualified.where("DriverID is not null"), refresh.latest_cursor(results))
    first = new.groupBy(*ENTRY_KEY).agg(F.min(F.struct(
        F.col("Position").alias("Grid"), "CircuitID", "ConstructorName", "ConstructorNationality", "Nationality")).alias("entry"))
    ran = landed.select(*ENTRY_KEY, F.lit(0).alias("open")).distinct()
    earlier = Window.partitionBy("Series", "DriverID").orderBy("Season", "Round").rowsBetween(Window.unboundedPreceding, -1)
    gap = F.coalesce(F.sum(F.coalesce("open", F.lit(1))).over(earlier), F.lit(0))
    return first.join(ran, ENTRY_KEY, "left").select(*ENTRY_KEY, "entry.*", gap.alias("gap"))


def forecast_new_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win probability of every driver who qualified for a race without a stored result; writes and returns them."""
    path = models.bundle_path(spark, data_dir, "forecast")
    if not path_exists(spark, f"{path}/info"):
        train_forecast_model(spark, data_dir)
    model, inputs = models.load_bundle(spark, path)
    scratch = Scratch(spark)
    stored = {name: read_table(spark, data_dir, name) for name in ("results", "qualifying_results", "payloads", "constructors", "circuits", "drivers")}
    results, qualifying = stored["results"], stored["qualifying_results"]
    landed = scratch.table(refresh.new_rows(results, refresh.incoming_results(stored["payloads"])), "landed")
    past = results.select(*RESULTS_COLUMNS).unionByName(landed.select(*RESULTS_COLUMNS))
    runs = qualifying.unionByName(refresh.new_rows(qualifying, refresh.incoming_qualifying(stored["payloads"])).select(*qualifying.columns))
    entries = scratch.table(entries_to_forecast(results, extract.extract_qualifying(stored["payloads"])[0], landed), "entries")
    scored = None
    for gap in range((entries.agg(F.max("gap")).first()[0] or 0) + 1):
        asked = entries.where(F.col("gap") == gap).drop("gap")
        together = past.unionByName(asked, allowMissingColumns=True)
        rows = form.results_history(together, stored["constructors"], stored["circuits"], stored["drivers"]).where("Position is null")
        rows, _ = with_record(rows, together, runs)
        # A team name with two ids gives an entry two rows; the smaller id stands for it.
        order = Window.partitionBy(*ENTRY_KEY).orderBy(*[F.col(c).asc_nulls_last() for c in ("constructorId", "country", "DriverName", "DriverNationality")])
        rows = rows.withColumn("_n", F.row_number().over(order)).where("_n = 1")
        part = models.score_with_bundle(model, inputs, rows, ENTRY_KEY)
        scored = part if scored is None else scored.unionByName(part)
    picked = pick_winner(scored.withColumnRenamed("probability_win", "prob_victory"), "prob_victory")
    picked = picked.select(*ENTRY_KEY, F.col("Grid").cast("bigint").alias("quali_position"), "prob_victory", "predicted_winner")
    return replace_table(picked, table_location(spark, f"forecasts/{models.scope(data_dir)}"))
