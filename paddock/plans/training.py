"""Winner model: preprocessing, random forest, grid search, bundles and scoring.

Preprocessing has fixed semantics that differ from Spark ML defaults:

* numeric inputs are centred and divided by the *population* standard
  deviation fitted on the training rows (a constant column divides by 1);
* text inputs are one-hot encoded over their sorted categories with the first
  category dropped, and values unseen in training encode as all zeros: the
  first category is made NULL, which ``StringIndexer(alphabetAsc, keep)`` puts
  with the unseen values, and ``OneHotEncoder(dropLast)`` drops their slot; a
  NULL seen in training is a category of its own.

Preprocessing is fitted once on the training rows, outside the folds, and the
fitted stages plus the forest form one ``PipelineModel``.  Only statistics,
vocabularies and trees reach the Spark driver; rows stay distributed.

The grid search fits one large forest for each leaf size, impurity, feature subset
and fold.  Smaller forests are contained in it and are scored without a fit.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from dataclasses import dataclass, replace
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.scratch import Scratch
from paddock.plans.forest_cuts import Cut, CutTrees, cut_forest, tally
from paddock.plans.sparse_forest import SparseForestClassifier, fit_together
from paddock.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES

NULL_TOKEN = "￿<null>"
SEED = 42


@dataclass(frozen=True)
class ForestParams:
    trees: int = 100
    max_depth: int = 20
    min_leaf: int = 1
    impurity: str = "entropy"
    max_features: str = "sqrt"
    max_leaves: int | None = None


# Full search space.
FULL_GRID = {
    "min_leaf": [1, 2, 3],
    "trees": [30, 40, 50, 100, 150, 200],
    "impurity": ["gini", "entropy"],
    "max_depth": [18, 20, 22, 25, 30],
    "max_features": ["sqrt", "log2"],
}

# Smaller grid of the tracked training run.
TRACKED_GRID = {
    "min_leaf": [1, 2],
    "trees": [25, 50, 100],
    "impurity": ["gini", "entropy"],
    "max_depth": [18, 20],
    "max_features": ["sqrt", "log2"],
}

# The full search space with a cap on the leaves of each tree.
CAPPED_GRID = FULL_GRID | {"max_leaves": [95, 100, 105, 110, 115, 120]}

GRID_ORDER = ("min_leaf", "trees", "impurity", "max_depth", "max_features", "max_leaves")


def grid_candidates(grid: dict[str, list]) -> list[ForestParams]:
    """Candidates in grid order (first key varies slowest)."""
    keys = [k for k in GRID_ORDER if k in grid]
    return [ForestParams(**dict(zip(keys, combo))) for combo in itertools.product(*(grid[k] for k in keys))]


def _q(name: str) -> str:
    return f"`{name}`"


def fit_preprocessing(train: DataFrame, numbers: list[str] = NUMERIC_FEATURES, texts: list[str] = CATEGORICAL_FEATURES,
                      absent: float | None = None) -> PipelineModel:
    """Fits scaling statistics and vocabularies on ``train``; returns the fitted feature pipeline.

    ``absent`` is the scaled value of a missing number, 0 being the mean; without it, missing numbers stay missing.
    """
    text = {c: f"coalesce(CAST({_q(c)} AS STRING), '{NULL_TOKEN}')" for c in texts}
    stats = train.agg(*[F.avg(c).alias(f"m_{c}") for c in numbers],
                      *[F.stddev_pop(c).alias(f"s_{c}") for c in numbers],
                      *[F.min(F.expr(t)).alias(f"first_{c}") for c, t in text.items()],
                      *[F.max(F.expr(t)).alias(f"last_{c}") for c, t in text.items()]).first()
    parts = ["*"]
    for c in numbers:
        m = stats[f"m_{c}"] or 0.0
        s = stats[f"s_{c}"] or 0.0
        s = s if s > 0 else 1.0
        scaled = f"(CAST({_q(c)} AS DOUBLE) - ({m!r})) / ({s!r})"
        parts.append(f"{scaled if absent is None else f'coalesce({scaled}, {absent!r})'} AS {_q('z_' + c)}")
    varied = [c for c in texts if stats[f"first_{c}"] != stats[f"last_{c}"]]
    for c in varied:
        first = stats[f"first_{c}"].encode().hex()
        parts.append(f"nullif({text[c]}, CAST(X'{first}' AS STRING)) AS {_q('t_' + c)}")
    stages = [SQLTransformer(statement=f"SELECT {', '.join(parts)} FROM __THIS__")]
    if varied:
        prepared = stages[0].transform(train)
        stages.append(StringIndexer(inputCols=[f"t_{c}" for c in varied], outputCols=[f"i_{c}" for c in varied],
                                    stringOrderType="alphabetAsc", handleInvalid="keep").fit(prepared))
        stages.append(OneHotEncoder(inputCols=[f"i_{c}" for c in varied], outputCols=[f"o_{c}" for c in varied],
                                    dropLast=True).fit(stages[1].transform(prepared)))
    stages.append(VectorAssembler(inputCols=[f"z_{c}" for c in numbers] + [f"o_{c}" for c in varied],
                                  outputCol="features", handleInvalid="keep"))
    return PipelineModel(stages=stages)


def forest(params: ForestParams, label: str = "win", seed: int = SEED) -> SparseForestClassifier:
    return SparseForestClassifier(
        labelCol=label, featuresCol="features", numTrees=params.trees, maxDepth=params.max_depth,
        minInstancesPerNode=params.min_leaf, impurity=params.impurity, featureSubsetStrategy=params.max_features,
        bootstrap=True, seed=seed, probabilityCol="probability", predictionCol="prediction",
        rawPredictionCol="rawPrediction",
    )


# Forest fits run one Spark job per tree level, each with one task per input partition, so many small
# partitions multiply the cost of a level.  The number depends on the rows alone: bootstrap samples are
# drawn by partition, and the same data has to give the same forest on any cluster.
ROWS_PER_PARTITION = 200_000
LEAST_PARTITIONS = 8


def model_input(prepared: DataFrame, columns: list[str], least_partitions: int = LEAST_PARTITIONS) -> DataFrame:
    """Sized, deterministically ordered and persisted model input.

    Rows are hash-partitioned and sorted by a hash of their content, so bootstrap
    samples (drawn per partition in row order) repeat for the same seed and data.
    """
    n = max(least_partitions, -(-prepared.count() // ROWS_PER_PARTITION))
    return prepared.repartition(n, "_order").sortWithinPartitions("_order").select(*columns).persist()


def with_order(df: DataFrame) -> DataFrame:
    cols = [c for c in df.columns if c != "_order"]
    return df.withColumn("_order", F.xxhash64(F.struct(*[F.col(c) for c in cols])))


def fit_capped(features: DataFrame, params: ForestParams, label: str) -> RandomForestClassificationModel:
    """Fits a forest and keeps the best splits of each tree when the number of leaves is capped."""
    model = forest(params, label).fit(features)
    if params.max_leaves is None:
        return model
    scratch = Scratch(features.sparkSession)
    try:
        model.save(f"{scratch.path}/whole")
        size = Cut(params.trees, params.max_depth, params.max_leaves)
        return cut_forest(features.sparkSession, f"{scratch.path}/whole", size, f"{scratch.path}/capped")
    finally:
        scratch.close()


def fit_forest(train: DataFrame, params: ForestParams = ForestParams(), label: str = "win") -> PipelineModel:
    """Preprocessing and a bootstrapped, unweighted forest fitted as one model."""
    prep = fit_preprocessing(train)
    prepared = prep.transform(with_order(train)).select("_order", "features", F.col(label).cast("double").alias(label))
    features = model_input(prepared, ["features", label])
    try:
        model = fit_capped(features, params, label)
    finally:
        features.unpersist()
    return PipelineModel(stages=list(prep.stages) + [model])


def win_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds ``probability_win`` (class-1 probability) and 0/1 ``predicted`` (probability > 0.5)."""
    scored = model.transform(rows)
    p = vector_to_array(F.col("probability"))[1]
    keep = rows.columns
    return scored.select(*keep, p.alias("probability_win"),
                         F.when(p > 0.5, 1).otherwise(0).cast("bigint").alias("predicted"))


# Labelled rows that the forests of a grid search are fitted on, all folds together.  Longer tables are
# sampled by a hash of their rows; every row is scored, and the chosen forest is fitted on all of them.
SEARCH_ROWS = 30_000
TREES_TOGETHER = 800  # trees of a grid search that grow at once; tasks hold the nodes of all of them


def tune_forest(train_with_folds: DataFrame, grid: list[ForestParams], label: str = "win", fold_col: str = "fold",
                parallelism: int | None = None, search_rows: int = SEARCH_ROWS):
    """Exhaustive grid search by mean class-1 F1 over the given folds; refits the best on all rows.

    Returns (best pipeline model, list of (params, mean F1), position of the best).
    """
    spark = train_with_folds.sparkSession
    prep = fit_preprocessing(train_with_folds)
    prepared = prep.transform(with_order(train_with_folds)).select(
        "_order", "features", F.col(label).cast("double").alias(label), F.col(fold_col).cast("int").alias(fold_col))
    data = model_input(prepared, ["_order", "features", label, fold_col])
    kept_share = min(1.0, search_rows / max(1, data.count()))
    sample = model_input(data.where(F.pmod("_order", F.lit(1 << 20)) < kept_share * (1 << 20)),
                         ["features", label, fold_col])
    try:
        folds = sorted(r[0] for r in data.select(fold_col).distinct().collect())
        alike = defaultdict(list)
        for i, p in enumerate(grid):
            alike[p.min_leaf, p.impurity, p.max_features].append(i)
        fits = [(members, fold) for members in alike.values() for fold in folds]

        # All forests of a batch grow together, since fits of small training sets mostly wait for jobs to start.
        largest = [_largest([grid[i] for i in members]) for members, _ in fits]
        size = max(1, TREES_TOGETHER // max(p.trees for p in largest))
        batches = [slice(at, at + size) for at in range(0, len(fits), size)]

        def fitted(batch: slice) -> list[RandomForestClassificationModel]:
            return fit_together(sample, [forest(p, label) for p in largest[batch]], fold_col, [fold for _, fold in fits[batch]])

        def score(fit: tuple[tuple[list[int], int], RandomForestClassificationModel]) -> list[tuple[int, float]]:
            (members, fold), model = fit
            return list(zip(members, _fold_scores(model, data.where(F.col(fold_col) == fold), [grid[i] for i in members], label)))

        threads = parallelism or spark.sparkContext.defaultParallelism
        totals = [0.0] * len(grid)
        with ThreadPool(min(threads, len(fits))) as pool:
            models = [model for batch in pool.map(inheritable_thread_target(spark)(fitted), batches, chunksize=1) for model in batch]
            for found in pool.map(inheritable_thread_target(spark)(score), list(zip(fits, models)), chunksize=1):
                for i, f1 in found:
                    totals[i] += f1
        scores = [total / len(folds) for total in totals]
        best_i = max(range(len(scores)), key=lambda i: (scores[i], -i))
        final = fit_capped(data.select("features", label), grid[best_i], label)
    finally:
        sample.unpersist()
        data.unpersist()
    return PipelineModel(stages=list(prep.stages) + [final]), list(zip(grid, scores)), best_i


def _largest(candidates: list[ForestParams]) -> ForestParams:
    """The forest that contains all candidates, which differ in size only."""
    return replace(candidates[0], trees=max(p.trees for p in candidates), max_depth=max(p.max_depth for p in candidates))


def _fold_scores(model: RandomForestClassificationModel, held_out: DataFrame, candidates: list[ForestParams], label: str) -> list[float]:
    """Class-1 F1 on the held-out rows of all candidates that ``model`` contains."""
    spark = held_out.sparkSession
    scratch = Scratch(spark)
    try:
        model.save(f"{scratch.path}/whole")
        trees = CutTrees(spark, f"{scratch.path}/whole")
    finally:
        scratch.close()
    cuts = [Cut(p.trees, p.max_depth, p.max_leaves) for p in candidates]
    f1 = [0.0] * len(cuts)
    for r in tally(model, trees, held_out, cuts, label).collect():
        f1[r.cut] = 2 * r.hits / (r.predicted + r.actual) if r.hits else 0.0
    return f1


# A handful of small forests for frequent retraining.
QUICK_GRID = {
    "min_leaf": [1],
    "trees": [30],
    "impurity": ["gini", "entropy"],
    "max_depth": [18],
    "max_features": ["sqrt", "log2"],
}
