"""Model invariants on the smallest tables (fits are the slow part of the suite)."""

import pytest
from pyspark.sql import functions as F

from paddock.plans import datasets, models, training


@pytest.fixture(scope="module")
def small(spark, sf0001):
    return sf0001


def test_preprocessing_scales_and_encodes_as_specified(spark):
    # Scaling uses the population deviation; one-hot drops the first sorted category; unseen -> zeros.
    from paddock.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES
    cols = {c: 0.0 for c in NUMERIC_FEATURES}
    rows = []
    for g, cat in zip([1, 2, 3], ["a", "b", "c"]):
        r = dict(cols, Grid=float(g), **{c: "k" for c in CATEGORICAL_FEATURES})
        r["CircuitID"] = cat
        rows.append(r)
    schema = ", ".join([f"{c} double" for c in NUMERIC_FEATURES] + [f"{c} string" for c in CATEGORICAL_FEATURES])
    df = spark.createDataFrame([tuple(r[c] for c in NUMERIC_FEATURES + CATEGORICAL_FEATURES) for r in rows], schema)
    prep = training.fit_preprocessing(df)
    unseen = df.limit(1).withColumn("CircuitID", F.lit("z"))
    out = prep.transform(df.unionByName(unseen)).select("Grid", "CircuitID", "features").collect()
    grid_z = sorted(round(r.features[0], 6) for r in out[:3])
    assert grid_z == [-1.224745, 0.0, 1.224745]
    cats = {r.CircuitID: list(r.features.toArray()[len(NUMERIC_FEATURES):]) for r in out}
    assert cats == {"a": [0.0, 0.0], "b": [1.0, 0.0], "c": [0.0, 1.0], "z": [0.0, 0.0]}


def test_fit_score_bundle_roundtrip(spark, small):
    out = models.model_bundle_roundtrip_job(spark, small).collect()
    assert out and all(r.prob_before == r.prob_after for r in out)
    assert all(0.0 <= r.prob_before <= 1.0 for r in out)


def test_train_and_predict_winners(spark, small):
    report = {r.base: r for r in models.train_winner_model_job(spark, small).collect()}
    assert set(report) == {"Train", "Test", "Oot"}
    for r in report.values():
        assert all(0.0 <= v <= 1.0 for v in (r.accuracy, r.roc_auc, r.precision, r.recall))
    winners = models.predict_race_winners_job(spark, small)
    per_race = winners.groupBy("Series", "Season", "Round").agg(F.sum("predicted_winner").alias("n")).collect()
    assert per_race and all(r.n == 1 for r in per_race)
    probs = models.predict_probability_job(spark, small)
    assert probs.where("prob_victory < 0 OR prob_victory > 1").count() == 0


def test_grid_order_and_size():
    assert len(training.grid_candidates(training.FULL_GRID)) == 360
    assert len(training.grid_candidates(training.TRACKED_GRID)) == 48
    first = training.grid_candidates(training.FULL_GRID)[0]
    assert (first.min_leaf, first.trees, first.impurity, first.max_depth, first.max_features) == (1, 30, "gini", 18, "sqrt")


def test_search_scores_every_candidate_and_caps_leaves(spark, small):
    grid = {"min_leaf": [1], "trees": [2, 5], "impurity": ["gini"], "max_depth": [3, 6], "max_features": ["sqrt"], "max_leaves": [4, 9]}
    split = models.prepared_split(spark, small).where("base = 'train'").persist()
    model, scores, best = training.tune_forest(split, training.grid_candidates(grid))
    assert [p for p, _ in scores] == training.grid_candidates(grid) and len(scores) == 8
    assert all(0.0 <= f1 <= 1.0 for _, f1 in scores) and scores[best][1] == max(f1 for _, f1 in scores)
    chosen, forest = scores[best][0], model.stages[-1]
    assert forest.getNumTrees == chosen.trees
    assert all((t.numNodes + 1) // 2 <= chosen.max_leaves and t.depth <= chosen.max_depth for t in forest.trees)


def test_one_hot_blocks_line_up(spark):
    """Three varying text columns with NULLs: exact vectors, and unseen values encode as zeros."""
    from paddock.plans.training import fit_preprocessing
    from paddock.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES

    first, second, third = CATEGORICAL_FEATURES[:3]

    def frame(rows):
        numbers = ", ".join(f"`{c}` double" for c in NUMERIC_FEATURES)
        texts = ", ".join(f"`{c}` string" for c in CATEGORICAL_FEATURES)
        filled = [[1.0] * len(NUMERIC_FEATURES) + [*row, *["same"] * (len(CATEGORICAL_FEATURES) - 3)] for row in rows]
        return spark.createDataFrame(filled, f"{numbers}, {texts}")

    model = fit_preprocessing(frame([("a", "x", "p"), ("b", "y", "q"), ("c", None, "r"), ("a", "x", "p")]))
    scored = model.transform(frame([("a", "x", "p"), ("b", "y", "q"), ("c", None, "r"), ("new", "new", "new"), ("a", "y", "new")]))
    blocks = [list(r.features.toArray())[len(NUMERIC_FEATURES):] for r in scored.select("features").collect()]
    # Sorted categories without the first: b c | y NULL | q r.
    assert blocks == [[0, 0, 0, 0, 0, 0], [1, 0, 1, 0, 1, 0], [0, 1, 0, 1, 0, 1], [0, 0, 0, 0, 0, 0], [0, 0, 1, 0, 0, 0]]


def test_inputs_are_encoded_without_selecting_from_wide_vectors(spark):
    """Selecting slots takes each row as long as the vocabulary is; the first category has to go before encoding."""
    from pyspark.ml.feature import VectorSlicer
    from paddock.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES

    table = spark.range(50).select(*[F.lit(1.0).alias(c) for c in NUMERIC_FEATURES], *[F.format_string("it's \\ %03d", "id").alias(c) for c in CATEGORICAL_FEATURES])
    model = training.fit_preprocessing(table)
    assert not any(isinstance(stage, VectorSlicer) for stage in model.stages)
    features = [r.features for r in model.transform(table).select("features").collect()]
    assert {v.size for v in features} == {len(NUMERIC_FEATURES) + 49 * len(CATEGORICAL_FEATURES)}
    assert sorted(v.numNonzeros() for v in features) == [0] + [len(CATEGORICAL_FEATURES)] * 49


def test_rows_are_scored_once_for_all_metrics(spark):
    scored = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score(i):
        scored.add(1)
        return i / 100

    rows = spark.range(0, 100, 1, 2).select(F.lit("train").alias("base"), F.expr("id % 100 div 60").alias("win"), score("id").alias("probability_win"))
    rows = rows.withColumn("predicted", F.expr("bigint(probability_win >= 0.6)"))
    assert models.training_run_metrics(rows)["training_accuracy_score"] == 1 and scored.value == 100
    assert [r.asDict() for r in models.split_metrics(rows).collect()] == [dict(base="Train", accuracy=1, roc_auc=1, precision=1, recall=1)]
    assert scored.value == 200
