import pytest
from pyspark.sql import functions as F

from paddock.operators import evaluation as ev
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("job,sql", [
    (ev.classification_metrics_job, ev.CLASSIFICATION_METRICS_SQL),
    (ev.confusion_matrix_job, ev.CONFUSION_MATRIX_SQL),
    (ev.roc_auc_job, ev.ROC_AUC_SQL),
    (ev.roc_points_job, ev.ROC_POINTS_SQL),
    (ev.f1_metrics_job, ev.F1_METRICS_SQL),
    (ev.log_loss_job, ev.LOG_LOSS_SQL),
])
def test_metrics_match_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), duck(sf001), sql) > 0


def _confusion_frame(spark, tp, fp, fn, tn):
    rows = [(1, 1)] * tp + [(0, 1)] * fp + [(1, 0)] * fn + [(0, 0)] * tn
    return spark.createDataFrame(rows, "label bigint, prediction bigint").withColumn("g", F.lit("x"))


@pytest.mark.parametrize("counts,acc,auc,prec,rec", [
    ((154, 6, 175, 6641), 0.974054, 0.733591, 0.9625, 0.468085),
    ((21, 3, 61, 1659), 0.963303, 0.627146, 0.8750, 0.256098),
    ((20, 0, 38, 1101), 0.967213, 0.672414, 1.0, 0.344828),
])
def test_published_metric_vectors(spark, counts, acc, auc, prec, rec):
    df = _confusion_frame(spark, *counts)
    m = ev.classification_metrics(df, ["g"]).first()
    a = ev.label_auc(df, ["g"]).first()
    assert round(m.accuracy, 6) == acc and round(m.precision, 4) == prec and round(m.recall, 6) == rec
    assert round(a.auc_label, 6) == auc


def test_tracked_run_f1_vector(spark):
    f = ev.f1_metrics(_confusion_frame(spark, 152, 6, 177, 6641), ["g"]).first()
    assert round(f.f1_pos, 6) == 0.624230
    assert round(f.weighted_f1, 6) == 0.969328


def test_auc_single_class_is_null_and_ties_half(spark):
    df = spark.createDataFrame([(1, 0.5), (0, 0.5), (0, 0.1), (1, 0.9)], "label bigint, score double").withColumn("g", F.lit(1))
    assert ev.score_auc(df, ["g"]).first().auc_score == pytest.approx((1 + 0.5 + 1 + 1) / 4)
    one = spark.createDataFrame([(0, 0.3)], "label bigint, score double").withColumn("g", F.lit(1))
    assert ev.score_auc(one, ["g"]).first().auc_score is None


def test_score_auc_agrees_with_spark_evaluator(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    scored = ev._scored(spark, sf001).where("Season = 2010").select(
        F.col("label").cast("double").alias("label"), "score").withColumn("g", F.lit(1))
    ours = ev.score_auc(scored, ["g"]).first().auc_score
    spark_auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC",
                                              numBins=0).evaluate(scored)
    assert ours == pytest.approx(spark_auc, abs=1e-9)
