"""Classification metrics per group, as Spark aggregates.

Every operator takes a scored frame (a 0/1 label, a 0/1 prediction and/or a
numeric score) and the group columns, so the same code evaluates a fitted
model or a deterministic stand-in score.  Undefined ratios (empty
denominators) are 0, as in common ML tooling; AUC is NULL for a group with a
single class.

Counts come from one ``groupBy`` with conditional sums (map-side partial
aggregation).  Curves aggregate by distinct score first and then take
bucketed running totals (``paddock.functions.running``), so no group is
sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.running import running_totals, score_bucket
from paddock.sources.tables import read_table

EPS = 1e-15


def _n(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def stand_in_scores(results: DataFrame) -> DataFrame:
    """Deterministic scored set from results: win label, score 1/(Grid+0.5), prediction score > 0.5."""
    score = F.lit(1.0) / (F.col("Grid").cast("double") + F.lit(0.5))
    return results.select(
        "Series", "Season", "Round", "DriverID", "Grid", "Position",
        F.when(F.col("Position") == 1, 1).otherwise(0).cast("bigint").alias("label"),
        score.alias("score"),
        F.when(score > 0.5, 1).otherwise(0).cast("bigint").alias("prediction"),
    )


def confusion_counts(df: DataFrame, by: Sequence[str], label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    y, p = F.col(label), F.col(prediction)
    return df.groupBy(*by).agg(
        _n((y == 1) & (p == 1)).alias("tp"),
        _n((y == 0) & (p == 1)).alias("fp"),
        _n((y == 1) & (p == 0)).alias("fn"),
        _n((y == 0) & (p == 0)).alias("tn"),
    )


def classification_metrics(df: DataFrame, by: Sequence[str], label: str = "label",
                           prediction: str = "prediction") -> DataFrame:
    """Accuracy and class-1 precision and recall per group."""
    c = confusion_counts(df, by, label, prediction)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    return c.select(
        *by,
        _ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
    )


def confusion_matrix(df: DataFrame, by: Sequence[str], label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Four rows per group, one per (label, prediction), zero-filled."""
    c = confusion_counts(df, by, label, prediction)
    def cell(y: int, p: int, n: str) -> Column:
        return F.struct(F.lit(y).cast("bigint").alias("label"), F.lit(p).cast("bigint").alias("prediction"),
                        F.col(n).alias("n"))

    cells = F.array(cell(0, 0, "tn"), cell(0, 1, "fp"), cell(1, 0, "fn"), cell(1, 1, "tp"))
    return c.select(*by, F.inline(cells))


def label_auc(df: DataFrame, by: Sequence[str], label: str = "label",
              prediction: str = "prediction") -> DataFrame:
    """AUC of hard 0/1 predictions: mean of recall and specificity; NULL with one class."""
    c = confusion_counts(df, by, label, prediction)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    pos, neg = tp + fn, tn + fp
    auc = F.when((pos > 0) & (neg > 0), (tp / pos + tn / neg) / 2.0)
    return c.select(*by, auc.alias("auc_label"))


def _score_counts(df: DataFrame, by: Sequence[str], score: str, label: str) -> DataFrame:
    grouped = list(by) if by else []
    base = df if grouped else df.withColumn("_all", F.lit(0))
    keys = grouped or ["_all"]
    per_score = base.groupBy(*keys, score).agg(
        _n(F.col(label) == 1).alias("pos"), _n(F.col(label) == 0).alias("neg")
    )
    return per_score, keys


def roc_points(df: DataFrame, by: Sequence[str], score: str = "score", label: str = "label",
               buckets: int = 1024) -> DataFrame:
    """(fpr, tpr) at each distinct score threshold (score >= s counts as positive), plus (NULL, 0, 0)."""
    per_score, keys = _score_counts(df, by, score, label)
    bucketed = score_bucket(score, keys, per_score, buckets)
    cum = running_totals(bucketed, keys, "_bucket", [F.col(score).desc()], ["pos", "neg"],
                         descending_buckets=True)
    totals = per_score.groupBy(*keys).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    both = F.col("P") > 0
    both_n = F.col("N") > 0
    defined = both & both_n
    pts = cum.join(totals, keys).select(
        *keys, F.col(score).cast("double").alias("threshold"),
        F.when(defined, F.col("cum_neg") / F.col("N")).alias("fpr"),
        F.when(defined, F.col("cum_pos") / F.col("P")).alias("tpr"),
    )
    origin = totals.select(
        *keys, F.lit(None).cast("double").alias("threshold"),
        F.when(defined, F.lit(0.0)).alias("fpr"), F.when(defined, F.lit(0.0)).alias("tpr"),
    )
    out = pts.unionByName(origin)
    return out.select(*by, "threshold", "fpr", "tpr")


def score_auc(df: DataFrame, by: Sequence[str], score: str = "score", label: str = "label",
              buckets: int = 1024) -> DataFrame:
    """AUC of a continuous score, ties counting one half; NULL with one class."""
    per_score, keys = _score_counts(df, by, score, label)
    bucketed = score_bucket(score, keys, per_score, buckets)
    cum = running_totals(bucketed, keys, "_bucket", [F.col(score).asc()], ["neg"])
    # cum_neg is inclusive: negatives at or below this score.
    below = F.col("cum_neg") - F.col("neg")
    part = cum.groupBy(*keys).agg(
        F.sum(F.col("pos").cast("double") * (below + 0.5 * F.col("neg"))).alias("_num"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
    )
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_num") / (F.col("P").cast("double") * F.col("N")))
    return part.select(*by, auc.alias("auc_score"))


def roc_auc(df: DataFrame, by: Sequence[str], score: str = "score", label: str = "label",
            prediction: str = "prediction") -> DataFrame:
    return label_auc(df, by, label, prediction).join(score_auc(df, by, score, label), list(by), "full_outer") \
        .select(*by, "auc_label", "auc_score")


def f1_metrics(df: DataFrame, by: Sequence[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Class-1 F1 and support-weighted precision, recall and F1 over both classes."""
    c = confusion_counts(df, by, label, prediction)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))

    def f1(p: Column, r: Column) -> Column:
        return F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))

    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    n1, n0 = tp + fn, tn + fp
    total = n1 + n0
    w1 = F.when(total > 0, n1 / total).otherwise(F.lit(0.0))
    w0 = F.when(total > 0, n0 / total).otherwise(F.lit(0.0))
    return c.select(
        *by,
        f1(p1, r1).alias("f1_pos"),
        (w1 * p1 + w0 * p0).alias("weighted_precision"),
        (w1 * r1 + w0 * r0).alias("weighted_recall"),
        (w1 * f1(p1, r1) + w0 * f1(p0, r0)).alias("weighted_f1"),
    )


def log_loss(df: DataFrame, by: Sequence[str], probability: str = "probability", label: str = "label") -> DataFrame:
    """Mean negative log-likelihood of the true class; probabilities clipped to [1e-15, 1-1e-15]."""
    p = F.least(F.greatest(F.col(probability), F.lit(EPS)), F.lit(1.0 - EPS))
    nll = F.when(F.col(label) == 1, -F.log(p)).otherwise(-F.log(1.0 - p))
    return df.groupBy(*by).agg(F.avg(nll).alias("log_loss"))


# --- jobs over the stand-in scored set -------------------------------------------------------

def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return stand_in_scores(read_table(spark, data_dir, "results", ["Series", "Season", "Round", "DriverID", "Grid", "Position"]))


def classification_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return classification_metrics(_scored(spark, data_dir), ["Season"])


def confusion_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion_matrix(_scored(spark, data_dir), ["Season"])


def roc_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc_auc(_scored(spark, data_dir), ["Season"])


def roc_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc_points(_scored(spark, data_dir), ["Season"])


def f1_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return f1_metrics(_scored(spark, data_dir), ["Season"])


def log_loss_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _scored(spark, data_dir).withColumn("probability", F.least(F.col("score"), F.lit(1.0)))
    return log_loss(scored, ["Season"])


# Stand-in scored set as SQL, shared by the statements below.
SCORED_SQL = """
SELECT Season, CAST(CASE WHEN Position = 1 THEN 1 ELSE 0 END AS BIGINT) AS label,
       1.0 / (Grid + 0.5) AS score,
       CAST(CASE WHEN 1.0 / (Grid + 0.5) > 0.5 THEN 1 ELSE 0 END AS BIGINT) AS prediction
FROM results
"""

_COUNTS_SQL = """
WITH s AS (""" + SCORED_SQL + """)
SELECT Season,
       count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
       count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
       count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn
FROM s GROUP BY Season
"""

CLASSIFICATION_METRICS_SQL = """
SELECT Season,
       (tp + tn) * 1.0 / (tp + fp + fn + tn) AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp * 1.0 / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp * 1.0 / (tp + fn) ELSE 0.0 END AS recall
FROM (""" + _COUNTS_SQL + """)
"""

CONFUSION_MATRIX_SQL = """
WITH s AS (""" + SCORED_SQL + """),
seasons AS (SELECT DISTINCT Season FROM s),
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS t(label, prediction))
SELECT z.Season, CAST(c.label AS BIGINT) AS label, CAST(c.prediction AS BIGINT) AS prediction,
       CAST((SELECT count(*) FROM s WHERE s.Season = z.Season AND s.label = c.label
             AND s.prediction = c.prediction) AS BIGINT) AS n
FROM seasons z, cells c
"""

ROC_AUC_SQL = """
WITH s AS (""" + SCORED_SQL + """),
pairs AS (
  SELECT p.Season,
         sum(CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0.0 END) AS wins
  FROM s p JOIN s q ON p.Season = q.Season AND p.label = 1 AND q.label = 0
  GROUP BY p.Season
), c AS (""" + _COUNTS_SQL + """)
SELECT c.Season,
       CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp * 1.0 / (tp + fn) + tn * 1.0 / (tn + fp)) / 2 END AS auc_label,
       CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN pairs.wins / ((tp + fn) * (tn + fp)) END AS auc_score
FROM c LEFT JOIN pairs ON pairs.Season = c.Season
"""

ROC_POINTS_SQL = """
WITH s AS (""" + SCORED_SQL + """),
tot AS (SELECT Season, sum(label) AS P, sum(1 - label) AS N FROM s GROUP BY Season),
th AS (SELECT DISTINCT Season, score FROM s)
SELECT th.Season, th.score AS threshold,
       CASE WHEN P > 0 AND N > 0 THEN
         (SELECT count(*) FROM s WHERE s.Season = th.Season AND s.label = 0 AND s.score >= th.score) * 1.0 / N END AS fpr,
       CASE WHEN P > 0 AND N > 0 THEN
         (SELECT count(*) FROM s WHERE s.Season = th.Season AND s.label = 1 AND s.score >= th.score) * 1.0 / P END AS tpr
FROM th JOIN tot ON tot.Season = th.Season
UNION ALL
SELECT Season, NULL, CASE WHEN P > 0 AND N > 0 THEN 0.0 END, CASE WHEN P > 0 AND N > 0 THEN 0.0 END FROM tot
"""

F1_METRICS_SQL = """
WITH c AS (""" + _COUNTS_SQL + """),
r AS (
  SELECT Season, tp + fn AS n1, tn + fp AS n0,
         CASE WHEN tp + fp > 0 THEN tp * 1.0 / (tp + fp) ELSE 0.0 END AS p1,
         CASE WHEN tp + fn > 0 THEN tp * 1.0 / (tp + fn) ELSE 0.0 END AS r1,
         CASE WHEN tn + fn > 0 THEN tn * 1.0 / (tn + fn) ELSE 0.0 END AS p0,
         CASE WHEN tn + fp > 0 THEN tn * 1.0 / (tn + fp) ELSE 0.0 END AS r0
  FROM c
), f AS (
  SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0.0 END AS f1,
            CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0.0 END AS f0
  FROM r
)
SELECT Season, f1 AS f1_pos,
       (n1 * p1 + n0 * p0) / (n1 + n0) AS weighted_precision,
       (n1 * r1 + n0 * r0) / (n1 + n0) AS weighted_recall,
       (n1 * f1 + n0 * f0) / (n1 + n0) AS weighted_f1
FROM f
"""

LOG_LOSS_SQL = """
WITH s AS (
  SELECT Season, CASE WHEN Position = 1 THEN 1 ELSE 0 END AS label,
         least(greatest(least(1.0, 1.0 / (Grid + 0.5)), 1e-15), 1 - 1e-15) AS p
  FROM results
)
SELECT Season, avg(CASE WHEN label = 1 THEN -ln(p) ELSE -ln(1 - p) END) AS log_loss
FROM s GROUP BY Season
"""
