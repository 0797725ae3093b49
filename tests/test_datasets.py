import pytest
from pyspark.sql import functions as F
from paddock.plans import datasets as ds
from tests.oracle import assert_same, duck, spark_rows


@pytest.mark.parametrize("job,sql", [
    (ds.build_training_table_job, ds.TRAINING_TABLE_SQL),
    (ds.temporal_split_job, ds.TEMPORAL_SPLIT_SQL),
    (ds.stratified_split_job, ds.STRATIFIED_SPLIT_SQL),
    (ds.stratified_folds_job, ds.STRATIFIED_FOLDS_SQL),
    (ds.response_rate_job, ds.RESPONSE_RATE_SQL),
    (ds.split_report_job, ds.SPLIT_REPORT_SQL),
])
def test_dataset_plans_match_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), duck(sf001), sql) > 0


def test_split_is_exact_and_partition_independent(spark, sf001):
    dev = ds.training_frame(spark, sf001).where("Season < 2022").cache()
    a = ds.stratified_split(dev).select("Series", "Season", "Round", "DriverID", "win", "base")
    b = ds.stratified_split(dev.repartition(3, "Round")).select(*a.columns)
    assert spark_rows(a) == spark_rows(b)
    counts = {(r.win, r.base): r["count"] for r in a.groupBy("win", "base").count().collect()}
    for w in (0, 1):
        n = counts[(w, "train")] + counts[(w, "test")]
        assert counts[(w, "train")] == (8 * n + 5) // 10


def test_folds_balanced(spark, sf001):
    f = ds.stratified_folds_job(spark, sf001).groupBy("win", "fold").count().collect()
    for w in (0, 1):
        sizes = [r["count"] for r in f if r.win == w]
        assert len(sizes) == 3 and max(sizes) - min(sizes) <= 1


def test_profile_digest_ignores_order(spark, sf001):
    t = ds.training_frame(spark, sf001)
    a = ds.profile_dataset(t).first()
    b = ds.profile_dataset(t.repartition(5).orderBy(F.rand(1))).first()
    assert a == b and a.cells == a.rows * 23


def test_bad_speed_text_fails(spark):
    from paddock.plans.datasets import training_table
    from paddock.schemas import HISTORY_COLUMNS
    texts = {"CircuitID", "country", "ConstructorName", "constructorId", "ConstructorNationality", "DriverID",
             "DriverName", "DriverNationality", "Nationality", "Status", "AverageSpeed"}
    schema = ", ".join(f"{c} {'string' if c in texts else 'double' if c == 'Points' else 'bigint'}" for c in HISTORY_COLUMNS)
    row = {c: None for c in HISTORY_COLUMNS}
    row.update(Series=1, Season=2020, Round=1, DriverID="a", Position=1, AverageSpeed="fast")
    df = spark.createDataFrame([tuple(row[c] for c in HISTORY_COLUMNS)], schema)
    with pytest.raises(Exception):
        training_table(df).collect()
    ok = spark.createDataFrame([tuple({**row, "AverageSpeed": "0"}[c] for c in HISTORY_COLUMNS)], schema)
    assert training_table(ok).first().AverageSpeed == 0.0
