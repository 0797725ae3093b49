import pytest

from paddock.operators import circuits as c
from tests.oracle import assert_same, duck, spark_rows


def test_duration_formats(spark):
    from pyspark.sql import functions as F
    from paddock.functions.durations import duration_ms
    vals = ["1:32:15.123", "1:21.456", "23.512", "0", "", None, "abc", "23:07.266", " 24.5 "]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r.ms for r in df.select(duration_ms(F.col("t")).alias("ms")).collect()]
    assert got == [5535123, 81456, 23512, None, None, None, None, 1387266, 24500]


def test_approx_entrants_close_to_exact(spark, sf001):
    got = {r.CircuitID: (r.drivers, r.races) for r in c.approx_entrants_per_circuit_job(spark, sf001).collect()}
    exact = dict(((k, (d, n)) for k, d, n in duck(sf001).execute(
        "SELECT CircuitID, count(DISTINCT DriverID), count(DISTINCT (Series, Season, Round)) FROM results GROUP BY 1").fetchall()))
    assert got.keys() == exact.keys()
    for k, (d, n) in exact.items():
        assert got[k][1] == n and abs(got[k][0] - d) <= 0.05 * d


def test_home_flags_shape(spark, sf001):
    df = c.home_race_flags_job(spark, sf001)
    assert df.count() > 0
    assert df.where("driver_home = 1").count() > 0


def test_results_qualy_one_row_per_entry(spark, sf001):
    from paddock.operators import qualy
    df = qualy.build_results_qualy_job(spark, sf001)
    keys = duck(sf001).execute(
        "SELECT count(*) FROM (SELECT DISTINCT Series, Season, Round, DriverID FROM results WHERE DriverID IS NOT NULL)").fetchone()[0]
    assert df.count() == keys
    assert df.where("gap_to_pole_ms < 0").count() == 0
    assert df.where("quali_position IS NOT NULL").count() > 0.9 * keys


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_pit_strategy_matches_sql(spark, folder, request):
    from paddock.operators import strategy
    d = request.getfixturevalue(folder)
    assert_same(strategy.pit_strategy_summary_job(spark, d), duck(d), strategy.PIT_STRATEGY_SUMMARY_SQL)
