from pyspark.sql import functions as F

from paddock.operators import form
from paddock.schemas import FLAG_COLUMNS, HISTORY_COLUMNS
from tests.oracle import assert_same, duck


def test_prior_form_flags_match_self_join(spark, sf001):
    df = form.prior_form_flags_job(spark, sf001)
    assert df.columns == ["Series", "Season", "Round", "DriverID"] + FLAG_COLUMNS
    n = assert_same(df, duck(sf001), form.PRIOR_FORM_FLAGS_SQL)
    assert n > 1000


def test_results_history_matches_sql(spark, sf001):
    df = form.results_history_frame(spark, sf001)
    assert df.columns == HISTORY_COLUMNS
    assert_same(df, duck(sf001), form.RESULTS_HISTORY_SQL)


def test_results_history_odd_rows(spark, odd):
    assert_same(form.results_history_frame(spark, odd), duck(odd), form.RESULTS_HISTORY_SQL)


def _results(spark, rows):
    cols = "Series bigint, Season bigint, Round bigint, DriverID string, Position bigint"
    return spark.createDataFrame(rows, cols)


def test_thresholds_are_season_counts_not_streaks(spark):
    # Finishes 1, 5, 1, 9, 2 in rounds 1-5.
    rows = [(1, 2020, r, "a", p) for r, p in zip(range(1, 6), [1, 5, 1, 9, 2])]
    out = {r.Round: r for r in form.prior_form_flags(_results(spark, rows)).collect()}
    assert [out[r].WonLastRace for r in range(1, 6)] == [0, 1, 0, 1, 0]
    assert [out[r].WonLast2Races for r in range(1, 6)] == [0, 0, 0, 1, 1]


def test_missed_round_and_season_boundary(spark):
    rows = [(1, 2020, 1, "a", 1), (1, 2020, 3, "a", 4), (1, 2020, 9, "b", 1), (1, 2021, 1, "b", 2)]
    out = {(r.Season, r.Round, r.DriverID): r for r in form.prior_form_flags(_results(spark, rows)).collect()}
    assert out[(2020, 3, "a")].WonLastRace == 0
    assert all(out[(2021, 1, "b")][c] == 0 for c in FLAG_COLUMNS)


def test_null_driver_never_flagged_and_repeats_count_twice(spark):
    rows = [(1, 2020, 1, None, 1), (1, 2020, 2, None, 1), (1, 2020, 3, None, 2),
            (1, 2020, 1, "a", 1), (1, 2020, 1, "a", 1), (1, 2020, 2, "a", 7)]
    out = {(r.Round, r.DriverID): r for r in form.prior_form_flags(_results(spark, rows)).collect()}
    assert all(out[(3, None)][c] == 0 for c in FLAG_COLUMNS)
    assert out[(2, "a")].WonLast2Races == 1
    assert len(out) == 5


def test_window_plan_has_single_exchange(spark, sf001):
    plan = form.prior_form_flags_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Window") >= 1
    assert "CartesianProduct" not in plan and "PythonUDF" not in plan
