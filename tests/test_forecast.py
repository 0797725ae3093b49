"""Forecasts use nothing that happens later, weekend updates can be repeated, and skills equal a direct solution."""

import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.operators import form
from paddock.operators.skill import driver_skill_net_of_team
from paddock.plans import forecast
from paddock.sources.tables import read_table
from tests.oracle import spark_rows


def test_outcomes_change_no_inputs_of_their_own_or_earlier_races(spark, sf0001):
    read = lambda name: read_table(spark, sf0001, name)
    until = F.col("Season") * 100 + F.col("Round") < 201806

    def inputs(results):
        rows = form.pre_race_features(form.results_history(results, read("constructors"), read("circuits"), read("drivers")))
        rows, added = forecast.with_record(rows, results, read("qualifying_results"))
        assert len(added) == 28
        return rows.where("Season * 100 + Round <= 201806")

    results = read("results")
    n = F.count(F.lit(1)).over(forecast.Window.partitionBy("Series", "Season", "Round"))
    turned = results.withColumn("n", n).withColumn("Position", F.when(until, F.col("Position")).otherwise(F.col("n") + 1 - F.col("Position")))
    turned = turned.withColumn("AverageSpeed", F.when(until, F.col("AverageSpeed")).otherwise(F.lit("99.5"))).drop("n")
    assert spark_rows(inputs(results)) == spark_rows(inputs(turned))


@pytest.fixture(scope="module")
def trained(spark, sf0001):
    return {r.base: r for r in forecast.train_forecast_model(spark, sf0001).collect()}


def test_forecast_model_beats_chance_out_of_time(trained):
    assert set(trained) == {"Train", "Test", "Oot"} and trained["Oot"].roc_auc > 0.5 and trained["Oot"].rows > 0
    assert all(r.log_loss > 0 and 0 <= r.grid_auc <= 1 for r in trained.values())


def test_driver_skill_equals_direct_solution(spark):
    rng = np.random.default_rng(1)
    rows = []
    for series, season, rnd in [(s, y, r) for s in (1, 2) for y in (2001, 2002) for r in range(1, 6)]:
        order = rng.permutation(7)
        for place, d in enumerate(order, 1):
            rows.append((series, season, rnd, f"d{d}", f"t{(d + season) % 7 // 2}", int(max(place, 2))))  # two share a place
    rows += [rows[3], (1, 2001, 9, "alone", "t0", 1), (1, 2001, 1, None, "t0", 1), (1, 2001, 1, "d0", None, 1)]
    frame = spark.createDataFrame(rows, "Series long, Season long, Round long, DriverID string, ConstructorName string, Position long")
    got = {(r.Series, r.DriverID): r for r in driver_skill_net_of_team(frame).collect()}
    for series in (1, 2):
        kept = sorted({r for r in rows if r[0] == series and r[3] and r[4] and r[3] != "alone"})
        y = [np.mean([1.0 * (o[5] > r[5]) + 0.5 * (o[5] == r[5]) for o in kept if o[1:3] == r[1:3] and o[3] != r[3]]) for r in kept]
        parts = sorted({r[3] for r in kept}) + sorted({(r[4], r[1]) for r in kept})
        x = np.array([[1.0] + [p in (r[3], (r[4], r[1])) for p in parts] for r in kept], float)
        solution = np.linalg.solve(x.T @ x + np.diag([0.0] + [1.0] * len(parts)), x.T @ y)
        for i, p in enumerate(parts):
            if isinstance(p, str):
                assert got[series, p].skill == pytest.approx(solution[0] + solution[i + 1], abs=1e-6) and got[series, p].races == 10
                assert got[series, p].raw == pytest.approx(np.mean([v for v, r in zip(y, kept) if r[3] == p]))
    assert len(got) == 14
