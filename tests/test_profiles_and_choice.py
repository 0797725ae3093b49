"""Merged profiles equal full ones within their bounds; race chances equal the minimum of a plainly written loss."""

import math

import numpy as np
from pyspark.sql import functions as F

from paddock.functions.scratch import Scratch
from paddock.operators import form
from paddock.plans import choice
from tests.oracle import spark_rows


def _season(seed):
    """Made-up races of six drivers, one without a winner and one with two."""
    random = np.random.default_rng(seed)
    rows = []
    for season in (2020, 2021, 2022):
        for rnd in range(1, 9):
            order = np.argsort(np.arange(6) + random.normal(0, 2, 6))
            for place, driver in enumerate(order, 1):
                position = {(2020, 3): place + 1, (2020, 4): max(place - 1, 1)}.get((season, rnd), place)
                rows.append((1, season, rnd, f"d{driver}", f"t{driver // 2}" if driver else None, "c", int(random.integers(0, 7)), position))
    rows += [rows[0], (1, 2022, 1, None, "t1", "c", 1, 9)]
    return rows


SCHEMA = "Series bigint, Season bigint, Round bigint, DriverID string, ConstructorName string, CircuitID string, Grid bigint, Position bigint"


def test_race_chances_minimise_the_loss_and_ignore_their_own_outcome(spark, tmp_path):
    rows = _season(1)
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "a" / "results.parquet"))
    got = choice.race_choice_model(spark, str(tmp_path / "a"))
    chances = {tuple(r)[:4]: r for r in got.collect()}
    assert len(chances) == 3 * 8 * 6
    totals = got.groupBy("Season", "Round").agg(F.sum("prob_victory").alias("p"), F.sum("predicted_winner").alias("n")).collect()
    assert all(abs(r.p - 1) < 1e-9 and r.n == 1 for r in totals)

    entries = Scratch(spark).table(choice.entrants(spark.createDataFrame(rows, SCHEMA)), "entrants").collect()
    races = {}
    for e in entries:
        if e.Season < 2022 and e.winners == 1:
            races.setdefault((e.Season, e.Round), []).append(e)
    assert len(races) == 14

    weights = np.zeros(len(choice.INPUTS))
    for _ in range(50):  # plain Newton steps, race by race
        slope, curve = weights.copy(), np.eye(len(weights))
        for race in races.values():
            x = np.array([[e[c] for c in choice.INPUTS] for e in race])
            p = np.exp(x @ weights) / np.exp(x @ weights).sum()
            slope += p @ x - x[[e.won for e in race].index(1)]
            curve += (x - p @ x).T @ np.diag(p) @ (x - p @ x)
        weights = weights - np.linalg.solve(curve, slope)
    assert np.abs(slope).max() < 1e-8
    for season, rnd in {(e.Season, e.Round) for e in entries}:
        race = [e for e in entries if (e.Season, e.Round) == (season, rnd)]
        share = np.exp([sum(w * e[c] for w, c in zip(weights, choice.INPUTS)) for e in race])
        for e, p in zip(race, share / share.sum()):
            assert math.isclose(chances[1, season, rnd, e.DriverID].prob_victory, p, rel_tol=1e-3)

    turned = [(*r[:7], 7 - r[7]) if r[1:3] == (2022, 8) else r for r in rows]
    spark.createDataFrame(turned, SCHEMA).write.parquet(str(tmp_path / "b" / "results.parquet"))
    again = choice.race_choice_model(spark, str(tmp_path / "b"))
    assert [r[:4] + r[5:] for r in spark_rows(again)] == [r[:4] + r[5:] for r in spark_rows(got)]


def test_without_a_known_winner_all_chances_are_equal(spark, tmp_path):
    rows = [(1, 2023, 1, d, "t", "c", 0, i) for i, d in enumerate("abcd", 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "results.parquet"))
    got = choice.race_choice_model(spark, str(tmp_path)).orderBy("DriverID").collect()
    assert [(r.prob_victory, r.predicted_winner) for r in got] == [(0.25, 1), (0.25, 0), (0.25, 0), (0.25, 0)]
