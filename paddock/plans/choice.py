"""A race as one contest: its entrants compete for a single win, so their chances sum to 1.

This is a conditional logit model.  An entrant's strength is a weighted sum of what is known
before the start, and their chance is exp(strength) over the sum of it for all entrants.  The
weights minimise the surprise at the winners plus half their own squares, which gives exactly
one solution.  Newton's method finds it: each step is one pass over the races, in which every
task adds up its slopes and curvatures, so that the driver gets under a hundred numbers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.scratch import Scratch
from paddock.operators import history
from paddock.plans import models
from paddock.plans.datasets import OOT_FROM_SEASON
from paddock.schemas import ENTRY_KEY, RACE_KEY
from paddock.sources.tables import read_table

INPUTS = ["grid", "win_in_last_5", "win_in_last_10", "top3_in_last_5", "top3_in_last_10", "top5_in_last_5", "top5_in_last_10",
          "wins_season", "team_wins_season"]
TOLERANCE = 1e-10  # of the squared distance to the solution, measured by the curvature there


def entrants(results: DataFrame) -> DataFrame:
    """One row per race and driver: the inputs, ``won``, and ``winners``, the number of the race's drivers with a first place.

    Rows without a driver are left out.  Drivers without a starting slot stand behind the whole field.
    """
    rows = results.where("DriverID is not null")
    teams = history.constructor_win_stats(results).select(*RACE_KEY, "ConstructorName", F.col("wins_season").alias("team_wins"))
    found = rows.join(teams, [*RACE_KEY, "ConstructorName"], "left").groupBy(*ENTRY_KEY).agg(
        F.min(F.when(F.col("Grid") > 0, F.col("Grid"))).alias("slot"), F.coalesce(F.max("team_wins"), F.lit(0)).alias("team_wins_season"),
        F.max(F.when(F.col("Position") == 1, 1).otherwise(0)).alias("won"))
    for stats in (history.recent_win(rows), history.recent_top_k(rows), history.driver_win_stats(rows).select(*ENTRY_KEY, "wins_season")):
        found = found.join(stats, ENTRY_KEY)
    race = Window.partitionBy(*RACE_KEY)
    found = found.withColumns({"grid": F.coalesce("slot", F.count(F.lit(1)).over(race) + 1), "winners": F.sum("won").over(race)})
    return found.select(*ENTRY_KEY, *[F.col(c).cast("double") for c in INPUTS], "won", "winners")


def _slopes(weights: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds up surprise, slope and curvature at ``weights`` over races, each a list of entrants ``[won, *inputs]``."""
    width = len(weights)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + width + width * width)
        for batch in batches:
            if not batch.num_rows:
                continue
            races = batch.column(0)
            sizes = races.value_lengths().to_numpy(zero_copy_only=False)
            starts = np.cumsum(sizes) - sizes
            cells = races.flatten().flatten().to_numpy(zero_copy_only=False).reshape(-1, width + 1)
            won, x = cells[:, 0], cells[:, 1:]
            strength = x @ weights
            strength = strength - np.repeat(np.maximum.reduceat(strength, starts), sizes)
            shares = np.exp(strength)
            totals = np.repeat(np.add.reduceat(shares, starts), sizes)
            chance = shares / totals
            means = np.add.reduceat(chance[:, None] * x, starts)
            curve = (chance[:, None] * x).T @ x - means.T @ means
            sums += np.concatenate([[won @ (np.log(totals) - strength)], (chance - won) @ x, curve.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums), dtype=np.int32)), pa.array(sums)], ["place", "value"])

    return add_up


def fit_choice(races: DataFrame, width: int) -> np.ndarray:
    """Weights of the inputs; ``races`` has one column with a race's entrants as ``[won, *inputs]``, one of whom won.

    Without any race all weights are 0, and all entrants get equal chances.
    """
    def at(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        parts = races.mapInArrow(_slopes(weights), "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
        sums = np.zeros(1 + width + width * width)
        for part in parts:
            sums[part.place] = part.value
        curve = sums[1 + width:].reshape(width, width) + np.eye(width)
        return sums[0] + weights @ weights / 2, sums[1:1 + width] + weights, curve

    weights = np.zeros(width)
    loss, slope, curve = at(weights)
    while True:
        step = np.linalg.solve(curve, slope)
        gain = slope @ step
        if gain < TOLERANCE:
            return weights - step
        length = 1.0
        while True:  # a full step can overshoot far from the solution
            tried = at(weights - length * step)
            if tried[0] <= loss - length * gain / 4 or length * gain < TOLERANCE * max(loss, 1.0):
                break
            length /= 2
        weights = weights - length * step
        loss, slope, curve = tried


def choice_model(weights: np.ndarray) -> PipelineModel:
    """Adds ``prob_victory`` to entrants, whose race must be there as a whole."""
    strength = " + ".join(f"{float(w)!r}D * {name}" for w, name in zip(weights, INPUTS, strict=True))
    race = f"(PARTITION BY {', '.join(RACE_KEY)})"
    return PipelineModel(stages=[
        SQLTransformer(statement=f"SELECT *, {strength} AS strength FROM __THIS__"),
        SQLTransformer(statement=f"SELECT *, exp(strength - max(strength) OVER {race}) AS share FROM __THIS__"),
        SQLTransformer(statement=f"SELECT *, share / sum(share) OVER {race} AS prob_victory FROM __THIS__"),
    ])


def train_choice_model(entries: DataFrame, scratch: Scratch) -> PipelineModel:
    """Fits the model to the races before the out-of-time seasons that have exactly one winner."""
    known = entries.where((F.col("Season") < OOT_FROM_SEASON) & (F.col("winners") == 1))
    races = known.groupBy(*RACE_KEY).agg(F.collect_list(F.array(F.col("won").cast("double"), *INPUTS)).alias("entrants"))
    return choice_model(fit_choice(scratch.table(races.select("entrants"), "races"), len(INPUTS)))


def race_choice_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entrant's chance of winning, and one predicted winner per race.

    Saves the model as the bundle ``choice``, with its mean surprise at the winners and the share of
    winners that it found in the out-of-time seasons.
    """
    scratch = Scratch(spark)
    results = read_table(spark, data_dir, "results", [*ENTRY_KEY, "ConstructorName", "CircuitID", "Grid", "Position"])
    entries = scratch.table(entrants(results), "entrants")
    model = train_choice_model(entries, scratch)
    favourite = Window.partitionBy(*RACE_KEY).orderBy(F.desc("prob_victory"), "DriverID")
    scored = model.transform(entries).withColumn("predicted_winner", (F.row_number().over(favourite) == 1).cast("bigint"))
    scored = scratch.table(scored.select(*ENTRY_KEY, "prob_victory", "predicted_winner", "won", "winners"), "scored")
    report = scored.where((F.col("Season") >= OOT_FROM_SEASON) & (F.col("winners") == 1) & (F.col("won") == 1)).agg(
        F.count(F.lit(1)).alias("races"), F.avg(-F.log("prob_victory")).alias("log_loss"), F.avg("predicted_winner").alias("winners_found"))
    models.save_bundle(spark, model, models.bundle_path(spark, data_dir, "choice"), INPUTS, report,
                       {"trained_at": dt.datetime.now(dt.timezone.utc).isoformat()})
    return scored.drop("won", "winners")
