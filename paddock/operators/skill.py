"""Driver skill apart from the car.

Each result is the share of rivals beaten, modelled as an average plus a driver's part plus
the part of a team in a season.  Team changes and teammates tie the parts together.  Both are
kept small by a penalty, which gives every series a unique solution.

Observations first shrink to a count and a sum for each driver, team and season, which is all
that the fit needs of them.  A series then has as many rows as entries in its calendar, however
many results it holds, and one task solves its equations by conjugate gradients.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.schemas import RACE_KEY
from paddock.sources.tables import read_table

TOLERANCE = 1e-9  # of the remainder's length; skills are then exact to about as many places


def beaten_shares(results: DataFrame) -> DataFrame:
    """``(Series, Season, Round, DriverID, ConstructorName, y)``: share of a race's other drivers that finished behind.

    Equal places count one half.  Rows without driver or team and races with one driver are left out.
    """
    rows = results.where("DriverID is not null and ConstructorName is not null")
    places = rows.groupBy(*RACE_KEY, "DriverID").agg(F.min("Position").alias("place"))
    race = Window.partitionBy(*RACE_KEY)
    here, behind = race.orderBy("place").rangeBetween(0, 0), race.orderBy("place").rangeBetween(1, Window.unboundedFollowing)
    one, n = F.count(F.lit(1)), F.col("n")
    counted = places.select("*", one.over(race).alias("n"), (one.over(behind) + (one.over(here) - 1) / 2).alias("beaten")).where("n > 1")
    shares = counted.select(*RACE_KEY, "DriverID", (F.col("beaten") / (n - 1)).alias("y"))
    return rows.select(*RACE_KEY, "DriverID", "ConstructorName").distinct().join(shares, [*RACE_KEY, "DriverID"])


def solve_parts(left: np.ndarray, right: np.ndarray, n: np.ndarray, total: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Average, driver parts and team parts that minimise squared errors plus squared parts.

    Cell ``i`` holds ``n[i]`` observations with sum ``total[i]`` of driver ``left[i]`` and team ``right[i]``.
    """
    drivers = left.max() + 1
    mean = total.sum() / n.sum()

    def by_part(values: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(left, values, drivers), np.bincount(right, values)])

    def level(parts: np.ndarray) -> tuple[np.ndarray, float]:
        fit = parts[left] + parts[drivers + right]
        return fit, (n * fit).sum() / n.sum()

    rest = by_part(total - n * mean)
    parts, way, size = np.zeros(len(rest)), rest, rest @ rest
    while size > TOLERANCE ** 2:
        fit, centre = level(way)
        product = by_part(n * (fit - centre)) + way
        length = size / (way @ product)
        parts, rest = parts + length * way, rest - length * product
        before, size = size, rest @ rest
        way = rest + size / before * way
    return mean - level(parts)[1], parts[:drivers], parts[drivers:]


def _solve(cells: pd.DataFrame) -> pd.DataFrame:
    cells = cells.sort_values(["DriverID", "ConstructorName", "Season"])
    left, drivers = pd.factorize(cells["DriverID"])
    right = cells.groupby(["ConstructorName", "Season"]).ngroup().to_numpy()
    average, skill, _ = solve_parts(left, right, cells["n"].to_numpy(float), cells["total"].to_numpy())
    return pd.DataFrame({"Series": cells["Series"].iloc[0], "DriverID": drivers, "skill": average + skill})


def driver_skill_net_of_team(results: DataFrame) -> DataFrame:
    """``Series, DriverID, races, raw, skill``: skill is the share of rivals beaten in an average car."""
    shares = beaten_shares(results)
    cells = shares.groupBy("Series", "DriverID", "ConstructorName", "Season").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("total"))
    skills = cells.groupBy("Series").applyInPandas(_solve, "Series bigint, DriverID string, skill double")
    raw = shares.groupBy("Series", "DriverID").agg(F.count_distinct("Season", "Round").alias("races"), F.avg("y").alias("raw"))
    return raw.join(skills, ["Series", "DriverID"]).select("Series", "DriverID", "races", "raw", "skill")


def driver_skill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return driver_skill_net_of_team(read_table(spark, data_dir, "results", [*RACE_KEY, "DriverID", "ConstructorName", "Position"]))
