"""How teammates did against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sources.tables import read_table

_TEAM = ["Series", "Season", "ConstructorName"]


def _duels(entries: DataFrame, met: str, ahead: str) -> DataFrame:
    """Per team, season and pair of drivers: races both entered, and how often each was ahead."""
    race = [*_TEAM, "Round"]
    known = entries.where("DriverID is not null and ConstructorName is not null and ConstructorName <> '0'")
    best = known.groupBy(*race, "DriverID").agg(F.min("Position").alias("Position"))
    a = best.select(*race, F.col("DriverID").alias("driver_a"), F.col("Position").alias("a"))
    b = best.select(*race, F.col("DriverID").alias("driver_b"), F.col("Position").alias("b"))
    pairs = a.join(b, race).where("driver_a < driver_b")  # a team enters a handful of cars
    return pairs.groupBy(*_TEAM, "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias(met), F.count_if(F.col("a") < F.col("b")).alias(f"{ahead}_a"),
        F.count_if(F.col("b") < F.col("a")).alias(f"{ahead}_b"))


def teammate_head_to_head(results: DataFrame, qualifying: DataFrame) -> DataFrame:
    """One row per season, team and pair of teammates; counts are 0 where the two never met in that kind of session."""
    both = _duels(results, "races", "race").join(_duels(qualifying, "qualifyings", "quali"), [*_TEAM, "driver_a", "driver_b"], "full")
    counts = ["races", "race_a", "race_b", "qualifyings", "quali_a", "quali_b"]
    return both.select(*_TEAM, "driver_a", "driver_b", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])


def teammate_head_to_head_job(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = [*_TEAM, "Round", "DriverID", "Position"]
    return teammate_head_to_head(read_table(spark, data_dir, "results", columns), read_table(spark, data_dir, "qualifying_results", columns))


TEAMMATE_HEAD_TO_HEAD_SQL = """
WITH entries AS (
  SELECT 'r' AS kind, Series, Season, Round, ConstructorName, DriverID, Position FROM results
  UNION ALL SELECT 'q', Series, Season, Round, ConstructorName, DriverID, Position FROM qualifying_results
), best AS (
  SELECT kind, Series, Season, Round, ConstructorName, DriverID, min(Position) AS p FROM entries
  WHERE DriverID IS NOT NULL AND ConstructorName <> '0' GROUP BY ALL
)
SELECT a.Series, a.Season, a.ConstructorName, a.DriverID AS driver_a, b.DriverID AS driver_b,
  count(*) FILTER (a.kind = 'r') AS races, count(*) FILTER (a.kind = 'r' AND a.p < b.p) AS race_a,
  count(*) FILTER (a.kind = 'r' AND b.p < a.p) AS race_b, count(*) FILTER (a.kind = 'q') AS qualifyings,
  count(*) FILTER (a.kind = 'q' AND a.p < b.p) AS quali_a, count(*) FILTER (a.kind = 'q' AND b.p < a.p) AS quali_b
FROM best a JOIN best b ON a.kind = b.kind AND a.Series = b.Series AND a.Season = b.Season AND a.Round = b.Round
  AND a.ConstructorName = b.ConstructorName AND a.DriverID < b.DriverID
GROUP BY ALL
"""
