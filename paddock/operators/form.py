"""Season-to-date prior form and the per-entrant history feature table.

Every results row gets counts over the *same driver's earlier rounds of the
same series and season*: wins, top-3 and top-5 finishes.  Repeated stored rows
count every time they appear; rows of the same round never count.  The flags
are thresholds on those counts (``WonLast3Races`` means "at least three wins
earlier this season", not a streak), plus ``WonLastRace``: a win at exactly
``Round - 1``.

The counts are RANGE-framed windows over ``Round`` partitioned by
``(Series, Season, DriverID)``: one shuffle, one ``Window`` node, no self-join.
Partitions are one driver's season, so they stay small however many series
run side by side.  Repeated rows are counted on the same partitioning beforehand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.config import table_location
from paddock.functions.dealing import tasks_for
from paddock.functions.digest import digest_aggregates
from paddock.schemas import FLAG_COLUMNS, HISTORY_COLUMNS
from paddock.sources.tables import overwrite_partitions, path_exists, read_table, replace_table

# Win-count thresholds behind WonLast{n}Races.
WIN_THRESHOLDS = (2, 3, 4, 5, 6, 7, 10)


def with_prior_form_flags(results: DataFrame, copies: Column | None = None) -> DataFrame:
    """Adds the ten 0/1 form flags to every results row, each of which stands for ``copies`` stored rows (one by default)."""
    def _count_if(cond: Column) -> Column:
        return F.sum(F.when(cond, F.lit(1) if copies is None else copies).otherwise(0))

    season = Window.partitionBy("Series", "Season", "DriverID").orderBy("Round")
    earlier = season.rangeBetween(Window.unboundedPreceding, -1)
    previous = season.rangeBetween(-1, -1)
    pos = F.col("Position")
    wins = _count_if(pos == 1).over(earlier)
    top3 = _count_if(pos <= 3).over(earlier)
    top5 = _count_if(pos <= 5).over(earlier)
    last = _count_if(pos == 1).over(previous)
    known = F.col("DriverID").isNotNull()

    def flag(cond: Column) -> Column:
        return F.when(known & F.coalesce(cond, F.lit(False)), F.lit(1)).otherwise(F.lit(0)).cast("bigint")

    flags = {"WonLastRace": flag(last > 0)}
    for n in WIN_THRESHOLDS:
        flags[f"WonLast{n}Races"] = flag(wins >= n)
    flags["Top3Last5Races"] = flag(top3 >= 5)
    flags["Top5Last10Races"] = flag(top5 >= 10)
    return results.withColumns(flags)


def prior_form_flags(results: DataFrame) -> DataFrame:
    """One row per distinct (Series, Season, Round, DriverID) with its ten flags."""
    keyed = with_prior_form_flags(results.select("Series", "Season", "Round", "DriverID", "Position"))
    return keyed.select("Series", "Season", "Round", "DriverID", *FLAG_COLUMNS).distinct()


def team_ids(constructors: DataFrame) -> DataFrame:
    """Distinct (team name, id) pairs over all years; a rebranded name keeps both ids."""
    return constructors.select(
        F.col("Name").alias("_team_name"), F.col("constructorId")
    ).distinct()


def circuit_countries(circuits: DataFrame) -> DataFrame:
    return circuits.select(F.col("circuitId").alias("_circuit_id"), "country").distinct()


def driver_names(drivers: DataFrame) -> DataFrame:
    # Keys differ from results' DriverID only by case; rename before joining.
    return drivers.select(
        F.col("driverId").alias("_driver_id"),
        F.col("GivenName").alias("DriverName"),
        F.col("Nationality").alias("DriverNationality"),
    ).distinct()


def results_history(results: DataFrame, constructors: DataFrame, circuits: DataFrame,
                    drivers: DataFrame) -> DataFrame:
    """The history feature table: results rows with flags and dimension attributes, distinct.

    Dimensions are de-duplicated; Spark broadcasts those that it measures as small.
    Repeated rows become one with their number before anything is added to them:
    the flags weigh a row by that number, and every dimension side is distinct.
    So only stored columns are held for the comparison, on the partitioning that
    the windows need anyway.
    """
    base_cols = [
        "Series", "Season", "Round", "CircuitID", "ConstructorName", "ConstructorNationality",
        "DriverID", "Nationality", "Position", "Points", "Grid", "Status", "AverageSpeed",
    ]
    tasks = tasks_for(results)
    counted = results.select(*base_cols).repartition(tasks, "Series", "Season", "DriverID").groupBy(*base_cols).agg(F.count(F.lit(1)).alias("_copies"))
    rows = with_prior_form_flags(counted, F.col("_copies")).withColumn("DifferenceGridPosition", F.col("Grid") - F.col("Position"))
    joined = (
        rows.join(team_ids(constructors), F.col("ConstructorName") == F.col("_team_name"), "left")
        .join(circuit_countries(circuits), F.col("CircuitID") == F.col("_circuit_id"), "left")
        # Too many drivers to broadcast: the rows are dealt anew, over as many tasks as the names.
        .join(driver_names(drivers.repartition(tasks, "driverId")), F.col("DriverID") == F.col("_driver_id"), "left")
    )
    return joined.select(*HISTORY_COLUMNS)


def pre_race_features(history: DataFrame) -> DataFrame:
    """History columns known before the start: drops finish, points, status, speed, places gained."""
    cols = [
        "Series", "Season", "Round", "DriverID", "CircuitID", "country", "ConstructorName",
        "constructorId", "ConstructorNationality", "DriverName", "DriverNationality",
        "Nationality", "Grid",
    ] + FLAG_COLUMNS
    return history.select(*cols).distinct()


def _history_inputs(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "results"),
        read_table(spark, data_dir, "constructors"),
        read_table(spark, data_dir, "circuits"),
        read_table(spark, data_dir, "drivers"),
    )


def results_history_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return results_history(*_history_inputs(spark, data_dir))


def build_results_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialises ``results_history`` (full overwrite) and returns the written table."""
    written = replace_table(
        results_history_frame(spark, data_dir), table_location(spark, "results_history"),
        partition_by=["Series", "Season"],
    )
    return written.select(*HISTORY_COLUMNS)


def prior_form_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prior_form_flags(read_table(spark, data_dir, "results"))


def pre_race_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pre_race_features(results_history_frame(spark, data_dir))


def season_digests(results: DataFrame) -> DataFrame:
    """Per (Series, Season): row count and hash sum of its results rows (order independent)."""
    return results.groupBy("Series", "Season").agg(*digest_aggregates(results.columns))


def rewrite_changed_seasons(rows: DataFrame, target: str, digests: Callable[[DataFrame], DataFrame],
                            build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Brings ``target`` up to ``build(rows)`` by writing only seasons whose digest has changed since the last run.

    A season must depend on its own rows alone.  The first run writes everything, and so does one in
    which a season has disappeared, as a partition overwrite cannot drop it.  Digests are stored
    last, so a run that breaks off is made up for by the next one.
    """
    spark, keys = rows.sparkSession, ["Series", "Season"]
    digest_path = target + "_digests"
    current = digests(rows)
    if path_exists(spark, f"{digest_path}/_SUCCESS"):
        now, then = (d.select(*keys, F.struct("rows", "hash_sum").alias(name)) for d, name in ((current, "now"), (spark.read.parquet(digest_path), "then")))
        compared = now.join(then, keys, "full_outer").where(~F.col("now").eqNullSafe(F.col("then"))).persist()
        try:
            if compared.where("now is null").isEmpty():
                if not compared.isEmpty():
                    overwrite_partitions(build(rows.join(compared.select(*keys), keys, "left_semi")), target, keys)
                    replace_table(current, digest_path)
                return spark.read.schema(build(rows).schema).parquet(target)
        finally:
            compared.unpersist()
    written = replace_table(build(rows), target, partition_by=keys)
    replace_table(current, digest_path)
    return written


def attribute_digests(constructors: DataFrame, circuits: DataFrame, drivers: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Season digests of results together with what teams, circuits and drivers add to them."""
    def digests(rows: DataFrame) -> DataFrame:
        teams, places, people = team_ids(constructors), circuit_countries(circuits), driver_names(drivers)
        used = rows.join(teams, F.col("ConstructorName") == F.col("_team_name"), "left")
        used = used.join(places, F.col("CircuitID") == F.col("_circuit_id"), "left")
        return season_digests(used.join(people, F.col("DriverID") == F.col("_driver_id"), "left"))

    return digests


def update_history(results: DataFrame, constructors: DataFrame, circuits: DataFrame, drivers: DataFrame, target: str) -> DataFrame:
    """History features at ``target``, rebuilt for seasons whose results or whose teams, circuits or drivers have changed."""
    return rewrite_changed_seasons(results, target, attribute_digests(constructors, circuits, drivers),
                                   lambda rows: results_history(rows, constructors, circuits, drivers))


def refresh_results_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental rebuild of the history table, touching only seasons that changed."""
    scope = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    written = update_history(*_history_inputs(spark, data_dir), table_location(spark, f"results_history_incremental/{scope}"))
    return written.select(*HISTORY_COLUMNS)


# Independent statement of the flags for checking: aggregated self-join counts.
PRIOR_FORM_FLAGS_SQL = """
WITH keys AS (
  SELECT DISTINCT Series, Season, Round, DriverID FROM results
), counts AS (
  SELECT k.Series, k.Season, k.Round, k.DriverID,
         count(b.Position) FILTER (WHERE b.Position = 1) AS w,
         count(b.Position) FILTER (WHERE b.Position <= 3) AS t3,
         count(b.Position) FILTER (WHERE b.Position <= 5) AS t5
  FROM keys k
  LEFT JOIN results b
    ON b.Series = k.Series AND b.Season = k.Season AND b.DriverID = k.DriverID AND b.Round < k.Round
  GROUP BY k.Series, k.Season, k.Round, k.DriverID
), prev AS (
  SELECT DISTINCT Series, Season, Round + 1 AS Round, DriverID
  FROM results WHERE Position = 1 AND DriverID IS NOT NULL
)
SELECT c.Series, c.Season, c.Round, c.DriverID,
       CAST(CASE WHEN p.DriverID IS NOT NULL THEN 1 ELSE 0 END AS BIGINT) AS WonLastRace,
       CAST(CASE WHEN c.DriverID IS NOT NULL AND w >= 2 THEN 1 ELSE 0 END AS BIGINT) AS WonLast2Races,
       CAST(CASE WHEN c.DriverID IS NOT NULL AND w >= 3 THEN 1 ELSE 0 END AS BIGINT) AS WonLast3Races,
       CAST(CASE WHEN c.DriverID IS NOT NULL AND w >= 4 THEN 1 ELSE 0 END AS BIGINT) AS WonLast4Races,
       CAST(CASE WHEN c.DriverID IS NOT NULL AND w >= 5 THEN 1 ELSE 0 END AS BIGINT) AS WonLast5Races,
       CAST(CASE WHEN c.DriverID IS NOT NULL AND w >= 6 THEN 1 ELSE 0 END AS BIGINT) AS WonLast6Races,
       CAST(CASE WHEN c.DriverID IS NOT NULL AND w >= 7 THEN 1 ELSE 0 END AS BIGINT) AS WonLast7Races,
       CAST(CASE WHEN c.DriverID IS NOT NULL AND w >= 10 THEN 1 ELSE 0 END AS BIGINT) AS WonLast10Races,
       CAST(CASE WHEN c.DriverID IS NOT NULL AND t3 >= 5 THEN 1 ELSE 0 END AS BIGINT) AS Top3Last5Races,
       CAST(CASE WHEN c.DriverID IS NOT NULL AND t5 >= 10 THEN 1 ELSE 0 END AS BIGINT) AS Top5Last10Races
FROM counts c
LEFT JOIN prev p
  ON p.Series = c.Series AND p.Season = c.Season AND p.Round = c.Round AND p.DriverID = c.DriverID
"""

RESULTS_HISTORY_SQL = """
WITH flags AS (""" + PRIOR_FORM_FLAGS_SQL + """),
teams AS (SELECT DISTINCT Name, constructorId FROM constructors),
names AS (SELECT DISTINCT driverId, GivenName, Nationality FROM drivers)
SELECT DISTINCT r.Series, r.Season, r.Round, r.CircuitID, c.country, r.ConstructorName, t.constructorId,
       r.ConstructorNationality, r.DriverID, d.GivenName AS DriverName, d.Nationality AS DriverNationality,
       r.Nationality, r.Position, r.Points, r.Grid, r.Status, r.AverageSpeed,
       r.Grid - r.Position AS DifferenceGridPosition,
       f.WonLastRace, f.WonLast2Races, f.WonLast3Races, f.WonLast4Races, f.WonLast5Races,
       f.WonLast6Races, f.WonLast7Races, f.WonLast10Races, f.Top3Last5Races, f.Top5Last10Races
FROM results r
JOIN flags f ON f.Series = r.Series AND f.Season = r.Season AND f.Round = r.Round
            AND f.DriverID IS NOT DISTINCT FROM r.DriverID
LEFT JOIN teams t ON t.Name = r.ConstructorName
LEFT JOIN circuits c ON c.circuitId = r.CircuitID
LEFT JOIN names d ON d.driverId = r.DriverID
"""

PRE_RACE_FEATURES_SQL = """
SELECT DISTINCT Series, Season, Round, DriverID, CircuitID, country, ConstructorName, constructorId,
       ConstructorNationality, DriverName, DriverNationality, Nationality, Grid,
       WonLastRace, WonLast2Races, WonLast3Races, WonLast4Races, WonLast5Races, WonLast6Races,
       WonLast7Races, WonLast10Races, Top3Last5Races, Top5Last10Races
FROM (""" + RESULTS_HISTORY_SQL + """)
"""
