"""Circuit-level reports, home-race flags and grid penalties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sources.tables import read_table

# Demonym used in nationality fields -> country name used in circuit rows.
# Only nationalities whose country hosts circuits in the data need an entry.
NATIONALITY_COUNTRY = {
    "American": "USA", "Argentine": "Argentina", "Australian": "Australia", "Austrian": "Austria",
    "Azerbaijani": "Azerbaijan", "Bahraini": "Bahrain", "Belgian": "Belgium", "Brazilian": "Brazil",
    "British": "UK", "Canadian": "Canada", "Chinese": "China", "Dutch": "Netherlands", "Emirati": "UAE",
    "Finnish": "Finland", "French": "France", "German": "Germany", "Hungarian": "Hungary",
    "Indian": "India", "Italian": "Italy", "Japanese": "Japan", "Korean": "Korea", "Mexican": "Mexico",
    "Monegasque": "Monaco", "Portuguese": "Portugal", "Qatari": "Qatar", "Saudi": "Saudi Arabia",
    "Singaporean": "Singapore", "South African": "South Africa", "Spanish": "Spain", "Swedish": "Sweden",
    "Turkish": "Turkey",
}


def circuit_wins(results: DataFrame) -> DataFrame:
    """Winning rows (repeats included) and distinct races per circuit; NULL circuit is its own group."""
    return results.groupBy("CircuitID").agg(
        F.sum(F.when(F.col("Position") == 1, 1).otherwise(0)).cast("bigint").alias("wins"),
        F.countDistinct("Series", "Season", "Round").alias("races"),
    )


def approx_entrants_per_circuit(results: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct drivers (HyperLogLog++, ``rsd`` relative standard deviation) and exact races."""
    return results.groupBy("CircuitID").agg(
        F.approx_count_distinct("DriverID", rsd).cast("bigint").alias("drivers"),
        F.countDistinct("Series", "Season", "Round").alias("races"),
    )


def normalise_nationality(c):
    return F.initcap(F.lower(F.trim(c)))


def home_race_flags(results: DataFrame, circuits: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per entry: host country and whether the driver's or the team's nationality is that country.

    Driver nationality comes from the drivers table (trimmed, case-normalised),
    falling back to the results row.  The demonym lookup is a literal table of
    a few dozen rows, so broadcasting it is bounded.
    """
    spark = results.sparkSession
    lookup = F.broadcast(spark.createDataFrame(sorted(NATIONALITY_COUNTRY.items()), "demonym string, home string"))
    dims = drivers.select(F.col("driverId").alias("_d"), normalise_nationality(F.col("Nationality")).alias("_dn")).distinct() \
        .groupBy("_d").agg(F.min("_dn").alias("_dn"))
    hosts = circuits.select(F.col("circuitId").alias("_c"), "country").distinct()
    base = (results.select("Series", "Season", "Round", "DriverID", "CircuitID", "Nationality", "ConstructorNationality")
            .join(hosts, F.col("CircuitID") == F.col("_c"), "left")
            .join(dims, F.col("DriverID") == F.col("_d"), "left")
            .withColumn("driver_nationality", F.coalesce("_dn", normalise_nationality(F.col("Nationality"))))
            .withColumn("team_nationality", normalise_nationality(F.col("ConstructorNationality"))))
    d = lookup.select(F.col("demonym").alias("_dd"), F.col("home").alias("driver_home_country"))
    t = lookup.select(F.col("demonym").alias("_td"), F.col("home").alias("team_home_country"))
    flagged = (base.join(d, F.col("driver_nationality") == F.col("_dd"), "left")
               .join(t, F.col("team_nationality") == F.col("_td"), "left"))

    def flag(home):
        return F.when(F.col("country").isNotNull() & (F.col(home) == F.col("country")), 1).otherwise(0).cast("bigint")

    return flagged.select(
        "Series", "Season", "Round", "DriverID", "CircuitID", "country", "driver_nationality", "team_nationality",
        flag("driver_home_country").alias("driver_home"), flag("team_home_country").alias("team_home"),
    ).distinct()


def grid_vs_qualifying(results: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Entrants whose grid slot differs from their qualifying position (penalties, pit-lane starts).

    Both sides are de-duplicated on the join-key partitioning, so the distinct
    and the sort-merge join share one exchange per side.
    """
    keys = ["Series", "Season", "Round", "DriverID"]
    r = results.where(F.col("DriverID").isNotNull()).repartition(*keys).distinct()
    q = qualifying.where(F.col("DriverID").isNotNull()).repartition(*keys).distinct() \
        .select(*keys, F.col("Position").alias("quali_position"))
    j = r.join(q, keys).where(F.col("Grid") != F.col("quali_position"))
    return j.select(
        *keys, F.col("Grid").alias("grid"), "quali_position",
        (F.col("Grid") - F.col("quali_position")).alias("places_lost"),
        F.when(F.col("Grid") == 0, 1).otherwise(0).cast("bigint").alias("pit_lane"),
    )


def circuit_wins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return circuit_wins(read_table(spark, data_dir, "results", ["CircuitID", "Position", "Series", "Season", "Round"]))


def approx_entrants_per_circuit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_entrants_per_circuit(read_table(spark, data_dir, "results", ["CircuitID", "DriverID", "Series", "Season", "Round"]))


def home_race_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return home_race_flags(read_table(spark, data_dir, "results"), read_table(spark, data_dir, "circuits"),
                           read_table(spark, data_dir, "drivers"))


def grid_vs_qualifying_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_vs_qualifying(read_table(spark, data_dir, "results"), read_table(spark, data_dir, "qualifying_results"))


CIRCUIT_WINS_SQL = """
SELECT CircuitID, count(*) FILTER (WHERE Position = 1) AS wins, count(DISTINCT (Series, Season, Round)) AS races
FROM results GROUP BY CircuitID
"""

GRID_VS_QUALIFYING_SQL = """
WITH r AS (SELECT DISTINCT * FROM results WHERE DriverID IS NOT NULL),
q AS (SELECT DISTINCT * FROM qualifying_results WHERE DriverID IS NOT NULL)
SELECT r.Series, r.Season, r.Round, r.DriverID, r.Grid AS grid, q.Position AS quali_position,
       r.Grid - q.Position AS places_lost, CAST(CASE WHEN r.Grid = 0 THEN 1 ELSE 0 END AS BIGINT) AS pit_lane
FROM r JOIN q ON q.Series = r.Series AND q.Season = r.Season AND q.Round = r.Round AND q.DriverID = r.DriverID
WHERE r.Grid <> q.Position
"""
