"""Pit strategy: stints between stops for every driver and race.

A stint is the run of laps between two stops: the first ends at the first
stop's lap, the last runs from the final stop to the driver's last completed
lap (from results).  Exact repeated stop rows count once; stops without a
driver are skipped.  Windows are keyed by
driver and race (a handful of rows each); the join with results laps is an
equi-join on the race-entry key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.sources.tables import read_table

KEY = ["series", "season", "round", "driverId"]


def pit_strategy_summary(pitstops: DataFrame, results: DataFrame) -> DataFrame:
    stops = pitstops.where(F.col("driverId").isNotNull()).select(*KEY, "stop", "lap").repartition(*KEY).distinct() \
        .groupBy(*KEY, "stop").agg(F.min("lap").alias("lap"))
    order = Window.partitionBy(*KEY).orderBy("lap", "stop")
    legs = stops.withColumn("stint", F.col("lap") - F.coalesce(F.lag("lap").over(order), F.lit(0)))
    per_entry = legs.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("stops"), F.max("lap").alias("_last_stop"),
        F.min(F.when(F.col("stop") == F.lit(1), F.col("lap"))).alias("_first_stop_lap"),
        # collect_list has no order after a shuffle; sort by (lap, stop) explicitly.
        F.transform(F.array_sort(F.collect_list(F.struct("lap", "stop", "stint"))), lambda x: x["stint"]).alias("_stints"),
    )
    laps = results.select(F.col("Series").alias("series"), F.col("Season").alias("season"), F.col("Round").alias("round"),
                          F.col("DriverID").alias("driverId"), "Laps") \
        .where(F.col("driverId").isNotNull()).groupBy(*KEY).agg(F.max("Laps").alias("race_laps"))
    j = per_entry.join(laps, KEY, "left")
    final = F.when(F.col("race_laps") > F.col("_last_stop"), F.col("race_laps") - F.col("_last_stop"))
    stints = F.when(final.isNotNull(), F.concat(F.col("_stints"), F.array(final))).otherwise(F.col("_stints"))
    j = j.withColumn("_all", stints)
    return j.select(
        *KEY, F.col("stops").cast("bigint"), F.col("race_laps"),
        F.element_at(F.col("_all"), 1).cast("bigint").alias("first_stint"),
        F.array_max("_all").cast("bigint").alias("longest_stint"),
        F.array_min("_all").cast("bigint").alias("shortest_stint"),
        (F.aggregate("_all", F.lit(0).cast("bigint"), lambda acc, x: acc + x) / F.size("_all")).alias("mean_stint"),
    )


def pit_strategy_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pit_strategy_summary(read_table(spark, data_dir, "pitstops"), read_table(spark, data_dir, "results"))


# For checking: stints from lag over distinct stops, last stint from results laps.
PIT_STRATEGY_SUMMARY_SQL = """
WITH s AS (SELECT series, season, round, driverId, stop, min(lap) AS lap
           FROM (SELECT DISTINCT series, season, round, driverId, stop, lap FROM pitstops WHERE driverId IS NOT NULL)
           GROUP BY ALL),
l AS (SELECT *, lap - coalesce(lag(lap) OVER (PARTITION BY series, season, round, driverId ORDER BY lap, stop), 0) AS stint,
             row_number() OVER (PARTITION BY series, season, round, driverId ORDER BY lap, stop) AS k FROM s),
e AS (SELECT series, season, round, driverId, count(*) AS stops, max(lap) AS last_stop FROM s GROUP BY ALL),
r AS (SELECT Series AS series, Season AS season, Round AS round, DriverID AS driverId, max(Laps) AS race_laps
      FROM results WHERE DriverID IS NOT NULL GROUP BY ALL),
all_stints AS (
  SELECT series, season, round, driverId, k, stint FROM l
  UNION ALL
  SELECT e.series, e.season, e.round, e.driverId, 1000000, r.race_laps - e.last_stop FROM e
  JOIN r ON r.series = e.series AND r.season = e.season AND r.round = e.round AND r.driverId = e.driverId
  WHERE r.race_laps > e.last_stop
)
SELECT e.series, e.season, e.round, e.driverId, e.stops, r.race_laps,
       (SELECT a.stint FROM all_stints a WHERE a.series = e.series AND a.season = e.season AND a.round = e.round
          AND a.driverId = e.driverId ORDER BY a.k LIMIT 1) AS first_stint,
       max(x.stint) AS longest_stint, min(x.stint) AS shortest_stint, avg(x.stint) AS mean_stint
FROM e
LEFT JOIN r ON r.series = e.series AND r.season = e.season AND r.round = e.round AND r.driverId = e.driverId
JOIN all_stints x ON x.series = e.series AND x.season = e.season AND x.round = e.round AND x.driverId = e.driverId
GROUP BY e.series, e.season, e.round, e.driverId, e.stops, r.race_laps
"""
