"""The qualifying feature table (``results_qualy``).

One row per race entry of ``results``: the entrant's qualifying position and
best lap, the gap to pole in that session, and qualifying form known before
the race (poles and mean qualifying position, career, season and circuit).
All history features use only earlier races.  Inputs are hash-partitioned by
(Series, DriverID), so the per-driver windows and the key joins share one
exchange; only the gap-to-pole window re-partitions by race.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.config import table_location
from paddock.operators.history import pole_stats, qualifying_form
from paddock.operators.typed import typed_qualifying
from paddock.sources.tables import read_table, replace_table

KEY = ["Series", "Season", "Round", "DriverID"]


def results_qualy(results: DataFrame, qualifying: DataFrame) -> DataFrame:
    entries = results.where(F.col("DriverID").isNotNull()).select(*KEY, "Grid").repartition("Series", "DriverID") \
        .groupBy(*KEY).agg(F.min("Grid").alias("grid"))
    session = typed_qualifying(qualifying.distinct()).groupBy(*KEY).agg(
        F.min("Position").alias("quali_position"), F.min("best_ms").alias("best_quali_ms"))
    race = Window.partitionBy("Series", "Season", "Round")
    session = session.withColumn("gap_to_pole_ms", F.col("best_quali_ms") - F.min("best_quali_ms").over(race))
    poles = pole_stats(qualifying)
    form = qualifying_form(qualifying)
    out = (entries.join(session, KEY, "left").join(poles, KEY, "left").join(form, KEY, "left"))
    return out.select(
        *KEY, "grid", "quali_position", "best_quali_ms", "gap_to_pole_ms",
        (F.col("grid") - F.col("quali_position")).alias("grid_minus_quali"),
        F.coalesce("poles_career", F.lit(0)).cast("bigint").alias("poles_career"),
        F.coalesce("poles_season", F.lit(0)).cast("bigint").alias("poles_season"),
        F.coalesce("poles_circuit", F.lit(0)).cast("bigint").alias("poles_circuit"),
        "pole_rate", "mean_quali_career", "mean_quali_circuit",
    )


def build_results_qualy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialises ``results_qualy`` (full overwrite, partitioned by series and season)."""
    df = results_qualy(read_table(spark, data_dir, "results"), read_table(spark, data_dir, "qualifying_results"))
    return replace_table(df, table_location(spark, "results_qualy"), partition_by=["Series", "Season"]).select(*df.columns)
