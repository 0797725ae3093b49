"""What a paged API reader would consume, decided over landed pages.

A paged reader walks offsets 0, 30, 60, ... (listings) or rounds 1, 2, ...
(per-round endpoints) and stops at the first missing or failed page.
Here the pages are already landed, so the walk is a window over each group's
pages: a page is read exactly when it and every earlier step are present and
good, i.e. when its position equals its rank among good pages.  Groups are one
endpoint x series x season: a few dozen rows each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.sources.extract import (
    CONSTRUCTORS_XML_SCHEMA, DRIVERS_XML_SCHEMA, keep_leading_rounds, landed_pages, schedule_counts,
)
from paddock.sources.payloads import CIRCUITS_JSON_SCHEMA, xml_complete
from paddock.sources.tables import read_table

PAGE_SIZE = 30
LISTING_ENDPOINTS = ("drivers", "constructors", "circuits")
ROUND_ENDPOINTS = ("driverStandings", "constructorStandings", "pitstops")


def listed_items(endpoint: Column, body: Column) -> Column:
    """Number of listed items on a listing page; 0 when the page does not parse."""
    drivers = F.from_xml(body, DRIVERS_XML_SCHEMA, {"mode": "PERMISSIVE"})["DriverTable"]["Driver"]
    teams = F.from_xml(body, CONSTRUCTORS_XML_SCHEMA, {"mode": "PERMISSIVE"})["ConstructorTable"]["Constructor"]
    circuits = F.from_json(body, CIRCUITS_JSON_SCHEMA)["MRData"]["CircuitTable"]["Circuits"]
    def count(arr: Column) -> Column:
        return F.when(arr.isNotNull(), F.size(arr)).otherwise(F.lit(0))

    n = F.when(endpoint == "drivers", count(drivers)).when(endpoint == "constructors", count(teams)) \
        .otherwise(count(circuits))
    ok = F.when(endpoint == "circuits", F.lit(True)).otherwise(xml_complete(body))
    return F.when(body.isNotNull() & F.coalesce(ok, F.lit(False)), n).otherwise(F.lit(0))


def read_offset_pages(payloads: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Listing pages an offset-walking reader consumes, using the latest-fetched row per offset.

    Pages at offsets that the walk never asks for do not matter.
    """
    group = ["endpoint", "series", "season"]
    asked = F.col("endpoint").isin(*LISTING_ENDPOINTS) & (F.col("page_offset") % page_size == 0)
    pages = payloads.where(asked).select(
        *group, "page_offset", "fetched_at",
        (F.coalesce(F.col("status") == 200, F.lit(False)) & (listed_items(F.col("endpoint"), F.col("body")) > 0)).alias("good"),
    )
    latest = pages.groupBy(*group, "page_offset").agg(F.max(F.struct("fetched_at", "good")).alias("last")) \
        .select(*group, "page_offset", F.col("last.fetched_at").alias("fetched_at"), F.col("last.good").alias("good"))
    good = latest.where("good")
    w = Window.partitionBy(*group).orderBy("page_offset")
    ranked = good.withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("page_offset") == (F.col("_rank") - 1) * page_size).select(*group, "page_offset", "fetched_at")


def read_round_pages(payloads: DataFrame) -> DataFrame:
    """Per-round pages a round-walking reader consumes: rounds 1..k before the first absent round."""
    marker = F.from_xml(F.col("body"), "RaceTable STRUCT<Race: STRUCT<_round: STRING>>, "
                                       "StandingsTable STRUCT<StandingsList: STRUCT<_round: STRING>>", {"mode": "PERMISSIVE"})
    present = payloads.where(F.col("endpoint").isin(*ROUND_ENDPOINTS) & (F.col("status") == 200) & F.col("round").isNotNull()) \
        .where(F.coalesce(xml_complete(F.col("body")), F.lit(False))) \
        .where(marker["RaceTable"]["Race"].isNotNull() | marker["StandingsTable"]["StandingsList"].isNotNull()) \
        .select("endpoint", "series", "season", "round").distinct()
    return keep_leading_rounds(present, ["endpoint", "series", "season"])


def round_manifest(schedule: DataFrame, cursors: DataFrame | None = None) -> DataFrame:
    """Every (series, season, round) to load: 1..total per season, after the series' cursor if any.

    ``schedule`` has (series, season, rounds); ``cursors`` has (Series, Season, Round).
    ``sequence`` would count down when start > total, so that case yields nothing.
    """
    s = schedule
    if cursors is not None:
        c = cursors.select(F.col("Series").alias("series"), F.col("Season").alias("_cs"), F.col("Round").alias("_cr"))
        s = s.join(c, "series", "left")
    else:
        s = s.withColumn("_cs", F.lit(None).cast("bigint")).withColumn("_cr", F.lit(None).cast("bigint"))
    start = F.when(F.col("_cs").isNull() | (F.col("season") > F.col("_cs")), F.lit(1)) \
        .when(F.col("season") == F.col("_cs"), F.col("_cr") + 1)
    s = s.withColumn("_start", start).where(F.col("_start").isNotNull() & (F.col("_start") <= F.col("rounds")))
    return s.select("series", "season", F.explode(F.sequence(F.col("_start").cast("bigint"), F.col("rounds"))).alias("round"))


def read_offset_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_offset_pages(read_table(spark, data_dir, "payloads"))


def read_round_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_round_pages(landed_pages(spark, data_dir))


def round_manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scheduled race, as a full load needs them."""
    return round_manifest(schedule_counts(read_table(spark, data_dir, "payloads")))
