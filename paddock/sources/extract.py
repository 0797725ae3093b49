"""Extractors: landed pages -> flat base tables (full loads).

Each extractor keeps usable pages of its endpoint, parses the body with
``from_xml`` / ``from_json`` against an explicit schema, explodes the repeated
element and maps fields to the stored column names.  Everything stays in
JVM expressions: no Python per page, no shuffle until the final
de-duplication (pages landed twice produce identical rows, kept once).

Absent optional elements become the text '0' (0 for numeric columns), empty
elements become NULL.  Numbers are validated per page with a higher-order
``exists`` over the parsed array: a page with any non-numeric required number
is rejected whole (never loaded with a silent NULL) and lands in the reject
frame with reason ``bad_number``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.config import table_location
from paddock.schemas import PITSTOP_COLUMNS, QUALIFYING_COLUMNS, RESULTS_COLUMNS
from paddock.sources.payloads import (
    CIRCUITS_JSON_SCHEMA, PAGE_COLUMNS, SESSIONS_JSON_SCHEMA, WEATHER_JSON_SCHEMA, rejection_reason, usable_pages,
)
from paddock.sources.tables import read_table, replace_table

_XML = {"mode": "PERMISSIVE"}

DRIVER_FIELDS = ("_driverId: STRING, _code: STRING, _url: STRING, PermanentNumber: STRING, GivenName: STRING, "
                 "FamilyName: STRING, DateOfBirth: STRING, Nationality: STRING")
RESULTS_XML_SCHEMA = (
    "_offset STRING, RaceTable STRUCT<_season: STRING, _round: STRING, Race: STRUCT<Circuit: STRUCT<_circuitId: STRING>, "
    "ResultsList: STRUCT<Result: ARRAY<STRUCT<_position: STRING, _points: STRING, Driver: STRUCT<" + DRIVER_FIELDS + ">, "
    "Constructor: STRUCT<_constructorId: STRING, Name: STRING, Nationality: STRING>, Grid: STRING, Laps: STRING, "
    "Status: STRUCT<_VALUE: STRING>, Time: STRUCT<_VALUE: STRING>, FastestLap: STRUCT<_lap: STRING, "
    "Time: STRUCT<_VALUE: STRING>, AverageSpeed: STRUCT<_VALUE: STRING>>>>>>>"
)
QUALIFYING_XML_SCHEMA = (
    "_offset STRING, RaceTable STRUCT<_season: STRING, _round: STRING, Race: STRUCT<Circuit: STRUCT<_circuitId: STRING>, "
    "QualifyingList: STRUCT<QualifyingResult: ARRAY<STRUCT<_position: STRING, Driver: STRUCT<" + DRIVER_FIELDS + ">, "
    "Constructor: STRUCT<_constructorId: STRING, Name: STRING, Nationality: STRING>, Q1: STRING, Q2: STRING, "
    "Q3: STRING>>>>>"
)
PITSTOPS_XML_SCHEMA = (
    "_offset STRING, RaceTable STRUCT<_season: STRING, _round: STRING, Race: STRUCT<_round: STRING, "
    "Circuit: STRUCT<_circuitId: STRING>, PitStopsList: STRUCT<PitStop: ARRAY<STRUCT<_driverId: STRING, "
    "_stop: STRING, _lap: STRING, _duration: STRING>>>>>"
)
DRIVERS_XML_SCHEMA = (
    "_offset STRING, DriverTable STRUCT<Driver: ARRAY<STRUCT<_driverId: STRING, _url: STRING, GivenName: STRING, "
    "FamilyName: STRING, DateOfBirth: STRING, Nationality: STRING>>>"
)
CONSTRUCTORS_XML_SCHEMA = (
    "_offset STRING, ConstructorTable STRUCT<_season: STRING, Constructor: ARRAY<STRUCT<_constructorId: STRING, "
    "_url: STRING, Name: STRING, Nationality: STRING>>>"
)


def standings_xml_schema(kind: str, entity: str, id_attr: str) -> str:
    return (
        "_offset STRING, StandingsTable STRUCT<_season: STRING, StandingsList: STRUCT<_season: STRING, _round: STRING, "
        f"{kind}: ARRAY<STRUCT<_position: STRING, _points: STRING, _wins: STRING, {entity}: STRUCT<_{id_attr}: STRING>>>>>"
    )


SCHEDULE_XML_SCHEMA = "_offset STRING, RaceTable STRUCT<_season: STRING, Race: ARRAY<STRUCT<_round: STRING>>>"


# --- field mapping helpers -------------------------------------------------------------------

def optional_text(c: Column) -> Column:
    """Absent element -> '0'; empty element -> NULL; otherwise the text."""
    return F.when(c.isNull(), F.lit("0")).when(c == "", F.lit(None).cast("string")).otherwise(c)


def optional_element_text(el: Column) -> Column:
    """As ``optional_text`` for an element parsed as a struct with ``_VALUE`` (it may carry attributes).

    Spark gives NULL for an absent element and a struct with NULL ``_VALUE`` for an empty one.
    """
    v = el["_VALUE"]
    return F.when(el.isNull(), F.lit("0")).when(v.isNull() | (v == ""), F.lit(None).cast("string")).otherwise(v)


def optional_number(c: Column) -> Column:
    """Absent -> 0; otherwise the integer (empty elements and other non-numbers reject the page)."""
    return F.when(c.isNull(), F.lit(0).cast("bigint")).otherwise(F.trim(c).try_cast("bigint"))


def empty_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def not_integer(c: Column) -> Column:
    return c.isNull() | F.trim(c).try_cast("bigint").isNull()


def not_number(c: Column) -> Column:
    return c.isNull() | F.trim(c).try_cast("double").isNull()


def bad_optional_integer(c: Column) -> Column:
    return c.isNotNull() & F.trim(c).try_cast("bigint").isNull()


def _parse(pages: DataFrame, schema: str) -> DataFrame:
    return pages.withColumn("x", F.from_xml(F.col("body"), schema, _XML))


def _split(pages: DataFrame, items: Column, bad: Callable[[Column], Column] | None,
           needs: str | None = None, newest: bool = False) -> tuple[DataFrame, DataFrame]:
    """(good pages with ``item`` exploded, rejected pages with a reason).

    Pages without the element ``needs`` are rejected.  ``newest`` keeps only the last fetched good
    page of each race and offset, so a bad later page never hides a good earlier one.
    """
    reason = F.lit(None).cast("string") if needs is None else F.when(F.col(f"x.{needs}").isNull(), F.lit("no_race"))
    if bad is not None:
        reason = F.coalesce(reason, F.when(F.exists(F.coalesce(items, F.array()), bad), F.lit("bad_number")))
    tagged = pages.withColumn("_reason", reason).withColumn("_items", items)
    good = tagged.where(F.col("_reason").isNull())
    if newest:
        page = Window.partitionBy("endpoint", "series", "season", "round", "page_offset")
        last = F.row_number().over(page.orderBy(F.desc("fetched_at"), F.desc("body")))
        good = good.withColumn("_last", last).where("_last = 1").drop("_last")
    good = good.select("*", F.explode("_items").alias("item"))
    rejected = tagged.where(F.col("_reason").isNotNull()).select(*PAGE_COLUMNS, F.col("_reason").alias("reason"))
    return good, rejected


def page_rejects(payloads: DataFrame, endpoint: str) -> DataFrame:
    """Pages of ``endpoint`` that fail the generic checks (status, empty, malformed, no_race)."""
    p = payloads.where(F.col("endpoint") == endpoint)
    return p.select(*PAGE_COLUMNS, rejection_reason(F.col("endpoint"), F.col("status"), F.col("body")).alias("reason")) \
        .where(F.col("reason").isNotNull())


# --- extractors ------------------------------------------------------------------------------

def _driver_cols(d: str) -> list[Column]:
    return [
        F.col(f"{d}._driverId").alias("DriverID"),
        F.col(f"{d}._code").alias("Code"),
        optional_number(F.col(f"{d}.PermanentNumber")).alias("PermanentNumber"),
        optional_text(F.col(f"{d}.GivenName")).alias("GivenName"),
        optional_text(F.col(f"{d}.FamilyName")).alias("FamilyName"),
        optional_text(F.col(f"{d}.DateOfBirth")).alias("DateOfBirth"),
        optional_text(F.col(f"{d}.Nationality")).alias("Nationality"),
    ]


def extract_results(payloads: DataFrame, newest: bool = False) -> tuple[DataFrame, DataFrame]:
    """(results rows, rejected pages).  Race header is copied onto every result."""
    pages = _parse(usable_pages(payloads, "results"), RESULTS_XML_SCHEMA)
    items = F.col("x.RaceTable.Race.ResultsList.Result")

    def bad(r: Column) -> Column:
        return (not_integer(r["_position"]) | not_number(r["_points"]) | bad_optional_integer(r["Grid"])
                | bad_optional_integer(r["Laps"]) | bad_optional_integer(r["Driver"]["PermanentNumber"]))

    good, rejected = _split(pages, items, bad, "RaceTable.Race.Circuit", newest)
    rows = good.select(
        F.col("series").alias("Series"),
        F.trim(F.col("x.RaceTable._season")).try_cast("bigint").alias("Season"),
        F.trim(F.col("x.RaceTable._round")).try_cast("bigint").alias("Round"),
        F.col("x.RaceTable.Race.Circuit._circuitId").alias("CircuitID"),
        F.trim(F.col("item._position")).cast("bigint").alias("Position"),
        F.trim(F.col("item._points")).cast("double").alias("Points"),
        *_driver_cols("item.Driver"),
        optional_text(F.col("item.Constructor.Name")).alias("ConstructorName"),
        optional_text(F.col("item.Constructor.Nationality")).alias("ConstructorNationality"),
        optional_number(F.col("item.Grid")).alias("Grid"),
        optional_number(F.col("item.Laps")).alias("Laps"),
        optional_element_text(F.col("item.Status")).alias("Status"),
        optional_element_text(F.col("item.Time")).alias("Time"),
        optional_element_text(F.col("item.FastestLap.Time")).alias("FastestLapTime"),
        optional_text(F.col("item.FastestLap._lap")).alias("FastestLapLap"),
        optional_element_text(F.col("item.FastestLap.AverageSpeed")).alias("AverageSpeed"),
    ).select(*RESULTS_COLUMNS)
    return rows.distinct(), page_rejects(payloads, "results").unionByName(rejected)


def extract_qualifying(payloads: DataFrame, newest: bool = False) -> tuple[DataFrame, DataFrame]:
    pages = _parse(usable_pages(payloads, "qualifying"), QUALIFYING_XML_SCHEMA)
    items = F.col("x.RaceTable.Race.QualifyingList.QualifyingResult")

    def bad(r: Column) -> Column:
        return not_integer(r["_position"]) | bad_optional_integer(r["Driver"]["PermanentNumber"])

    good, rejected = _split(pages, items, bad, "RaceTable.Race.Circuit", newest)
    rows = good.select(
        F.col("series").alias("Series"),
        F.trim(F.col("x.RaceTable._season")).try_cast("bigint").alias("Season"),
        F.trim(F.col("x.RaceTable._round")).try_cast("bigint").alias("Round"),
        F.col("x.RaceTable.Race.Circuit._circuitId").alias("CircuitID"),
        F.trim(F.col("item._position")).cast("bigint").alias("Position"),
        *_driver_cols("item.Driver"),
        F.col("item.Constructor._constructorId").alias("ConstructorID"),
        optional_text(F.col("item.Constructor.Name")).alias("ConstructorName"),
        optional_text(F.col("item.Constructor.Nationality")).alias("ConstructorNationality"),
        optional_text(F.col("item.Q1")).alias("Q1"),
        optional_text(F.col("item.Q2")).alias("Q2"),
        optional_text(F.col("item.Q3")).alias("Q3"),
    ).select(*QUALIFYING_COLUMNS)
    return rows.distinct(), page_rejects(payloads, "qualifying").unionByName(rejected)


def extract_pitstops(payloads: DataFrame, newest: bool = False) -> tuple[DataFrame, DataFrame]:
    """All pages of every race (every page_offset) count."""
    pages = _parse(usable_pages(payloads, "pitstops"), PITSTOPS_XML_SCHEMA)
    items = F.col("x.RaceTable.Race.PitStopsList.PitStop")

    def bad(r: Column) -> Column:
        return not_integer(r["_stop"]) | not_integer(r["_lap"])

    good, rejected = _split(pages, items, bad, "RaceTable.Race", newest)
    rows = good.select(
        F.col("series"),
        F.trim(F.col("x.RaceTable._season")).try_cast("bigint").alias("season"),
        F.trim(F.coalesce(F.col("x.RaceTable.Race._round"), F.col("x.RaceTable._round"))).try_cast("bigint").alias("round"),
        F.col("x.RaceTable.Race.Circuit._circuitId").alias("circuitId"),
        F.col("item._driverId").alias("driverId"),
        F.trim(F.col("item._stop")).cast("bigint").alias("stop"),
        F.trim(F.col("item._lap")).cast("bigint").alias("lap"),
        F.col("item._duration").alias("duration"),
    ).select(*PITSTOP_COLUMNS)
    return rows.distinct(), page_rejects(payloads, "pitstops").unionByName(rejected)


def extract_drivers(payloads: DataFrame, with_time: bool = False) -> DataFrame:
    """Listed drivers, each different row once; ``with_time`` adds when their page was fetched."""
    pages = _parse(usable_pages(payloads, "drivers"), DRIVERS_XML_SCHEMA)
    good, _ = _split(pages, F.col("x.DriverTable.Driver"), None)
    return good.select(
        F.col("item._driverId").alias("driverId"), F.col("item._url").alias("url"),
        empty_null(F.col("item.GivenName")).alias("GivenName"), empty_null(F.col("item.FamilyName")).alias("FamilyName"),
        empty_null(F.col("item.DateOfBirth")).alias("DateOfBirth"), empty_null(F.col("item.Nationality")).alias("Nationality"),
        *(["fetched_at"] if with_time else []),
    ).distinct()


def extract_constructors(payloads: DataFrame) -> DataFrame:
    """One row per team in each per-year listing; ``year`` is the page's season."""
    pages = _parse(usable_pages(payloads, "constructors"), CONSTRUCTORS_XML_SCHEMA)
    good, _ = _split(pages, F.col("x.ConstructorTable.Constructor"), None)
    return good.select(
        F.col("season").alias("year"), F.col("item._constructorId").alias("constructorId"),
        F.col("item._url").alias("url"), empty_null(F.col("item.Name")).alias("Name"),
        empty_null(F.col("item.Nationality")).alias("Nationality"),
    ).distinct()


def extract_circuits(payloads: DataFrame) -> DataFrame:
    pages = usable_pages(payloads, "circuits").withColumn("x", F.from_json("body", CIRCUITS_JSON_SCHEMA))
    good = pages.select(F.explode("x.MRData.CircuitTable.Circuits").alias("c"))
    return good.select(
        F.col("c.circuitId").alias("circuitId"), F.col("c.url").alias("url"), F.col("c.circuitName").alias("circuitName"),
        F.col("c.Location.locality").alias("locality"), F.col("c.Location.country").alias("country"),
        F.col("c.Location.lat").alias("latitude"), F.col("c.Location.long").alias("longitude"),
    ).distinct()


def keep_leading_rounds(df: DataFrame, group: list[str], round_col: str = "round") -> DataFrame:
    """Keeps rounds 1..k per group, where round k+1 is the first one missing.

    Over the group's distinct rounds in order, round r is kept exactly when it
    equals its rank: a gap makes every later round exceed its rank.  The window
    covers one season's rounds, so it stays small.
    """
    rounds = df.select(*group, round_col).distinct()
    w = Window.partitionBy(*group).orderBy(round_col)
    ranked = rounds.withColumn("_rank", F.row_number().over(w))
    kept = ranked.where(F.col(round_col) == F.col("_rank")).select(*group, round_col)
    return df.join(kept, [*group, round_col], "left_semi") if group else df


def extract_standings(payloads: DataFrame, endpoint: str, kind: str, entity: str, id_attr: str,
                      id_col: str) -> tuple[DataFrame, DataFrame]:
    """(standings rows of the leading rounds, rejected pages).

    A usable page without entries gives no rows, but its round counts as present.
    """
    pages = _parse(usable_pages(payloads, endpoint), standings_xml_schema(kind, entity, id_attr))
    standings = F.col("x.StandingsTable.StandingsList")
    season = F.trim(F.coalesce(F.col("x.StandingsTable._season"), standings["_season"])).try_cast("bigint")
    rnd = F.trim(standings["_round"]).try_cast("bigint")
    items = F.coalesce(standings[kind], F.array())

    def bad(r: Column) -> Column:
        return not_integer(r["_position"]) | not_number(r["_points"]) | not_integer(r["_wins"])

    reason = F.when(standings.isNull(), "no_standings").when(season.isNull() | rnd.isNull() | F.exists(items, bad), "bad_number")
    tagged = pages.select("*", reason.alias("reason"), season.alias("_season"), rnd.alias("_round"), items.alias("_items"))
    good = tagged.where("reason is null").select("series", F.col("_season").alias("season"), F.col("_round").alias("round"), "_items")
    rows = keep_leading_rounds(good, ["series", "season"]).select("series", "season", "round", F.explode("_items").alias("item"))
    rows = rows.select(
        "series", "season", "round", F.trim("item._position").cast("bigint").alias("position"),
        F.trim("item._points").cast("double").alias("points"), F.trim("item._wins").cast("bigint").alias("wins"),
        F.col(f"item.{entity}._{id_attr}").alias(id_col))
    rejected = tagged.where("reason is not null").select(*PAGE_COLUMNS, "reason")
    return rows.distinct(), page_rejects(payloads, endpoint).unionByName(rejected)


def extract_driver_standings(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    return extract_standings(payloads, "driverStandings", "DriverStanding", "Driver", "driverId", "driverId")


def extract_constructor_standings(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    return extract_standings(payloads, "constructorStandings", "ConstructorStanding", "Constructor",
                             "constructorId", "constructorId")


def schedule_counts(payloads: DataFrame) -> DataFrame:
    """Per (series, season): number of Race elements in the schedule, the largest if pages repeat."""
    pages = _parse(usable_pages(payloads, "schedule"), SCHEDULE_XML_SCHEMA)
    races = F.col("x.RaceTable.Race")
    n = F.when(races.isNull(), F.lit(0)).otherwise(F.size(races)).cast("bigint")
    return pages.groupBy("series", "season").agg(F.max(n).alias("rounds"))


def extract_weather(payloads: DataFrame, meeting_key: int | None = None) -> DataFrame:
    pages = usable_pages(payloads, "weather").withColumn("x", F.from_json("body", WEATHER_JSON_SCHEMA))
    s = pages.select(F.inline("x"))
    if meeting_key is not None:
        s = s.where(F.col("meeting_key") == F.lit(meeting_key))
    return s.select(
        "meeting_key", "session_key", F.try_to_timestamp(F.col("date")).alias("date"), "air_temperature",
        "track_temperature", "humidity", "pressure", "rainfall", "wind_direction", "wind_speed",
    ).distinct()


def extract_sessions(payloads: DataFrame, country_name: str | None = None, year: int | None = None) -> DataFrame:
    pages = usable_pages(payloads, "sessions").withColumn("x", F.from_json("body", SESSIONS_JSON_SCHEMA))
    s = pages.select(F.inline("x"))
    if country_name is not None:
        s = s.where(F.col("country_name") == F.lit(country_name))
    if year is not None:
        s = s.where(F.col("year") == F.lit(year))
    return s.select("meeting_key", "session_key", "session_name", "country_name", "location", "year",
                    F.try_to_timestamp(F.col("date_start")).alias("date_start")).distinct()


def race_weather_summary(samples: DataFrame) -> DataFrame:
    """Per meeting: sample count, mean air, max track, mean humidity, any rain, first and last sample."""
    return samples.groupBy("meeting_key").agg(
        F.count(F.lit(1)).alias("samples"), F.avg("air_temperature").alias("mean_air"),
        F.max("track_temperature").alias("max_track"), F.avg("humidity").alias("mean_humidity"),
        F.coalesce(F.max(F.when(F.col("rainfall") == 1, 1).otherwise(0)), F.lit(0)).cast("bigint").alias("any_rain"),
        F.min("date").alias("first_at"), F.max("date").alias("last_at"),
    )


# --- jobs: full loads write the table (replacing any earlier one) and return it -------------

def landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages of the latest landing and the per-round pages of whole seasons together."""
    return _payloads(spark, data_dir).unionByName(read_table(spark, data_dir, "season_payloads"))


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payloads")


def _load(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    return replace_table(df, table_location(spark, f"ingested/{name}"))


def ingest_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, rejects = extract_results(_payloads(spark, data_dir))
    replace_table(rejects, table_location(spark, "ingested/results_rejects"))
    return _load(rows, spark, "results")


def ingest_qualifying_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, rejects = extract_qualifying(_payloads(spark, data_dir))
    replace_table(rejects, table_location(spark, "ingested/qualifying_results_rejects"))
    return _load(rows, spark, "qualifying_results")


def ingest_pitstops_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, rejects = extract_pitstops(_payloads(spark, data_dir))
    replace_table(rejects, table_location(spark, "ingested/pitstops_rejects"))
    return _load(rows, spark, "pitstops")


def ingest_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full load of drivers, written youngest first (a presentation order; readers must not rely on it)."""
    rows = extract_drivers(_payloads(spark, data_dir)).orderBy(F.col("DateOfBirth").desc_nulls_last(), "driverId")
    return _load(rows, spark, "drivers")


def ingest_constructors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(extract_constructors(_payloads(spark, data_dir)), spark, "constructors")


def ingest_circuits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(extract_circuits(_payloads(spark, data_dir)), spark, "circuits")


def ingest_driver_standings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, rejects = extract_driver_standings(landed_pages(spark, data_dir))
    replace_table(rejects, table_location(spark, "ingested/driver_standings_rejects"))
    return _load(rows, spark, "driver_standings")


def ingest_constructor_standings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, rejects = extract_constructor_standings(landed_pages(spark, data_dir))
    replace_table(rejects, table_location(spark, "ingested/constructor_standings_rejects"))
    return _load(rows, spark, "constructor_standings")


def rounds_per_season_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule_counts(_payloads(spark, data_dir))


def extract_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_weather(_payloads(spark, data_dir))


def extract_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_sessions(_payloads(spark, data_dir))


def race_weather_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return race_weather_summary(extract_weather(_payloads(spark, data_dir)))
