"""Landed API pages: validation, quarantine reasons and usable-page selection.

A page is one row of the payload table (endpoint, series, season, round,
page_offset, status, fetched_at, body).  Checks run per row with built-in
expressions (``from_xml`` / ``from_json`` on a minimal schema), so validating
never shuffles.  A rejected page gets exactly one reason, the first that
applies: ``status``, ``empty``, ``malformed``, ``no_race``.

"Parses completely" means: for XML, the root element's attributes parse, the
document ends with the closing root tag and the root carries the expected
namespace; for JSON, the parser accepts the whole body.  Spark's XML reader
returns NULL fields for a cut-off document, which is what the check relies on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.config import table_location
from paddock.sources.tables import read_table, replace_table

NAMESPACE = "urn:x-racedata:mrd:1.5"
JSON_ENDPOINTS = ("circuits", "weather", "sessions")
RACE_ENDPOINTS = ("results", "qualifying", "pitstops")
PAGE_COLUMNS = ["endpoint", "series", "season", "round", "page_offset", "fetched_at", "status"]

CIRCUITS_JSON_SCHEMA = (
    "MRData STRUCT<CircuitTable: STRUCT<Circuits: ARRAY<STRUCT<circuitId: STRING, url: STRING, "
    "circuitName: STRING, Location: STRUCT<lat: STRING, long: STRING, locality: STRING, country: STRING>>>>>"
)
WEATHER_JSON_SCHEMA = (
    "ARRAY<STRUCT<date: STRING, meeting_key: BIGINT, session_key: BIGINT, air_temperature: DOUBLE, "
    "track_temperature: DOUBLE, humidity: BIGINT, pressure: DOUBLE, rainfall: BIGINT, wind_direction: BIGINT, "
    "wind_speed: DOUBLE>>"
)
SESSIONS_JSON_SCHEMA = (
    "ARRAY<STRUCT<meeting_key: BIGINT, session_key: BIGINT, session_name: STRING, country_name: STRING, "
    "location: STRING, year: BIGINT, date_start: STRING>>"
)

def _blank(body: Column) -> Column:
    return body.isNull() | (F.trim(body) == "")


def xml_parses(body: Column) -> Column:
    """True when the body is one whole XML document, whatever it holds."""
    root = F.from_xml(body, "_corrupt_record STRING, _offset STRING", {"mode": "PERMISSIVE"})
    return root.isNotNull() & root["_corrupt_record"].isNull() & body.rlike(r">\s*$")


def xml_complete(body: Column) -> Column:
    """True when the body is a whole XML document of the namespace."""
    declared = F.regexp_extract(body, r"<MRData[^>]*\sxmlns=\"([^\"]*)\"", 1)
    return (declared == F.lit(NAMESPACE)) & xml_parses(body)


def json_complete(body: Column) -> Column:
    return F.try_parse_json(body).isNotNull() & body.rlike(r"[\]}]\s*$")


def has_race(body: Column) -> Column:
    race = F.from_xml(body, "RaceTable STRUCT<Race: STRUCT<_round: STRING>>", {"mode": "PERMISSIVE"})
    return race["RaceTable"]["Race"].isNotNull()


def rejection_reason(endpoint: Column, status: Column, body: Column) -> Column:
    is_json = endpoint.isin(*JSON_ENDPOINTS)
    complete = F.when(is_json, json_complete(body)).otherwise(xml_parses(body))
    return (
        F.when(status.isNull() | (status != 200), F.lit("status"))
        .when(_blank(body), F.lit("empty"))
        .when(~F.coalesce(complete, F.lit(False)), F.lit("malformed"))
        .when(endpoint.isin(*RACE_ENDPOINTS) & ~has_race(body), F.lit("no_race"))
    )


def with_reason(payloads: DataFrame) -> DataFrame:
    return payloads.withColumn("reason", rejection_reason(F.col("endpoint"), F.col("status"), F.col("body")))


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Rejected pages with one reason each; repeated identical rows stay repeated."""
    return with_reason(payloads).where(F.col("reason").isNotNull()).select(*PAGE_COLUMNS, "reason")


def usable_pages(payloads: DataFrame, endpoint: str) -> DataFrame:
    """Pages of one endpoint with status 200 whose body parses completely (no race check)."""
    p = payloads.where(F.col("endpoint") == endpoint)
    body = F.col("body")
    complete = json_complete(body) if endpoint in JSON_ENDPOINTS else xml_complete(body)
    return p.where((F.col("status") == 200) & ~_blank(body) & F.coalesce(complete, F.lit(False)))


def validate_payloads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the page quarantine and returns it."""
    rejects = validate_payloads(read_table(spark, data_dir, "payloads"))
    return replace_table(rejects, table_location(spark, "payload_quarantine"))


# For checking: the same rules in SQL (XML completeness by tail, namespace and root attribute).
VALIDATE_PAYLOADS_SQL = """
SELECT endpoint, series, season, round, page_offset, fetched_at, status,
  CASE
    WHEN status IS NULL OR status <> 200 THEN 'status'
    WHEN body IS NULL OR trim(body) = '' THEN 'empty'
    WHEN endpoint IN ('circuits', 'weather', 'sessions') AND NOT coalesce(json_valid(body), false) THEN 'malformed'
    WHEN endpoint NOT IN ('circuits', 'weather', 'sessions') AND NOT (
         regexp_matches(body, '(</MRData>|<MRData[^>]*/>)\\s*$')
         AND regexp_extract(body, '<MRData[^>]*\\sxmlns="([^"]*)"', 1) = 'urn:x-racedata:mrd:1.5'
         AND regexp_matches(body, '<MRData[^>]*\\soffset="')) THEN 'malformed'
    WHEN endpoint IN ('results', 'qualifying', 'pitstops') AND NOT regexp_matches(body, '<Race[\\s>/]') THEN 'no_race'
  END AS reason
FROM payloads
WHERE reason IS NOT NULL
"""
