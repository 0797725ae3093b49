"""Whether drivers retired in their latest races, known before the next one starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.sources.tables import read_table


def recent_retirements(results: DataFrame) -> DataFrame:
    """One row per driver and race: did the driver retire in any of the last 1, 5 or 10 races before it?

    Lapped cars finished.  An absent status says nothing; a race with any finishing row counts as finished.
    """
    status = F.lower(F.regexp_replace("Status", r"^\s+|\s+$", ""))
    finished = (status == "finished") | status.rlike(r"^\+\d+ laps?$")
    known = status.isNotNull() & ~status.isin("", "0")
    races = results.where("DriverID is not null").groupBy("Series", "Season", "Round", "DriverID").agg(
        (F.coalesce(F.bool_or(known & ~finished), F.lit(False)) & ~F.coalesce(F.bool_or(known & finished), F.lit(False))).alias("retired"))
    before = Window.partitionBy("Series", "DriverID").orderBy("Season", "Round")
    last = lambda n: F.coalesce(F.max(F.col("retired").cast("bigint")).over(before.rowsBetween(-n, -1)), F.lit(0))
    return races.select("Series", "Season", "Round", "DriverID", last(1).alias("retired_last_race"),
                        last(5).alias("retired_in_last_5"), last(10).alias("retired_in_last_10"))


def recent_retirements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return recent_retirements(read_table(spark, data_dir, "results", ["Series", "Season", "Round", "DriverID", "Status"]))


RECENT_RETIREMENTS_SQL = r"""
WITH marked AS (
  SELECT Series, Season, Round, DriverID, lower(regexp_replace(Status, '^\s+|\s+$', '', 'g')) AS s FROM results WHERE DriverID IS NOT NULL
), kinds AS (
  SELECT *, CASE WHEN s IS NULL OR s IN ('', '0') THEN NULL WHEN s = 'finished' OR regexp_full_match(s, '\+\d+ laps?') THEN 0 ELSE 1 END AS k
  FROM marked
), races AS (
  SELECT Series, Season, Round, DriverID, CASE WHEN min(k) = 1 THEN 1 ELSE 0 END AS retired FROM kinds GROUP BY ALL
)
SELECT Series, Season, Round, DriverID,
  CAST(coalesce(max(retired) OVER (w ROWS BETWEEN 1 PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS retired_last_race,
  CAST(coalesce(max(retired) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS retired_in_last_5,
  CAST(coalesce(max(retired) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS retired_in_last_10
FROM races WINDOW w AS (PARTITION BY Series, DriverID ORDER BY Season, Round)
"""
