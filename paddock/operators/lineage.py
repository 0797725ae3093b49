"""One lineage for every team, through rebrands and renamed ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.components import connected_components
from paddock.functions.scratch import Scratch
from paddock.sources.tables import read_table


def team_lineage(constructors: DataFrame) -> DataFrame:
    """One row per team id and name with its lineage, named by its smallest id, and the lineage's size and years.

    A row links its id with its name, so lineages are the components of that graph.  A NULL or blank name links nothing.
    """
    rows = constructors.groupBy("constructorId", "Name").agg(F.min("year").alias("first"), F.max("year").alias("last"))
    named = F.trim("Name") != ""
    # Ids sort before names, so the smallest vertex of a component is its smallest id.
    team, name = F.concat(F.lit("0"), F.col("constructorId")), F.concat(F.lit("1"), F.col("Name"))
    links = rows.where(named).select(team.alias("a"), name.alias("b"))
    reached = connected_components(links, Scratch(constructors.sparkSession), "teams")
    reached = reached.select(F.substr("vertex", F.lit(2)).alias("constructorId"), F.substr("component", F.lit(2)).alias("lineage"),
                             F.col("vertex").startswith("0").alias("team")).where("team").drop("team")
    rows = rows.join(reached, "constructorId", "left").withColumn("lineage", F.coalesce("lineage", "constructorId"))
    whole = rows.groupBy("lineage").agg(
        F.count_distinct("constructorId").alias("ids"), F.count_distinct(F.when(named, F.col("Name"))).alias("names"),
        F.min("first").alias("first_year"), F.max("last").alias("last_year"))
    return rows.join(whole, "lineage").select("constructorId", "Name", "lineage", "ids", "names", "first_year", "last_year")


def team_lineage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_lineage(read_table(spark, data_dir, "constructors", ["year", "constructorId", "Name"]))


TEAM_LINEAGE_SQL = """
WITH RECURSIVE t AS (SELECT DISTINCT constructorId AS i, Name AS n FROM constructors),
links AS (SELECT DISTINCT x.i AS a, y.i AS b FROM t x JOIN t y ON x.n = y.n WHERE trim(x.n) <> ''),
walk AS (SELECT i AS start, i AS near FROM t UNION SELECT w.start, l.b FROM walk w JOIN links l ON w.near = l.a),
roots AS (SELECT start AS i, min(near) AS lineage FROM walk GROUP BY start),
whole AS (
  SELECT lineage, count(DISTINCT c.constructorId) AS ids, count(DISTINCT CASE WHEN trim(Name) <> '' THEN Name END) AS names,
    min(year) AS first_year, max(year) AS last_year
  FROM constructors c JOIN roots r ON c.constructorId = r.i GROUP BY lineage
)
SELECT t.i AS constructorId, t.n AS Name, lineage, ids, names, first_year, last_year FROM t JOIN roots USING (i) JOIN whole USING (lineage)
"""
