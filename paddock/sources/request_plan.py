"""What a full load asks the API for, and which answers have already landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sources.extract import landed_pages, schedule_counts
from paddock.sources.paging import round_manifest
from paddock.sources.payloads import with_reason
from paddock.sources.tables import read_table

PER_ROUND = ("results", "qualifying", "driverStandings", "constructorStandings", "pitstops")


def request_plan(scheduled: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per request for the races in ``scheduled(series, season, round)``; ``landed`` is 1 where ``pages`` hold a usable answer.

    Listings are asked for at offset 0 and at every offset that any page has landed for.
    """
    none = F.lit(None).cast("bigint")
    seasons = scheduled.select("series", "season").distinct()

    def requests(frame: DataFrame, endpoint, season="season", rnd=none) -> DataFrame:
        return frame.select(F.lit(endpoint).alias("endpoint") if isinstance(endpoint, str) else endpoint.alias("endpoint"),
                            "series", F.col(season).alias("season") if season else none.alias("season"), rnd.alias("round"))

    per_round = scheduled.withColumn("endpoint", F.explode(F.array(*[F.lit(e) for e in PER_ROUND])))
    whole = requests(seasons, "schedule").union(requests(per_round, F.col("endpoint"), rnd=F.col("round"))).withColumn("page_offset", none)
    everywhere = scheduled.sparkSession.range(1).select(none.alias("series"))
    listings = requests(seasons, "constructors").union(requests(seasons.select("series").distinct(), "drivers", None))
    listings = listings.union(requests(everywhere, "circuits", None))
    # Pages as the requests name them: an address without a season or round is answered whatever the page says there.
    listed = F.col("endpoint").isin("constructors", "drivers", "circuits")
    page = with_reason(pages.where(listed | F.col("endpoint").isin("schedule", *PER_ROUND))).select(
        "endpoint", F.when(F.col("endpoint") != "circuits", F.col("series")).alias("p_series"),
        F.when(~F.col("endpoint").isin("drivers", "circuits"), F.col("season")).alias("p_season"),
        F.when(F.col("endpoint").isin(*PER_ROUND), F.col("round")).alias("p_round"),
        F.when(listed, F.col("page_offset")).alias("p_offset"), F.col("reason").isNull().cast("bigint").alias("usable"))
    page = page.groupBy("endpoint", "p_series", "p_season", "p_round", "p_offset").agg(F.max("usable").alias("landed"))
    same = ["endpoint", *[F.col(f"p_{c}").eqNullSafe(F.col(c)) for c in ("series", "season", "round")]]

    def answers(frame: DataFrame) -> DataFrame:
        right = page.withColumnRenamed("endpoint", "p_endpoint")
        return frame.join(right, [F.col("endpoint") == F.col("p_endpoint"), *same[1:]], "left")

    first = answers(listings).groupBy("endpoint", "series", "season", "round").agg(
        F.collect_list(F.struct("p_offset", "landed")).alias("pages"))  # a listing has some dozen pages
    offsets = F.array_distinct(F.concat(F.array(F.lit(0).cast("bigint")), F.filter("pages.p_offset", lambda o: o.isNotNull())))
    listings = first.select("endpoint", "series", "season", "round", "pages", F.explode(offsets).alias("page_offset"))
    hit = F.exists("pages", lambda p: (p["p_offset"] == F.col("page_offset")) & (p["landed"] == 1))
    listings = listings.select("endpoint", "series", "season", "round", "page_offset", hit.cast("bigint").alias("landed"))
    whole = answers(whole).select("endpoint", "series", "season", "round", "page_offset", F.coalesce("landed", F.lit(0)).alias("landed"))
    offset = F.concat(F.lit("?offset="), F.col("page_offset"))
    address = (F.when(F.col("endpoint") == "schedule", F.concat("season", F.lit(".xml")))
               .when(F.col("endpoint") == "constructors", F.concat("season", F.lit("/constructors"), offset))
               .when(F.col("endpoint") == "drivers", F.concat(F.lit("drivers"), offset))
               .when(F.col("endpoint") == "circuits", F.concat(F.lit("circuits.json"), offset))
               .otherwise(F.concat_ws("/", "season", "round", "endpoint")))
    return whole.union(listings).select("endpoint", "series", "season", "round", "page_offset", address.alias("address"),
                                        F.coalesce("landed", F.lit(0)).alias("landed"))


def request_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scheduled = round_manifest(schedule_counts(read_table(spark, data_dir, "payloads")))
    return request_plan(scheduled, landed_pages(spark, data_dir))
