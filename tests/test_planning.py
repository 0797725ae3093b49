"""Teammates, retirements, lineages, driver refresh, request plan, race conditions and feature drift."""

import datetime as dt

import pytest

from paddock.operators import lineage, retirements, teammates
from paddock.plans import drift
from paddock.schemas import CATEGORICAL_FEATURES, MODEL_INPUTS
from paddock.sources import payloads, request_plan
from tests.oracle import assert_same, duck
from tests.test_page_rules import SCHEMA, page


@pytest.mark.parametrize(("job", "sql"), [
    (teammates.teammate_head_to_head_job, teammates.TEAMMATE_HEAD_TO_HEAD_SQL),
    (retirements.recent_retirements_job, retirements.RECENT_RETIREMENTS_SQL),
    (lineage.team_lineage_job, lineage.TEAM_LINEAGE_SQL)])
def test_jobs_equal_their_sql(spark, odd, job, sql):
    assert assert_same(job(spark, odd), duck(odd), sql) > 0


def test_a_lineage_follows_chains_of_rebrands(spark):
    rows = [(2001, "b", "Old"), (2002, "b", "New"), (2003, "a", "New"), (2004, "c", " "), (2005, "d", None), (2004, "c", "Solo")]
    got = lineage.team_lineage(spark.createDataFrame(rows, "year long, constructorId string, Name string")).collect()
    assert {(r.constructorId, r.Name): tuple(r)[2:] for r in got} == {
        ("b", "Old"): ("a", 2, 2, 2001, 2003), ("b", "New"): ("a", 2, 2, 2001, 2003), ("a", "New"): ("a", 2, 2, 2001, 2003),
        ("c", " "): ("c", 1, 1, 2004, 2004), ("c", "Solo"): ("c", 1, 1, 2004, 2004), ("d", None): ("d", 1, 0, 2005, 2005)}


def listing(*drivers):
    items = "".join(f'<Driver driverId="{d}"><GivenName>{name}</GivenName></Driver>' for d, name in drivers)
    return f'<MRData xmlns="{payloads.NAMESPACE}" offset="0"><DriverTable>{items}</DriverTable></MRData>'


def test_request_plan_lists_each_address_once(spark):
    races = spark.createDataFrame([(1, 2024, 1), (1, 2024, 2)], "series long, season long, round long")
    pages = spark.createDataFrame([page("drivers", listing(("a", "A"))), page("drivers", None, offset=30, status=500),
                                   page("schedule", "<a/>", rnd=None)], SCHEMA)
    got = {r.address: r.landed for r in request_plan.request_plan(races, pages).collect()}
    assert len(got) == 15 and {a for a, landed in got.items() if landed} == {"2024.xml", "drivers?offset=0"}
    assert {"drivers?offset=30", "circuits.json?offset=0", "2024/constructors?offset=0", "2024/2/pitstops"} <= set(got)


def test_drift_of_numbers_and_texts(spark):
    types = ", ".join(f"`{c}` {'string' if c in CATEGORICAL_FEATURES else 'double'}" for c in MODEL_INPUTS)
    text, number = CATEGORICAL_FEATURES[0], "Grid"

    def row(season, grid, value):
        given = {number: grid, text: value}
        return (season, *[given.get(c) for c in MODEL_INPUTS])

    rows = [row(2020, 1.0, "a"), row(2020, 2.0, "a"), row(2021, 3.0, "b"), row(2021, None, None), row(2022, 3.0, "b"), row(2023, 9.0, "new")]
    got = {r.feature: (r.distance, r.unseen_share) for r in drift.feature_drift(spark.createDataFrame(rows, f"Season long, {types}")).collect()}
    assert len(got) == 23 and got[number] == (0.75, 0.5) and got[text] == (0.75, 0.5)
    assert got["AverageSpeed"] == (0.0, 0.0)
    early = drift.feature_drift(spark.createDataFrame(rows[:4], f"Season long, {types}"))
    assert {(r.distance, r.unseen_share) for r in early.collect()} == {(None, None)}
