import shutil

import pytest
from paddock.sources import extract as X
from paddock.sources import paging
from paddock.sources import payloads as P
from paddock.sources.tables import read_table
from tests.oracle import assert_same, duck, spark_rows

NS = 'xmlns="urn:x-racedata:mrd:1.5"'
PAGE = "endpoint string, series bigint, season bigint, round bigint, page_offset bigint, status int, fetched_at timestamp, body string"


def _page(spark, rows):
    import datetime as dt
    return spark.createDataFrame([(e, s, y, r, o, st, dt.datetime(2024, 1, 1, 0, 0, i), b)
                                  for i, (e, s, y, r, o, st, b) in enumerate(rows)], PAGE)


def test_validate_payloads_matches_sql(spark, sf001, odd):
    for d in (sf001, odd):
        assert_same(P.validate_payloads(read_table(spark, d, "payloads")), duck(d), P.VALIDATE_PAYLOADS_SQL)


def test_extracted_results_equal_stored_for_overlapping_races(spark, sf001):
    pay = read_table(spark, sf001, "payloads")
    rows, _ = X.extract_results(pay)
    a = rows.where("Season = 2024 AND Round IN (19, 20)")
    b = read_table(spark, sf001, "results").where("Season = 2024 AND Round IN (19, 20)").distinct()
    assert a.count() > 0 and spark_rows(a) == spark_rows(b)
    p, _ = X.extract_pitstops(pay)
    a = p.where("season = 2024 AND round IN (19, 20)")
    b = read_table(spark, sf001, "pitstops").where("season = 2024 AND round IN (19, 20)").distinct()
    assert spark_rows(a) == spark_rows(b)


def test_absent_empty_and_bad_number_handling(spark):
    # Hand-written pages made up for the test.
    good = (f'<MRData {NS} offset="0"><RaceTable season="2024" round="3"><Race round="3"><Circuit circuitId="c"/>'
            '<ResultsList><Result position="1" points="25"><Driver driverId="a"><GivenName>A</GivenName></Driver>'
            '<Grid>2</Grid><Laps>50</Laps><Status></Status></Result></ResultsList></Race></RaceTable></MRData>')
    bad = good.replace('position="1"', 'position="x"').replace('round="3"', 'round="4"')
    truncated = good[:120]
    pages = _page(spark, [("results", 1, 2024, 3, 0, 200, good), ("results", 1, 2024, 4, 0, 200, bad),
                          ("results", 1, 2024, 5, 0, 200, truncated), ("results", 1, 2024, 6, 0, 500, None),
                          ("results", 1, 2024, 7, 0, 200, f'<MRData {NS} offset="0"><RaceTable season="2024" round="7"/></MRData>')])
    rows, rejects = X.extract_results(pages)
    r = rows.collect()
    assert len(r) == 1
    assert r[0].FastestLapTime == "0" and r[0].AverageSpeed == "0" and r[0].Status is None and r[0].Code is None
    assert r[0].FamilyName == "0" and r[0].PermanentNumber == 0
    reasons = {x["round"]: x.reason for x in rejects.collect()}
    assert reasons == {4: "bad_number", 5: "malformed", 6: "status", 7: "no_race"}


def test_round_walk_stops_at_first_gap(spark):
    df = spark.createDataFrame([(1, 2024, r) for r in (1, 2, 4, 5)] + [(2, 2024, 2)], "series long, season long, round long")
    kept = {(r.series, r["round"]) for r in X.keep_leading_rounds(df, ["series", "season"]).collect()}
    assert kept == {(1, 1), (1, 2)}


def test_round_manifest_respects_cursor(spark):
    sched = spark.createDataFrame([(1, 2023, 22), (1, 2024, 24), (2, 2024, 24), (3, 2024, 3)], "series long, season long, rounds long")
    cur = spark.createDataFrame([(1, 2024, 3), (2, 2024, 24)], "Series long, Season long, Round long")
    m = paging.round_manifest(sched, cur)
    got = sorted((r.series, r.season, r["round"]) for r in m.collect())
    assert got == [(1, 2024, r) for r in range(4, 25)] + [(3, 2024, r) for r in (1, 2, 3)]


def test_offset_walk(spark):
    body = lambda n: f'<MRData {NS} offset="0"><DriverTable>' + "".join(f'<Driver driverId="d{i}"/>' for i in range(n)) + "</DriverTable></MRData>"
    pages = _page(spark, [("drivers", 1, None, None, 0, 200, body(30)), ("drivers", 1, None, None, 30, 200, body(30)),
                          ("drivers", 1, None, None, 60, 200, body(0)), ("drivers", 1, None, None, 90, 200, body(5)),
                          ("drivers", 2, None, None, 0, 429, None), ("drivers", 2, None, None, 0, 200, body(3))])
    got = sorted((r.series, r.page_offset) for r in paging.read_offset_pages(pages).collect())
    assert got == [(1, 0), (1, 30), (2, 0)]


@pytest.fixture
def changing(spark, sf0001, tmp_path):
    """A folder with the race tables, and a function that replaces one of them."""
    folder = tmp_path / "tables"
    shutil.copytree(sf0001, folder)

    def change(name, edit):
        rows = edit(read_table(spark, sf0001, name))
        path = folder / f"{name}.parquet"
        shutil.rmtree(path) if path.is_dir() else path.unlink()
        rows.write.parquet(str(path))

    return str(folder), change
