"""Hand-written pages against the rules of loading, paging and refreshing."""

import datetime as dt
from paddock.sources import extract, paging, payloads
from paddock.sources.tables import replace_table

SCHEMA = ("endpoint string, series bigint, season bigint, round bigint, page_offset bigint, status int, "
          "fetched_at timestamp, body string")


def page(endpoint, body, rnd=1, offset=0, minute=0, status=200):
    return (endpoint, 1, 2024, rnd, offset, status, dt.datetime(2024, 1, 1, 0, minute), body)


def race(inner, circuit='<Circuit circuitId="c"/>', rnd=1):
    return (f'<MRData xmlns="{payloads.NAMESPACE}" limit="30" offset="0" total="1"><RaceTable season="2024" round="{rnd}">'
            f'<Race round="{rnd}">{circuit}<ResultsList>{inner}</ResultsList></Race></RaceTable></MRData>')


def result(driver, grid="<Grid>3</Grid>", points="8"):
    return f'<Result position="1" points="{points}"><Driver driverId="{driver}"/>{grid}</Result>'


def test_results_need_a_circuit_and_numbers(spark):
    pages = spark.createDataFrame([
        page("results", race(result("good"))), page("results", race(result("absent", grid=""), rnd=2), 2),
        page("results", race(result("nowhere"), circuit=""), 3), page("results", race(result("blank", grid="<Grid></Grid>")), 4),
        page("results", race(result("word", points="many")), 5)], SCHEMA)
    rows, rejects = extract.extract_results(pages)
    assert {(r.DriverID, r.Grid, r.CircuitID) for r in rows.collect()} == {("good", 3, "c"), ("absent", 0, "c")}
    assert {(r.round, r.reason) for r in rejects.collect()} == {(3, "no_race"), (4, "bad_number"), (5, "bad_number")}


def test_only_broken_bodies_are_malformed(spark):
    bodies = {"<Other/>": None, "<a><b></a>": "malformed", "<a/> tail": "malformed", '{"any": 1}': "malformed", " ": "empty"}
    pages = spark.createDataFrame([page("drivers", b) for b in bodies] + [page("circuits", '{"any": 1}'), page("circuits", "[1")], SCHEMA)
    got = [r.reason for r in payloads.with_reason(pages).select("reason").collect()]
    assert got == [*bodies.values(), None, "malformed"]


def test_offset_walk_passes_over_stray_offsets(spark):
    body = f'<MRData xmlns="{payloads.NAMESPACE}" offset="0"><DriverTable><Driver driverId="a"/><Driver driverId="b"/></DriverTable></MRData>'
    pages = spark.createDataFrame([page("drivers", body, offset=o) for o in (0, 15, 30, 90)], SCHEMA)
    assert sorted(r.page_offset for r in paging.read_offset_pages(pages).collect()) == [0, 30]


def standings(rnd, entries):
    return (f'<MRData xmlns="{payloads.NAMESPACE}" offset="0"><StandingsTable season="2024"><StandingsList season="2024" round="{rnd}">'
            f'{entries}</StandingsList></StandingsTable></MRData>')


def test_standings_stop_at_the_first_missing_round(spark):
    entry = '<ConstructorStanding position="1" points="{}" wins="0"><Constructor constructorId="t"/></ConstructorStanding>'
    pages = spark.createDataFrame([
        page("constructorStandings", standings(1, entry.format(3)), 1), page("constructorStandings", standings(1, entry.format(3)), 1, minute=5),
        page("constructorStandings", standings(2, ""), 2), page("constructorStandings", standings(3, entry.format(9.5)), 3),
        page("constructorStandings", standings(4, entry.format("x")), 4), page("constructorStandings", standings(5, entry.format(20)), 5)], SCHEMA)
    rows, rejects = extract.extract_constructor_standings(pages)
    assert sorted((r.round, r.points, r.constructorId) for r in rows.collect()) == [(1, 3.0, "t"), (3, 9.5, "t")]
    assert [(r.round, r.reason) for r in rejects.collect()] == [(4, "bad_number")]


def test_stored_partitions_keep_types_and_one_file_each(spark, tmp_path):
    rows = spark.range(1000).selectExpr("id", "id % 3 as Series", "2020 + id % 2 as Season").repartition(7)
    back = replace_table(rows, str(tmp_path / "t"), partition_by=["Series", "Season"])
    assert dict(back.dtypes) == dict(rows.dtypes) and back.count() == 1000
    assert len(list((tmp_path / "t").rglob("*.parquet"))) == 6
