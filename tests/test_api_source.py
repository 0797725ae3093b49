import os
import tempfile

from pyspark.sql import functions as F

from paddock.sources import api_source, extract
from paddock.sources.tables import read_table

NS = 'xmlns="urn:x-racedata:mrd:1.5"'


def _write(root, endpoint, season, rnd, offset, body):
    d = os.path.join(root, endpoint, "_" if season is None else str(season), "_" if rnd is None else str(rnd))
    os.makedirs(d, exist_ok=True)
    with open(os.path.join(d, f"{offset}.txt"), "w", encoding="utf-8") as fh:
        fh.write(body)


def test_offset_walk_reads_landed_listing_pages(spark, sf001):
    pages = read_table(spark, sf001, "payloads").where("endpoint = 'drivers' AND status = 200") \
        .groupBy("series", "page_offset").agg(F.max(F.struct("fetched_at", "body")).alias("p")) \
        .where(F.col("series") == F.lit(4294967397)).select("page_offset", "p.body").collect()
    root = tempfile.mkdtemp(prefix="pages-")
    for r in pages:
        _write(root, "drivers", None, None, r.page_offset, r.body)
    got = api_source.fetch_pages(spark, ["drivers"], None, transport="files", root=root, series_id=4294967397)
    rows = got.collect()
    ok = sorted(r.page_offset for r in rows if r.status == 200)
    assert ok == sorted(r.page_offset for r in pages)
    last = max(rows, key=lambda r: r.page_offset)
    assert last.status == 404 or "<Driver " not in last.body
    assert extract.extract_drivers(got).count() > 0


def test_round_walk_stops_at_first_missing_round(spark):
    # Pages made up for the test: rounds 1, 2 and 4 exist; 3 is missing.
    root = tempfile.mkdtemp(prefix="pages-")
    for rnd in (1, 2, 4):
        body = (f'<MRData {NS} offset="0"><StandingsTable season="2024"><StandingsList season="2024" round="{rnd}">'
                f'<DriverStanding position="1" points="25" wins="1"><Driver driverId="a"/></DriverStanding>'
                f'</StandingsList></StandingsTable></MRData>')
        _write(root, "driverStandings", 2024, rnd, 0, body)
    got = api_source.fetch_pages(spark, ["driverStandings"], [2024], mode="round", transport="files", root=root, series_id=1)
    fetched = sorted((r["round"], r.status) for r in got.collect())
    assert (1, 200) in fetched and (2, 200) in fetched and (3, 404) in fetched
    assert all(r != 4 for r, _ in fetched)
    standings, _ = extract.extract_driver_standings(got)
    assert sorted(r["round"] for r in standings.collect()) == [1, 2]


def test_failed_requests_are_repeated_and_then_raise(monkeypatch):
    import io
    import urllib.error

    import pytest

    from paddock.sources import api_source

    transport = api_source.Transport({"base_url": "http://api.invalid", "series": "s", "pause": "0"})
    assert transport.address("schedule", 2024, None, 0) == "2024.xml?limit=30&offset=0"
    assert transport.address("circuits", None, None, 30) == "circuits.json?limit=30&offset=30"
    assert transport.address("results", 2024, 3, 0) == "2024/3/results.xml?limit=30&offset=0"
    answers, asked = [429, 503, 200], []

    class Page(io.BytesIO):
        status = 200

    def answer(url, timeout):
        asked.append(url)
        code = answers.pop(0)
        if code != 200:
            raise urllib.error.HTTPError(url, code, "made up for the test", None, None)
        return Page(b"<a/>")

    monkeypatch.setattr(api_source.urllib.request, "urlopen", answer)
    assert transport.fetch("drivers", None, None, 0) == (200, "<a/>") and len(asked) == 3
    answers[:] = [404]
    assert transport.fetch("drivers", None, None, 30) == (404, None)
    answers[:] = [500] * api_source.ATTEMPTS
    with pytest.raises(ConnectionError):
        transport.fetch("drivers", None, None, 60)
