"""A Spark data source that fetches race-data API pages into the payload schema.

``spark.read.format("racedata_pages")`` walks the API the way a paged
downloader does, but in parallel: one input partition per (endpoint, season).

* listing endpoints (``mode=offset``): offsets 0, page_size, 2 x page_size, ...
  until a page fails or lists nothing;
* per-round endpoints (``mode=round``): rounds 1, 2, ... until the first round
  whose first page fails; every page of a round is read (offset walk inside
  the round), so long pit-stop lists are not cut short.

Every fetched page, failed ones included, is returned as a row; validation and
extraction are separate Spark steps (``paddock.sources.payloads``/``extract``).

Transport is an option: ``http`` (``base_url``; URL pattern
``{base_url}/{series}/{season}/{round}/{endpoint}.xml?limit=..&offset=..``,
``{season}.xml`` for schedules, ``circuits.json`` for circuits) or
``files`` (``root``; pages stored as ``{root}/{endpoint}/{season}/{round}/{offset}.txt``,
``_`` for an absent part), which serves landed pages offline.
"""

from __future__ import annotations

import datetime as dt
import itertools
import os
import time
import urllib.error
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAYLOAD_DDL = ("endpoint string, series bigint, season bigint, round bigint, page_offset bigint, status int, "
               "fetched_at timestamp, body string")
LISTED = {"drivers": "<Driver ", "constructors": "<Constructor ", "circuits": '"circuitId"'}
ATTEMPTS = 5  # for answers 429 and 5xx and broken connections; the pause doubles each time


class PageTask(InputPartition):
    def __init__(self, endpoint: str, season: int | None):
        self.endpoint = endpoint
        self.season = season


def _part(v) -> str:
    return "_" if v is None else str(v)


class Transport:
    def __init__(self, options: dict):
        self.kind = options.get("transport", "http")
        self.root = options.get("root", "")
        self.base_url = options.get("base_url", "").rstrip("/")
        self.series = options.get("series", "")
        self.page_size = int(options.get("page_size", "30"))
        self.timeout = float(options.get("timeout", "30"))
        self.pause = float(options.get("pause", "1"))

    def fetch(self, endpoint: str, season, rnd, offset: int) -> tuple[int, str | None]:
        if self.kind == "files":
            path = os.path.join(self.root, endpoint, _part(season), _part(rnd), f"{offset}.txt")
            if not os.path.exists(path):
                return 404, None
            with open(path, encoding="utf-8") as fh:
                return 200, fh.read()
        url = "/".join(p for p in (self.base_url, self.series, self.address(endpoint, season, rnd, offset)) if p)
        for attempt in range(ATTEMPTS):
            if attempt:
                time.sleep(self.pause * 2 ** attempt)
            try:
                with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                    return resp.status, resp.read().decode("utf-8")
            except urllib.error.HTTPError as err:
                if err.code != 429 and err.code < 500:
                    return err.code, None
                failure = err
            except OSError as err:
                failure = err
        # An error, so that Spark runs the task again instead of taking the failure for the end of the data.
        raise ConnectionError(f"no answer from {url} in {ATTEMPTS} attempts") from failure

    def address(self, endpoint: str, season, rnd, offset: int) -> str:
        """Address below the series: a schedule is its season's own page, and circuits come as JSON."""
        path = "/".join(str(p) for p in (season, rnd, None if endpoint == "schedule" else endpoint) if p is not None)
        return f"{path}.{'json' if endpoint == 'circuits' else 'xml'}?limit={self.page_size}&offset={offset}"


def _lists_items(endpoint: str, body: str | None) -> bool:
    marker = LISTED.get(endpoint)
    return body is not None and (marker is None or marker in body)


def _has_entries(body: str | None) -> bool:
    return body is not None and ("<Race " in body or "<StandingsList" in body)


class PagesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.endpoints = [e for e in self.options.get("endpoints", "").split(",") if e]
        seasons = self.options.get("seasons", "")
        self.seasons = [int(s) for s in seasons.split(",") if s] or [None]
        self.mode = self.options.get("mode", "offset")
        self.series_id = int(self.options["series_id"]) if self.options.get("series_id") else None

    def partitions(self):
        return [PageTask(e, s) for e in self.endpoints for s in self.seasons]

    def _offset_walk(self, t: Transport, endpoint, season, rnd, stop_on_empty):
        for i in itertools.count():
            offset = i * t.page_size
            status, body = t.fetch(endpoint, season, rnd, offset)
            yield offset, status, body
            if status != 200 or not stop_on_empty(body):
                return

    def read(self, partition: PageTask):
        t = Transport(self.options)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        e, season = partition.endpoint, partition.season
        if self.mode == "offset":
            for offset, status, body in self._offset_walk(t, e, season, None, lambda b: _lists_items(e, b)):
                yield (e, self.series_id, season, None, offset, status, now, body)
            return
        for rnd in itertools.count(1):
            first_ok = False
            for offset, status, body in self._offset_walk(t, e, season, rnd, _has_entries):
                if offset == 0:
                    first_ok = status == 200 and _has_entries(body)
                yield (e, self.series_id, season, rnd, offset, status, now, body)
            if not first_ok:
                return


class RaceDataPages(DataSource):
    @classmethod
    def name(cls) -> str:
        return "racedata_pages"

    def schema(self) -> str:
        return PAYLOAD_DDL

    def reader(self, schema) -> DataSourceReader:
        return PagesReader(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(RaceDataPages)


def fetch_pages(spark: SparkSession, endpoints: list[str], seasons: list[int] | None, mode: str = "offset",
                **options: str) -> DataFrame:
    """Reads pages of ``endpoints`` x ``seasons`` through the data source."""
    register(spark)
    reader = spark.read.format("racedata_pages").option("endpoints", ",".join(endpoints)).option("mode", mode)
    if seasons:
        reader = reader.option("seasons", ",".join(str(s) for s in seasons))
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()
