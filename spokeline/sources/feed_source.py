"""The paged incident feed as a Spark data source.

``spark.read.format("incident_feed")`` pages through the feed on the
executors: one input partition per (area, batch-day window), each fetching
pages 1, 2, ... until an empty page, with a bounded number of attempts per
page. Every HTTP answer becomes one row, failures included, so the
classification and completeness operators in ``spokeline.operators.feed``
decide what lands.

Options:

* ``windows`` (required): JSON list of ``{"area", "batch_date",
  "occurred_after", "occurred_before"}`` objects;
* ``url``: the feed endpoint for live HTTP requests; or ``replay``: a folder
  written by :func:`record_by_window`, to answer from recorded responses;
* ``per_page`` (default 100); for live requests also ``max_attempts`` per
  page (default 4), ``timeout_s`` (default 30), ``retry_wait_s`` (default 2).

As a stream (``spark.readStream``) the source takes ``areas`` (JSON list) and
``first_day`` instead of ``windows`` and goes on day by day, up to ``last_day``
or the last day that has ended in UTC.

Pages are read until the first empty one. A live feed that repeats a page, or a page
without a good answer, leaves the day incomplete, so it stays pending.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import itertools
import json
import time
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from spokeline.session import fresh_dir, ship_package

FEED_SCAN_SCHEMA = ("response_id bigint, area string, batch_date date, page int, per_page int, "
                    "occurred_after bigint, occurred_before bigint, attempt int, status int, body string, "
                    "received_at timestamp")


def answer_id(area: str, batch_date: str, page: int, attempt: int) -> int:
    """A stable 64-bit id for one answer of the live feed (same request, same id)."""
    digest = hashlib.blake2b(f"{area}|{batch_date}|{page}|{attempt}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big", signed=True)

# Request headers sent with every page request.
FEED_HEADERS = {"Cache-Control": "max-age=0, private, must-revalidate",
                "Content-Type": "application/json"}


class FeedWindow(InputPartition):
    """One area's batch-day window: the unit of work of one task."""

    def __init__(self, index: int, area: str, batch_date: str, occurred_after: int, occurred_before: int):
        super().__init__(index)
        self.area = area
        self.batch_date = batch_date
        self.occurred_after = occurred_after
        self.occurred_before = occurred_before


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def page_records(status, body) -> int | None:
    """Records on a good page (status 200, a JSON object with an ``incidents`` array), else None."""
    if status != 200 or body is None:
        return None
    try:
        doc = json.loads(body, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("incidents"), list):
        return None
    return len(doc["incidents"])


class HttpTransport:
    """GET one page from the live feed; a transport error gives status None."""

    def __init__(self, url: str, timeout_s: float):
        self.url = url
        self.timeout_s = timeout_s

    def get(self, window: FeedWindow, page: int, per_page: int, attempt: int):
        params = urllib.parse.urlencode({"page": page, "per_page": per_page,
                                         "occurred_before": window.occurred_before,
                                         "occurred_after": window.occurred_after})
        request = urllib.request.Request(f"{self.url}?{params}", headers=FEED_HEADERS)
        rid = answer_id(window.area, window.batch_date, page, attempt)
        try:
            with urllib.request.urlopen(request, timeout=self.timeout_s) as resp:
                body = resp.read().decode("utf-8", errors="replace")
                return resp.status, body, dt.datetime.now(dt.timezone.utc), rid
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace"), dt.datetime.now(dt.timezone.utc), rid
        except (urllib.error.URLError, TimeoutError, OSError):
            return None, None, dt.datetime.now(dt.timezone.utc), rid


def window_folder(batch_date: str, area: str) -> str:
    """Where a recording keeps the responses of one area and batch day."""
    return f"batch_date={batch_date}/area_key={area.encode().hex().upper()}"


def record_by_window(responses: DataFrame, windows: DataFrame, path: str) -> None:
    """Write the responses of the given windows to the new folder ``path``, each window's in a folder of its own."""
    asked = F.broadcast(windows.select("area", "batch_date"))
    (responses.join(asked, ["area", "batch_date"], "left_semi")
     .select("batch_date", F.hex("area").alias("area_key"), "page", "status", "body", "received_at", "response_id")
     .repartition("batch_date", "area_key").write.partitionBy("batch_date", "area_key").parquet(path))


class ReplayTransport:
    """Answer page requests from recorded responses, in the order they were received."""

    def __init__(self, path: str, window: FeedWindow):
        import pyarrow as pa
        import pyarrow.dataset as ds

        columns = ["page", "status", "body", "received_at", "response_id"]
        try:
            table = ds.dataset(f"{path}/{window_folder(window.batch_date, window.area)}", format="parquet").to_table(columns=columns)
        except FileNotFoundError:  # nothing was recorded for this window
            table = pa.table({name: [] for name in columns})
        at = columns.index("received_at")
        received = table.column(at)
        table = table.set_column(at, "received_at", received.cast(pa.timestamp("us", getattr(received.type, "tz", None))))
        rows = table.to_pylist()
        for row in rows:
            # Parquet timestamps without a zone are UTC instants.
            ts = row["received_at"]
            if ts is not None and ts.tzinfo is None:
                row["received_at"] = ts.replace(tzinfo=dt.timezone.utc)
        answers: dict[int, list] = {}
        for row in sorted(rows, key=lambda r: (r["received_at"], r["response_id"])):
            answers.setdefault(row["page"], []).append(row)
        self.answers = answers

    def get(self, window: FeedWindow, page: int, per_page: int, attempt: int):
        recorded = self.answers.get(page, [])
        if attempt > len(recorded):
            return None, None, None, None
        row = recorded[attempt - 1]
        return row["status"], row["body"], row["received_at"], row["response_id"]


class FeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        windows = json.loads(self.options["windows"])
        return [FeedWindow(i, w["area"], w["batch_date"], int(w["occurred_after"]), int(w["occurred_before"]))
                for i, w in enumerate(windows)]

    def read(self, partition: FeedWindow):
        opts = self.options
        per_page = int(opts.get("per_page", 100))
        wait = float(opts.get("retry_wait_s", 2))
        if "replay" in opts:
            # Every recorded answer counts, up to the first good one.
            transport, wait, attempts = ReplayTransport(opts["replay"], partition), 0.0, lambda: itertools.count(1)
        else:
            transport = HttpTransport(opts["url"], float(opts.get("timeout_s", 30)))
            attempts = lambda: range(1, int(opts.get("max_attempts", 4)) + 1)
        previous = None
        day = dt.date.fromisoformat(partition.batch_date)
        for page in itertools.count(1):
            records = None
            for attempt in attempts():
                status, body, received, rid = transport.get(partition, page, per_page, attempt)
                if rid is None:
                    break
                yield (rid, partition.area, day, page, per_page, partition.occurred_after,
                       partition.occurred_before, attempt, status, body, received)
                records = page_records(status, body)
                if records is not None:
                    break
                time.sleep(wait * attempt)
            # A live feed that gives one page again and again would never end: the day stays incomplete.
            if not records or (body == previous and "replay" not in opts):
                return
            previous = body


class FeedFollower(DataSourceStreamReader):
    """Follow the feed day by day; the position is the last day whose windows were all read."""

    def __init__(self, options: dict):
        self.options = options
        self.before = dt.date.fromisoformat(options["first_day"]) - dt.timedelta(days=1)

    def initialOffset(self) -> dict:
        return {"day": self.before.isoformat()}

    def latestOffset(self) -> dict:
        ended = dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)
        last = dt.date.fromisoformat(self.options["last_day"]) if "last_day" in self.options else ended
        return {"day": max(last, self.before).isoformat()}

    def partitions(self, start: dict, end: dict) -> list[FeedWindow]:
        after, last = (dt.date.fromisoformat(offset["day"]) for offset in (start, end))
        if last < after:
            raise ValueError(f"the feed was already followed up to {after}; last_day must not go back to {last}")
        days = [after + dt.timedelta(days=i + 1) for i in range((last - after).days)]
        asked = [(area, day) for day in days for area in json.loads(self.options["areas"])]
        starts = [int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp()) for _, day in asked]
        return [FeedWindow(i, area, day.isoformat(), at, at + 86_400) for i, ((area, day), at) in enumerate(zip(asked, starts))]

    def read(self, partition: FeedWindow):
        return FeedReader(self.options).read(partition)


class IncidentFeedSource(DataSource):
    """Data source ``incident_feed``: one row per HTTP answer of the paged feed."""

    @classmethod
    def name(cls) -> str:
        return "incident_feed"

    def schema(self) -> str:
        return FEED_SCAN_SCHEMA

    def reader(self, schema) -> FeedReader:
        return FeedReader(self.options)

    def streamReader(self, schema) -> FeedFollower:
        return FeedFollower(self.options)


def scan_feed(spark: SparkSession, windows: DataFrame, **options) -> DataFrame:
    """Page through the feed for every ``area, batch_date, occurred_after, occurred_before`` window.

    The window list passes through the Spark driver as an option; it holds
    one row per area and pending day. The option ``replay`` names a Parquet
    table of recorded responses; it is laid out by window first, so that each
    task reads only its own window's answers.
    """
    ship_package(spark)
    if "replay" in options:
        recording = fresh_dir(spark, "recording")
        record_by_window(spark.read.parquet(options["replay"]), windows, recording)
        options["replay"] = recording
    spark.dataSource.register(IncidentFeedSource)
    rows = [{"area": r["area"], "batch_date": r["batch_date"].isoformat(),
             "occurred_after": r["occurred_after"], "occurred_before": r["occurred_before"]}
            for r in windows.collect()]
    reader = spark.read.format("incident_feed").option("windows", json.dumps(rows))
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()
