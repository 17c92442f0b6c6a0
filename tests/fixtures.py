"""Small hand-made inputs (made up for the tests; not real incidents)."""

from __future__ import annotations

import datetime as dt

# Two batch days of landed lines with ties, nulls, a repeat and a missing media field.
DAY_12 = [
    '{"id":1,"type":"Theft","title":"a","description":"café\\nline two","location_type":"street",'
    '"location_description":"rack","media":{"image_url":"https://example.org/1.jpg"},'
    '"occurred_at":1626048000,"updated_at":1626051600,"type_properties":{"lock":"cable"},"extra":7}',
    '{"id":2,"type":"Theft","title":"b","media":{"image_url":null},"occurred_at":1626060000,"updated_at":1626200000}',
    '{"id":3,"type":"Hazard","title":"c","media":null,"occurred_at":1626070000,"updated_at":null}',
    '{"id":4,"type":null,"title":"d","occurred_at":1626080000,"updated_at":null}',
    '{"id":null,"type":"Crash","title":"e","occurred_at":1626134399,"updated_at":1626134399}',
    '{"id":6,"type":"Theft","title":"f","occurred_at":1626090000,"updated_at":1626300000}',
]
DAY_13 = [
    '{"id":1,"type":"Theft","title":"g","media":null,"occurred_at":1626048000,"updated_at":1626140000}',
    '{"id":2,"type":"Theft","title":"h","occurred_at":1626134400,"updated_at":1626200000}',
    '{"id":3,"type":"Hazard","title":"i","occurred_at":1626140000,"updated_at":1626150000}',
    '{"id":4,"type":null,"title":"j","occurred_at":1626141000,"updated_at":null}',
    '{"id":null,"type":"Crash","title":"k","occurred_at":1626142000,"updated_at":1626160000}',
    '{"id":5,"type":"Crash","title":"l","occurred_at":1626143000,"updated_at":1626161000}',
    '{"id":5,"type":"Crash","title":"l","occurred_at":1626143000,"updated_at":1626161000}',
    '{"id":6,"type":"Theft","title":"m","occurred_at":1626144000,"updated_at":1626170000}',
]

D12, D13 = dt.date(2021, 7, 12), dt.date(2021, 7, 13)


def landed_lines(spark, extra: list[tuple] | None = None):
    """The two fixture days as landed-line rows (``batch_date, file_path, line_no, line``)."""
    rows = []
    for day, lines in ((D12, DAY_12), (D13, DAY_13)):
        path = f"landing/{day}/{day}.json"
        rows += [(day, path, i + 1, line) for i, line in enumerate(lines)]
    rows += extra or []
    return spark.createDataFrame(rows, "batch_date date, file_path string, line_no bigint, line string")


# A legacy ledger document: date -> [start, end, label, fetched, landed, loaded].
LEDGER_DOC = """{"2021-08-01": [1627776000, 1627862400, "2021-08-01", 1, 1, 1],
 "2021-08-02": [1627862400, 1627948800, "2021-08-02", 1, 1, 0],
 "2021-08-03": [1627948800, 1628035200, "2021-08-03", 1, 0, 0],
 "2021-08-04": [1628035200, 1628121600, "2021-08-04", 0, 0, 0],
 "2021-08-05": [1628121600, 1628208000, "2021-08-05", 1, 1, 0]}"""


def ledger(spark, doc: str = LEDGER_DOC):
    from spokeline.operators.ledger import import_documents

    files = spark.createDataFrame([(1, "bookmark.json", doc)], "file_id bigint, file_name string, content string")
    rows, _ = import_documents(files)
    return rows.drop("file_id")


def version_rows(spark, rows: list[tuple]):
    """Incident-version rows from ``(id, title, updated_at, batch_date)`` tuples."""
    full = [(i, "Theft", t, None, None, None, None, 0, u, None, d) for i, t, u, d in rows]
    return spark.createDataFrame(full, "id bigint, type string, title string, description string, "
                                       "location_type string, location_description string, "
                                       "media struct<image_url:string>, occurred_at bigint, "
                                       "updated_at bigint, type_properties string, batch_date date")
