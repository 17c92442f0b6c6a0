"""Shared events and recorded properties on small made-up incidents."""

from __future__ import annotations

import random

import pytest

from spokeline.operators.events import shared_events
from spokeline.operators.properties import property_counts, read_properties
from spokeline.operators.versions import latest_records

SCHEMA = "id long, type string, location_description string, occurred_at long"


def _expected(rows, gap: int) -> set[tuple]:
    places: dict = {}
    for id_, type_, place, time in rows:
        if None not in (id_, type_, place, time) and place.strip():
            places.setdefault((type_.strip().lower(), " ".join(place.lower().split())), set()).add((time, id_))
    found = set()
    for key, reports in places.items():
        event: list = []
        for report in [*sorted(reports), None]:
            if event and (report is None or report[0] - event[-1][0] > gap):
                ids = {id_ for _, id_ in event}
                if len(ids) > 1:
                    found.add((*key, event[0][0], event[-1][0], len(ids), min(ids)))
                event = []
            event.append(report)
    return found


@pytest.mark.parametrize("gap, range_seconds", [(10, None), (10, 7), (10, 1), (0, 5), (3, 1000)])
def test_events_do_not_depend_on_how_a_busy_place_is_split(spark, gap, range_seconds):
    rng = random.Random(gap)
    rows = [(rng.choice([None, *range(30)]), rng.choice(["Theft", " theft", None]), rng.choice(["Rack  1", "rack 1 ", " ", None]),
             rng.choice([None, *range(-600, 600)])) for _ in range(900)]
    rows += [(1, "Theft", "far", -2**63), (2, "Theft", "far", 2**63 - 1), (3, "Theft", "far", 2**63 - 1)] * 2
    found = shared_events(spark.createDataFrame(rows, SCHEMA).repartition(3), gap, range_seconds)
    assert sorted(tuple(row) for row in found.collect()) == sorted(_expected(rows, gap))


def test_latest_rows_are_found_once(spark):
    rows = [(1, "Theft", "Rack 1", 5, 1), (1, "Theft", "Rack 1", 7, 2), (2, "theft ", "rack  1", 9, 1), (3, "Theft", "", 9, 1), (None, "Theft", "Rack 1", 9, 1)]
    history = spark.createDataFrame(rows, SCHEMA + ", updated_at long").selectExpr(
        "*", "'' AS title", "'' AS description", "'' AS image_url", "DATE '2025-03-01' AS batch_date")
    found = shared_events(latest_records(history))
    assert "LeftSemi" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(row) for row in found.collect()] == [("theft", "rack 1", 7, 9, 2, 1)]


def test_properties_are_read_at_any_depth_and_as_written():
    deep = "7"
    for _ in range(300):
        deep = f'{{"a":[{deep}]}}'
    assert read_properties(deep) == [(".".join("a" * 300), "7")]
    text = '{"lock": "Cable ", "n": [1.50, 1e3, [true, null, {}]], "bike": {"make": "é", "x.y": {"z": false}}, "lock": "U"}'
    assert read_properties(text) == [("bike.make", "é"), ("bike.x.y.z", "false"), ("lock", "U"), ("n", "1.50"), ("n", "1e3"), ("n", "true")]
    assert [read_properties(text) for text in (None, "", "[1]", '"a"', "{", "{'a': 1}", '{"a": NaN}', "{}")] == [[]] * 8


def test_an_incident_counts_once_under_each_of_its_values(spark):
    rows = [(1, "Theft", '{"lock": "U"}'), (1, "Theft", '{"lock": "U"}'), (1, "Theft", '{"lock": "D", "x": 1}'), (2, "Theft", '{"x": 1, "lock": "U"}'),
            (3, None, '{"lock": "U"}'), (None, "Theft", '{"lock": "U"}'), (4, "theft", "no JSON")]
    found = property_counts(spark.createDataFrame(rows, "id long, type string, type_properties string"))
    assert {tuple(row) for row in found.collect()} == {("Theft", "lock", "U", 2), ("Theft", "lock", "D", 1), ("Theft", "x", "1", 2), (None, "lock", "U", 1)}
