"""Properties that incidents carry as JSON of any shape, counted by type.

A property is any text, number or boolean in the object, at any depth. Its
name is the keys leading to it, joined by dots; items of an array take the
array's name. The walk needs the numbers as they were written, which Spark's
JSON functions do not keep, so it runs in Arrow batches in Python, once per
distinct text of an incident.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from spokeline.operators.versions import latest_rows
from spokeline.session import read_table, ship_package

PROPERTY_TYPE = "array<struct<property: string, value: string>>"


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def read_properties(text: str | None) -> list[tuple[str, str]]:
    """The distinct properties of a JSON object; none for any other text."""
    try:
        found = json.loads(text or "null", parse_int=str, parse_float=str, parse_constant=_no_number)
    except (ValueError, RecursionError):
        return []
    properties, todo = set(), [((), found)] if isinstance(found, dict) else []
    while todo:
        keys, value = todo.pop()
        if isinstance(value, dict):
            todo += [((*keys, key), item) for key, item in value.items()]
        elif isinstance(value, list):
            todo += [(keys, item) for item in value]
        elif value is not None:
            properties.add((".".join(keys), value if isinstance(value, str) else str(value).lower()))
    return sorted(properties)


def property_counts(incidents: DataFrame) -> DataFrame:
    """Distinct incident ids per exact type (null a group), property and value.

    ``incidents`` holds ``id, type, type_properties``; rows without id or
    without a JSON object give nothing.
    """
    ship_package(incidents.sparkSession)

    @F.pandas_udf(PROPERTY_TYPE)
    def read(texts: pd.Series) -> pd.Series:
        return texts.map(read_properties)

    texts = incidents.where("id IS NOT NULL AND type_properties IS NOT NULL").select("id", "type", "type_properties").distinct()
    return (texts.select("id", "type", F.explode(read("type_properties")).alias("p"))
            .groupBy("type", "p.property", "p.value").agg(F.countDistinct("id").alias("incidents")))


def run_property_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded properties of current incidents by type."""
    return property_counts(latest_rows(read_table(spark, tables_dir, "incident_versions")))
