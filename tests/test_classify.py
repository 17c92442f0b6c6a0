"""Type suggestions: held-out accuracy on the test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from spokeline.functions.text import normalize_type
from spokeline.operators.classify import suggest, suggest_missing_types, train
from spokeline.session import read_table


def test_held_out_accuracy(spark, sf01):
    rows = read_table(spark, sf01, "incident_versions")
    labelled = rows.where(normalize_type("type").isNotNull())
    held_out = F.pmod(F.xxhash64("title", "description"), F.lit(5)) == 0
    priors, model = train(labelled.where(~held_out))
    test = labelled.where(held_out)
    picked = suggest(test, priors, model).select(F.col("title").alias("_t"), F.col("description").alias("_d"),
                                                 "suggested_type")
    joined = test.join(picked, F.col("title").eqNullSafe(F.col("_t")) & F.col("description").eqNullSafe(F.col("_d")))
    hit = (normalize_type("type") == normalize_type("suggested_type")).cast("double")
    accuracy = joined.agg(F.avg(hit)).collect()[0][0]
    majority = labelled.groupBy(normalize_type("type")).count().agg(F.max("count")).collect()[0][0] / labelled.count()
    assert accuracy > majority + 0.2


def test_every_untyped_row_gets_a_suggestion(spark, sf01):
    rows = read_table(spark, sf01, "incident_versions")
    out = suggest_missing_types(rows)
    missing = rows.where(normalize_type("type").isNull()).count()
    assert out.count() == missing
    assert out.where(F.col("suggested_type").isNull()).count() == 0


def test_without_any_typed_row_nothing_is_suggested(spark, sf001):
    untyped = read_table(spark, sf001, "incident_versions").withColumn("type", F.lit(None).cast("string"))
    out = suggest_missing_types(untyped)
    assert out.count() == untyped.count()
    assert out.where("suggested_type IS NOT NULL").isEmpty()
