"""Suggest an incident type from its title and description (multinomial naive Bayes).

Training and scoring are Spark aggregations and joins: token counts per
type, add-one smoothing, and a per-text arg-max. Type spellings are folded
(case, white space) and each folded type is reported in its most frequent
spelling. Texts are scored once per distinct (title, description), so
repeated rows cost nothing extra.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from spokeline.functions.text import normalize_type
from spokeline.session import read_table, spread

# Tokens are runs of letters or digits (any script), lower-cased.
TOKEN_SPLIT = r"[^\p{L}\p{N}]+"


def tokens(title: Column, description: Column) -> Column:
    """Distinct lower-case word tokens of title and description."""
    text = F.lower(F.concat_ws(" ", title, description))
    return F.array_distinct(F.filter(F.split(text, TOKEN_SPLIT), lambda t: t != ""))


def labelled_texts(df: DataFrame) -> DataFrame:
    """Distinct texts with a folded type label and how many rows carry them."""
    return (df.where(normalize_type("type").isNotNull())
            .groupBy(normalize_type("type").alias("label"), "title", "description")
            .agg(F.count(F.lit(1)).alias("weight")))


def train(df: DataFrame) -> tuple[list[dict], DataFrame]:
    """Fit the model on rows with a type: ``(priors, token_log_probs)``.

    ``priors`` has one entry per folded type (a handful of categories):
    label, spelling, log_prior and log_unseen (the score of a token never
    seen with the label). ``token_log_probs`` is a DataFrame of
    ``token, label, log_prob``.
    """
    texts = labelled_texts(spread(df))
    spelled = (df.where(normalize_type("type").isNotNull())
               .groupBy(normalize_type("type").alias("label"), F.col("type").alias("spelling"))
               .agg(F.count(F.lit(1)).alias("n"))
               .groupBy("label").agg(F.max_by("spelling", F.struct("n", "spelling")).alias("spelling")))
    toks = texts.select("label", "weight", F.explode(tokens(F.col("title"), F.col("description"))).alias("token"))
    counts = toks.groupBy("token", "label").agg(F.sum("weight").alias("n"))
    vocab = counts.select("token").distinct().count()
    per_label = (texts.groupBy("label").agg(F.sum("weight").alias("docs"))
                 .join(counts.groupBy("label").agg(F.sum("n").alias("total")), "label", "left")
                 .join(spelled, "label").collect())
    all_docs = sum(r["docs"] for r in per_label)
    priors = [{"label": r["label"], "spelling": r["spelling"],
               "log_prior": math.log(r["docs"] / all_docs),
               "denom": float((r["total"] or 0) + vocab)} for r in per_label]
    for p in priors:
        p["log_unseen"] = -math.log(p["denom"])
    denoms = df.sparkSession.createDataFrame([(p["label"], p["denom"]) for p in priors],
                                             "label string, denom double")
    token_log_probs = counts.join(F.broadcast(denoms), "label").select(
        "token", "label", F.log((F.col("n") + 1) / F.col("denom")).alias("log_prob"))
    return priors, token_log_probs


def _lookup(priors: list[dict], field: str) -> Column:
    return F.create_map(*[x for p in priors for x in (F.lit(p["label"]), F.lit(p[field]))])


def suggest(texts: DataFrame, priors: list[dict], token_log_probs: DataFrame) -> DataFrame:
    """Best label per distinct ``(title, description)``: ``title, description, suggested_type, margin``.

    Score = log prior + sum over the text's tokens of log P(token | label),
    with ``log_unseen`` for tokens the label never had. ``margin`` is the
    gap to the runner-up in log space. Both are null if no label was learned.
    """
    distinct = texts.select("title", "description").distinct()
    if not priors:
        return distinct.select("*", F.lit(None).cast("string").alias("suggested_type"), F.lit(None).cast("double").alias("margin"))
    toks = distinct.select("title", "description",
                           F.explode_outer(tokens(F.col("title"), F.col("description"))).alias("token"))
    unseen = _lookup(priors, "log_unseen")
    n_tokens = toks.groupBy("title", "description").agg(F.count("token").alias("n_tok"))
    gains = (toks.join(token_log_probs, "token")
             .select("title", "description", "label", (F.col("log_prob") - unseen[F.col("label")]).alias("g"))
             .groupBy("title", "description", "label").agg(F.sum("g").alias("gain"))
             .groupBy(F.col("title").alias("_t"), F.col("description").alias("_d"))
             .agg(F.map_from_entries(F.collect_list(F.struct("label", "gain"))).alias("gains")))
    same_text = F.col("title").eqNullSafe(F.col("_t")) & F.col("description").eqNullSafe(F.col("_d"))
    # Each text starts from every label's prior plus the unseen score per token.
    scores = F.array(*[F.struct(
        (F.lit(p["log_prior"]) + F.col("n_tok") * F.lit(p["log_unseen"])
         + F.coalesce(F.col("gains")[F.lit(p["label"])], F.lit(0.0))).alias("score"),
        F.lit(p["spelling"]).alias("spelling")) for p in priors])
    ranked = n_tokens.join(gains, same_text, "left").select("title", "description", F.sort_array(scores, asc=False).alias("ranked"))
    best, second = F.get("ranked", F.lit(0)), F.get("ranked", F.lit(1))
    return ranked.select("title", "description", best["spelling"].alias("suggested_type"),
                         (best["score"] - F.coalesce(second["score"], best["score"])).alias("margin"))


def suggest_missing_types(df: DataFrame) -> DataFrame:
    """Rows lacking a type (null or blank), each with a suggested type learned from the others."""
    priors, model = train(df)
    missing = df.where(normalize_type("type").isNull())
    picked = suggest(missing, priors, model).select(
        F.col("title").alias("_t"), F.col("description").alias("_d"), "suggested_type", "margin")
    on = F.col("title").eqNullSafe(F.col("_t")) & F.col("description").eqNullSafe(F.col("_d"))
    return (missing.join(picked, on, "left")
            .select("id", "batch_date", "title", "type", "suggested_type", "margin"))


def run_type_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggested types for incident rows that have none."""
    return suggest_missing_types(read_table(spark, tables_dir, "incident_versions"))
