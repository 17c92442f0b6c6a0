"""Turn a table of raw documents into packed training sequences.

Each stage takes what the one before it kept and is written as Parquet before
the next one reads it. A run that is given the folder of a stopped one goes on
after the last finished stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm.common import read_table
from spokeline.llm.decontaminate import WINDOW, benchmark_hits
from spokeline.llm.language import UNKNOWN, held_out, identify_language, learn_languages, least_score
from spokeline.llm.ngram_join import link_documents
from spokeline.llm.packing import pack_counted
from spokeline.llm.repeats import remove_repeats
from spokeline.session import fresh_dir

NEAR_WORDS, NEAR_PERCENT = 5, 80


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in none of the languages learned from the labelled documents, or without letters if there are none."""
    labelled = docs.where(~held_out())
    model = learn_languages(labelled)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score(identify_language(labelled, model)))
    return identify_language(docs, model).where(known).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies keep the document with the smallest id."""
    copies = link_documents(docs, NEAR_WORDS, NEAR_PERCENT).where("component_id < doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents of which nothing is left go."""
    kept = remove_repeats(docs).where("trim(text) <> ''")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a full-length passage of the benchmark.

    A shorter item, such as a one-word answer, proves nothing alone, and
    beside such a passage it changes nothing.
    """
    words = F.regexp_count("text", F.lit(r"[0-9A-Za-z[^\x00-\x7F]]+"))
    hits = benchmark_hits(docs, read_table(spark, tables_dir, "benchmark").where(words >= WINDOW))
    return docs.join(hits.where(F.size("hits") > 0).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the tokens of the remaining documents in training sequences."""
    return pack_counted(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("repeats", cut_repeated_passages),
    ("benchmark", drop_contaminated),
    ("packing", pack_sequences),
]


def finished_stage(spark: SparkSession, stages_dir: str, name: str) -> str | None:
    """The folder with a stage's complete output, or None; what a stopped attempt left is never taken for it."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{stages_dir}/{name}/*/_SUCCESS")
    done = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return min((found.getPath().getParent().toString() for found in done or ()), default=None)


def run(spark: SparkSession, tables_dir: str, stages_dir: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` of ``tables_dir`` and return the packed sequences.

    Each stage is written to a new folder under its name in ``stages_dir``,
    by default a fresh one; stages that are finished there are not run again,
    so use one ``stages_dir`` for one state of the tables only. The token
    ranges of the sequences refer to the texts of the stage ``benchmark``
    (see ``finished_stage``), so name ``stages_dir`` to build them.
    """
    root, docs = (stages_dir or fresh_dir(spark, "corpus")).rstrip("/"), read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = finished_stage(spark, root, name)
        if path is None:
            path = f"{root}/{name}/{uuid.uuid4().hex[:12]}"
            stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
