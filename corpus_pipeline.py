"""Prepares the documents table for language-model training, in stages.

Each stage takes (spark, docs, folder) and returns the documents that it keeps,
with the same columns; the last one returns their tokens.  A stage with large
intermediate tables stores its result and removes them.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import benchmarks, encoding, graph, languages, lines, queries, similar
from skyledger.session import cut, scratch


def _packed(docs: DataFrame, *more) -> DataFrame:
    """Each document as one column, ``_doc``, so that no name of its columns can clash with a stage's own."""
    return docs.select(F.struct(*docs.columns).alias("_doc"), *more)


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a stored number for each row, as ids can be null or repeated."""
    rows = cut(_packed(docs, F.monotonically_increasing_id().alias("_row")))
    return rows.select("_doc", "_row", "_doc.doc_id", "_doc.text")


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their language; texts without a letter go.

    A text with letters whose language can't be told keeps the language that it came with.
    """
    rows = _packed(docs, "text", F.col("text").rlike(r"\p{L}").alias("_letter"))
    found = languages.predict_languages(rows, languages.learn_profiles(docs), ["_doc", "_letter"])
    told = F.col("lang_pred") != languages.UNKNOWN
    lang = F.when(told, F.col("lang_pred")).otherwise(F.col("_doc.lang"))
    return found.where(told | F.col("_letter")).select(F.col("_doc").withField("lang", lang).alias("_doc")).select("_doc.*")


def _tidy(stage):
    """A stage that stores its result and removes its other tables, which may be larger than its input."""
    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        with scratch(spark) as keep:
            return keep(stage(spark, docs, folder))
    return run_stage


@_tidy
def new_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that repeat an earlier one; those left without a word go."""
    rows = _numbered(docs)
    # Lines are in the order of doc_id; the row number tells rows with the same id, or none, apart.
    again = (lines.repeated_lines(rows.withColumn("_key", F.struct("doc_id", "_row")), id_col="_key")
             .where(F.size("repeated") > 0).select(F.col("doc_id._row").alias("_row"), "repeated"))
    text = F.when(F.col("repeated").isNull(), F.col("text")).otherwise(lines.without_lines("text", "repeated"))
    doc = F.col("_doc").withField("text", F.col("text")).withField("n_chars", F.length("text").cast("long"))
    return (rows.join(again, "_row", "left").withColumn("text", text).where(F.trim("text") != "")
            .select(doc.alias("_doc")).select("_doc.*").select(docs.columns))


@_tidy
def one_of_each_family(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies: the one with the least doc_id; one without an id only if none has one."""
    rows = _numbered(docs)
    families = cut(similar.similar_documents(rows, id_col="_row").select(F.col("doc_id").alias("_row"), "component_id"))
    several = families.where("_row != component_id").select("component_id").distinct()
    members = cut(families.join(several, "component_id").join(rows.select("_row", "doc_id"), "_row")
                  .select("component_id", "_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row").alias("place")))
    first = members.groupBy("component_id").agg(F.min("place").getField("_row").alias("first"))
    extra = cut(members.join(first, "component_id").where("_row != first").select("_row"))
    return graph.drop_keys(rows, extra, "_row").select("_doc.*")


def no_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return benchmarks.mark_leaks(_packed(docs, "text"), benchmark).where(F.size("leaks") == 0).select("_doc.*")


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document, as little-endian 32-bit integers."""
    return encoding.encode_documents(docs, queries.vocabulary_path("word_bpe_49k.json")).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("language", known_language),
    ("repeated lines", new_lines),
    ("near copies", one_of_each_family),
    ("benchmark leaks", no_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, from the documents table to tokens."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    with scratch(spark) as keep:
        for _, stage in STAGES[:-1]:
            docs = cut(stage(spark, docs, folder))
        return keep(STAGES[-1][1](spark, docs, folder))
