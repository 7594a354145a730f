"""Ready-made jobs over a folder of Parquet tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import archives, benchmarks, encoding, languages, personal_data, seen, similar, token_counts, toxicity, url_rules


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary_path(name: str, path: str | None = None) -> str:
    """The given path, or the file of that name in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, read them back, and say for each page how it was stored."""
    records = archives.read_archives(archives.write_archives(_table(spark, folder, "pages")), with_payload=False)
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          number("refers_to").alias("refers_to"), "error")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the copy of its text that stays."""
    return seen.exact_copies(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, by profiles learned from two thirds of the labelled documents."""
    docs = _table(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    profiles = languages.learn_profiles(docs.where(~F.col("held_out")))
    return languages.predict_languages(docs, profiles, ["doc_id", "held_out"])


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance of being of low quality and of being toxic, and whether it counts as toxic."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").withColumn("low_quality", 1 - F.col("quality"))
    models = toxicity.fit_chain(docs, labels, ["low_quality", "toxic"])
    return toxicity.predict_chain(docs, models).withColumn("toxic", F.col("p_toxic") >= 0.5)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the benchmark texts that it holds a part of."""
    found = benchmarks.mark_leaks(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", (F.size("leaks") > 0).alias("contaminated"), "leaks")


def encoded_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Each document's number of tokens, and digests of the tokens and of the text decoded from them."""
    found = encoding.encode_documents(_table(spark, folder, "documents"), vocabulary_path("word_bpe_49k.json", vocabulary))
    return found.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def document_families(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share at least 85 % of their four-word runs."""
    return similar.similar_documents(_table(spark, folder, "documents"), size=4, percent=85)


def line_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """The tokens of each line of each document, with whole documents encoded."""
    return token_counts.section_tokens(_table(spark, folder, "documents"), vocabulary_path("byte_bpe_50k.tiktoken", vocabulary))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and network addresses, card, phone and account numbers in each document."""
    return personal_data.personal_data(_table(spark, folder, "documents"))


#: Host, path and verdict of each rule.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def judged_pages(spark: SparkSession, folder: str, rules: list = URL_RULES) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, folder, "pages"), table)
