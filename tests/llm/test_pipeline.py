"""Stages of the corpus pipeline on tables whose ids or languages are null or repeated."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import sentence


def kept(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_rows_without_an_own_id_lose_only_their_own_lines(spark, make):
    a, b, c, d = (sentence(i) for i in range(4))
    docs = make([(None, f"{a}\n{b}"), (None, f"{c}\n{a}"), (7, f"{d}\n{c}"), (7, f"{b}\n{sentence(9)}")])
    found = kept(corpus_pipeline.new_lines(spark, docs, ""))
    assert sorted(line for _, text in found for line in text.split("\n")) == sorted([a, b, c, d, sentence(9)])


def test_one_near_copy_stays_whatever_its_id(spark, make):
    a, b, c = sentence(1), sentence(2), sentence(3)
    docs = make([(None, a), (None, a), (5, b), (5, b), (5, c), (None, c), (2, b), (None, sentence(4)), (9, "")])
    found = kept(corpus_pipeline.one_of_each_family(spark, docs, ""))
    assert found == sorted([(None, a), (2, b), (5, c), (None, sentence(4)), (9, "")], key=str)


def test_texts_stay_when_no_language_is_known(spark, make):
    docs = make([(1, sentence(1)), (2, "?!"), (3, None), (4, "中文")]).withColumn("lang", F.lit(None).cast("string"))
    assert kept(corpus_pipeline.known_language(spark, docs, "")) == [(1, sentence(1)), (4, "中文")]


def test_columns_named_like_those_of_the_stages(spark, make, tmp_path):
    """The stages add columns of these names on their way; the documents' own stay as they are."""
    spark.createDataFrame([(1, sentence(50, 60))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    a, b, c = (sentence(i, 60) for i in range(3))
    names = ["score", "repeated", "lang_pred", "leaks", "_row", "_key", "_doc", "_letter", "first", "place"]
    docs = make([(1, a), (2, a), (3, f"{b}\n{c}"), (4, sentence(50, 60))]).withColumns({n: F.concat(F.lit(n), "doc_id") for n in names})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept_docs = stage(spark, docs, str(tmp_path))
        assert kept_docs.columns == docs.columns
        docs = kept_docs
    rows = docs.collect()
    assert sorted(r.doc_id for r in rows) == [1, 3]
    assert all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)
