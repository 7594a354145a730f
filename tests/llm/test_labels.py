"""Languages, toxicity, benchmark passages and personal data."""

import random

import pytest

from skyledger.llm.benchmarks import mark_leaks
from skyledger.llm.languages import learn_profiles, predict_languages
from skyledger.llm.personal_data import find_spans, luhn, mod97, personal_data, score
from skyledger.llm.toxicity import fit_chain, predict_chain
from tests.llm.conftest import sentence


def test_languages_of_texts_held_out(make, odd):
    from pyspark.sql import functions as F
    # two invented languages: one writes b for every p of the other and ends its words in -n
    text = lambda i: sentence(i) if i % 2 else " ".join(w.replace("p", "b").replace("a", "o") + "n" for w in sentence(i).split())
    docs = make([(i, text(i)) for i in range(60)]).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "aa").otherwise("bb"))
    profiles = learn_profiles(docs.where("doc_id < 40"))
    found = {r.doc_id: r.lang_pred for r in predict_languages(docs.where("doc_id >= 40"), profiles, ["doc_id"]).collect()}
    assert found == {i: "aa" if i % 2 else "bb" for i in range(40, 60)}
    rows = predict_languages(odd, profiles, odd.columns).collect()
    assert len(rows) == odd.count()
    assert all((r.lang_pred, r.score) == ("und", 0.0) for r in rows if r.doc_id in (1, 2, 3, 8))
    assert all(r.lang_pred != "und" and 0 <= r.score <= 1 for r in rows if r.doc_id in (4, 6, 2**60 + 1))
    assert learn_profiles(make([])) == {}
    assert {r.lang_pred for r in predict_languages(odd, {}, ["doc_id"]).collect()} == {"und"}


def test_toxicity_of_texts_held_out(spark, make, odd):
    r = random.Random(1)
    rude = {i for i in range(300) if i % 3 == 0}
    # "grunk" and "blarf" are made-up insults
    docs = make([(i, sentence(i) + (f" {r.choice(['Grunk', 'blarf'])}! " + sentence(i + 999, 9) if i in rude else "")) for i in range(300)])
    labels = spark.createDataFrame([(i, int(i in rude), int(i in rude)) for i in range(200)] + [(5, None, 0)], "doc_id long, rude int, toxic int")
    models = fit_chain(docs, labels, ["rude", "toxic"])
    found = {x.doc_id for x in predict_chain(docs, models).where("doc_id >= 200 and p_toxic > 0.5").collect()}
    assert found == {i for i in rude if i >= 200}
    assert predict_chain(odd, models).where("p_toxic between 0 and 0.5").count() == odd.count()
    none = fit_chain(make([]), labels, ["rude", "toxic"])
    assert predict_chain(odd, none).where("p_toxic < 0.5").count() == odd.count()


def test_benchmark_passages_with_replaced_words(spark, make, odd):
    items = spark.createDataFrame([(1, sentence(1)), (2, sentence(2)), (3, None), (4, ""), (5, "just four little words")], "item_id long, text string")
    words = sentence(1).split()
    for i in range(4, 40, 9):
        words[i] = "zzz"
    docs = make([(1, sentence(50) + " " + " ".join(words) + " " + sentence(51)), (2, sentence(52)), (3, "x " + sentence(2).upper().replace(" ", ", ") + "."),
                 (4, " ".join(sentence(2).split()[:8])), (5, "Just four, little words")])
    found = {r.doc_id: [x.item_id for x in r.leaks] for r in mark_leaks(docs, items).collect()}
    assert found == {1: [1], 2: [], 3: [2], 4: [], 5: [5]}
    assert mark_leaks(odd, items.where("item_id = 2")).where("size(leaks) = 0").count() == odd.count()
    assert mark_leaks(docs, items.where("false")).where("size(leaks) = 0").count() == 5


def test_several_passes_find_the_same(spark, make, monkeypatch):
    from skyledger.llm import benchmarks
    items = spark.createDataFrame([(i, sentence(i)) for i in range(12)], "item_id long, text string")
    docs = make([(i, sentence(i) + " " + sentence(i + 1)) for i in range(14)])
    found = lambda: {r.doc_id: sorted(x.item_id for x in r.leaks) for r in mark_leaks(docs, items).collect()}
    once = found()
    monkeypatch.setattr(benchmarks, "BLOCK_CHARS", 900)
    assert found() == once == {i: [x for x in (i, i + 1) if x < 12] for i in range(14)}


# The addresses and numbers below are made up; the card number is a common test number.
@pytest.mark.parametrize("text, spans", [
    ("mail a.b@c.example.org, x@y and @z.com", [("email", 5, 22)]),
    ("a@b@c.de", [("email", 2, 8)]),
    ("at 10.0.0.255 not 10.0.0.256 or 1.2.3", [("ip", 3, 13)]),
    ("card 4111 1111 1111 1111 or 4111 1111 1111 1112", [("card", 5, 24)]),
    ("+49 (30) 1234-567, +1 23", [("phone", 0, 17)]),
    ("IBAN GB82 WEST 1234 5698 7654 32.", [("iban", 5, 32)]),
    ("DE89 3704 0044 0532 0130 00 BIC: X", [("iban", 0, 27)]),
    ("DE89370400440532013000 2024-01-01", [("iban", 0, 22)]),
    ("AB12 DE89370400440532013000 GB82WEST12345698765432", [("iban", 5, 27), ("iban", 28, 50)]),
    ("DE89370400440532013000x", []),
    ("", []),
])
def test_spans(text, spans):
    assert find_spans(text) == spans


def test_checksums_and_context():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("GB82WEST12345698765432") and not mod97("GB83WEST12345698765432")
    assert score("my card 1", "card", 8, 9) > score("my cat 1", "card", 7, 8)


def test_personal_data_in_odd_rows(odd):
    rows = personal_data(odd).collect()
    assert len(rows) == odd.count() and {r.spans for r in rows} == {""} and 2**60 + 1 in {r.doc_id for r in rows}
