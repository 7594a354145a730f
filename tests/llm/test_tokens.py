import os

import pytest

from skyledger.llm.encoding import encode_documents
from skyledger.llm.token_counts import section_tokens
from tests.llm.conftest import sentence

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no vocabularies")


def test_same_tokens_as_a_merge_by_merge_encoder(make, odd):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    plain = tokenizers.Tokenizer.from_file(path)
    plain.no_padding()
    plain.no_truncation()
    docs = odd.union(make([(100, "ΣΊΣΥΦΟΣ don't a<|endoftext|>b <|endoftext"), (101, "a" * 500), (102, "中文 ١٢٣ Ⅷ \x1c \x85 İ")]))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in encode_documents(docs, path).collect():
        want = plain.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert list(memoryview(bytes(r.ids)).cast("I")) == want and r.n_tokens == len(want)
        assert r.decoded == plain.decode(want, skip_special_tokens=False)


@pytest.mark.parametrize("rule", ["first", "last"])
def test_every_token_is_counted_once(make, odd, rule):
    import tiktoken
    from skyledger.llm.token_counts import PATTERN
    import base64
    path = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = odd.where("doc_id is not null").dropDuplicates(["doc_id"]).union(make([(100, "one\n\n\n two\nthree\n"), (101, sentence(5))]))
    total = {r.doc_id: r["sum(n_tokens)"] for r in section_tokens(docs, path, rule).groupBy("doc_id").sum("n_tokens").collect()}
    assert total == {r.doc_id: len(plain.encode_ordinary(r.text or "")) for r in docs.collect()}


def test_a_very_long_run_of_white_space(make):
    path = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    count = lambda *texts: [r.n for r in section_tokens(make(list(enumerate(texts))), path).groupBy("doc_id").agg({"n_tokens": "sum"})
                            .withColumnRenamed("sum(n_tokens)", "n").orderBy("doc_id").collect()]
    short, more, long = count("a" + " " * 100_000 + "b", "a" + " " * 200_000 + "b", "a" + " " * 2_000_000 + "b")
    assert long - short == 19 * (more - short)


def test_a_token_across_a_border_follows_the_rule(make):
    from pyspark.sql import functions as F
    docs = make([(1, "the hello")]).withColumn("starts", F.array(F.lit(0), F.lit(6)))
    path = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    count = lambda rule: [r.n_tokens for r in section_tokens(docs, path, rule, starts_col="starts").orderBy("section").collect()]
    assert count("first") == [2, 0] and count("last") == [1, 1]


def test_empty_table(make):
    assert encode_documents(make([]), os.path.join(FOLDER, "word_bpe_49k.json")).count() == 0
    assert section_tokens(make([]), os.path.join(FOLDER, "byte_bpe_50k.tiktoken")).count() == 0
