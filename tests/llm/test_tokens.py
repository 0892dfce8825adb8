"""Token histogram answers against direct sums."""

import os

import tiktoken
from starstream.llm import tokens
from starstream.llm.tokens import kept_tokens, length_histogram, length_quantile, token_counts


def test_answers_for_any_limit(spark, monkeypatch):
    monkeypatch.setattr(tokens, "LENGTH_BLOCK", 8)
    lengths = [0, 0, 3, 3, 7, 8, 9, 40, 41, 41, 900]
    table = spark.createDataFrame([(n,) for n in lengths], "length long")
    rows = {r.length: r for r in length_histogram(table).collect()}
    assert set(rows) == set(lengths)
    for limit, row in rows.items():
        assert row.documents == lengths.count(limit)
        assert row.longer_documents == sum(n > limit for n in lengths)
        assert row.kept_tokens == sum(min(n, limit) for n in lengths)
        assert row.all_tokens == sum(lengths)
        assert abs(row["quantile"] - sum(n <= limit for n in lengths) / len(lengths)) < 1e-12
    histogram = length_histogram(table)
    for limit in (0, 5, 39, 2000):
        assert kept_tokens(histogram, limit) == sum(min(n, limit) for n in lengths)
    assert length_quantile(histogram, 0.5) == 8


def test_counts_whole_texts(spark):
    texts = [None, "", "Hello  world", "Hello  world", "<|endoftext|>", "naïve ÇA " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY_FILE)
    with open(path, "rb") as file:
        encoding = tokens._encoding(file.read())
    assert isinstance(encoding, tiktoken.Encoding)
    expected = sorted(len(encoding.encode_ordinary(t or "")) for t in texts)
    got = token_counts(docs, path).collect()
    assert sorted(r.length for r in got for _ in range(r.documents)) == expected
    assert token_counts(docs.limit(0), path).count() == 0


def test_very_long_white_space(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY_FILE)
    with open(path, "rb") as file:
        vocabulary = file.read()
    encode = tokens._encoding(vocabulary).encode_ordinary
    for space in (" ", "\n", "\t \n", "\u2003"):
        run = space * 10_000
        for text in (run, "a" + run, run + "b", f"a.{run}b c{run}{run}!", f"a{run}\x1f{run}b"):
            assert tokens.token_count(text, vocabulary) == len(encode(text))
    docs = spark.createDataFrame([(1, " " * 1_000_000), (2, "a" + " " * 1_000_000 + "b")], "doc_id long, text string")
    assert sorted(r.length for r in token_counts(docs, path).collect()) == [1_000_000, 1_000_001]
