"""Encoding against the public tokenizer library, and counts derived from it."""

from __future__ import annotations

import os

import pytest

from matchlake.llm.bpe import WordBpe, encode
from matchlake.llm.token_counts import at_limits, length_histogram, limit_totals, quantile_length

TEXTS = [
    "", " ", "Hello, WORLD's first test!!", "don't I'LL we've", "aaaaaaaaaaaaaaaaaaaaaaaaa", "ΑΣ ΟΔΟΣ", "é é Å",
    "<|endoftext|>hi<|startoftext|> x<|endoftext|", "1234 ½ １２", "a\tb\nc\r\nd e", "😀😀 हिन्दी", "x" * 3000 + " end",
]


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_ids_and_decoded_text_equal_the_library(spark, path):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*TEXTS, None])], "doc_id int, text string, decoded string")
    for row in encode(docs, path).collect():
        expected = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["token_ids"] == expected
        assert row["decoded"] == library.decode(expected, skip_special_tokens=False)


def test_neighbours_that_a_merge_would_join_are_not_compatible(path):
    with open(path, encoding="utf-8") as file:
        bpe = WordBpe(file.read())
    assert not bpe.compatible(bpe.vocab["t"], bpe.vocab["h"])
    assert bpe.encode_words(["the"])["the"] == [bpe.vocab["the</w>"]]


def test_totals_for_every_limit(spark, path):
    docs = spark.createDataFrame([(" ".join(["a"] * n),) for n in (0, 2, 2, 5, 2000)] + [(None,)], "text string")
    totals = limit_totals(length_histogram(docs, path))
    lengths = [0, 0, 2, 2, 5, 2000]
    for row in totals.collect():
        limit = row["n_tokens"]
        assert row["documents"] == lengths.count(limit)
        assert row["tokens_kept"] == sum(min(n, limit) for n in lengths)
        assert row["tokens_cut"] == sum(max(n - limit, 0) for n in lengths)
        assert row["quantile"] == pytest.approx(sum(n <= limit for n in lengths) / 6)
    limits = {r["context_limit"]: r for r in at_limits(totals, [1, 3, 1000, 9999]).collect()}
    assert {k: r["tokens_kept"] for k, r in limits.items()} == {k: sum(min(n, k) for n in lengths) for k in limits}
    assert quantile_length(totals, 0.6).first()[0] == 2
    assert limit_totals(length_histogram(docs.limit(0), path)).collect() == []
