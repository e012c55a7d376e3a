"""The learned classifiers on held-out texts, and their odd rows.  All sentences are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from matchlake.llm import language, toxicity

SYLLABLES = {"north": ["ka", "lo", "mi", "ter"], "south": ["zu", "pra", "en", "óx"]}


def _text(rng, lang, words=60):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_gradients_match_finite_differences():
    network = language.ByteNetwork.new(["a", "b"], hidden=3, seed=4)
    for name in ("embed", "loop", "out", "bias"):
        setattr(network, name, getattr(network, name).astype(np.float64))
    rng = np.random.default_rng(0)
    windows = rng.integers(97, 100, (4, 6)).astype(np.uint8)
    windows[0, 4:] = language.PAD
    labels = np.array([0, 1, 1, 0])

    def loss():
        p = network.position_probabilities(windows)[:, np.arange(4), labels]
        return -(np.log(p) * (windows.T != language.PAD)).sum() / (windows != language.PAD).sum()

    for weights, gradient in zip([network.embed, network.loop, network.out, network.bias], network.gradients(windows, labels)):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        kept, step = weights[at], 1e-2
        weights[at] = kept + step
        above = loss()
        weights[at] = kept - step
        slope = (above - loss()) / (2 * step)
        weights[at] = kept
        assert gradient[at] == pytest.approx(slope, rel=0.1, abs=1e-4)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, _text(rng, lang), lang) for i in range(120) for lang in SYLLABLES]
    docs = spark.createDataFrame(rows + [(None, None, "north"), (7, "", None)], "doc_id long, text string, lang string")
    network = language.train(docs)
    unseen = [(i, _text(rng, lang, 200), lang) for i in range(20) for lang in SYLLABLES]
    odd = [(100, None, None), (101, "", None), (102, "12 +3", None)]
    found = language.identify(spark.createDataFrame(unseen + odd, "doc_id long, text string, score string"), network).collect()
    assert all(r["lang_pred"] == lang for r, (_, _, lang) in zip(found, unseen))
    assert all(0 <= r["score"] <= 1 for r in found)
    assert [r["lang_pred"] for r in found[-3:]] == ["und"] * 3


def test_no_labelled_texts_leave_every_language_undetermined(spark):
    docs = spark.createDataFrame([(1, "words", None)], "doc_id long, text string, lang string")
    assert language.identify(docs, language.train(docs)).first()["lang_pred"] == "und"


def test_toxic_sentences_are_found_from_document_labels(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        sentences = [_text(rng, "north", 8) for _ in range(6)]
        if toxic := int(i % 4 == 0):
            sentences[rng.randrange(6)] += rng.choice([" grumblefoot", " snarkwit"])
        rows.append((i, ". ".join(sentences), toxic))
    docs = spark.createDataFrame([*rows, (900, None, 0), (901, "x", None)], "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.where("doc_id % 5 != 0"))
    found = toxicity.score_toxicity(docs.drop("toxic"), model).collect()
    right = [(r["score"] >= 0.5) == bool(toxic) for r, (i, _, toxic) in zip(found, rows) if i % 5 == 0]
    assert sum(right) >= 0.95 * len(right)
    first = found[0]
    assert any(word in first["text"][s["start"]:s["end"]] for s in first["offending"] for word in ("grumblefoot", "snarkwit"))
    assert 0 <= found[-2]["score"] < 0.5


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a", None)], "doc_id long, text string, toxic int")
    assert toxicity.score_toxicity(docs, toxicity.train(docs, docs)).first()["score"] < 0.5
