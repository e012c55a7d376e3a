"""Toxicity by multiple-instance learning.

Only documents are labelled, but toxicity sits in sentences.  Each sentence gets a
probability from the words in it, a document is toxic if any sentence is (noisy-or), and
the word weights are fitted so that the combined probabilities explain the document labels.
The fitted sentence scores then point at the sentences that made a document toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.staging import stage

#: Labelled documents sampled for training, toxic and clean.
SAMPLE_TOXIC, SAMPLE_CLEAN = 3000, 6000
#: Words and word beginnings that get a weight, and how many toxic documents must hold each.
FEATURES, LEAST_DOCUMENTS = 500, 6
#: Letters of a word that its beginning keeps; related forms share them.
STEM = 4
STEPS, RATE, DECAY = 200, 0.3, 3e-5
#: Words whose weight a task keeps.
CACHE_WORDS = 200_000

BREAK = re.compile(r"[.!?\n]+")
EDGE = re.compile(r"^\W+|\W+$")


def features(word: str) -> tuple[str, ...]:
    """The features of a raw word: its letters in lower case, and their beginning."""
    word = EDGE.sub("", word).lower()
    return (word, word[:STEM] + "*") if len(word) > STEM else (word,) if word else ()


class _Weights(dict):
    """Weight of every raw word seen, worked out once."""

    def __init__(self, of: dict[str, float]):
        super().__init__()
        self.of = of

    def __missing__(self, word: str) -> float:
        if len(self) > CACHE_WORDS:
            self.clear()
        self[word] = weight = sum(self.of.get(f, 0.0) for f in features(word))
        return weight


@dataclass
class SentenceModel:
    """Log-odds of a sentence: ``bias`` plus the ``weights`` of its words' features."""

    bias: float = -9.0
    weights: dict[str, float] = field(default_factory=dict)

    def scorer(self) -> Callable[[str], tuple[float, list[tuple[int, int, float]]]]:
        """A function from a text to its score and its (start, end, score) of offending sentences."""
        words, clean = _Weights(self.weights), float(np.logaddexp(0, self.bias))

        def score(text: str) -> tuple[float, list[tuple[int, int, float]]]:
            # Sums -log(1 - p) over sentences; those without any weighted word share one value.
            total, plain, start, found = 0.0, 0, 0, []
            for end, after in [*(m.span() for m in BREAK.finditer(text)), (len(text), len(text))]:
                if end > start or not text:
                    weight = sum(map(words.__getitem__, text[start:end].split(" ")))
                    if weight:
                        risk = float(np.logaddexp(0, self.bias + weight)) if weight > -50 else 0.0
                        total += risk
                        if risk > 0.693147:
                            found.append((start, end, 1 - 2.718281828459045 ** -risk))
                    else:
                        plain += 1
                start = after
            return 1 - 2.718281828459045 ** -(total + plain * clean), found

        return score


def fit(sentences: list[list[tuple[list[int], int]]], toxic: np.ndarray, names: list[str], prior: float) -> SentenceModel:
    """Fit the weights of the features ``names`` to document labels.

    A document is a list of (numbers of the features in a sentence, how many sentences have just
    these); ``prior`` is the share of toxic documents at large.
    """
    bad, good = toxic.sum(), len(toxic) - toxic.sum()
    columns, rows, owner, times = [], [], [], []
    for doc, found in enumerate(sentences):
        for numbers, count in found:
            columns += numbers
            rows += [len(owner)] * len(numbers)
            owner.append(doc)
            times.append(count)
    columns, rows, owner, times = np.array(columns, np.intp), np.array(rows, np.intp), np.array(owner), np.array(times)
    weights, bias = np.zeros(len(names)), -5.0
    scale = np.where(toxic == 1, prior / (bad / len(toxic)), (1 - prior) / (good / len(toxic))) / len(toxic)
    squares, bias_square = np.full(len(names), 1e-8), 1e-8
    for _ in range(STEPS):
        odds = bias + np.bincount(rows, weights[columns], len(owner))
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        clean = np.exp(np.bincount(owner, times * np.log1p(-np.minimum(p, 1 - 1e-12)), len(toxic)))
        slope = np.where(toxic == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0) * scale
        error = slope[owner] * p * times
        gradient = np.bincount(columns, error[rows], len(names)) + DECAY * weights
        squares += gradient**2
        bias_square += error.sum() ** 2
        weights -= RATE * gradient / np.sqrt(squares)
        bias -= RATE * error.sum() / np.sqrt(bias_square)
    return SentenceModel(float(bias), {f: float(w) for f, w in zip(names, weights) if abs(w) > 1e-3})


def train(docs: DataFrame, labels: DataFrame, toxic_docs: int = SAMPLE_TOXIC, clean_docs: int = SAMPLE_CLEAN) -> SentenceModel:
    """Fit a model on a bounded sample of ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic 0 or 1).

    Rows without a label are skipped and a null text counts as empty.  A hash of doc_id
    picks the sample, so every run picks the same documents; only its ids go to the texts.
    The texts stay on the executors, which send the numbers of the features in each sentence.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    bound = {1: toxic_docs, 0: clean_docs}
    share = F.when(F.col("toxic") == 1, min(1.0, bound[1] / counts.get(1, 1))).otherwise(min(1.0, bound[0] / counts.get(0, 1)))
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share)
    text = F.coalesce("text", F.lit("")).alias("text")
    sample = stage(docs.select("doc_id", text).join(F.broadcast(picked), "doc_id"), "toxicity-sample")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad or not good:
        return SentenceModel(bias=9.0 if bad else -9.0)

    @F.arrow_udf("array<string>")
    def held(texts: pa.Array) -> pa.Array:
        words = (set(BREAK.sub(" ", text.as_py()).split(" ")) for text in texts)
        return pa.array([list({f for word in found for f in features(word)}) for found in words], pa.list_(pa.string()))

    # Keep the features whose presence tells most about the label.
    holders = sample.select("toxic", F.explode(held("text")).alias("feature")).groupBy("feature").agg(
        F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("all")
    ).where(F.col("bad") >= LEAST_DOCUMENTS)
    gain = (F.col("bad") / bad - (F.col("all") - F.col("bad")) / good) / F.sqrt(F.col("all") / (bad + good))
    names = [r["feature"] for r in holders.orderBy(gain.desc(), "feature").limit(FEATURES).collect()]
    number = {f: i for i, f in enumerate(names)}

    @F.arrow_udf("array<struct<numbers array<int>, times int>>")
    def numbered(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            found = Counter(
                tuple(sorted(number[f] for word in sentence.split(" ") for f in features(word) if f in number))
                for sentence in BREAK.split(text.as_py())
            )
            out.append([{"numbers": list(numbers), "times": times} for numbers, times in sorted(found.items())])
        return pa.array(out, pa.list_(pa.struct([("numbers", pa.list_(pa.int32())), ("times", pa.int32())])))

    rows = sorted(tuple(r) for r in sample.select("doc_id", "toxic", numbered("text")).collect())
    prior = counts.get(1, 0) / max(1, sum(counts.values()))
    return fit([found for _, _, found in rows], np.array([label for _, label, _ in rows], int), names, prior)


def score_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """``docs`` with score (0 to 1) and offending: (start, end, score) of sentences over one half.

    A null or empty text is scored as one sentence without words.  Columns of ``docs``
    named like the added ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("score double, offending array<struct<start int, end int, score double>>")
    def score(texts: pa.Array) -> pa.Array:
        scored = shared.value.scorer()
        rows = [scored(text.as_py() or "") for text in texts]
        span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        spans = [[{"start": a, "end": b, "score": p} for a, b, p in found] for _, found in rows]
        return pa.StructArray.from_arrays(
            [pa.array([min(max(total, 0.0), 1.0) for total, _ in rows]), pa.array(spans, pa.list_(span))], ["score", "offending"]
        )

    columns = [c for c in docs.columns if c not in ("score", "offending")]
    return docs.select(*columns, score("text").alias("_found")).select(*columns, "_found.score", "_found.offending")
