"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads fixed windows of a text's UTF-8 bytes in both directions and gives
every position a probability for each language; a document's probabilities are the mean
over all its positions.  It is trained in numpy by backpropagation through time on a
bounded sample of labelled windows.  Gates use piecewise-linear activations, which cost a
fraction of exponentials and learn this task as well.

On request the network also learns what none of the languages looks like, from the same
windows with their letters exchanged at random.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes in a window; texts are read whole, window after window.
WINDOW = 64
#: Units in each direction.
HIDDEN = 12
#: Labelled documents sampled for each language, two windows each.
SAMPLE_PER_LANGUAGE = 1500
STEPS, BATCH, RATE = 260, 256, 0.02
#: Windows read at a time; bounds the memory of a task.
CHUNK = 2048
#: A byte that UTF-8 never uses fills up the last window.
PAD = 255
UNDETERMINED = "und"
#: Letters of texts read at a time, if there is more than one text; bounds the memory as well.
GROUP_LETTERS = 1_000_000
#: A text is in none of the languages if more than this share of it seems to be.  Texts in
#: learned languages stay below half of it.
MOST_OTHER = 0.2
#: Letters that a made-up language may use besides a to z.
ACCENTED = [chr(i) for i in range(0xE0, 0x180)]
#: Share of the made-up languages that use another script.
OTHER_SCRIPTS = 0.25


@dataclass
class ByteNetwork:
    """``embed`` (2, 256, 3h), ``loop`` (2, h, 3h), ``out`` (2, h, k) and ``bias`` (k) for k languages."""

    languages: list[str]
    embed: np.ndarray
    loop: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, languages: list[str], hidden: int = HIDDEN, seed: int = 0) -> ByteNetwork:
        rng = np.random.default_rng(seed)

        def normal(scale: float, *shape: int) -> np.ndarray:
            return (scale * rng.standard_normal(shape)).astype(np.float32)

        k = len(languages)
        return cls(languages, normal(0.5, 2, 256, 3 * hidden), normal(hidden**-0.5, 2, hidden, 3 * hidden),
                   normal(0.1, 2, hidden, k), np.zeros(k, np.float32))

    def _codes(self, windows: np.ndarray) -> np.ndarray:
        """(length, 2, windows): each step's byte for the forward and the backward reader."""
        steps = windows.T.astype(np.intp)
        return np.stack([steps, steps[::-1]], 1)

    def read(self, windows: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States (length, 2, windows, h) in reading order; ``keep`` collects what training needs."""
        codes = self._codes(windows)
        h = self.loop.shape[1]
        state = np.zeros((2, len(windows), h), np.float32)
        states = np.empty((len(codes), *state.shape), np.float32)
        for t, (ahead, behind) in enumerate(codes):
            x = np.stack([self.embed[0].take(ahead, 0), self.embed[1].take(behind, 0)])
            past = state @ self.loop
            gates = x[..., : 2 * h] + past[..., : 2 * h]
            gates *= 0.25
            gates += 0.5
            np.clip(gates, 0, 1, out=gates)
            update, reset = gates[..., :h], gates[..., h:]
            new = past[..., 2 * h :] * reset
            new += x[..., 2 * h :]
            np.clip(new, -1, 1, out=new)
            if keep is not None:
                keep.append((state, gates, past[..., 2 * h :], new))
            state = np.subtract(state, new, out=states[t])
            state *= update
            state += new
        return states

    def position_probabilities(self, windows: np.ndarray, states: np.ndarray | None = None) -> np.ndarray:
        """(length, windows, k): the probability of each language at each byte."""
        states = self.read(windows) if states is None else states
        scores = states[:, 0] @ self.out[0] + states[::-1, 1] @ self.out[1] + self.bias
        scores -= scores.max(-1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(-1, keepdims=True)
        return scores

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy over all positions, back through time."""
        keep: list = []
        states = self.read(windows, keep)
        h = self.loop.shape[1]
        error = self.position_probabilities(windows, states)
        error[:, np.arange(len(windows)), labels] -= 1
        error *= (windows.T != PAD)[..., None] / max(1, (windows != PAD).sum())
        back = error[::-1]
        d_out = np.stack([np.einsum("tbh,tbk->hk", states[:, 0], error), np.einsum("tbh,tbk->hk", states[:, 1], back)])
        d_states = np.stack([error @ self.out[0].T, back @ self.out[1].T], 1)
        d_embed, d_loop = np.zeros_like(self.embed), np.zeros_like(self.loop)
        d_state = np.zeros_like(keep[0][0])
        d_x = np.empty((*states.shape[:3], 3 * h), np.float32)
        for t in range(len(states) - 1, -1, -1):
            state, gates, past_new, new = keep[t]
            update, reset = gates[..., :h], gates[..., h:]
            d_state = d_state + d_states[t]
            d_new = d_state * (1 - update) * (np.abs(new) < 1)
            d_gates = np.concatenate([d_state * (state - new), d_new * past_new], -1) * (0.25 * ((gates > 0) & (gates < 1)))
            d_past = np.concatenate([d_gates, d_new * reset], -1)
            d_x[t] = np.concatenate([d_gates, d_new], -1)
            d_loop += state.transpose(0, 2, 1) @ d_past
            d_state = d_state * update + d_past @ self.loop.transpose(0, 2, 1)
        codes = self._codes(windows)
        for side in (0, 1):
            read = codes[:, side].ravel()
            order = np.argsort(read, kind="stable")
            used, first = np.unique(read[order], return_index=True)
            d_embed[side, used] = np.add.reduceat(d_x[:, side].reshape(-1, 3 * h)[order], first)
        return [d_embed, d_loop, d_out, error.sum((0, 1))]

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int = STEPS, batch: int = BATCH, rate: float = RATE) -> None:
        """Train with Adam on random batches that hold every language equally often."""
        rng = np.random.default_rng(1)
        weights = [self.embed, self.loop, self.out, self.bias]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        by_label = [np.flatnonzero(labels == i) for i in range(len(self.languages))]
        for step in range(1, steps + 1):
            rows = np.concatenate([rng.choice(group, batch // len(by_label) + 1) for group in by_label if len(group)])
            for w, g, m, s in zip(weights, self.gradients(windows[rows], labels[rows]), means, squares):
                g = np.clip(g, -1, 1)
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)

    def predict(self, texts: Sequence[str]) -> np.ndarray:
        """(texts, k): mean probabilities over all bytes of each text; empty texts get zeros."""
        return np.concatenate([np.zeros((0, len(self.languages))), *map(self._pooled, _groups(texts))])

    def _pooled(self, texts: list[str]) -> np.ndarray:
        data = [as_bytes(text) for text in texts]
        windows = np.frombuffer(b"".join(data), np.uint8).reshape(-1, WINDOW)
        sums = np.empty((len(windows) + 1, len(self.languages)))
        for at in range(0, len(windows), CHUNK):
            part = windows[at : at + CHUNK]
            probabilities = self.position_probabilities(part)
            if (part[:, -1] == PAD).any():
                probabilities *= (part.T != PAD)[..., None]
            sums[at : at + len(part)] = probabilities.sum(0)
        sums[-1] = 0
        starts = np.cumsum([0] + [len(d) // WINDOW for d in data])
        totals = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(sums[:-1], 0)])
        pooled = totals[starts[1:]] - totals[starts[:-1]]
        return pooled / np.maximum(pooled.sum(1, keepdims=True), 1e-12)


def _groups(texts: Sequence[str]) -> Iterator[list[str]]:
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > GROUP_LETTERS:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def exchange_letters(text: str, rng: random.Random) -> str:
    """``text`` as if it were in a made-up language: each letter stands for another one."""
    own = sorted({c for c in text.lower() if c.isalpha()})
    if rng.random() < OTHER_SCRIPTS:
        first = rng.randrange(0x180, rng.choice([0x3000, 0xD000]))
        new = [chr(first + rng.randrange(40)) for _ in own]
    else:
        letters = [*map(chr, range(ord("a"), ord("z") + 1)), *rng.sample(ACCENTED, 6)]
        new = rng.sample(letters, len(letters))
        new += rng.choices(letters, k=max(0, len(own) - len(new)))
    return text.lower().translate(dict(zip(map(ord, own), new)))


def as_bytes(text: str) -> bytes:
    """The lower-case text in UTF-8, filled up to whole windows."""
    data = text.lower().encode("utf-8", "replace")
    return data + bytes([PAD]) * (-len(data) % WINDOW)


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, others: bool = False) -> ByteNetwork:
    """Fit a network on about ``per_language`` documents of each value of ``lang``.

    ``labelled`` has doc_id, text and lang; rows without a text or a language are skipped.
    The sample is picked by a hash of doc_id, so every run picks the same documents.
    With ``others`` the network can also tell texts that are in none of the languages.
    """
    rows = labelled.where("text is not null and lang is not null and text != ''").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    network = ByteNetwork.new(sorted({*counts, UNDETERMINED} if counts and others else counts))
    if not counts:
        return network
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    picked = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share[F.col("lang")])
    start = F.pmod(F.xxhash64("doc_id", "turn"), F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1)
    windows = (
        picked.withColumn("turn", F.explode(F.array(F.lit(0), F.lit(1))))
        .select("lang", "doc_id", "turn", F.col("text").substr(start.cast("int") + 1, F.lit(WINDOW)).alias("text"))
        .collect()
    )
    windows.sort(key=lambda r: (r["lang"], r["doc_id"] or 0, r["turn"], r["text"]))
    known = [(r["text"], r["lang"]) for r in windows]
    if others:
        rng = random.Random(2)
        known += [(exchange_letters(text, rng), UNDETERMINED) for text, _ in known[::2]]
    data = b"".join([as_bytes(text)[:WINDOW] for text, _ in known])
    labels = np.array([network.languages.index(lang) for _, lang in known])
    network.fit(np.frombuffer(data, np.uint8).reshape(-1, WINDOW), labels)
    return network


def identify(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1), the pooled probability of that language.

    A text that is null or has no letter is ``und`` with score 0, as is every text when no
    language was learned.  If the network learned to tell them, so are texts in none of the
    languages, with the share of the text that seems to be in none.  Columns of ``docs`` named like the added ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        model = shared.value
        pooled = model.predict([text.as_py() or "" for text in texts])
        best = pooled.argmax(1)
        if UNDETERMINED in model.languages:
            other = model.languages.index(UNDETERMINED)
            best = np.where(pooled[:, other] > MOST_OTHER, other, np.delete(pooled, other, 1).argmax(1))
            best += (best >= other) & (pooled[:, other] <= MOST_OTHER)
        return pa.StructArray.from_arrays(
            [pa.array([model.languages[i] for i in best], pa.string()), pa.array(pooled[np.arange(len(best)), best])],
            ["lang", "score"],
        )

    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) if network.languages else F.lit(False)
    columns = [c for c in docs.columns if c not in ("lang_pred", "score")]
    found = predict("text") if network.languages else F.struct(F.lit("").alias("lang"), F.lit(0.0).alias("score"))
    return docs.select(*columns, found.alias("_found"), known.alias("_known")).select(
        *columns,
        F.when(F.col("_known"), F.col("_found.lang")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("_known"), F.col("_found.score")).otherwise(0.0).alias("score"),
    )
