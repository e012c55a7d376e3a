"""Source differences and phrases against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from matchlake.llm import phrases, source_audit


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda c: c[0].lower(), text or "")


def plain_differences(docs: list[tuple], least: int, top: int) -> set[tuple]:
    held, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    kept = {lang: [t for t, n in held[lang].items() if n >= least] for lang in held}

    def shares(lang: str, count: Counter) -> dict[str, int]:
        total = sum(count[t] for t in kept[lang])
        return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept[lang])) for t in kept[lang]}

    own = {group: shares(group[0], count) for group, count in counts.items()}
    out = set()
    for (lang, source), p in own.items():
        whole = shares(lang, sum((c for (other, _), c in counts.items() if other == lang), Counter()))
        pair = [(-sum(abs(p[t] - q[t]) for t in p), s) for (other, s), q in own.items() if other == lang and s != source]
        term = [(whole[t] - p[t], t) for t in p if counts[lang, source][t] and p[t] > whole[t]]
        for part, rows in (("pair", sorted(pair)), ("term", sorted(term, key=lambda r: (r[0], r[1].encode()))[:top])):
            out |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(rows, 1)}
    return out


def test_differences_equal_plain_counting(spark, monkeypatch):
    rng = random.Random(1)
    words = ["alpha", "Beta", "gamma3delta", "ÜBER", "über", "naïve", "x", "\u00a0z", "tea", "coffee", "milk", "rye"]
    docs: list[tuple] = [("en", None, "alpha 12 !"), (None, None, None), ("en", "empty", ""), ("fr", "b", "beta"), ("xx", "lone", "123")]
    for i in range(160):
        source = rng.choice("abcd")
        some = words[ord(source) - 97:] if rng.random() < 0.7 else words
        docs.append((rng.choice(["en", "en", "fr"]), source, " ".join(rng.choice(some) for _ in range(rng.randrange(1, 25)))))
    docs += docs[-3:]
    monkeypatch.setattr(source_audit, "INDEX_ENTRIES", 10)
    monkeypatch.setattr(source_audit, "READ_BYTES", 100)
    frame = spark.createDataFrame([(*d, "clash") for d in docs], "lang string, source string, text string, term string")
    found = source_audit.source_differences(frame, least_documents=9, top=4)
    assert {tuple(r) for r in found.collect()} == plain_differences(docs, 9, 4)
    assert found.count() == len(set(map(tuple, found.collect())))


def plain_phrases(docs: list[tuple], least: int, top: int) -> list[tuple]:
    total, counts = Counter(), defaultdict(Counter)
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts[lang].update(" ".join(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if a >= least and " " in p}
        rows = []
        for phrase, a in often.items():
            w = phrase.split(" ")
            if any(f" {phrase} " in f" {other} " and other != phrase and b >= a for other, b in often.items()):
                continue
            cuts = []
            for k in range(1, len(w)):
                left, right = count[" ".join(w[:k])], count[" ".join(w[k:])]
                cuts.append((1000 * a * total[lang] // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            rows.append((-score, -a, phrase.encode(), phrase, left, right))
        for rank, (score, a, _, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase, -a, left, right, total[lang], -score))
    return sorted(out)


def test_phrases_equal_plain_counting(spark, monkeypatch):
    rng = random.Random(2)
    words = ["new", "York", "city", "of", "the", "café", "a", "\u00a0", "b-c", "und"]
    docs: list[tuple] = [(None, None), ("en", ""), ("en", "..,"), (None, "of the new york city " * 9), ("en", "a " * 700 + "b-c"), ("", "the of " * 8)]
    for _ in range(150):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\r\n"]) for _ in range(rng.randrange(60)))
        docs.append((rng.choice(["en", "fr", None]), text + ("New York City of the café" if rng.random() < 0.4 else "")))
    docs += docs[:40]
    monkeypatch.setattr(phrases, "GROUP_BYTES", 500)
    monkeypatch.setattr(phrases, "COUNTED", 50)
    frame = spark.createDataFrame([(*d, 1) for d in docs], "lang string, text string, n int")
    for top in (1000, 3):
        found = phrases.collocations(frame, least=6, top=top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect()
        assert sorted(map(tuple, found)) == plain_phrases(docs, 6, top)
    assert phrases.collocations(frame.limit(0)).count() == 0
    # Here only words are frequent.
    assert phrases.collocations(frame, least=10**6).count() == 0


def test_chunks_hold_every_phrase_once():
    text = b"One two, three four five six seven eight. " + b"same " * 600
    chunks = phrases.cut_chunks([text, b"", text])
    own = [chunk.split(b"\n")[0].split() for chunk in chunks]
    assert sum(map(len, own)) == 2 * 608
    assert max(map(len, own)) == phrases.LONG_CHUNK
