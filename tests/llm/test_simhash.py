"""Fingerprints and their groups against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from matchlake.llm import simhash


def plain_fingerprint(text: str | None) -> str:
    """The fingerprint worked out bit by bit."""
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return f"{sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)):016x}"


def groups(ids: list, prints: list[str]) -> dict:
    """The smallest id that links reach, by comparing all pairs again and again."""
    least = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for a, x in zip(ids, prints):
            for b, y in zip(ids, prints):
                if least[b] < least[a] and (int(x, 16) ^ int(y, 16)).bit_count() <= 2:
                    least[a], changed = least[b], True
    return least


def test_close_words_meet_at_an_anchor():
    rng = random.Random(5)
    for _ in range(300):
        word = rng.getrandbits(64)
        other = word
        for bit in rng.sample(range(64), rng.randint(0, 2)):
            other ^= 1 << bit
        prints, near = simhash.anchors(np.array([word, other, 0, 1], np.uint64).view(np.int64))
        reached = [set(near[prints == p].tolist()) for p in np.array([word, other], np.uint64).view(np.int64)]
        assert reached[0] & reached[1]
        assert max(map(len, reached)) <= 33


def test_links_of_an_anchor_join_chains():
    prints = np.array([0b0, 0b11, 0b1111, 0b111111, 0b111 << 40], np.int64)
    a, b = simhash.links(prints)
    assert dict(zip(a.tolist(), b.tolist())) == {0b11: 0, 0b1111: 0, 0b111111: 0}


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [None, "", " \t\n", "one", "One TWO", "Ünï cödé words here", "a a a a a a a"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(300)]
        texts.append(" ".join(base))
        for _ in range(6):
            base[rng.randrange(300)] = rng.choice(words)
            texts.append("  ".join(base).upper() if rng.random() < 0.3 else " ".join(base))
    texts += [" ".join(words * 100), texts[8]]
    ids = rng.sample(range(1000), len(texts))
    found = {r["doc_id"]: r for r in simhash.near_copies(spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [found[i]["fingerprint"] for i in ids] == prints
    expected = groups(ids, prints)
    assert {i: found[i]["component_id"] for i in ids} == expected
    assert len(set(expected.values())) < len(texts) - 10


def test_odd_rows_stay(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (7, "x y z"), (7, "x y z"), (9, None)], "doc_id long, text string")
    found = sorted((r["doc_id"] or -1, r["component_id"]) for r in simhash.near_copies(docs.withColumn("print", docs.text)).collect())
    assert found == [(-1, 7), (7, 7), (7, 7), (7, 7), (9, 9)]
    assert simhash.near_copies(docs.limit(0)).count() == 0
