"""Exact and near copies against brute force, on small made-up texts."""

from __future__ import annotations

import hashlib
import random

import pytest

from matchlake.llm.components import connected_components
from matchlake.llm.exact_dedup import drop_copies, mark_copies
from matchlake.llm.shingle_join import near_copies

SCHEMA = "doc_id long, text string, known string, n long"


def brute_force(rows, size=4, percent=85):
    """(number of shingles, smallest linked id) for each document."""
    sets = {}
    for i, text in rows:
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = [w for w in lowered.translate({9: 32, 10: 32, 11: 32, 12: 32, 13: 32}).split(" ") if w]
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize("rule", [(4, 85), (5, 80)])
def test_near_copies_equal_brute_force(spark, rule):
    rng = random.Random(5)
    bases = [[rng.choice("abcdefgh") + str(rng.randint(0, 30)) for _ in range(n)] for n in (3, 8, 13, 24, 27, 90)]
    rows = [(9001, None), (9002, ""), (9003, " \n"), (9004, "One two"), (9005, "one\ttwo "), (9006, "É a b c"), (9007, "é a b c")]
    for i in range(400):
        words = list(rng.choice(bases))
        for _ in range(rng.choice([0, 1, 1, 2, 4])):
            words[rng.randrange(len(words))] = f"new{rng.randint(0, 10**6)}"
        if rng.random() < 0.2:
            words = bases[2] + words
        rows.append((i * 7 % 401, " ".join(words)))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(3)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies(docs, *rule).collect()}
    assert found == brute_force(rows, *rule)


def template_pages(count, own, rng):
    """Pages that share a text of 200 words and end in ``own(page)`` words of their own."""
    shared = " ".join(f"shared{i}" for i in range(200))
    return [(i, shared + "".join(f" own{rng.random()}" for _ in range(own(i)))) for i in range(count)]


def test_pages_of_a_template_equal_brute_force(spark):
    rows = template_pages(150, lambda i: 8 + i % 40 if i % 3 else 19, random.Random(3))
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == brute_force(rows)
    assert 1 < len({component for _, component in found.values()}) < 150


def test_pages_of_a_template_that_are_not_similar_stay_apart(spark):
    # All pairs of these pages would be 12 million; each has a similarity of 0.84.
    rows = template_pages(5000, lambda i: 19, random.Random(4))
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert found.where("doc_id != component_id").count() == 0


def test_near_copies_of_an_empty_table(spark):
    assert near_copies(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (5, 5)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 99: 99, 100: 99}


@pytest.mark.parametrize("support", [0.001, 0.2])
def test_exact_copies(spark, support):
    texts = ["hot"] * 30 + [None, "", "a", "A", "a ", "x" * 50_000, "x" * 50_000, "hot "]
    docs = spark.createDataFrame([(i * 3, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    found = {r["doc_id"]: r for r in mark_copies(docs, support).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        same = [j * 3 for j, t in enumerate(texts) if (t or "") == (text or "")]
        row = found[i * 3]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (max(same), len(same), i * 3 == max(same))
        assert row["text_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    left = drop_copies(docs, support)
    assert left.columns == docs.columns and left.count() == len({t or "" for t in texts})


def test_one_row_of_each_text_stays_with_repeated_and_missing_ids(spark):
    rows = [(1, "copy"), (2, "copy"), (1, "own"), (3, "twice"), (3, "twice"), (None, "copy"), (None, "lost"), (None, "lost"), (None, "other")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    left = [(r["doc_id"], r["text"]) for r in drop_copies(docs).collect()]
    assert sorted(left, key=lambda r: r[1]) == [(2, "copy"), (None, "lost"), (None, "other"), (1, "own"), (3, "twice")]


def test_exact_copies_of_an_empty_table(spark):
    assert mark_copies(spark.createDataFrame([], SCHEMA)).collect() == []
