"""Exact n-gram Jaccard self-join, from similar pairs to groups of near copies.

Two sets that are similar enough differ in few shingles, so they share some of the first
ones in any fixed order.  Rare shingles come first and are indexed one by one.  Frequent
ones (boilerplate, text that many near copies share) come last; for them the prefix is
extended and pairs of shingles are indexed, which far fewer documents have in common.

Documents with equal sets are one node from the start.  Candidates are first compared with
one partner of each signature; after that only candidates from different groups are left to
compare, so a large group of near copies never expands into all its pairs.

Pages of one template share their frequent shingles without being similar.  Two sets with no
rare shingle in common share at most their frequent ones, which bounds the sizes of the sets
that a frequent signature can link; holders outside these bounds are never paired.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.staging import stage
from matchlake.llm.components import connected_components

#: Words in a shingle, and the least similarity in hundredths, unless a caller names others.
WORDS = 4
PERCENT = 85
#: A shingle in more documents than this is frequent; the limit rises with the data so that
#: the list of frequent shingles, which every task gets, has at most MOST_FREQUENT entries.
RARE_DOCUMENTS, MOST_FREQUENT = 8, 2**20
#: Frequent shingles fall into this many classes; only shingles of a class are combined.
CLASSES = 16
#: Prefix shingles counted beyond those that a set without frequent shingles needs.
SPARE = 16
#: 64-bit words of the parity sketch, and of the second one that sets of over LONG shingles
#: have besides, since they fill the first.
SKETCH, WIDE_SKETCH = 16, 256
LONG = 1000
#: More shingles than any set has.
UNBOUNDED = 2**62
#: Bytes of text hashed at a time.
GROUP_BYTES = 2**20

ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all of them."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """A random value for each byte (white space 0, A-Z as a-z), and which bytes are white space."""
    values = _mix(np.arange(1, 257, dtype=np.uint64) * ODD)
    values[65:91] = values[97:123]
    space = np.zeros(256, bool)
    space[[32, *range(9, 14)]] = True
    values[space] = 0
    return values, space


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """The sorted distinct 64-bit shingle hashes of each text.

    Words are separated by ASCII white space and A-Z count as a-z.  A text with fewer than
    ``words`` words has one shingle, the whole sequence; one without words has none.
    """
    values, space = _tables()
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    blank = space[data]
    change = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    start, end = change[::2], change[1::2]
    # A word's hash is a polynomial of its bytes, from running sums; the last power is divided out.
    power = np.full(len(data), ODD, np.uint64)
    power[0] = 1
    np.multiply.accumulate(power, out=power)
    inverse = pow(int(ODD), -1, 2**64)
    sums = np.cumsum(values[data] * power, dtype=np.uint64)
    back = np.full(len(data), inverse, np.uint64)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    word = _mix((sums[end - 1] - sums[start - 1]) * back[start])
    limits = np.searchsorted(start, np.cumsum([1] + [len(t) + 1 for t in texts]))
    rolled = np.zeros(max(len(word) - words + 1, 0), np.uint64)
    for i in range(words):
        rolled = rolled * ODD + word[i : i + len(rolled)]
    rolled = _mix(rolled)
    out = []
    for a, b in zip(limits[:-1], limits[1:]):
        if b - a >= words:
            found = np.sort(rolled[a : b - words + 1])
            out.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        elif b > a:
            whole = hashlib.blake2b(word[a:b].tobytes(), digest_size=8).digest()
            out.append(np.frombuffer(whole, np.uint64))
        else:
            out.append(np.empty(0, np.uint64))
    return out


def spare_shingles(n: int, percent: int) -> int:
    """How many of a set's ``n`` shingles a similar set may lack."""
    return n - -(-percent * n // 100)


def least_for_pairs(percent: int) -> int:
    """The number of shingles from which on all classes together hold enough pairs.

    Sets with fewer are indexed by single shingles; so are sets similar to them.
    """
    # A similar set has at least percent * n / 100 shingles in common, which must be more than the classes.
    return 100 * CLASSES // percent + 1


def _among(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Which shingles are in the sorted list ``frequent``."""
    if not len(frequent):
        return np.zeros(len(shingles), bool)
    return frequent[np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)] == shingles


def signatures(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """The signatures of a set, at least one of which every similar set shares.

    Take shingles in order, rare ones before ``frequent`` ones (sorted), until the prefix
    holds more than a similar set may lack: a rare shingle counts one, the frequent shingles
    of a class one less than they are.  A similar set then has a rare shingle in common, or
    two of one class.  Signatures of frequent shingles are odd, those of rare ones even.
    """
    need = spare_shingles(len(shingles), percent) + 1
    if not len(shingles):
        return shingles
    common = _among(shingles, frequent)
    rare, often = shingles[~common], shingles[common]
    out = [rare[:need] & ~np.uint64(1)]
    if len(rare) < need:
        small = least_for_pairs(percent)
        if percent * len(shingles) <= 100 * small:
            out.append(often[: need - len(rare)] | np.uint64(1))
        if len(shingles) >= small:
            # Mixed again, so that classes and the order within them are independent.
            kind = (_mix(often) % np.uint64(CLASSES)).astype(int)
            classes: list[list[int]] = [[] for _ in range(CLASSES)]
            left, pairs = need - len(rare), []
            for shingle, k in zip(often.tolist(), kind):
                pairs += [(other, shingle) for other in classes[k]]
                left -= bool(classes[k])
                classes[k].append(shingle)
                if not left:
                    break
            if pairs:
                both = np.array(pairs, np.uint64)
                out.append(_mix(both[:, 0] * ODD + both[:, 1]) | np.uint64(1))
    return np.concatenate(out)


def reach(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> int:
    """The largest size of a similar set that shares none of the rare shingles."""
    # They share at most the frequent ones, and 100 * shared >= p * union.
    return int(_among(shingles, frequent).sum()) * (100 + percent) // percent - len(shingles)


def sketch(shingles: np.ndarray, size: int = SKETCH) -> np.ndarray:
    """Parity bits: sketches of two sets differ in no more bits than the sets in shingles."""
    bits = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % (64 * size), minlength=64 * size) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _by_text(docs: DataFrame, words: int, row, schema: str, columns: list[str]) -> DataFrame:
    """``row(id, shingles)`` for every document, whole texts, a bounded number of bytes at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), [(t.as_py() or "").encode("utf-8", "replace") for t in batch.column(1)]
            start = 0
            while start < len(ids):
                end, size = start, 0
                while end < len(ids) and (end == start or size + len(texts[end]) <= GROUP_BYTES):
                    size += len(texts[end])
                    end += 1
                rows = [row(i, s) for i, s in zip(ids[start:end], shingle_sets(texts[start:end], words))]
                yield pa.RecordBatch.from_arrays([_column(values) for values in zip(*rows)], columns)
                start = end

    return _texts(docs).mapInArrow(run, schema)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")


def _column(values: tuple) -> pa.Array:
    if not isinstance(values[0], np.ndarray):
        return pa.array(values, pa.int64() if isinstance(values[0], int) else pa.string())
    ends = np.cumsum([0] + [len(v) for v in values], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(values).view(np.int64)))


def _apart(a: str, b: str, percent: int) -> Column:
    """Whether sizes and sketches prove that two sets are not similar."""
    differ = sum(F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH))
    return (F.least(f"{a}.n", f"{b}.n") * 100 < percent * F.greatest(f"{a}.n", f"{b}.n")) | _too_many(differ, a, b, percent)


def _too_many(differ: Column, a: str, b: str, percent: int) -> Column:
    """Whether two sets that differ in at least ``differ`` shingles are not similar."""
    # 100 * shared >= p * union is the same as (100 + p) * different <= (100 - p) * total.
    return differ * (100 + percent) > (100 - percent) * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def _verify(pairs: DataFrame, wide: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough, compared in full.

    ``wide`` (doc_id, s) has the wide sketches of long sets; they settle most pairs of long
    texts, so that these texts need not be moved.
    """
    bits = F.zip_with("x.wide", "y.wide", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differ = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    pairs = pairs.distinct().join(wide.toDF("a", "x"), "a", "left").join(wide.toDF("b", "y"), "b", "left")
    pairs = stage(pairs.where(~F.coalesce(_too_many(differ, "x", "y", percent), F.lit(False))).select("a", "b"), "candidates")
    # Staged ids have a known size, so the planner moves them to the texts if they are few.
    needed = stage(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidate-ids")
    # Both joins below read the one shuffle that drops repeated ids.
    texts = _texts(docs).join(needed, "doc_id", "left_semi").dropDuplicates(["doc_id"])

    @F.arrow_udf("boolean")
    def similar(x: pa.Array, y: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(x, y):
            first, second = shingle_sets([(t.as_py() or "").encode("utf-8", "replace") for t in (a, b)], words)
            shared = len(np.intersect1d(first, second, assume_unique=True))
            out.append(100 * shared >= percent * (len(first) + len(second) - shared))
        return pa.array(out, pa.bool_())

    return pairs.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b").where(similar("x", "y")).select("a", "b")


def _frequent(shingles: DataFrame, total: int) -> np.ndarray:
    """The sorted shingles that more documents hold than a rare one may; a bounded number."""
    often = shingles.groupBy("shingle").count().where(F.col("count") > max(RARE_DOCUMENTS, total // MOST_FREQUENT))
    return np.sort(np.array([r["shingle"] for r in often.select("shingle").collect()], np.int64).view(np.uint64))


def near_copies(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document in ``docs`` (doc_id, text).

    Two documents are linked when their sets of distinct shingles of ``words`` words have a
    Jaccard similarity of ``percent`` hundredths or more; component_id is the smallest doc_id that links reach.  A
    null or empty text has no shingles and no links.  A doc_id that repeats is one document
    with the text of any of its rows; rows without a doc_id are left out.
    """
    spark = docs.sparkSession

    def first_look(i: int, s: np.ndarray) -> tuple:
        known = hashlib.blake2b(s.tobytes(), digest_size=16).hexdigest() if len(s) else None
        return i, len(s), known, s[: spare_shingles(len(s), percent) + 1 + SPARE]

    sets = stage(_by_text(docs, words, first_look, "doc_id long, n long, known string, low array<long>", ["doc_id", "n", "known", "low"]), "sets")
    nodes = stage(sets.where("n > 0").groupBy("known").agg(F.min("doc_id").alias("node")), "nodes")
    repeats = stage(sets.select("doc_id", "known").join(nodes, "known").where("doc_id != node").select("doc_id"), "repeats")
    total = sets.agg(F.coalesce(F.sum(F.size("low")), F.lit(0))).first()[0]
    often = _frequent(sets.select("doc_id", "low").join(repeats, "doc_id", "left_anti").select(F.explode("low").alias("shingle")), total)
    counted = spark.sparkContext.broadcast(often)

    def beyond(i: int, s: np.ndarray) -> tuple:
        need = spare_shingles(len(s), percent) + 1
        enough = (~_among(s[: need + SPARE], counted.value)).sum() >= need
        return i, s[:0] if enough else s

    # Sets that need shingles beyond those counted so far: count all of theirs.
    more = _by_text(docs, words, beyond, "doc_id long, low array<long>", ["doc_id", "low"]).where(F.size("low") > 0)
    more = _frequent(more.join(repeats, "doc_id", "left_anti").select(F.explode("low").alias("shingle")), total)
    frequent = spark.sparkContext.broadcast(np.union1d(often, more))

    def index(i: int, s: np.ndarray) -> tuple:
        wide = sketch(s, WIDE_SKETCH) if len(s) > LONG else np.empty(0, np.int64)
        return i, len(s), reach(s, frequent.value, percent), sketch(s), wide, signatures(s, frequent.value, percent)

    columns = ["doc_id", "n", "reach", "sketch", "wide", "signatures"]
    schema = "doc_id long, n long, reach long, sketch array<long>, wide array<long>, signatures array<long>"
    indexed = stage(_by_text(docs, words, index, schema, columns)
                    .join(repeats, "doc_id", "left_anti"), "signatures")
    held = indexed.select("doc_id", "n", "reach", F.explode("signatures").alias("signature"))
    # A rare shingle in common leaves the sizes open.
    room = F.when(F.col("signature").bitwiseAND(F.lit(1)) == 0, UNBOUNDED).otherwise(F.col("reach"))
    bounds = stage(
        held.groupBy("signature").agg(F.count(F.lit(1)).alias("holders"), F.min("n").alias("least"), F.max(room).alias("most"))
        .where("holders > 1").drop("holders"), "shared-signatures")
    shared = stage(
        held.withColumn("room", room).join(bounds, "signature").where("room >= least and n <= most")
        .select("signature", "doc_id", "n", "reach", "room"), "holders")
    about = indexed.select("doc_id", F.struct("n", "sketch").alias("s")).dropDuplicates(["doc_id"])
    wide = indexed.where(F.size("wide") > 0).select("doc_id", F.struct("n", "wide").alias("s")).dropDuplicates(["doc_id"])

    # First compare each document with one holder of each of its signatures.  The holder with
    # the greatest reach for its size has the fewest shingles of its own, so it is close to most others.
    best = F.max(F.struct(F.col("reach") / F.col("n"), "doc_id", "n", "room"))
    hubs = shared.groupBy("signature").agg(best.alias("hub"))
    near = shared.join(hubs, "signature").where("doc_id != hub.doc_id and n <= hub.room and hub.n <= room")
    near = near.select(F.col("doc_id").alias("b"), F.col("hub.doc_id").alias("a")).distinct()
    near = near.join(about.toDF("a", "x"), "a").join(about.toDF("b", "y"), "b").where(~_apart("x", "y", percent)).select("a", "b")
    links = stage(_verify(near, wide, docs, words, percent), "first-links")
    groups = connected_components(links)

    # Then compare what shares a signature but is in different groups so far.
    held = (
        shared.select("signature", "doc_id", "n", "room").join(groups.toDF("doc_id", "g"), "doc_id", "left")
        .withColumn("g", F.coalesce("g", "doc_id"))
    )
    mixed = held.groupBy("signature").agg(F.min("g").alias("lo"), F.max("g").alias("hi")).where("lo != hi").select("signature")
    held = stage(held.join(mixed, "signature", "left_semi").join(about, "doc_id").select("signature", "doc_id", "g", "room", "s"), "undecided")
    a, b = held.toDF("signature", "a", "ga", "ra", "x"), held.toDF("signature", "b", "gb", "rb", "y")
    fits = (F.col("x.n") <= F.col("rb")) & (F.col("y.n") <= F.col("ra"))
    more = a.join(b, "signature").where((F.col("a") < F.col("b")) & (F.col("ga") != F.col("gb")) & fits & ~_apart("x", "y", percent)).select("a", "b")
    groups = connected_components(links.unionByName(_verify(more, wide, docs, words, percent)))

    labels = nodes.join(groups, "node", "left").select("known", F.coalesce("component", "node").alias("component_id"))
    return sets.dropDuplicates(["doc_id"]).join(labels, "known", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
