"""Near copies by 64-bit fingerprints whose bits few edits change.

A fingerprint takes the majority of every bit over the hashes of a text's shingles.  Two
fingerprints that differ in at most two bits are brought together at an anchor point.  The
anchors are a covering code: the 64-bit words whose set positions, 0 to 63, combine to zero
by exclusive or.  Flipping one bit turns any word into an anchor, so the covering radius is 1.
Of two linked fingerprints one word lies half way, one bit or less from both, and its anchor
is two bits or less from both.  So every fingerprint goes to each anchor within the covering
radius plus half of the threshold: 33 copies at most.

No anchor gets more than 2081 different fingerprints, the number of words so close to it,
however many near copies there are.  Equal fingerprints travel as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.staging import stage
from matchlake.llm.components import connected_components

#: Words in a shingle, and the seed of its hash.
WORDS, SEED = 3, 42
#: Linked fingerprints differ in no more bits than this; the anchors are laid out for it.
MOST_BITS = 2
#: Shingles whose bits are counted at a time, to bound the memory for long texts.
AT_A_TIME = 2**15


def fingerprint(text: bytes) -> int:
    """The signed 64-bit fingerprint of a text in UTF-8.

    Words are separated by ASCII white space and A-Z count as a-z.  Fewer than three words
    are one shingle; a text without words has the fingerprint zero.
    """
    words = text.lower().split()
    shingles = [b" ".join(words)] if 0 < len(words) < WORDS else map(b" ".join, zip(words, words[1:], words[2:]))
    total = max(len(words) - WORDS + 1, min(len(words), 1))
    hashes = (xxhash.xxh64_intdigest(shingle, SEED) for shingle in shingles)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, AT_A_TIME):
        some = np.fromiter(hashes, np.uint64, min(AT_A_TIME, total - start))
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every anchor within two bits of each of the fingerprints (int64), as (fingerprint, anchor)."""
    bits = np.left_shift(np.uint64(1), np.arange(64, dtype=np.uint64))
    words = prints.view(np.uint64)
    syndrome = np.zeros(len(words), np.int64)
    for place in range(64):
        syndrome ^= np.where(words & bits[place], place, 0)
    # Two flips whose positions combine to the syndrome; position 0 adds nothing, so flipping
    # the syndrome's own bit alone also leads to an anchor.
    first = np.arange(64)
    second = first ^ syndrome[:, None]
    near = words[:, None] ^ bits[first] ^ bits[second]
    row, column = np.nonzero(first < second)
    own = words ^ np.where(syndrome > 0, bits[syndrome], np.uint64(0))
    anchor_itself = np.flatnonzero(syndrome == 0)
    found = [near[row, column], own, words[anchor_itself] ^ bits[0]]
    source = [words[row], words, words[anchor_itself]]
    return np.concatenate(source).view(np.int64), np.concatenate(found).view(np.int64)


def links(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links among the fingerprints of one anchor that join what its close pairs join.

    Each is linked with the smallest one that close pairs reach, so their number never
    exceeds that of the fingerprints.
    """
    prints = np.sort(prints)
    close = np.bitwise_count(prints[:, None].view(np.uint64) ^ prints.view(np.uint64)) <= MOST_BITS
    group = np.arange(len(prints))
    while True:
        least = np.where(close, group, len(prints)).min(axis=1)
        least = least[least]
        if (least == group).all():
            break
        group = least
    moved = np.flatnonzero(group != np.arange(len(prints)))
    return prints[moved], prints[group[moved]]


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, print) for every row of ``docs`` (doc_id, text); a null text counts as empty."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text.as_py() or b"") for text in texts], pa.int64())

    return docs.select(F.col("doc_id").cast("long"), of(F.col("text").cast("string").cast("binary")).alias("print"))


def near_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that links reach.  Texts without words have equal
    fingerprints and form one group with whatever is close to it.  A doc_id that repeats
    keeps its rows, each with its own fingerprint; a null doc_id stays null and is never
    a component_id.
    """
    marked = stage(fingerprints(docs), "fingerprints")
    distinct = marked.select("print").distinct()

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, near = anchors(batch.column(0).to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([pa.array(near), pa.array(prints)], ["anchor", "print"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [links(np.array(group.as_py(), np.int64)) for group in batch.column(0)]
            a, b = ([np.empty(0, np.int64), *side] for side in (zip(*found) if found else ((), ())))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    gathered = distinct.mapInArrow(spread, "anchor long, print long").groupBy("anchor").agg(F.collect_list("print").alias("prints"))
    linked = gathered.where(F.size("prints") > 1).select("prints").mapInArrow(compare, "a long, b long")
    groups = connected_components(linked).toDF("print", "of")
    labelled = marked.groupBy("print").agg(F.min("doc_id").alias("first")).join(groups, "print", "left").withColumn("of", F.coalesce("of", "print"))
    least = labelled.groupBy("of").agg(F.min("first").alias("component_id"))
    return marked.join(labelled.join(least, "of").select("print", "component_id"), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
