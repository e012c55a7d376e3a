"""Exact duplicate detection that takes very large groups of copies out of the shuffle.

Documents are compared by the SHA-256 digest of their whole text.  A Misra-Gries
summary names the digests that may be frequent, an exact count verifies them, and
the few verified winners are broadcast: their copies are settled where they are
read.  Only the remaining digests, none of them frequent, are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.staging import stage

#: A digest held by more than this share of all rows is settled by broadcast.
#: The summary keeps 1 / SUPPORT counters, which bounds the broadcast.
SUPPORT = 0.001


def _digest() -> Column:
    return F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256)


def mark_copies(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical; a null text counts as empty.  Of equal
    texts the row with the largest doc_id stays.  Rows that repeat a doc_id with the
    same text all count in ``group_size`` and share one decision.  An empty table
    gives an empty result; other columns of ``docs`` are ignored.
    """
    digests = stage(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            _digest().alias("text_sha256"),
        ),
        "digests",
    )
    candidates = digests.stat.freqItems(["text_sha256"], support).select(
        F.explode("text_sha256_freqItems").alias("text_sha256")
    )
    totals = [F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    winners = stage(
        digests.join(F.broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256").agg(*totals).where("group_size > 1"),
        "frequent-digests",
    )
    frequent = digests.join(F.broadcast(winners), "text_sha256")
    same_text = Window.partitionBy("text_sha256")
    others = digests.join(F.broadcast(winners), "text_sha256", "left_anti").select(
        "text_sha256", "doc_id",
        F.max("doc_id").over(same_text).alias("keep_id"),
        F.count(F.lit(1)).over(same_text).alias("group_size"),
    )
    return frequent.unionByName(others).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256",
    )


def drop_copies(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """One row of ``docs`` for each text, of the document with the largest doc_id.

    Rows are told apart by doc_id and text, so a doc_id may repeat or be missing.
    """
    marks = mark_copies(docs, support).select("doc_id", "text_sha256", "kept")
    # Rows that repeat both the doc_id and the text that stay; of these any one is kept.
    again = stage(marks.where("kept").groupBy("doc_id", "text_sha256").count().where("count > 1").drop("count"), "repeated-rows")
    gone = marks.where(~F.col("kept")).select("doc_id", "text_sha256").unionByName(again)
    rows = docs.withColumn("text_sha256", _digest())

    def same(other: DataFrame) -> Column:
        return (rows["text_sha256"] == other["text_sha256"]) & rows["doc_id"].eqNullSafe(other["doc_id"])

    once = rows.join(again, same(again), "left_semi").dropDuplicates(["text_sha256"])
    return rows.join(gone, same(gone), "left_anti").unionByName(once).select(docs.columns)
