"""Prepare a corpus for language-model training, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet
and read again as the next stage's ``docs``.  The last one returns encoded documents.

Every stage takes an empty table, repeated rows and nulls in any column, and leaves columns
that it does not know as they are, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.staging import scratch_folder
from matchlake.llm import bpe, exact_dedup, language, mixing, queries, shingle_join

#: Documents that share this many hundredths of their shingles of so many words are near copies.
COPY_WORDS, COPY_PERCENT = 5, 80
#: The columns that stages use; others only pass through.
KNOWN = ("doc_id", "text", "lang", "source")


def apply(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work(docs)`` with the columns of ``docs``, none of which it can mistake for its own."""
    names = [c if c in KNOWN else f"extra_{i}" for i, c in enumerate(docs.columns)]
    return work(docs.toDF(*names)).select(names).toDF(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in none of the learned languages, and those with a null text or no letter.

    The languages are the values of ``lang``; a document without one is judged by its text too.
    """
    network = queries.learn_languages(docs, others=True)
    return apply(docs, lambda rows: language.identify(rows, network).where(F.col("lang_pred") != language.UNDETERMINED))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text, the one with the largest doc_id; null counts as empty."""
    return apply(docs, exact_dedup.drop_copies)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies.

    Documents without a doc_id stay, as do those that share one, since it does not tell them apart.
    """
    copies = shingle_join.near_copies(docs, COPY_WORDS, COPY_PERCENT).where("doc_id != component_id").select("doc_id")
    shared = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    return docs.join(copies.join(shared, "doc_id", "left_anti"), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in an order in which every stretch holds the sources' target shares.

    A null source is a source of its own.
    """
    return apply(docs, lambda rows: mixing.mix_sources(rows).orderBy("mix_slot", "mix_place"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, none for a null text; sorting by (mix_file, mix_row) gives the order of the mix.

    Spark reads large files first, so the place in the mixed files is kept in these columns.
    """
    place = [F.col("_metadata.file_name").alias("mix_file"), F.col("_metadata.row_index").alias("mix_row")]
    encoded = bpe.encode(docs.select("doc_id", "source", "text", *place), queries.vocabulary_path())
    return encoded.select("doc_id", "source", "mix_file", "mix_row", "token_ids")


STAGES = [
    ("keep known languages", keep_known_languages),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
