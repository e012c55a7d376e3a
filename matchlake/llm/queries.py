"""The corpus operators applied to whole landed tables: each takes (spark, folder).

The folder holds documents, labels, pages and embeddings as ``<name>.parquet``.  Learned
models never see the documents that ``held_out`` marks, so their results there show how
well the models generalise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.staging import scratch_folder
from matchlake.llm import (
    bpe, exact_dedup, language, mixing, phrases, pii, shingle_join, simhash, source_audit, token_counts, top_k, toxicity, warc,
)

#: The vocabulary file used for encoding, in the folder that TOKENIZER_DIR names.
VOCABULARY = "word_bpe_49k.json"
#: One vector in this many is a query of the search.
QUERY_EVERY = 50


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def held_out() -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = top_k.whole_components(_table(spark, folder, "embeddings"))
    return top_k.top_k(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))


def context_limits(spark: SparkSession, folder: str) -> DataFrame:
    """What every possible context limit keeps and cuts of the documents' tokens."""
    return token_counts.limit_totals(token_counts.length_histogram(_table(spark, folder, "documents"), vocabulary_path()))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of those with the same text."""
    return exact_dedup.mark_copies(_table(spark, folder, "documents"))


def learn_languages(docs: DataFrame, others: bool = False) -> language.ByteNetwork:
    """A language network trained on the documents that are not held out."""
    return language.train(docs.where(~held_out()), others=others)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    docs = _table(spark, folder, "documents")
    found = language.identify(docs.select("doc_id", "text"), learn_languages(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return digest_tokens(bpe.encode(_table(spark, folder, "documents").select("doc_id", "text"), vocabulary_path()))


def digest_tokens(encoded: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of encoded documents."""
    ids = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document and its offending sentences."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out())
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, labels))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The records of new web archives of all pages, as read back from them."""
    archives = scratch_folder(spark, "archives")
    manifest = warc.write_archives(_table(spark, folder, "pages"), archives)
    return warc.read_archives(manifest, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where."""
    found = pii.mark_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    base = ("email", "ip", "card", "phone")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s.kind.isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))

    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(listed(of(*base)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return shingle_join.near_copies(_table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in an even mix of the sources."""
    return mixing.mix_sources(_table(spark, folder, "documents").select("doc_id", "source"))


def fingerprint_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the group of near copies that fingerprints give."""
    return simhash.near_copies(_table(spark, folder, "documents"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's words are from those of its language's other sources, and which stand out."""
    return source_audit.source_differences(_table(spark, folder, "documents"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return phrases.collocations(_table(spark, folder, "documents"))
