"""Token totals, quantiles and truncated totals for every context limit, from one length histogram.

Documents are first counted by encoded length, so all later work is on one row per
distinct length.  Sums over the longer lengths then answer any context limit exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.staging import stage
from matchlake.llm.bpe import count_tokens

#: Lengths that share one partial sum.
SPAN = 1024


def length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(n_tokens, documents): how many documents encode to each length; null text has length 0."""
    return stage(
        docs.select(count_tokens(docs, tokenizer_path).cast("long").alias("n_tokens"))
        .groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents")),
        "token-lengths",
    )


def limit_totals(histogram: DataFrame) -> DataFrame:
    """What a context limit equal to each length in ``histogram`` keeps and cuts.

    Returns n_tokens, documents (of that length), documents_longer, tokens_kept
    (every document cut to the limit), tokens_cut and quantile (the share of documents
    that fit).  An empty histogram gives no rows.
    """
    rows = histogram.withColumn("span", F.floor(F.col("n_tokens") / SPAN)).withColumn(
        "tokens", F.col("n_tokens") * F.col("documents")
    )
    after = Window.rowsBetween(1, Window.unboundedFollowing)
    spans = rows.groupBy("span").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing).orderBy("span")
    spans = spans.select(
        "span",
        F.coalesce(F.sum("d").over(after.orderBy("span")), F.lit(0)).alias("docs_after"),
        F.coalesce(F.sum("t").over(after.orderBy("span")), F.lit(0)).alias("tokens_after"),
        F.sum("d").over(whole).alias("all_docs"), F.sum("t").over(whole).alias("total"),
    )
    within = after.partitionBy("span").orderBy("n_tokens")
    longer = F.coalesce(F.sum("documents").over(within), F.lit(0))
    longer_tokens = F.coalesce(F.sum("tokens").over(within), F.lit(0))
    rows = rows.select("n_tokens", "documents", "span", longer.alias("l"), longer_tokens.alias("lt")).join(spans, "span")
    rows = rows.withColumn("documents_longer", F.col("l") + F.col("docs_after")).withColumn(
        "tokens_cut", F.col("lt") + F.col("tokens_after") - F.col("n_tokens") * F.col("documents_longer")
    )
    return rows.select(
        "n_tokens", "documents", "documents_longer",
        (F.col("total") - F.col("tokens_cut")).alias("tokens_kept"), "tokens_cut",
        (1 - F.col("documents_longer") / F.col("all_docs")).alias("quantile"),
    )


def at_limits(totals: DataFrame, limits: Sequence[int]) -> DataFrame:
    """(context_limit, documents_longer, tokens_kept) for a few limits, from ``limit_totals``.

    A limit between two lengths cuts the same documents as the length below it, each a
    little later.  Below the shortest length every document is cut.
    """
    limit = F.explode(F.array(*[F.lit(int(x)).cast("long") for x in limits])).alias("context_limit")
    below = F.struct("n_tokens", "documents_longer", "tokens_kept")
    first = F.struct("n_tokens", "documents", "documents_longer")
    return (
        totals.select("*", limit).groupBy("context_limit")
        .agg(F.max(F.when(F.col("n_tokens") <= F.col("context_limit"), below)).alias("b"), F.min(first).alias("f"))
        .select(
            "context_limit",
            F.coalesce("b.documents_longer", F.expr("f.documents + f.documents_longer")).alias("documents_longer"),
            F.coalesce(
                F.expr("b.tokens_kept + (context_limit - b.n_tokens) * b.documents_longer"),
                F.expr("context_limit * (f.documents + f.documents_longer)"),
            ).alias("tokens_kept"),
        )
    )


def quantile_length(totals: DataFrame, share: float) -> DataFrame:
    """The shortest length that at least ``share`` of the documents fit in, as one row."""
    return totals.where(F.col("quantile") >= share).agg(F.min("n_tokens").alias("n_tokens"))
