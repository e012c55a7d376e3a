"""Search over the stored news articles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unit(vector: np.ndarray) -> np.ndarray | None:
    """The vector at length 1; None if it has no direction."""
    vector = vector.astype(np.float64)
    largest = np.abs(vector).max(initial=0.0)
    if not np.isfinite(largest) or not largest:
        return None
    vector = vector / largest
    return vector / np.linalg.norm(vector)


def search_articles(articles: DataFrame, url: str, k: int = 10) -> DataFrame:
    """(rank, url, title, similarity): the ``k`` articles whose embeddings point most nearly the same way.

    Every stored article is compared with the one at ``url``.  A task keeps only its ``k``
    best, so neither vectors nor scores are sorted as a whole.  Embeddings with a null, NaN or
    infinite value or only zeros are never found, and searching from one gives no rows.
    """
    row = articles.where((F.col("url") == url) & ~F.exists("embedding", lambda x: x.isNull())).select("embedding").first()
    wanted = unit(np.array(row["embedding"], np.float32)) if row else None

    @F.arrow_udf("double")
    def similarity(vectors: pa.Array) -> pa.Array:
        out = []
        for vector in vectors:
            values = vector.values
            other = unit(values.to_numpy(zero_copy_only=False)) if values is not None and not values.null_count else None
            out.append(None if other is None or len(other) != len(wanted) else min(1.0, max(-1.0, float(other @ wanted))))
        return pa.array(out, pa.float64())

    others = articles.where(F.col("url") != url)
    if wanted is None:
        scored = others.where(F.lit(False)).select("url", "title", F.lit(0.0).alias("similarity"))
    else:
        scored = others.select("url", "title", similarity("embedding").alias("similarity")).where("similarity is not null")
    order = [F.desc("similarity"), F.asc("url")]
    best = scored.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "url", "title", "similarity")
