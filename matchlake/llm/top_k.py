"""Exact top-k search by inner product with a vector-approximation file.

Every vector is kept twice: exact, and as one byte per component that names a cell.  A
scan of the cells bounds every score from both sides.  Exact vectors are then read in the
order of their upper bounds, and only while a bound still reaches the kth exact score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.staging import stage

#: Cells in each direction: one byte.
CELLS = 256
#: Vectors and queries that one task compares at a time; they bound its memory.
BLOCK_ROWS, BLOCK_QUERIES, STEP = 16_384, 4_096, 256


def _scan(queries: pa.Table, cells: pa.Table, low: int, width: int, k: int) -> pa.Table:
    """Bounds of the scores in one block that may be among a query's k best."""
    ids = cells["vec_id"].to_numpy()
    dim = cells["dim"][0].as_py()
    corner = np.frombuffer(b"".join(cells["cells"].to_pylist()), np.uint8).reshape(-1, dim).astype(np.float64) * width + low
    found = []
    for at in range(0, len(queries), STEP):
        part = queries.slice(at, STEP)
        asked = part["query_id"].to_numpy()
        exact = part["components"].combine_chunks().flatten().to_numpy().reshape(-1, dim).astype(np.float64)
        base = exact @ corner.T
        lower = base + (width - 1) * np.minimum(exact, 0).sum(1, keepdims=True)
        upper = base + (width - 1) * np.maximum(exact, 0).sum(1, keepdims=True)
        own = asked[:, None] == ids[None]
        lower[own] = upper[own] = -np.inf
        kth = np.partition(lower, -k, axis=1)[:, -k, None] if lower.shape[1] >= k else np.full((len(lower), 1), -np.inf)
        q, v = np.nonzero((upper >= kth) & ~own)
        found.append(pa.table({"query_id": asked[q], "vec_id": ids[v], "lower": lower[q, v], "upper": upper[q, v]}))
    return pa.concat_tables(found)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best vectors, its own left out.

    Both tables have vec_id and components (array of long).  Ties go to the smaller vec_id;
    with fewer than k others all are returned.  Only vectors of a query's length are compared.
    Null vectors and rows without an id take no part.  Scores must stay below 2**53.  Of
    equal vectors only the k + 1 smallest ids can be among the k best of any query, so a
    vector with very many copies costs no more than others.
    """
    vectors = vectors.select("vec_id", "components").where("vec_id is not null and size(components) > 0")
    # A repeated row would take the place of another id among the copies.
    vectors = vectors.dropDuplicates(["vec_id", "components"])
    copies = Window.partitionBy("components").orderBy("vec_id")
    vectors = stage(vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    queries = stage(
        queries.select(F.col("vec_id").alias("query_id"), "components")
        .where("query_id is not null and size(components) > 0").dropDuplicates(["query_id"]), "queries")
    edges = vectors.agg(F.min(F.array_min("components")), F.max(F.array_max("components")), F.count(F.lit(1))).first()
    low, high, rows = edges[0] or 0, edges[1] or 0, edges[2]
    width = (high - low) // CELLS + 1

    @F.arrow_udf("binary")
    def cells_of(components: pa.Array) -> pa.Array:
        values = (components.flatten().to_numpy() - low) // width
        data, ends = values.astype(np.uint8).tobytes(), np.cumsum([0] + components.value_lengths().to_pylist())
        return pa.array([data[a:b] for a, b in zip(ends[:-1], ends[1:])], pa.binary())

    # Every block of queries meets every block of cells once.
    blocks, parts = rows // BLOCK_ROWS + 1, queries.count() // BLOCK_QUERIES + 1
    dim = F.size("components").alias("dim")
    cells = vectors.select(
        "vec_id", dim, cells_of("components").alias("cells"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
    )
    asked = queries.select(
        "query_id", dim, "components", F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
    )
    keys = ["dim", "block", "part"]
    schema = "query_id long, vec_id long, lower double, upper double"

    def scan(asked_rows: pa.Table, cell_rows: pa.Table) -> pa.Table:
        if not len(asked_rows) or not len(cell_rows):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "lower": pa.array([], pa.float64()), "upper": pa.array([], pa.float64())})
        return _scan(asked_rows, cell_rows, low, width, k)

    bounds = stage(asked.groupBy(*keys).cogroup(cells.groupBy(*keys)).applyInArrow(scan, schema), "bounds")

    def exact(pairs: DataFrame) -> DataFrame:
        product = F.aggregate(F.zip_with("q", "components", lambda a, b: a * b), F.lit(0).cast("long"), lambda a, b: a + b)
        return (
            pairs.join(vectors, "vec_id").join(queries.select("query_id", F.col("components").alias("q")), "query_id")
            .select("query_id", "vec_id", product.alias("score"))
        )

    best_first = Window.partitionBy("query_id").orderBy(F.desc("upper"), "vec_id")
    first = stage(exact(bounds.withColumn("n", F.row_number().over(best_first)).where(F.col("n") <= k)), "first-scores")
    kth = first.groupBy("query_id").agg(F.min("score").alias("kth"))
    rest = bounds.join(kth, "query_id").where("upper >= kth").join(first, ["query_id", "vec_id"], "left_anti")
    scores = first.unionByName(exact(rest.select("query_id", "vec_id")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scores.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_components(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, components): each component times ``scale``, rounded down.

    Vectors that are null or hold a null, NaN or infinite component are left out.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    return vectors.where(F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v * scale)).alias("components")
    )
