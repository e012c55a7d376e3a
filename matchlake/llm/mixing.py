"""Interleave the documents of many sources so that every stretch holds its target shares.

Each source is cut into blocks of equal size.  Block i of a source with share w
may not start before slot floor(i / w) and must be done by slot ceil((i + 1) / w);
taking the earliest deadline among the blocks released so far keeps every source
within one block of its exact share at all times.

Sources with equal weights and equally many blocks form a class and take turns, which
keeps each of them within one block too.  So only the classes are scheduled one by one,
and there are few of them however many sources there are.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.staging import scratch_folder, stage

#: Documents per block.
BLOCK_ROWS = 256
#: Slots that sources with a weight get for each one that all sources without share.
CYCLE_SLOTS = 1000
#: Target share of a source: its size to this power, as in multilingual sampling.
TEMPERATURE = 0.5
#: Buckets that share one partial sum when rows are numbered.
SPAN = 1024
#: Slots written at a time; bounds what the driver holds of the schedule.
PART_SLOTS = 2**18
#: Columns that the mix adds.
ADDED = ("mix_block", "mix_slot", "mix_place")


def _source() -> Column:
    """The source as a key that also tells a null from every name."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _weigh(sizes: DataFrame, weights: Mapping[str, float] | None, cycle_slots: int, temperature: float) -> DataFrame:
    """``sizes`` (mix_source, mix_documents) with the mix_weight of every source."""
    if weights is None:
        return sizes.withColumn("mix_weight", F.pow(F.col("mix_documents").cast("double"), F.lit(temperature)))
    given = {f"={k}": float(v) for k, v in weights.items() if v > 0}
    table = sizes.sparkSession.createDataFrame(pa.table({
        "mix_source": pa.array(given.keys(), pa.string()), "mix_weight": pa.array(given.values(), pa.float64())}))
    weighed = sizes.join(table, "mix_source", "left")
    total, others = weighed.agg(F.sum("mix_weight"), F.count(F.lit(1)) - F.count("mix_weight")).first()
    return weighed.fillna({"mix_weight": (total or cycle_slots) / (cycle_slots * max(others, 1))})


def schedule(classes: Sequence[tuple[float, int, int]]) -> Iterator[tuple[int, int, int]]:
    """(class, turn, slot) for every block, in the order of the slots.

    ``classes`` lists the weight of a source, its blocks and the number of such sources.
    Once a class runs out, its slots stay empty.
    """
    exact = [Fraction(weight) * sources for weight, _, sources in classes]
    unit = max((x.denominator for x in exact), default=1)  # all are powers of two
    shares = [int(x * unit) for x in exact]
    total, turns = sum(shares), [0] * len(classes)
    waiting, ready, slot = [(0, i) for i in range(len(classes))], [], 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            i = heapq.heappop(waiting)[1]
            heapq.heappush(ready, (-(-(turns[i] + 1) * total // shares[i]), i))
        i = heapq.heappop(ready)[1]
        yield i, turns[i], slot
        slot += 1
        turns[i] += 1
        if turns[i] < classes[i][1] * classes[i][2]:
            heapq.heappush(waiting, (turns[i] * total // shares[i], i))


def _slots(sources: DataFrame) -> DataFrame:
    """(mix_weight, mix_blocks, mix_turn, mix_slot) for the classes of ``sources``."""
    spark = sources.sparkSession
    classes = [tuple(r) for r in sources.groupBy("mix_weight", "mix_blocks").count().orderBy("mix_weight", "mix_blocks").collect()]
    slots, path = schedule(classes), scratch_folder(spark, "schedule")
    types = {"mix_weight": pa.float64(), "mix_blocks": pa.int64(), "mix_turn": pa.int64(), "mix_slot": pa.int64()}
    part = list(islice(slots, PART_SLOTS))
    while True:
        rows = [(*classes[i][:2], turn, slot) for i, turn, slot in part]
        columns = zip(*rows) if rows else [()] * len(types)
        table = spark.createDataFrame(pa.table({k: pa.array(v, t) for (k, t), v in zip(types.items(), columns)}))
        table.write.mode("append").parquet(path)
        if not (part := list(islice(slots, PART_SLOTS))):
            return spark.read.schema(table.schema).parquet(path)


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, block_rows: int = BLOCK_ROWS,
                cycle_slots: int = CYCLE_SLOTS, temperature: float = TEMPERATURE) -> DataFrame:
    """``docs`` with its place in the mix: mix_block, mix_slot and mix_place.

    Sorting by (mix_slot, mix_place) gives the mixed order; nothing is dropped or
    repeated.  When a source runs out its slots stay empty and the rest go on.  A
    null source is a source of its own; repeated rows each get a place; an empty table
    gives an empty result.  Columns of ``docs`` named like the added ones are replaced.

    ``weights`` maps sources to relative weights.  The sources it leaves out together get
    one slot for every ``cycle_slots`` of the others.
    """
    rows = docs.withColumn("mix_source", _source())
    sizes = stage(rows.groupBy("mix_source").agg(F.count(F.lit(1)).alias("mix_documents")), "source-sizes")
    sources = stage(_weigh(sizes, weights, cycle_slots, temperature)
                    .withColumn("mix_blocks", F.ceil(F.col("mix_documents") / block_rows)), "sources")
    slots = _slots(sources)
    # The sources of a class take turns in the order of their numbers.
    peers = sources.groupBy("mix_weight", "mix_blocks").agg(F.count(F.lit(1)).alias("mix_peers"))
    sources = stage(_number(sources.join(peers, ["mix_weight", "mix_blocks"]), ["mix_weight", "mix_blocks"], "mix_source",
                            F.ceil(F.col("mix_peers") / block_rows)).withColumnRenamed("mix_index", "mix_peer"), "turns")

    placed = _number(rows.join(sources, "mix_source"), ["mix_source"], "doc_id", F.col("mix_blocks"))
    return (
        placed.withColumn("mix_block", F.floor(F.col("mix_index") / block_rows))
        .withColumn("mix_place", F.col("mix_index") % block_rows)
        .withColumn("mix_turn", F.col("mix_block") * F.col("mix_peers") + F.col("mix_peer"))
        .drop("mix_slot").join(slots, ["mix_weight", "mix_blocks", "mix_turn"])
        .select(*[c for c in docs.columns if c not in ADDED], *ADDED)
    )


def _number(rows: DataFrame, group: list[str], by: str, buckets: Column) -> DataFrame:
    """``rows`` with mix_index, which counts the rows of each group from 0.

    No group is gathered: rows are ranked within hashed ``buckets``, then the sizes of the
    buckets before are added, span by span.
    """
    rows = rows.withColumn("mix_bucket", F.pmod(F.xxhash64(by), buckets))
    starts = _bucket_starts(rows.groupBy(*group, "mix_bucket").agg(F.count(F.lit(1)).alias("n")), group)
    in_bucket = Window.partitionBy(*group, "mix_bucket").orderBy(by)
    return (
        rows.withColumn("mix_rank", F.row_number().over(in_bucket) - 1)
        .join(starts, [*group, "mix_bucket"])
        .withColumn("mix_index", F.col("mix_start") + F.col("mix_rank"))
        .drop("mix_rank", "mix_bucket", "mix_start")
    )


def _bucket_starts(counts: DataFrame, group: list[str]) -> DataFrame:
    """For each bucket of each group the number of rows in the group's earlier buckets."""
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("span", F.floor(F.col("mix_bucket") / SPAN))
    spans = counts.groupBy(*group, "span").agg(F.sum("n").alias("n")).select(
        *group, "span",
        F.coalesce(F.sum("n").over(earlier.partitionBy(*group).orderBy("span")), F.lit(0)).alias("base"),
    )
    within = F.coalesce(F.sum("n").over(earlier.partitionBy(*group, "span").orderBy("mix_bucket")), F.lit(0))
    return counts.withColumn("within", within).join(spans, [*group, "span"]).select(
        *group, "mix_bucket", (F.col("base") + F.col("within")).alias("mix_start")
    )
