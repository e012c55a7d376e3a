"""How the sources of a language differ in their words, by single-pass in-memory indexing.

A task reads documents once and counts the terms of each (language, source) in memory.  When
its index is full, it writes it out as a term-sorted run and starts anew.  Runs are dealt out
by a hash of language and term; each shard merges its sorted runs into frequencies.

The difference of two sources sums over all kept terms of their language, but most terms are
in few sources.  So it starts from the value of a term that both lack, times the number of
terms.  Terms that one source has correct it through a histogram of their frequencies, and
only terms that both have are streamed pair by pair.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.staging import stage

#: Documents of a language that must hold a term for it to be kept.
LEAST_DOCUMENTS = 30
#: Added to every count, and the whole to which a group's shares are scaled.
SMOOTHING, SCALE = 5, 1_000_000_000
#: Terms listed for a group.
TOP_TERMS = 50
#: Index entries of a task before it writes a run, and bytes of text read between two looks at them.
INDEX_ENTRIES = 500_000
READ_BYTES = 2**20

#: ASCII characters other than letters part terms; only A-Z are lower-cased.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()

RUN = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()), ("n", pa.int64()), ("docs", pa.int64())])


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Term-sorted runs (lang, source, term, n, docs) of documents (lang, source, text).

    The empty term stands for the group itself, so that groups without terms are known.
    """
    index: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def spill() -> Iterator[pa.RecordBatch]:
        rows = sorted((term, *group, n, docs[term]) for group, (counts, docs) in index.items() for term, n in counts.items())
        index.clear()
        for start in range(0, len(rows), 50_000):
            terms, langs, sources, counts, docs = zip(*rows[start:start + 50_000])
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip((langs, sources, terms, counts, docs), RUN)], schema=RUN)

    unseen = 0
    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            counts, docs = index.setdefault((lang, source), (Counter({b"": 0}), Counter()))
            terms = text.translate(LETTERS).split()
            counts.update(terms)
            docs.update(set(terms))
            unseen += len(text)
            if unseen > READ_BYTES:
                unseen = 0
                if sum(len(counts) for counts, _ in index.values()) > INDEX_ENTRIES:
                    yield from spill()
    yield from spill()


def corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What terms that both of two sources have add to the sources' difference.

    Takes one row a term: its language and, per source with the term, the source's name, its
    share of the term and its share of a term it lacks.  Memory grows with the number of
    pairs of sources, like the result.
    """
    places: dict[str, dict[str, int]] = {}
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, sources, shares, lacking in zip(*(column.to_pylist() for column in batch.columns)):
            known = places.setdefault(lang, {})
            at = np.array([known.setdefault(source, len(known)) for source in sources])
            total = sums.get(lang)
            if total is None or len(known) > len(total):
                grown = np.zeros((2 * len(known), 2 * len(known)), np.int64)
                if total is not None:
                    grown[:len(total), :len(total)] = total
                total = sums[lang] = grown
            p, none = np.array(shares, np.int64), np.array(lacking, np.int64)
            one_has = np.abs(p[:, None] - none)
            total[np.ix_(at, at)] += np.abs(p[:, None] - p) - one_has - one_has.T + np.abs(none[:, None] - none)
    for lang, known in places.items():
        names = list(known)
        for name, row in zip(names, sums[lang]):
            yield pa.RecordBatch.from_pydict({
                "lang": [lang] * len(names), "source": [name] * len(names), "item": names, "value": row[:len(names)],
            })


def _share(count: str | Column, total: str) -> Column:
    """A term's share of a group's ``total``, smoothed; decimals keep counts of any size exact."""
    part = SCALE * (F.col(count) if isinstance(count, str) else count).cast("decimal(28,0)") + SCALE * SMOOTHING
    whole = F.greatest(F.col(total).cast("decimal(28,0)") + SMOOTHING * F.col("terms"), F.lit(1).cast("decimal(28,0)"))
    return 1 + F.call_function("div", part.cast("decimal(38,0)"), whole.cast("decimal(38,0)"))


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_differences(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for ``docs`` (lang, source, text).

    Part 'pair' holds the difference of a source from every other source of its language,
    over all terms in at least ``least_documents`` documents of the language.  Part 'term'
    holds the ``top`` terms that a source uses more often than its language does.  Null
    values count as empty text.  Groups without terms take part; repeated rows count again.
    """
    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    read = docs.select(*columns).select("lang", "source", F.col("text").cast("binary"))
    merged = (
        read.mapInArrow(runs, "lang string, source string, term binary, n long, docs long")
        .repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
        .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("all_n"), F.collect_list(F.struct("source", "n")).alias("held"))
        .where((F.length("term") == 0) | (F.col("docs") >= least_documents))
    )
    kept = stage(merged.select("lang", F.col("term").cast("string").alias("term"), "all_n", "held"), "source-terms")

    rows = kept.select("lang", "term", "all_n", F.inline("held"))
    totals = rows.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = kept.groupBy("lang").agg(F.count_if(F.col("term") != "").alias("terms"), F.sum("all_n").alias("all_total"))
    groups = stage(totals.join(langs, "lang").withColumn("lacking", _share(F.lit(0), "total")), "source-groups")

    shares = rows.where("term != ''").join(groups, ["lang", "source"]).withColumn("p", _share("n", "total"))
    above = shares.withColumn("value", F.col("p") - _share("all_n", "all_total")).where("n > 0 and value > 0")
    terms = _ranked(above.withColumnRenamed("term", "item"), "term").where(F.col("rank") <= top)

    both = (
        shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "lacking")).alias("h")).where(F.size("h") > 1)
        .select("lang", "h.source", "h.p", "h.lacking").mapInArrow(corrections, "lang string, source string, item string, value long")
    )
    # Terms that one source has and the other may lack, by how often the source has them.
    others = groups.select("lang", F.col("source").alias("item"), F.col("lacking").alias("other"))
    histogram = shares.groupBy("lang", "source", "lacking", "p").agg(F.count(F.lit(1)).alias("many"))
    one = histogram.join(others, "lang").where("source != item").select(
        "lang", "source", "item", (F.col("many") * (F.abs(F.col("p") - F.col("other")) - F.abs(F.col("lacking") - F.col("other")))).alias("value")
    ).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    none = groups.join(others, "lang").where("source != item").select(
        "lang", "source", "item", (F.col("terms") * F.abs(F.col("lacking") - F.col("other"))).alias("value")
    )
    turned = one.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    pairs = none.unionByName(one).unionByName(turned).unionByName(both.where("source != item"))
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return _ranked(pairs, "pair").unionByName(terms)
