"""Phrases whose words stand together more often than chance, by prefix-free parsing.

Texts are cut into pieces at punctuation and line ends, and pieces into chunks that start at
words with a certain hash.  A chunk also holds the next four words, so every phrase lies
whole in the one chunk in which it starts.  The same words give the same chunks wherever they
stand, so copies and shared passages shrink to one chunk with a frequency.  Phrases are then
counted inside distinct chunks, each occurrence as often as its chunk.

A phrase can only be frequent if all its pairs of neighbouring words are.  So pairs are counted
first, by hash; a bit table of fixed size tells which may be frequent, and only phrases that
pass it are counted as text.  A pair that passes by mistake costs some work and changes nothing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.staging import stage

#: Most words in a phrase.
LONGEST = 5
#: Occurrences from which on a phrase is frequent, and phrases listed for a language.
LEAST, TOP = 100, 2000
#: One word in this many starts a chunk; a chunk never has more own words than LONG_CHUNK.
CHUNK_EVERY, LONG_CHUNK = 16, 256
#: Bits of the hash of a pair that address the table of frequent pairs: 2**26 bits are 8 MB.
TABLE_BITS = 26
#: Bytes of text handled at a time, and entries a task counts before it passes them on.
GROUP_BYTES, COUNTED = 2**21, 400_000

#: Texts: A-Z to a-z, tabs to spaces, punctuation and line ends to line feeds.
PLAIN = bytes(10 if b in b".,;:!?\n\v\f\r" else 32 if b == 9 else b for b in range(256)).lower()
#: Inside chunks: 2 parts chunks, 1 parts words; a line feed there ends a chunk's own words.
PART = 13
MARKS = bytes(2 if b == PART else 1 if b in (10, 32) else 0 for b in range(256))

ODD = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = []


def _powers_of(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number and of its inverse, modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        _powers[:] = []
        for base in (ODD, pow(ODD, -1, 2**64)):
            powers = np.full(n, base, np.uint64)
            powers[0] = 1
            _powers.append(np.multiply.accumulate(powers, out=powers))
    return _powers[0][:n], _powers[1][:n]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def word_spans(data: bytes, blank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of ``data`` start and end, and their hashes; it starts and ends blank."""
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    powers, inverse = _powers_of(len(data))
    sums = np.cumsum((np.frombuffer(data, np.uint8) + np.uint64(1)) * powers, dtype=np.uint64)
    return start, end, _mix((sums[end - 1] - sums[start - 1]) * inverse[start])


def cut_chunks(texts: list[bytes]) -> list[bytes]:
    """The chunks of the texts: own words, then after a line feed up to four more."""
    data = bytearray(b"\n" + b"\n".join(texts).translate(PLAIN) + b"\n")
    raw = np.frombuffer(bytes(data), np.uint8)
    start, end, hashes = word_spans(bytes(data), (raw == 32) | (raw == 10))
    if not len(start):
        return []
    number = np.arange(len(start) + 1)
    piece = np.searchsorted(np.flatnonzero(raw == 10), start)
    opens = np.concatenate([[True], piece[1:] != piece[:-1], [True]])
    piece_start = np.maximum.accumulate(np.where(opens, number, 0))
    cuts = opens.copy()
    cuts[:-1] |= hashes % np.uint64(CHUNK_EVERY) == 0
    cuts |= (number - piece_start) % LONG_CHUNK == 0
    # The blank before a chunk inside a piece becomes the mark at which the one before it ends.
    np.frombuffer(data, np.uint8)[start[np.flatnonzero(cuts[:-1] & ~opens[:-1])] - 1] = 10
    first = np.flatnonzero(cuts)
    pieces_end = np.append(np.flatnonzero(opens)[1:], len(start))[np.cumsum(opens)[first[:-1]] - 1]
    last = np.minimum(first[1:] + LONGEST - 1, pieces_end) - 1
    text = bytes(data)
    return [text[a:b] for a, b in zip(start[first[:-1]].tolist(), end[last].tolist())]


def chunk_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, chunk, n) for documents (lang, text); a chunk may come in several rows."""
    counts: dict[str, Counter] = {}
    waiting: dict[str, list[bytes]] = {}
    size = 0

    def count() -> int:
        for lang, texts in waiting.items():
            counts.setdefault(lang, Counter()).update(cut_chunks(texts))
        waiting.clear()
        return sum(map(len, counts.values()))

    def pass_on() -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found)), pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())],
                    ["lang", "chunk", "n"])
        counts.clear()

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            waiting.setdefault(lang, []).append(text)
            size += len(text)
            if size > GROUP_BYTES:
                size = 0
                if count() > COUNTED:
                    yield from pass_on()
    count()
    yield from pass_on()


class Words:
    """The words of some chunks of one language, with what phrases can start where."""

    def __init__(self, lang: str, chunks: list[bytes], times: np.ndarray):
        mark = bytes([PART])
        self.data = mark + mark.join(chunks) + mark
        marks = np.frombuffer(self.data.translate(MARKS), np.uint8)
        self.start, self.end, hashes = word_spans(self.data, marks > 0)
        parts = np.flatnonzero(marks == 2)
        chunk = np.searchsorted(parts, self.start) - 1
        # A word is its chunk's own when no line feed stands between the chunk's start and it.
        feeds = np.cumsum(np.frombuffer(self.data, np.uint8) == 10)
        self.own = feeds[self.start] == feeds[parts[chunk]]
        self.times = times[chunk]
        seed = np.uint64(int.from_bytes(lang.encode()[:64], "little") * ODD % 2**64)
        hashes = hashes ^ _mix(np.array([seed]))
        self.pair = _mix(hashes[:-1] * np.uint64(ODD) + hashes[1:])
        self.joined = chunk[:-1] == chunk[1:]


def _by_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """The chunks (lang, chunk, n) in groups of one language and bounded size."""
    waiting: dict[str, tuple[list, list]] = {}
    size = 0

    def groups() -> Iterator[tuple[str, Words]]:
        for lang, (chunks, times) in waiting.items():
            yield lang, Words(lang, chunks, np.array(times, np.int64))
        waiting.clear()

    for batch in batches:
        for lang, chunk, n in zip(*(column.to_pylist() for column in batch.columns)):
            chunks, times = waiting.setdefault(lang, ([], []))
            chunks.append(chunk)
            times.append(n)
            size += len(chunk)
            if size > GROUP_BYTES:
                size = 0
                yield from groups()
    yield from groups()


def pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(pair, n): hashes of neighbouring words and their occurrences."""
    for _, words in _by_words(batches):
        here = words.joined & words.own[:-1]
        pairs, times = words.pair[here], words.times[:-1][here]
        order = np.argsort(pairs)
        pairs = pairs[order]
        first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])[:len(pairs)])
        if len(first):
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs[first].view(np.int64)), pa.array(np.add.reduceat(times[order], first))], ["pair", "n"])


def _phrase_counter(table):
    """Counts every word, and the phrases whose pairs are all in the broadcast bit table."""

    def rows(found: dict[tuple[str, int], Counter]) -> Iterator[pa.RecordBatch]:
        for (lang, length), phrases in found.items():
            if not phrases:
                continue
            # Chunk marks and repeated blanks between words become one space.
            texts = [b" ".join(phrase.split()) for phrase in phrases] if length > 1 else list(phrases)
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(texts)), pa.array([length] * len(texts), pa.int32()),
                pa.array(texts, pa.binary()), pa.array(list(phrases.values()), pa.int64()),
            ], ["lang", "words", "phrase", "n"])
        found.clear()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(table.value, np.uint8)
        found: dict[tuple[str, int], Counter] = {}
        for lang, words in _by_words(batches):
            place = words.pair >> np.uint64(64 - TABLE_BITS)
            often = words.joined & (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0)
            starts, data = np.flatnonzero(words.own), words.data
            for length in range(1, LONGEST + 1):
                if length > 1:
                    starts = starts[starts + length - 2 < len(often)]
                    starts = starts[often[starts + length - 2]]
                phrases = found.setdefault((lang, length), Counter())
                spans = zip(words.start[starts].tolist(), words.end[starts + length - 1].tolist(), words.times[starts].tolist())
                for a, b, n in spans:
                    phrases[data[a:b]] += n
            if sum(map(len, found.values())) > COUNTED:
                yield from rows(found)
        yield from rows(found)

    return count


def frequent_pairs(chunks: DataFrame, least: int) -> bytes:
    """A table of 2**TABLE_BITS bits, set where the hash of a frequent pair of words begins so."""
    counted = chunks.mapInArrow(pair_counts, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    cells = counted.select(F.shiftrightunsigned("pair", 64 - TABLE_BITS).alias("place")).selectExpr(
        "place >> 6 AS cell", "shiftleft(1L, CAST(place & 63 AS INT)) AS bit"
    )
    # At most 2**20 rows, whatever the size of the corpus.
    found = cells.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(2**TABLE_BITS // 64, np.int64)
    table[found["cell"].to_numpy()] = found["bits"].to_numpy()
    return table.tobytes()


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language in ``docs`` (lang, text).

    Phrases have two to five words and occur ``least`` times or more (a).  Cut in two parts
    that occur l and r times, a phrase scores 1000 * a * n / (l * r), rounded down, where n
    counts the language's words; its weakest cut counts.  A phrase inside a longer one that
    is as frequent is left out.  Null texts are empty, and a null language is 'und'.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"),
    )
    chunks = stage(texts.mapInArrow(chunk_counts, "lang string, chunk binary, n long").groupBy("lang", "chunk").agg(F.sum("n").alias("n")), "chunks")
    table = spark.sparkContext.broadcast(frequent_pairs(chunks, least))
    phrases = (
        chunks.mapInArrow(_phrase_counter(table), "lang string, words int, phrase binary, n long")
        .groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
        .select("lang", "words", F.when(F.col("n") >= least, F.col("phrase").cast("string")).alias("phrase"), "n")
        .groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
    )
    # Words too rare to matter are one row a language: they only count towards its total.
    phrases = stage(phrases, "phrases")
    totals = phrases.where("words = 1").groupBy("lang").agg(F.sum("n").alias("total"))
    known = phrases.where("phrase is not null").select("lang", "phrase", F.col("n").alias("a"), "words")
    longer = known.where("words > 1").withColumn("w", F.split("phrase", " "))

    def part(first, length):
        return F.array_join(F.slice("w", first, length), " ")

    cuts = longer.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    for side in ("left", "right"):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("a").alias(side[0])), ["lang", side])
    whole = F.lit(1000).cast("decimal(4,0)") * F.col("a").cast("decimal(16,0)") * F.col("total").cast("decimal(16,0)")
    parts = F.col("l").cast("decimal(19,0)") * F.col("r").cast("decimal(19,0)")
    scored = cuts.join(totals, "lang").withColumn("score", F.call_function("div", whole.cast("decimal(38,0)"), parts.cast("decimal(38,0)")))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r", F.col("total").alias("n"))).alias("cut"))

    # (start, length) of every shorter phrase inside one of three to five words.
    inside = longer.where("words > 2").select("lang", "w", "words", "a", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("length"))
    inside = inside.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)).alias("start"))
    inside = inside.groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("within"))
    kept = best.join(inside, ["lang", "phrase"], "left").where("within is null or within < a")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return kept.select("lang", F.row_number().over(order).alias("rank"), "phrase", "a", "cut.l", "cut.r", "cut.n", "cut.score").where(
        F.col("rank") <= top
    )
