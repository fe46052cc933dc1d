"""Remove passages of fifty words that an earlier document also holds.

The index takes every document apart into blocks of 25 words that do not overlap. A
repeated passage of 50 words holds at least one whole block, wherever it lies, so probing
the index with the rolling 25-word window of every document finds it. Around each hit the
match is extended: all 50-word windows that contain the hit are compared by hash, and the
windows that repeat join up to the maximal repeated passages.

The index reaches the tasks as a bit filter of limited size. It never misses a block. A
filter too small for the corpus lets more windows through to the comparison, which decides
alone, so its size affects the cost but not the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.columns import broadcast_if_small, words

PASSAGE_WORDS = 50
# A passage is compared if any of its 26 windows passes the second filter, so that one
# must let fewer strangers through.
INDEX_BITS_PER_HASH, ANCHOR_BITS_PER_HASH = 16, 64
MOST_FILTER_BITS = 1 << 32
_BITMAP_BITS = 1 << 15
_CHUNK_WORDS = 1 << 20
_FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of pairs of neighbouring runs."""
    mixed = (left ^ (left >> np.uint64(31))) * _FIRST + right
    return (mixed ^ (mixed >> np.uint64(29))) * _SECOND


def window_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` values, built up from runs of doubled length."""
    count = len(values) - length + 1
    if count <= 0:
        return values[:0]
    total, runs, size, at = None, values, 1, 0
    while size <= length:
        if length & size:
            part = runs[at:at + count]
            total = part if total is None else _joined(total, part)
            at += size
        runs = _joined(runs[:-size], runs[size:]) if 2 * size <= length else runs
        size *= 2
    return total


def _bits(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The two filter bits of each hash."""
    mask = np.uint64(size - 1)
    return hashes & mask, (hashes >> np.uint64(32)) & mask


class BlockFilter:
    """A set of hashes as bits in a broadcast array; it may hold more, never less."""

    def __init__(self, hashes: DataFrame, expected: int, bits_per_hash: int) -> None:
        size = _BITMAP_BITS
        while size < min(expected * bits_per_hash, MOST_FILTER_BITS):
            size *= 2
        self.size = size
        # Spark numbers the bits of a bitmap from one.
        bits = [part.bitwiseAND(F.lit(size - 1)) + 1
                for part in (F.col("hash"), F.shiftrightunsigned("hash", 32))]
        # One row for each 4 kB of the filter, whatever the number of hashes.
        maps = (hashes.select(F.explode(F.array(*bits)).alias("bit"))
                .groupBy(F.bitmap_bucket_number("bit").alias("number"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")))
        filled = np.zeros(size // 8, dtype=np.uint8)
        width = _BITMAP_BITS // 8
        for row in maps.toLocalIterator():
            at = (row["number"] - 1) * width
            filled[at:at + width] = np.frombuffer(row["bits"], dtype=np.uint8)
        self.bits = hashes.sparkSession.sparkContext.broadcast(filled)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        filled, found = self.bits.value, np.ones(len(hashes), dtype=bool)
        for bit in _bits(hashes, self.size):
            found &= (filled[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1) > 0
        return found


def _mapped(docs: DataFrame, schema: str, columns: Callable) -> DataFrame:
    """Apply ``columns`` to the word hashes of some documents at a time.

    It gets the hashes of all their words, and for each word its document's id, number,
    and its place from the document's start and end.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            offsets = batch.column(1).offsets.to_numpy().astype(np.int64)
            values = batch.column(1).values.to_numpy(zero_copy_only=False).view(np.uint64)
            first = 0
            while first < len(ids):
                last = max(first + 1, int(np.searchsorted(
                    offsets, offsets[first] + _CHUNK_WORDS, "right")) - 1)
                own = offsets[first:last + 1]
                sizes = np.diff(own)
                number = np.repeat(np.arange(last - first), sizes)
                place = np.arange(own[-1] - own[0]) - (own[:-1] - own[0])[number]
                arrays = columns(values[own[0]:own[-1]], ids.slice(first, last - first), number,
                                 place, sizes[number] - place)
                yield pa.RecordBatch.from_arrays(
                    [a if isinstance(a, pa.Array) else pa.array(a) for a in arrays],
                    names=[field.split()[0] for field in schema.split(", ")])
                first = last

    return docs.mapInArrow(run, schema)


def _word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def repeated_windows(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Where passages start that also start in a document with a smaller id.

    Takes rows of (id, text) and returns (id, passages), a row for each id that has any.
    Each passage has its start, counted in words from 0, and its hash, which tells texts
    with equal ids apart.
    """
    block = passage_words // 2
    hashed = docs.where("id IS NOT NULL").select(
        "id", _word_hashes(F.col("text")).alias("words"))

    def blocks(values, ids, number, place, left):
        windows = window_hashes(values, block)
        whole = (place % block == 0) & (left >= block)
        return [windows[whole[:len(windows)]].view(np.int64)]

    index = _mapped(hashed, "hash long", blocks)
    # A word takes about six bytes; the estimate only sizes the filter.
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    indexed = BlockFilter(index, size // (6 * block) + 1, INDEX_BITS_PER_HASH)

    def hits(values, ids, number, place, left):
        windows = window_hashes(values, block)
        found = np.flatnonzero((left >= block)[:len(windows)])
        found = found[indexed.holds(windows[found])]
        once = pd.DataFrame({"n": number[found], "h": windows[found]}).drop_duplicates()
        return [once["h"].to_numpy().view(np.int64)]

    shared = (_mapped(hashed, "hash long", hits).groupBy("hash").count()
              .where("count > 1").select("hash").checkpoint())
    anchors = BlockFilter(shared, shared.count(), ANCHOR_BITS_PER_HASH)

    def around_hits(values, ids, number, place, left):
        windows = window_hashes(values, block)
        hit = np.zeros(len(values) + 1, dtype=np.int64)
        hit[1:len(windows) + 1] = anchors.holds(windows)
        before = np.cumsum(hit)
        full = window_hashes(values, passage_words)
        start = np.flatnonzero((left >= passage_words)[:len(full)])
        start = start[before[start + passage_words - block + 1] > before[start]]
        return [full[start].view(np.int64), ids.take(pa.array(number[start])),
                place[start].astype(np.int32)]

    candidates = _mapped(hashed, "hash long, id long, start int", around_hits)
    earliest = candidates.groupBy("hash").agg(F.min("id").alias("first"))
    return (candidates.join(earliest.hint("merge"), "hash").where("id > first")
            .groupBy("id").agg(F.collect_list(F.struct("start", "hash")).alias("passages")))


def _kept_text(text: Column, passages: Column, passage_words: int) -> Column:
    @F.pandas_udf("string")
    def kept(texts: pd.Series, hashes: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        found = []
        for text, words, begun, expected in zip(texts, hashes, starts, ends):
            own = text.encode().split()
            windows = window_hashes(np.asarray(words, dtype=np.int64).view(np.uint64), passage_words)
            here = begun < len(windows)
            begun, expected = begun[here], expected[here].view(np.uint64)
            begun = np.unique(begun[windows[begun] == expected])
            edges = np.zeros(len(own) + 1, dtype=np.int64)
            edges[begun] += 1
            edges[begun + passage_words] -= 1
            found.append(b" ".join(w for w, c in zip(own, np.cumsum(edges)) if not c).decode())
        return pd.Series(found, dtype=object)

    return kept(text, _word_hashes(text), passages["start"], passages["hash"])


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """The id, ``n_words`` and ``kept_text`` of every document.

    ``kept_text`` holds the words outside repeated passages, joined by one space. Windows
    are judged on the given texts, not on what is left of them. Documents with equal ids
    don't count as earlier than each other, and a document without an id keeps all words.
    Null texts have no words; an empty table gives no rows.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    repeated = repeated_windows(rows, passage_words).checkpoint()
    ids = repeated.select(F.col("id").alias("touched")).checkpoint()
    marked = rows.join(broadcast_if_small(ids, 1_000_000), F.col("id") == F.col("touched"), "left")
    whole = marked.where("touched IS NULL").select(
        "id", F.size(words(F.col("text"))).alias("n_words"),
        F.array_join(words(F.col("text")), " ").alias("kept_text"))
    cut = (marked.where("touched IS NOT NULL").drop("touched").join(repeated, "id")
           .select("id", F.size(words(F.col("text"))).alias("n_words"),
                   _kept_text(F.col("text"), F.col("passages"), passage_words).alias("kept_text")))
    return whole.unionByName(cut).select(F.col("id").alias(id_column), "n_words", "kept_text")
