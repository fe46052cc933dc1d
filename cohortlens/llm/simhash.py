"""Group near-duplicate documents by the distance of their SimHash fingerprints.

A fingerprint has a bit set where more than half of the document's shingle hashes have it
set. Two fingerprints are linked if they differ in few bits. Cut into two blocks more than
that number of bits, linked fingerprints agree in at least two blocks, so each fingerprint
is compared only within the buckets that share a pair of its blocks.

Within a bucket the fingerprints are stored as bit planes: one long integer for each bit
position, one lane of it for each fingerprint. One pass over the planes counts the
differences to all lanes at once in carry-save counters, and ends as soon as every lane
has passed the radius. Lanes already reached drop out, so a dense cloud of near copies
takes few passes instead of a comparison of all pairs. Buckets beyond a stated size are
cut into tiles that meet pairwise, which bounds a task's memory without losing a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.columns import broadcast_if_small, packed, unpacked
from cohortlens.operators.components import connected_components

SHINGLE_WORDS = 4
RADIUS = 4
BITS = 64
MOST_IN_TILE = 50_000
_LANES = 4096
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text as a signed 64-bit integer; no words: zero."""
    import xxhash

    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    size = min(shingle_words, len(words))
    starts = [0, *ends[:len(words) - size].tolist()]
    stops = (ends[size - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, stops)], dtype=">u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash over runs of ``shingle_words`` words, as a 64-bit integer."""
    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of_texts(text)


def _planes(values: np.ndarray) -> list[int]:
    """One integer for each bit position, with a lane for each fingerprint."""
    bits = np.unpackbits(values.astype(">i8").view(np.uint8).reshape(-1, 8), axis=1)
    packed = np.packbits(bits.T, axis=1, bitorder="little")
    return [int.from_bytes(row.tobytes(), "little") for row in packed]


def _near(value: int, planes: list[int], lanes: int, radius: int) -> int:
    """The lanes, among those given, that differ from ``value`` in at most ``radius`` bits.

    ``counters`` hold each lane's spare differences in binary, one plane a digit, starting
    so that the count overflows when the radius is passed.
    """
    digits = radius.bit_length()
    spare = (1 << digits) - 1 - radius
    counters = [lanes if spare >> d & 1 else 0 for d in range(digits)]
    for position, plane in enumerate(planes):
        carry = (plane ^ -(value >> (BITS - 1 - position) & 1)) & lanes
        for d in range(digits):
            counters[d], carry = counters[d] ^ carry, counters[d] & carry
            if not carry:
                break
        lanes &= ~carry
        if not lanes:
            break
    return lanes


def _lane_numbers(lanes: int) -> np.ndarray:
    raw = np.frombuffer(lanes.to_bytes((lanes.bit_length() + 7) // 8, "little"), dtype=np.uint8)
    return np.flatnonzero(np.unpackbits(raw, bitorder="little"))


def bucket_links(values: np.ndarray, radius: int = RADIUS) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of a bucket that near steps can connect.

    Starting from each fingerprint not yet reached, the search looks only at lanes that
    are still free, so every fingerprint gets at most one link.
    """
    blocks = []
    for at in range(0, len(values), _LANES):
        part = values[at:at + _LANES]
        blocks.append([part, _planes(part), (1 << len(part)) - 1])
    links = []
    for number, (part, _, _) in enumerate(blocks):
        for lane, value in enumerate(part.tolist()):
            if not blocks[number][2] >> lane & 1:
                continue
            blocks[number][2] &= ~(1 << lane)
            reached = [value]
            while reached:
                current = reached.pop()
                for block in blocks[number:]:
                    if block[2] and (found := _near(current, block[1], block[2], radius)):
                        block[2] &= ~found
                        new = block[0][_lane_numbers(found)].tolist()
                        links += [(value, other) for other in new]
                        reached += new
    return links


def _links_of_partition(radius: int):
    """Links within each run of equal buckets; the last run waits for the next batch."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(buckets: np.ndarray, values: np.ndarray) -> pd.DataFrame:
            starts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
            ends = np.r_[starts[1:], len(buckets)]
            found = [link for a, b in zip(starts[ends - starts > 1], ends[ends - starts > 1])
                     for link in bucket_links(values[a:b], radius)]
            return pd.DataFrame(found, columns=["first", "second"], dtype="int64")

        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            if not len(batch):
                continue
            buckets, values = batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy()
            last = np.searchsorted(buckets != buckets[-1], False) if buckets[0] == buckets[-1] \
                else len(buckets) - int(np.argmax(buckets[::-1] != buckets[-1]))
            if last == 0 and waiting and waiting[-1][0][-1] == buckets[0]:
                waiting.append((buckets, values))
                continue
            ready = [*waiting, (buckets[:last], values[:last])]
            waiting = [(buckets[last:], values[last:])]
            if sum(len(b) for b, _ in ready):
                yield links(np.concatenate([b for b, _ in ready]),
                            np.concatenate([v for _, v in ready]))
        if waiting:
            yield links(np.concatenate([b for b, _ in waiting]),
                        np.concatenate([v for _, v in waiting]))

    return run


def fingerprint_links(fingerprints: DataFrame, radius: int = RADIUS,
                      most_in_tile: int = MOST_IN_TILE) -> DataFrame:
    """Links between the distinct values of ``fingerprint``, enough to connect each group."""
    edges = [BITS * i // (radius + 2) for i in range(radius + 3)]
    block = [F.shiftrightunsigned(F.shiftleft("fingerprint", a), BITS - (b - a))
             for a, b in zip(edges, edges[1:])]
    keys = [F.xxhash64(F.lit(i), F.lit(j), block[i], block[j])
            for i, j in combinations(range(radius + 2), 2)]
    members = fingerprints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    large = (members.groupBy("key").count().where(F.col("count") > most_in_tile)
             .select("key", F.ceil(F.col("count") * 2 / most_in_tile).alias("cuts")).checkpoint())
    own = F.pmod(F.xxhash64("fingerprint"), F.col("cuts"))
    tiled = (members.join(broadcast_if_small(large), "key", "left")
             .withColumn("cuts", F.coalesce("cuts", F.lit(1))).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
             .select("fingerprint", F.xxhash64("key", F.least("own", "other"),
                                               F.greatest("own", "other")).alias("bucket")))
    return (tiled.repartition("bucket").sortWithinPartitions("bucket")
            .mapInPandas(_links_of_partition(radius), "first long, second long"))


def fingerprint_groups(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """The group of each distinct fingerprint, given rows of (id, fingerprint).

    Returns ``fingerprint``, ``group`` (a fingerprint that stands for the group) and
    ``component_id``, the group's smallest id.
    """
    smallest = fingerprints.groupBy("fingerprint").agg(F.min("id").alias("least")).checkpoint()
    links = fingerprint_links(smallest.select("fingerprint"), radius).distinct().checkpoint()
    groups = connected_components(links, "first", "second")
    grouped = (smallest.join(groups, smallest["fingerprint"] == groups["node"], "left")
               .select("fingerprint", F.coalesce("component", "fingerprint").alias("group"), "least"))
    ids = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    return grouped.join(ids, "group").select("fingerprint", "group", "component_id")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The id, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    ``component_id`` is the smallest id that links can reach, the document's own included.
    Texts without words, null ones included, share the fingerprint zero. Repeated rows
    are kept; an empty table gives no rows.
    """
    marked = docs.select(F.col(id_column).alias("id"),
                         fingerprint(F.col(text_column), shingle_words).alias("fingerprint"))
    marked = marked.checkpoint()
    return marked.join(fingerprint_groups(marked, radius), "fingerprint").select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The documents with only one of each near-duplicate group, that with the smallest id.

    Of rows with equal ids one stays, and a missing id comes last. Texts without words, null
    ones included, are one group. An empty table gives no rows.
    """
    copy = F.xxhash64(F.coalesce(F.col(text_column), F.lit("")))
    marked = docs.select(F.col(id_column).alias("id"), copy.alias("copy"),
                         fingerprint(F.col(text_column), shingle_words).alias("fingerprint"))
    marked = marked.groupBy("id", "copy").agg(F.first("fingerprint").alias("fingerprint"),
                                              F.count("*").alias("rows")).checkpoint()
    groups = fingerprint_groups(marked, radius).select("fingerprint", "group")
    first = F.min(F.struct(F.col("id").isNull(), "id", "copy"))
    kept = marked.join(groups, "fingerprint").groupBy("group").agg(first.alias("kept")) \
        .select("kept.id", "kept.copy").checkpoint()

    def same(rows: DataFrame) -> Column:
        own = F.xxhash64(F.coalesce(docs[text_column], F.lit("")))
        return docs[id_column].eqNullSafe(rows["id"]) & (own == rows["copy"])

    # Only ids and hashes decide. The texts stay where they are unless the lists are large.
    matched = marked["id"].eqNullSafe(kept["id"]) & (marked["copy"] == kept["copy"])
    several = marked.join(kept, matched, "left_semi").where("rows > 1").select("id", "copy").checkpoint()
    gone = marked.join(kept, matched, "left_anti").select("id", "copy").unionByName(several).checkpoint()
    found = docs.join(broadcast_if_small(gone, 1_000_000), same(gone), "left_anti")
    if several.isEmpty():
        return found
    repeated = packed(docs.join(broadcast_if_small(several), same(several), "left_semi"),
                      id=F.col(id_column), copy=copy).dropDuplicates(["id", "copy"])
    return found.unionByName(unpacked(repeated))
