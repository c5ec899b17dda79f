"""Near-duplicate detection by SimHash fingerprints and pivot distance tables.

Two fingerprints are linked if they differ in few bits, and documents that are
connected by links form one group. Links are found among distinct fingerprints:

1. The 64 bits are cut into blocks. Fingerprints that differ in at most
   ``max_bits`` bits agree in all but ``max_bits`` blocks, so a bucket is formed
   for every choice of agreeing blocks, and each link shows up in some bucket.
   Buckets that hold many fingerprints are cut again, with smaller blocks, which
   bounds their size by the number of bits left free.
2. Within a bucket, a pivot table holds each fingerprint's distances to fixed
   reference fingerprints. By the triangle inequality a pair whose distances to
   one reference differ by more than ``max_bits`` cannot be linked, so the
   largest coordinate difference discards pairs; the rest are verified bit by bit.
3. A bucket returns one link per fingerprint, to the least of its connected
   part, so a large group of near copies never becomes a list of all its pairs.
4. The connected groups of all links are found by repeated joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nordstat.llm.storage import stored

BITS = 64
# Blocks of the first and of the finer cut. The finer one leaves 3 * 4 = 12 bits free at
# a distance of 3, so none of its buckets holds more than 4096 fingerprints.
WIDE_BLOCKS, FINE_BLOCKS = 6, 16
CROWDED = 256
PIVOTS = np.array([xxhash.xxh64_intdigest(f"pivot {k}") for k in range(24)], dtype=np.uint64)


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """Fingerprint whose bit is 1 if it is set in over half of the shingles' hashes.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case. A text with fewer words than a shingle is one shingle; one without a
    word has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line, ends, at = b" ".join(words), [], -1
    for word in words:
        at += 1 + len(word)
        ends.append(at)
    last = ends[shingle_words - 1:] or ends[-1:]
    starts = [0, *[end + 1 for end in ends]]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[start:end], 42) for start, end in zip(starts, last)], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[at:at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, key: str, shingle_words: int = 3, text: str = "text") -> DataFrame:
    """``key`` and the 64 bits of the fingerprint as a long, for every row."""
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(x, shingle_words) for x in batch[text].to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_pydict({key: batch[key], "simhash": found.view(np.int64)})

    return docs.select(key, text).mapInArrow(prints, f"`{key}` {docs.schema[key].dataType.simpleString()}, simhash long")


def _masks(blocks: int, free: int) -> list[int]:
    """One mask for every choice of ``free`` blocks that may differ; it keeps the bits of the others."""
    cuts = [BITS * k // blocks for k in range(blocks + 1)]
    every = (1 << BITS) - 1
    return [every ^ sum((1 << cuts[k + 1]) - (1 << cuts[k]) for k in chosen)
            for chosen in combinations(range(blocks), free)]


def _buckets(masks: list[int]) -> Column:
    """The buckets of a fingerprint: number of the mask and the bits it keeps."""
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]
    return F.explode(F.array(*[F.struct(F.lit(k).alias("mask"), F.col("simhash").bitwiseAND(F.lit(mask)).alias("kept"))
                               for k, mask in enumerate(signed)]))


def _parts(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The least member of each member's connected part."""
    part = np.arange(size)
    while (part[left] != part[right]).any():
        least = np.minimum(part[left], part[right])
        np.minimum.at(part, left, least)
        np.minimum.at(part, right, least)
        part = part[part]
    return part


def links_in_buckets(bucket: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of each fingerprint to the least one of its part; rows must be sorted by bucket and fingerprint."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    left, right = [], []
    first = np.arange(len(prints))
    step = 1
    while len(first := first[first + step < len(prints)]) and len(first := first[bucket[first] == bucket[first + step]]):
        near = first[(np.abs(table[first] - table[first + step]) <= max_bits).all(axis=1)]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= max_bits]
        left.append(near)
        right.append(near + step)
        step += 1
    if not left:
        return prints[:0], prints[:0]
    part = _parts(len(prints), np.concatenate(left), np.concatenate(right))
    linked = np.flatnonzero(part != np.arange(len(prints)))
    return prints[linked], prints[part[linked]]


def find_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``max_bits`` bits of each other.

    ``prints`` holds distinct values in ``simhash`` and should be a stored table.
    """
    wide = prints.select("simhash", _buckets(_masks(WIDE_BLOCKS, max_bits)).alias("bucket"))
    sizes = wide.groupBy("bucket").count().where("count > 1")
    shared = wide.join(sizes, "bucket")
    crowded = shared.where(F.col("count") > CROWDED).select("simhash").distinct()
    fine = crowded.select("simhash", _buckets(_masks(FINE_BLOCKS, max_bits)).alias("bucket"))
    few = shared.where(F.col("count") <= CROWDED).select("simhash", "bucket")
    buckets = (few.select("simhash", F.xxhash64("bucket").alias("bucket"))
               .unionByName(fine.select("simhash", F.xxhash64(F.lit("fine"), "bucket").alias("bucket"))))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch])
            # The last bucket may go on in the next batch.
            cut = int(np.searchsorted(rows["bucket"].to_numpy(), rows["bucket"].iloc[-1]))
            rest = rows.iloc[cut:]
            if cut:
                yield linked(rows.iloc[:cut])
        if rest is not None:
            yield linked(rest)

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = links_in_buckets(rows["bucket"].to_numpy(), rows["simhash"].to_numpy().view(np.uint64), max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (buckets.repartition("bucket").sortWithinPartitions("bucket", "simhash")
            .mapInPandas(link, "a long, b long").distinct())


def connected_groups(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """``node`` and ``root``, the least node it is connected with, for every node that has a link.

    Each round ties every node's neighbours to the least of them, which halves
    the longest chain at least; a round ends in a stored table. Neighbour lists
    are never gathered: a hub costs a minimum and a join, which Spark can split.
    """
    links = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    for _ in range(max_rounds):
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        tied = (both.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
                .unionByName(least.select("node", F.col("least").alias("root"))).where("node != root").distinct())
        after = stored(tied, "links")
        # Done when every node has one link and no root has a link of its own.
        loose = after.groupBy("node").count().where("count > 1").select("node").unionByName(
            after.select("node").join(after.select(F.col("root").alias("node")), "node", "left_semi"))
        links = after
        if loose.isEmpty():
            return links
    raise RuntimeError(f"links still change after {max_rounds} rounds")


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``key``, ``simhash`` and ``component_id`` of every document.

    ``component_id`` is the least ``key`` that the document is connected with,
    itself included. Documents without a word share fingerprint 0. A NULL key
    is grouped like any other; a group of NULL keys alone has no id.
    """
    marked = stored(add_fingerprints(docs, key, shingle_words), "simhash")
    # Copies meet here before anything is shuffled, so a hot group is one row from now on.
    prints = stored(marked.groupBy("simhash").agg(F.min(key).alias("__least")), "simhash-distinct")
    groups = connected_groups(find_links(prints.select("simhash"), max_bits))
    rooted = prints.join(groups.withColumnRenamed("node", "simhash"), "simhash", "left").select(
        "simhash", "__least", F.coalesce("root", "simhash").alias("root"))
    named = rooted.groupBy("root").agg(F.min("__least").alias("component_id"))
    ids = rooted.join(named, "root").select("simhash", "component_id")
    return marked.join(ids, "simhash").select(key, "simhash", "component_id")
