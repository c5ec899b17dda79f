"""Ranked lexical search: the best documents for each of many queries.

A term adds ``weight * ((10**9 * tf) div (1000 * tf + 20 * m))`` to a document's
score, where ``m`` grows with the document's length. One pass over the documents
counts how many hold each query term, a second one searches them block by block:

1. A block's posting list of a term holds the impacts of its documents in order
   of their ids, with a sparse table that gives the greatest impact of any range.
2. Each query starts with one interval, the whole block. The sum of its terms'
   range maxima bounds the score of every document inside.
3. The most promising intervals go first: the document with the greatest single
   impact is scored exactly and splits its interval in two, each with a new bound.
   An interval whose bound can't reach the worst document kept is dropped.

A task keeps the best documents of its earlier blocks, so later ones need fewer steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nordstat.llm.words import separators, split_words

# Letters and digits of ASCII and everything beyond it make up terms.
TERMS = separators(bytes(code for code in range(128) if not chr(code).isalnum()))
QUERY_BYTES = 2_000_000
NO_ID = np.iinfo(np.int64).max
MERGE_PARTS = 64


class Queries(NamedTuple):
    """Ids of some queries, their distinct terms, and each query's terms from ``starts[i]`` to ``starts[i + 1]``."""

    ids: pa.Array
    terms: pa.Array
    term: np.ndarray
    starts: np.ndarray

    def pairs(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every term of each given query, the place in ``query`` it belongs to, and where each place begins."""
        size = self.starts[query + 1] - self.starts[query]
        first = np.cumsum(size) - size
        at = np.arange(size.sum()) + np.repeat(self.starts[query] - first, size)
        return self.term[at], np.repeat(np.arange(len(query)), size), first


class Best(NamedTuple):
    """Documents kept so far, sorted by query, falling score and id, and the worst one of every full query."""

    query: np.ndarray
    score: np.ndarray
    doc: np.ndarray
    least: np.ndarray
    last: np.ndarray

    @classmethod
    def of(cls, query: np.ndarray, score: np.ndarray, doc: np.ndarray, queries: int, k: int) -> Best:
        order = np.lexsort((doc, -score, query))
        query, score, doc = query[order], score[order], doc[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < k
        full = rank == k - 1
        least, last = np.ones(queries, dtype=np.int64), np.full(queries, NO_ID)
        least[query[full]], last[query[full]] = score[full], doc[full]
        return cls(query[kept], score[kept], doc[kept], least, last)


def read_queries(ids: pa.Array, texts: pa.Array) -> Queries:
    """Rows with the same id are one query with the terms of all their texts."""
    coded = ids.dictionary_encode(null_encoding="encode")
    number = coded.indices.to_numpy().astype(np.int64)
    known: dict[bytes, int] = {}
    held = [np.empty(0, dtype=np.int64)]
    for words in split_words(texts, TERMS):
        code = np.array([known.setdefault(term, len(known)) for term in words.distinct.to_pylist()], dtype=np.int64)
        held.append(number[words.row] * (1 << 32) + code[words.code])
    pairs = np.unique(np.concatenate(held))
    starts = np.searchsorted(pairs >> 32, np.arange(len(coded.dictionary) + 1))
    return Queries(coded.dictionary, pa.array(list(known), pa.binary()), pairs & (2 ** 32 - 1), starts)


def count_terms(texts: pa.Array, terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each query term in each text: term, row and occurrences, sorted; and the number of all terms of each text."""
    size, keys, counts = np.zeros(len(texts), dtype=np.int64), [], []
    for words in split_words(texts, TERMS):
        size += np.bincount(words.row, minlength=len(texts))
        term = pc.index_in(words.distinct, value_set=terms).fill_null(-1).to_numpy()[words.code].astype(np.int64)
        found, times = np.unique((term * len(texts) + words.row)[term >= 0], return_counts=True)
        keys.append(found)
        counts.append(times)
    # A long text comes in slices, so a term may have several counts for it.
    key, place = np.unique(np.concatenate([np.empty(0, dtype=np.int64), *keys]), return_inverse=True)
    times = np.bincount(place, np.concatenate([np.empty(0), *counts]), len(key)).astype(np.int64)
    return key // max(1, len(texts)), key % max(1, len(texts)), times, size


class Postings:
    """The impacts of a block's documents by term, with a sparse table for the greatest one of any range."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, docs: int):
        self.docs, self.key, self.impact = docs, term * docs + doc, impact
        levels = int(np.bincount(term).max(initial=1)).bit_length()
        table = [np.arange(len(term), dtype=np.int32)]
        for level in range(1, levels):
            left, right = table[-1].copy(), table[-1][1 << (level - 1):]
            near = left[:len(right)]
            left[:len(right)] = np.where(impact[right] > impact[near], right, near)
            table.append(left)
        self.table = np.stack(table)

    def find(self, term: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Where the posting of ``doc`` stands in the list of ``term``, or would stand."""
        return np.searchsorted(self.key, term * self.docs + doc)

    def greatest(self, start: np.ndarray, end: np.ndarray, of: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each interval, the sum of its terms' greatest impacts, and the document with the greatest of all."""
        held = np.flatnonzero(start < end)
        left, right = start[held], end[held]
        level = np.frexp(right - left)[1] - 1
        a, b = self.table[level, left], self.table[level, right - (1 << level)]
        most = np.where(self.impact[b] > self.impact[a], b, a)
        value = np.zeros(len(start), dtype=np.int64)
        value[held] = self.impact[most]
        leading = np.full(len(start), self.docs)
        leading[held] = np.where(value[held] == np.maximum.reduceat(value, first)[of[held]], self.key[most] % self.docs, self.docs)
        return np.add.reduceat(value, first), np.minimum.reduceat(leading, first)


def search_block(postings: Postings, ids: np.ndarray, queries: Queries, best: Best, k: int) -> Best:
    """``best`` after a block of documents with ascending ``ids``; scores must be above 0."""
    count = len(queries.ids)
    query = np.flatnonzero(np.diff(queries.starts))
    low, high = np.zeros(len(query), dtype=np.int64), np.full(len(query), len(ids))
    term, of, first = queries.pairs(query)
    bound, lead = postings.greatest(postings.find(term, 0), postings.find(term, len(ids)), of, first)
    while True:
        # At an equal score the lower id wins, and an interval's first id is its lowest.
        open_ = np.flatnonzero((bound > best.least[query]) | (bound == best.least[query])
                               & (ids[np.minimum(low, len(ids) - 1)] < best.last[query]))
        query, low, high, bound, lead = (x[open_] for x in (query, low, high, bound, lead))
        if not len(query):
            return best
        top = np.zeros(count, dtype=np.int64)
        np.maximum.at(top, query, bound)
        go = 2 * bound >= best.least[query] + top[query]
        now, start, end, doc = query[go], low[go], high[go], lead[go]
        term, of, first = queries.pairs(now)
        left, middle, right = (postings.find(term, x[of]) for x in (start, doc, end))
        hit = postings.find(term, doc[of] + 1) > middle
        score = np.add.reduceat(np.where(hit, postings.impact[np.minimum(middle, len(postings.impact) - 1)], 0), first)
        best = Best.of(np.concatenate([best.query, now]), np.concatenate([best.score, score]),
                       np.concatenate([best.doc, ids[doc]]), count, k)
        halves = [postings.greatest(left, middle, of, first), postings.greatest(middle + hit, right, of, first)]
        query, low, high = (np.concatenate(x) for x in ([query[~go], now, now], [low[~go], start, doc + 1], [high[~go], doc, end]))
        bound, lead = (np.concatenate([rest[~go], halves[0][n], halves[1][n]]) for n, rest in enumerate((bound, lead)))


def _search(docs: DataFrame, queries: Queries, k: int, key: str, query_key: str, query_type: str) -> DataFrame:
    """The best ``k`` documents that each task finds for the given queries."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last two places count the documents with a term, and all terms.
        holders = np.zeros(len(queries.terms) + 2, dtype=np.int64)
        for batch in batches:
            term, _, _, size = count_terms(batch["text"], queries.terms)
            holders += np.bincount(term, minlength=len(holders))
            holders[-2:] += (np.count_nonzero(size), size.sum())
        found = np.flatnonzero(holders)
        yield pa.RecordBatch.from_pydict({"term": found, "holders": holders[found]})

    texts = docs.select(F.col(key).cast("long").alias("key"), "text")
    holders = np.zeros(len(queries.terms) + 2, dtype=np.int64)
    for row in texts.select("text").mapInArrow(count, "term long, holders long").groupBy("term").agg(F.sum("holders")).collect():
        holders[row[0]] = row[1]
    with_terms, all_terms = int(holders[-2]), int(holders[-1])
    weight = np.floor(1000 * np.log((2 * with_terms + 2) / (2 * holders[:-2] + 1))).astype(np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, dtype=np.int64)
        best = Best.of(none, none, none, len(queries.ids), k)
        for batch in batches:
            ids = batch["key"].fill_null(NO_ID).to_numpy()
            order = np.argsort(ids, kind="stable")
            term, doc, times, size = count_terms(batch["text"].take(pa.array(order)), queries.terms)
            if len(term):
                length = 50 + 50 * size * with_terms // all_terms
                impact = weight[term] * (1_000_000_000 * times // (1000 * times + 20 * length[doc]))
                best = search_block(Postings(term, doc, impact, len(ids)), ids[order], queries, best, k)
        yield pa.RecordBatch.from_pydict({query_key: queries.ids.take(pa.array(best.query)), "doc": pa.array(
            best.doc, mask=best.doc == NO_ID), "score": best.score})

    return texts.mapInArrow(search, f"`{query_key}` {query_type}, doc long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 50, key: str = "doc_id", query_key: str = "item_id") -> DataFrame:
    """``query_key``, ``rank`` from 1, ``key`` and ``score`` of each query's ``k`` best documents.

    ``key`` is a whole number. Only scores above 0 count, so a query without a
    term, or with terms that no document holds, has no rows. Equal scores rank by
    ascending key, NULL last; documents that share a key are ranked one by one.
    Query rows with the same id, NULL included, are one query. Queries go through
    the documents in groups of about ``QUERY_BYTES`` bytes.
    """
    queries = queries.select(query_key, F.coalesce("text", F.lit("")).alias("text"))
    size = queries.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    groups = size // QUERY_BYTES + 1
    number = F.pmod(F.xxhash64(query_key), F.lit(groups))
    query_type = queries.schema[query_key].dataType.simpleString()
    found = None
    for group in range(groups):
        rows = queries.where(number == group).toArrow().combine_chunks()
        texts = [rows[name].combine_chunks() for name in (query_key, "text")]
        some = _search(docs, read_queries(*texts), k, key, query_key, query_type)
        found = some if found is None else found.unionByName(some)
    order = [F.desc("score"), F.asc_nulls_last("doc")]
    # Each part of a query's rows is cut to k before they come together.
    part = Window.partitionBy(query_key, F.pmod(F.xxhash64("doc"), F.lit(MERGE_PARTS))).orderBy(*order)
    few = found.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy(query_key).orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(query_key, "rank", F.col("doc").alias(key), "score")
