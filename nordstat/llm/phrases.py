"""Mining phrases whose words stand together more often than chance, by set-oriented relations.

An occurrence relation holds, for every text, the sorted positions of phrases of
one length with their ids. Its neighbours one position apart, matched by a merge of
the relation with itself, are the occurrences of phrases that are one word longer:

1. Count these longer phrases in groups and keep the frequent ones.
2. Write the relation of their occurrences alone, and go on from there.

The second step is a semi-join with the frequent phrases. Their number grows with the
corpus, so tasks get a sieve of fixed size instead: one bit per hashed id. What
slips through costs time only, since nothing that contains a rare phrase is counted
as frequent afterwards. Ids are 64-bit hashes: of language and word, then of two ids.

The id of a longer phrase and that of its first part give the id of its last part. A
count therefore carries only the leading bits of the first part's id: they pick a few
candidates among the frequent phrases, and the right one is that whose last part exists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nordstat.llm.storage import stored
from nordstat.llm.words import Words, separators, split_words

WORDS = separators(b" \t", b".,;:!?\n\x0b\x0c\r")
SIEVE_BITS = 27
LEADING_BITS = 24
MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
UNMIX = np.uint64(pow(int(MIX[1]), -1, 2 ** 64))
# Occurrences handled at once, unless one text has more.
PART_SIZE = 300_000
RELATION = "gaps array<tinyint>, ids array<long>"
RANK_PARTS = 64


def _language_words(batch: pa.RecordBatch) -> Iterator[tuple[Words, np.ndarray, pa.Array, pa.Array]]:
    """The words of a batch slice by slice, the code of each with its language, and both behind every code."""
    langs = batch["lang"].dictionary_encode()
    for words in split_words(batch["text"], WORDS):
        pair = words.code * np.int64(len(langs.dictionary)) + langs.indices.to_numpy()[words.row]
        coded = pa.array(pair).dictionary_encode()
        word, lang = np.divmod(coded.dictionary.to_numpy(), len(langs.dictionary))
        yield words, coded.indices.to_numpy(), langs.dictionary.take(pa.array(lang)), words.distinct.take(pa.array(word))


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of every word per language; a NULL word stands for all."""
    for batch in batches:
        for _, code, langs, words in _language_words(batch):
            if len(code):
                times = np.bincount(code)
                yield pa.RecordBatch.from_pydict({"lang": langs, "word": words.cast(pa.string()), "times": times})
                total = pa.table({"lang": langs, "times": times}).group_by("lang").aggregate([("times", "sum")])
                yield pa.RecordBatch.from_pydict({"lang": total["lang"].combine_chunks(), "word": pa.nulls(
                    len(total), pa.string()), "times": total["times_sum"].combine_chunks()})


def pair_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The id of the phrase that two overlapping or adjacent phrases make up."""
    mixed = left.view(np.uint64) * MIX[0] + right.view(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * MIX[1]
    return (mixed ^ (mixed >> np.uint64(29))).view(np.int64)


def last_part(pair: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The ``right`` for which ``pair_ids(left, right)`` is ``pair``."""
    mixed = pair.view(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(29)) ^ (mixed >> np.uint64(58))) * UNMIX
    return ((mixed ^ (mixed >> np.uint64(32))) - left.view(np.uint64) * MIX[0]).view(np.int64)


def _sieve(ids: DataFrame) -> np.ndarray:
    """A table of 2 ** SIEVE_BITS bits with the leading bits of every ``id`` marked."""
    place = F.shiftrightunsigned("id", 64 - SIEVE_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(31).cast("int"))
    marks = ids.groupBy(F.shiftright(place, 5).cast("int").alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    sieve = np.zeros(2 ** (SIEVE_BITS - 5), dtype=np.uint32)
    sieve[marks["at"].to_numpy()] = marks["bits"].to_numpy()
    return sieve


def _passes(sieve: np.ndarray, ids: np.ndarray) -> np.ndarray:
    place = ids.view(np.uint64) >> np.uint64(64 - SIEVE_BITS)
    return (sieve[place >> np.uint64(5)] >> (place & np.uint64(31)).astype(np.uint32)) & np.uint32(1) > 0


def _relation(position: np.ndarray, ids: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    """One row per text, up to each of ``ends``: the distance of every occurrence from the one before, and its id.

    Only a distance of 1 matters later on, so the others are cut to a byte.
    """
    gaps = np.minimum(np.diff(position, prepend=-2), 127).astype(np.int8)
    offsets = pa.array(np.concatenate([[0], np.unique(ends[ends > 0])]).astype(np.int32))
    return pa.RecordBatch.from_pydict({"gaps": pa.ListArray.from_arrays(offsets, pa.array(gaps)),
                                       "ids": pa.ListArray.from_arrays(offsets, pa.array(ids))})


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a relation in parts of bounded size."""
    for batch in batches:
        ends, start = np.cumsum(batch["ids"].value_lengths().to_numpy(), dtype=np.int64), 0
        while start < len(batch):
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + PART_SIZE, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def _neighbours(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences one position apart: positions and ids of the first, ids of the second; and how many each text has."""
    # The first gap of a text is at least 2, so no two texts are joined.
    position = np.cumsum(batch["gaps"].flatten().to_numpy(), dtype=np.int64)
    ids = batch["ids"].flatten().to_numpy()
    joined = np.flatnonzero(np.diff(position) == 1)
    sizes = np.concatenate([[0], np.cumsum(batch["ids"].value_lengths().to_numpy())])
    return position[joined], ids[joined], ids[joined + 1], np.searchsorted(joined, sizes[1:])


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of every phrase that is one word longer than those of the relation."""
    for batch in _parts(batches):
        _, left, right, _ = _neighbours(batch)
        if len(left):
            ids, first, times = np.unique(pair_ids(left, right), return_index=True, return_counts=True)
            leading = (left[first].view(np.uint64) >> np.uint64(64 - LEADING_BITS)).astype(np.int32)
            yield pa.RecordBatch.from_pydict({"id": ids, "leading": leading, "times": times})


def _add_last_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        right = last_part(batch["id"].to_numpy(), batch["left"].to_numpy())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(right)], [*batch.schema.names, "right"])


def _name_pairs(often: DataFrame, parts: DataFrame) -> DataFrame:
    """The frequent phrases with their text and the ids of both parts, which are one word shorter."""
    first = parts.select(F.shiftrightunsigned("id", 64 - LEADING_BITS).cast("int").alias("leading"),
                         F.col("id").alias("left"), "lang", "phrase")
    last = parts.select(F.col("id").alias("right"), F.substring_index("phrase", " ", -1).alias("word"))
    likely = often.join(first, "leading").select("id", "a", "left", "lang", "phrase")
    return likely.mapInArrow(_add_last_part, "id long, a long, left long, lang string, phrase string, right long").join(
        last, "right").select("id", "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), "a", "left", "right")


def _occurrences_of_words(texts: DataFrame, words: DataFrame) -> DataFrame:
    sieve = texts.sparkSession.sparkContext.broadcast(_sieve(words))

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, code, langs, names in _language_words(batch):
                seeds = {lang: xxhash.xxh64_intdigest(lang, 42) for lang in langs.unique().to_pylist()}
                ids = np.array([xxhash.xxh64_intdigest(word, seeds[lang]) for word, lang in zip(
                    names.to_pylist(), langs.to_pylist())], dtype=np.uint64).view(np.int64)
                kept = np.flatnonzero(_passes(sieve.value, ids)[code]) if len(code) else code
                if len(kept):
                    ends = np.searchsorted(words.row[kept], np.unique(words.row), side="right")
                    yield _relation(words.position[kept], ids[code[kept]], ends)

    return texts.mapInArrow(occurrences, RELATION)


def _occurrences_of_pairs(relation: DataFrame, sieve: Broadcast) -> DataFrame:
    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            position, left, right, ends = _neighbours(batch)
            ids = pair_ids(left, right)
            kept = np.flatnonzero(_passes(sieve.value, ids))
            if len(kept):
                yield _relation(position[kept], ids[kept], np.searchsorted(kept, ends))

    return relation.mapInArrow(occurrences, RELATION)


def frequent_phrases(docs: DataFrame, min_count: int = 100, max_words: int = 5) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``max_words`` words that occur ``min_count`` times, and the words of each language.

    The first table has ``lang``, ``phrase``, ``size`` in words, ``a``, its
    occurrences, and ``whole``: whether no longer phrase of the table that
    contains it occurs as often. The second has ``lang`` and ``n``.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counted = stored(texts.mapInArrow(count_words, "lang string, word string, times long").groupBy("lang", "word")
                     .agg(F.sum("times").alias("a")).where(f"a >= {min_count} OR word IS NULL"), "words")
    named = counted.where("word IS NOT NULL").select(F.xxhash64("lang", "word").alias("id"), "lang",
                                                     F.col("word").alias("phrase"), F.lit(1).alias("size"), "a")
    levels, inside = [named], []
    relation = stored(_occurrences_of_words(texts, named), "occurrences")
    for size in range(2, max_words + 1):
        often = stored(relation.mapInArrow(count_pairs, "id long, leading int, times long").groupBy("id")
                       .agg(F.max("leading").alias("leading"), F.sum("times").alias("a")).where(f"a >= {min_count}"), "pair-counts")
        named = stored(_name_pairs(often, levels[-1]), "phrases")
        inside.append(named.select(F.explode(F.array("left", "right")).alias("id"), "a"))
        levels.append(named.select("id", "lang", "phrase", F.lit(size).alias("size"), "a"))
        if size < max_words:
            sieve = docs.sparkSession.sparkContext.broadcast(_sieve(often))
            relation = stored(_occurrences_of_pairs(relation, sieve), "occurrences")
    found, longer = levels[0], None
    for level in levels[1:]:
        found = found.unionByName(level)
    for level in inside:
        longer = level if longer is None else longer.unionByName(level)
    if longer is not None:
        found = found.join(longer.distinct().withColumn("__inside", F.lit(True)), ["id", "a"], "left")
    whole = F.col("__inside").isNull() if longer is not None else F.lit(True)
    return found.select("lang", "phrase", "size", "a", whole.alias("whole")), counted.where("word IS NULL").select("lang", F.col("a").alias("n"))


def _exact(*factors: str) -> Column:
    """A product of whole numbers that may pass 64 bits."""
    product = F.lit(1).cast("decimal(38,0)")
    for factor in factors:
        product = (product * F.col(factor).cast("decimal(19,0)")).cast("decimal(38,0)")
    return product


def mine_collocations(docs: DataFrame, min_count: int = 100, max_words: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    Texts are cut into pieces at ``. , ; : ! ?`` and line ends, and into words at
    blanks; A-Z count as lower case. A phrase of 2 to ``max_words`` words that
    occurs ``a`` times, cut in two parts that occur ``l`` and ``r`` times, scores
    ``1000 * a * n div (l * r)``, ``n`` being all words of the language. Its
    lowest score counts, at the earliest cut if several are equal. A phrase that
    always stands inside one longer phrase of the table is left out. Equal scores
    rank by falling ``a``, then by the phrase's bytes. NULL as language is
    ``und``; a NULL or empty text has no words; repeated rows count again.
    """
    found, sizes = frequent_phrases(docs, min_count, max_words)
    found = stored(found, "frequent")
    counts = found.select("lang", "phrase", "a")
    cut = found.where("whole AND size > 1").select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    start = F.call_function("substring_index", F.col("phrase"), F.lit(" "), F.col("cut"))
    parts = cut.withColumns({"start": start, "rest": F.substring(F.col("phrase"), F.char_length(start) + 2, F.char_length("phrase"))})
    both = (parts.join(counts.select("lang", F.col("phrase").alias("start"), F.col("a").alias("l")), ["lang", "start"])
            .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
            .join(sizes, "lang").withColumns({"__above": _exact("a", "n") * 1000, "__below": _exact("l", "r")})
            .withColumn("score", F.expr("__above div __below")))
    scored = both.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least")).select(
        "lang", "phrase", "a", "least.l", "least.r", "n", "least.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Each part of a language's phrases is cut to ``top`` before they come together.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))).orderBy(*order)
    few = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
