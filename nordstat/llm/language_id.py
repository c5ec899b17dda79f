"""Language identification by rank-order profiles of character n-grams.

A language's profile is the list of its most frequent n-grams. A document is
ranked the same way and compared with each profile: every n-gram adds the
number of places by which its rank is off, or the full profile length if the
profile lacks it. The language with the least sum wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

NO_LANGUAGE = "und"
LONGEST_GRAM = 3
SLICE = 1_000_000  # characters whose n-grams are in memory at once
_CHAR_BITS = 21  # enough for any code point, so three fit one 64-bit number


def _slice_grams(points: np.ndarray, known: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams that end after the first ``known`` characters, and their counts."""
    single = points[known:]
    grams, longer = [single[single > 0]], points
    for n in range(2, LONGEST_GRAM + 1):
        longer = longer[:-1] << _CHAR_BITS | points[n - 1:]
        grams.append(longer[max(known - n + 1, 0):])
    return np.unique(np.concatenate(grams), return_counts=True)


def count_grams(text: str, at_once: int = SLICE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of 1 to 3 characters, as numbers, and their counts.

    Letters count in lower case; every run of other characters is one gap (0).
    Grams that are only a gap are left out. A long text is counted in slices of
    ``at_once`` characters, each of which sees the last two characters before it.
    """
    lower, points, found = text.lower(), np.zeros(1, np.int64), []
    for at in range(0, len(lower) + 1, at_once):
        part = lower[at:at + at_once]
        letters = part.translate(_ASCII_GAPS) if part.isascii() else "".join(c if c.isalpha() else " " for c in part)
        if at + at_once > len(lower):
            letters += " "
        new = np.frombuffer(letters.encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        new[new == 32] = 0
        new = new[(new > 0) | (np.concatenate([points[-1:], new[:-1]]) > 0)]
        known, points = len(points), np.concatenate([points, new])
        if len(new):
            found.append(_slice_grams(points, known))
        points = points[1 - LONGEST_GRAM:]
    if len(found) == 1:
        return found[0]
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    grams, place = np.unique(np.concatenate([grams for grams, _ in found]), return_inverse=True)
    counts = np.zeros(len(grams), np.int64)
    np.add.at(counts, place, np.concatenate([counts for _, counts in found]))
    return grams, counts


_ASCII_GAPS = {code: " " for code in range(128) if not chr(code).isalpha()}


def ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, ties by their number."""
    return grams[np.lexsort((grams, -counts))[:size]]


def learn_profiles(docs: DataFrame, size: int = 300) -> dict[str, list[int]]:
    """The profile of every language in ``lang``, counted over all texts given.

    Rows without a language or a letter teach nothing. What comes back is
    ``size`` numbers for each language.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Joined texts save calls; only so many are joined that a slice holds them.
            for (lang, _), texts in batch.groupby(["lang", batch["text"].str.len().cumsum() // SLICE])["text"]:
                grams, counts = count_grams(" ".join(texts))
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})

    found = (docs.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
             .mapInPandas(count, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in sorted(top.select("lang", "rank", "gram").collect()):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


class Profiles:
    """All profiles as one sorted table of n-grams by languages, for fast comparison."""

    def __init__(self, profiles: dict[str, list[int]], size: int = 300):
        self.size, self.langs = size, sorted(profiles)
        self.grams = np.unique(np.array([gram for found in profiles.values() for gram in found], dtype=np.int64))
        self.ranks = np.full((len(self.grams) + 1, len(self.langs)), -1, dtype=np.int64)
        for k, lang in enumerate(self.langs):
            self.ranks[np.searchsorted(self.grams, profiles[lang]), k] = np.arange(len(profiles[lang]))

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language with the least out-of-place distance and 1 minus its share of the greatest possible one."""
        own = ranked(*count_grams(text or ""), self.size)
        if not len(own) or not self.langs:
            return NO_LANGUAGE, 0.0
        at = np.searchsorted(self.grams, own)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != own] = len(self.grams)
        ranks = self.ranks[at]
        off = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(own))[:, None])).sum(axis=0)
        return self.langs[int(off.argmin())], 1.0 - float(off.min()) / (self.size * len(own))


def identify(docs: DataFrame, profiles: dict[str, list[int]], size: int = 300) -> DataFrame:
    """Add ``lang_pred`` and ``score`` from the whole text alone.

    A text that is NULL or has no letter gets ``und`` with score 0. Equal
    distances go to the language first in the alphabet.
    """
    table = Profiles(profiles, size)
    kept = docs.drop("lang_pred", "score")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [table.nearest(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])

    schema = StructType([*kept.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return kept.mapInArrow(predict, schema)
