"""Document fingerprints by winnowing.

Every run of ``k`` words is hashed; of every ``window`` successive hashes the
least is selected, the rightmost one if several are equal. A passage of at least
``window + k - 1`` words that two texts share therefore leaves a common hash in
both. Selected hashes keep the position of their first word.

A selection is one long per hash: the 31-bit hash in the high bits, and the
position counted down from the highest number in the low bits. The least long is
then the least hash and, among equals, the rightmost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nordstat.llm.quality_rules import words_of
from nordstat.operators.payloads import pin

_LAST = 2 ** 32 - 1


def select_hashes(docs: DataFrame, text: str, name: str, k: int = 4, window: int = 8) -> DataFrame:
    """Add ``name``: the selected hashes of ``text`` with their positions, in text order.

    A text with fewer than ``k`` words is one gram of all its words; one with
    fewer grams than a window is one window; a text without a word has none.
    """
    others = [c for c in docs.columns if c != name]
    worded = pin(docs.select(*others).withColumn("__hashes", F.transform(
        words_of(F.coalesce(F.col(text), F.lit(""))), lambda w: F.xxhash64(w))), "__hashes")
    words, n = F.col("__hashes"), F.size("__hashes")
    grams = F.transform(F.sequence(F.lit(0), F.greatest(n - k, F.lit(0))), lambda i: F.shiftleft(
        F.shiftrightunsigned(F.xxhash64(*[F.get(words, i + j) for j in range(k)]), 33), 32) + (F.lit(_LAST) - i))
    hashed = pin(worded.withColumn("__grams", F.when(n > 0, grams).otherwise(F.array().cast("array<long>"))), "__grams")
    count = F.size("__grams")
    least = F.transform(F.sequence(F.lit(1), F.greatest(count - window + 1, F.lit(1))),
                        lambda i: F.array_min(F.slice("__grams", i, window)))
    return hashed.select(*others, F.when(count > 0, F.array_distinct(least)).otherwise(F.col("__grams")).alias(name))


def hashes(selected: Column) -> Column:
    """The selected hashes without their positions."""
    return F.transform(selected, lambda x: F.shiftrightunsigned(x, 32))


def positions(selected: Column) -> Column:
    """The number of the first word of each selected hash, from 0."""
    return F.transform(selected, lambda x: F.lit(_LAST) - x.bitwiseAND(F.lit(_LAST)))


def as_text(selected: Column) -> Column:
    """The fingerprint as one string: hexadecimal hash, @ and position for each selection."""
    return F.array_join(F.transform(selected, lambda x: F.concat_ws(
        "@", F.lower(F.hex(F.shiftrightunsigned(x, 32))), (F.lit(_LAST) - x.bitwiseAND(F.lit(_LAST))).cast("string"))), " ")


def likeness(left: Column, right: Column) -> Column:
    """Share of hashes that two selections have in common, 0 to 1; two empty ones are alike."""
    a, b = F.array_distinct(hashes(left)), F.array_distinct(hashes(right))
    return F.when((F.size(left) == 0) & (F.size(right) == 0), 1.0).otherwise(
        2.0 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b)))


def with_next(rows: DataFrame, key: str, derive: Callable[[DataFrame], DataFrame], rows_per_range: int = 1000,
              most_ranges: int = 4096) -> DataFrame:
    """``derive(rows)`` with ``next``, a struct of its columns in the row with the next lower ``key``.

    The last row gets the first one's. Rows that share a key follow each other,
    in an order that their content gives, and rows without one come last.
    ``derive`` adds columns row by row. Keys are cut into ranges at approximate
    quantiles, so rows move once, before anything is derived, and no range holds
    more than its share and the rows of one key. Only the first row of each
    range crosses to another and is derived a second time.
    """
    ranges = max(1, min(most_ranges, rows.count() // rows_per_range))
    steps = [k / ranges for k in range(1, ranges)] or [0.5]
    cuts = rows.agg(F.percentile_approx(key, steps, 10_000).alias("c")).first()["c"] or []
    bounds = F.array(*[F.lit(c) for c in sorted(set(cuts))]).cast("array<long>")
    part = F.size(F.filter(bounds, lambda c: F.coalesce(F.col(key) <= c, F.lit(True))))
    content = F.xxhash64(*rows.columns)
    made = derive(rows.withColumns({"__part": part, "__content": content}).repartition("__part"))
    columns = [c for c in made.columns if c not in ("__part", "__content")]
    order = Window.partitionBy("__part").orderBy(F.desc(key), F.desc("__content"))
    inside = made.withColumn("next", F.lead(F.struct(*columns)).over(order))
    firsts = rows.groupBy(part.alias("__part")).agg(F.max(key).alias("__key"))
    follow = Window.orderBy("__part")
    # Which row comes after each range's last one: a number per range, so at most ``most_ranges`` rows.
    after = firsts.select(F.col("__part").alias("__of"), F.coalesce(
        F.lead("__key").over(follow), F.min_by("__key", "__part").over(Window.partitionBy())).alias("__key"))
    # One row per range, however many share its greatest key.
    first = (rows.join(F.broadcast(after), F.col(key).eqNullSafe(F.col("__key"))).groupBy("__of")
             .agg(F.max_by(F.struct(*rows.columns), content).alias("__row")))
    heads = derive(first.select("__of", "__row.*")).select("__of", F.struct(*columns).alias("__head"))
    joined = inside.join(heads, F.col("__part") == F.col("__of"), "left")
    return joined.select(*columns, F.coalesce("next", "__head").alias("next"))
