"""Mixing sources to target weights by iterative proportional fitting.

Documents are counted in cells of source, language and topic. Each sweep scales
the cells so that the tokens of every source match their target, then those of
every language, then those of every topic. What remains is one sampling
probability per cell; documents are drawn with it, independently of each other.

Everything is DataFrame operations; the fitting runs over the table of cells,
which does not grow with the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nordstat.llm.storage import stored

DIMENSIONS = ("source", "lang", "topic")

# Topics and the pattern that marks them; the first match wins.
TOPICS = (
    ("legal", r"(?i)\b(licen[cs]e|copyright|warranty)"),
    ("contact", r"\w@[\w-]+\.\w|\d[\d ()-]{7,}\d"),
    ("code", r"[{}=;]\n|https?://|</?\w+>"),
    ("tables", r"\|[^|\n]+\|"),
)


def topic_of(text: Column) -> Column:
    """The topic of a text; ``prose`` if no pattern matches, as for NULL."""
    found = F.lit("prose")
    for name, pattern in reversed(TOPICS):
        found = F.when(text.rlike(pattern), name).otherwise(found)
    return found


def describe(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``topic`` and ``tokens``: its words, at least 1."""
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumns({"topic": topic_of(body), "tokens": F.greatest(
        F.regexp_count(body, F.lit(r"\S+")), F.lit(1)).cast("long")})


def tempered_targets(cells: DataFrame, dimension: str, power: float) -> Column:
    """Target share of each value of ``dimension``: its present share raised to ``power``, rescaled to 1.

    A power below 1 gives rare values more weight than they have.
    """
    values = cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("__raised"))
    total = Window.partitionBy()
    return values.select(F.col(dimension).alias("__value"), (F.col("__raised") / F.sum("__raised").over(total)).alias("__share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], keep: float, sweeps: int = 12) -> DataFrame:
    """Sampling probability of each cell.

    ``cells`` has the dimensions and ``tokens``; ``targets`` gives, for each
    dimension, ``__value`` and ``__share`` of the sampled tokens, which are to
    be ``keep`` of all. No document can be drawn more than once, so a cell that
    would need more than it has is taken whole and the others of its source,
    language or topic make up for it in the next sweep. A value without a
    target is not sampled; NULL is a value.
    """
    goals = cells
    for dimension, shares in targets.items():
        goals = (goals.join(shares, F.col(dimension).eqNullSafe(F.col("__value")), "left")
                 .withColumn(f"__goal_{dimension}", F.coalesce("__share", F.lit(0.0))).drop("__value", "__share"))
    budget = F.sum("tokens").over(Window.partitionBy()) * keep
    fitted = stored(goals.withColumn("__budget", budget).withColumn("probability", F.lit(float(keep))), "cells")
    for sweep in range(sweeps):
        for dimension in targets:
            drawn = F.sum(F.col("tokens") * F.col("probability")).over(Window.partitionBy(dimension))
            factor = F.when(drawn > 0, F.col(f"__goal_{dimension}") * F.col("__budget") / drawn).otherwise(0.0)
            fitted = fitted.withColumn("probability", F.least(F.col("probability") * factor, F.lit(1.0)))
        if sweep % 4 == 3:
            fitted = stored(fitted, "cells")
    return fitted.select(*targets, "probability")


def mix(described: DataFrame, keep: float = 0.5, power: float = 0.7, targets: dict[str, DataFrame] | None = None,
        seed: int = 0) -> DataFrame:
    """Add ``probability`` and ``sampled`` to documents with the columns of ``describe``.

    Without ``targets`` all three dimensions are tempered by ``power``. The draw
    depends on the document's id, text length and ``seed`` alone, so it is the
    same in every run and for repeated rows.
    """
    cells = stored(described.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")), "cells")
    targets = targets or {d: tempered_targets(cells, d, power) for d in DIMENSIONS}
    fitted = rake(cells, targets, keep).select(
        *[F.col(d).alias(f"__{d}") for d in targets], F.col("probability").alias("__probability"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "tokens"), 11) / F.lit(float(2 ** 53))
    # The cells are few, so adaptive execution broadcasts them once it has measured them.
    return (described.join(fitted, [F.col(d).eqNullSafe(F.col(f"__{d}")) for d in targets], "left")
            .withColumn("probability", F.coalesce("__probability", F.lit(0.0)))
            .withColumn("sampled", draw < F.col("probability"))
            .drop("__probability", *[f"__{d}" for d in targets]))
