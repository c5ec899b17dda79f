"""Quality filtering by weak supervision.

Each rule looks at counts of a text and votes good (1), bad (-1) or abstains
(0). No rule decides alone: expectation-maximisation estimates from the
agreement of all votes how often each rule is right, on good and on bad
documents apart, and how common good documents are. A document is kept if its
posterior probability of being good is high enough. Most rules know one defect
only, so their silence about the others counts for little.

Everything is built-in column functions. The estimation runs over the number of
documents per pattern of votes, at most 3 ** rules rows whatever the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nordstat.llm.storage import stored
from nordstat.operators.payloads import pin

WHITE_SPACE = " \t\n\x0b\f\r"
RULES = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def add_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules look at; a NULL text has none of anything.

    ``n_words``; ``word_chars``, their characters; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words inside three-word windows found at least twice;
    ``n_lines``, lines with a word; ``n_capitals``; ``n_letters``;
    ``n_distinct``, distinct words.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    kept = docs.drop(*COUNTS, "n_lines", "n_capitals", "n_letters", "n_distinct")
    worded = pin(kept.withColumn("__words", words_of(body))
                 .withColumn("__lines", F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))),
                 "__words", "__lines")
    word, n = F.col("__words"), F.size("__words")
    windows = F.when(n >= 3, F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(
        F.get(word, i), F.get(word, i + 1), F.get(word, i + 2)))).otherwise(F.array().cast("array<long>"))
    hashed = pin(worded.withColumn("__windows", windows), "__windows")
    # Equal windows become neighbours; most texts have none and skip the sort.
    at = F.sort_array(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ordered = pin(hashed.withColumn("__sorted", F.when(
        F.size(F.array_distinct("__windows")) < F.size("__windows"), at)), "__sorted")
    seen = F.col("__sorted")
    twice = F.filter(seen, lambda x, i: F.coalesce(x.h == F.get(seen, i - 1).h, F.lit(False))
                     | F.coalesce(x.h == F.get(seen, i + 1).h, F.lit(False)))
    covered = F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x.i, x.i + 1, x.i + 2))))
    return ordered.select(
        *kept.columns, n.cast("long").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.size(covered), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("__lines").cast("long").alias("n_lines"),
        F.regexp_count(body, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.length(F.regexp_replace(body, r"\P{L}+", "")).cast("long").alias("n_letters"),
        F.size(F.array_distinct("__words")).cast("long").alias("n_distinct"))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def votes() -> Column:
    """One vote per rule, from the columns of ``add_counts``. On fewer than five words all rules on shares abstain."""
    n = F.when(F.col("n_words") >= 5, F.col("n_words"))
    length, symbols = F.col("word_chars") / n, F.col("n_symbols") / n
    repeats, lines = F.col("n_repeat_words") / n, F.when(n > 0, F.col("n_dup_lines") / F.col("n_lines"))
    chars = F.when(F.col("n_words") >= 5, F.col("word_chars"))
    capitals, letters = F.col("n_capitals") / chars, F.col("n_letters") / chars
    return F.array(
        _vote(F.col("n_words") >= 100, F.col("n_words") < 3),
        _vote(length.between(3.5, 9), (length < 2.5) | (length > 12)),
        _vote(symbols < 0.02, symbols > 0.1),
        _vote(repeats < 0.2, repeats > 0.5),
        _vote(lines < 0.05, lines > 0.3),
        _vote(capitals < 0.1, capitals > 0.3),
        _vote(letters > 0.93, letters < 0.89),
        _vote(F.col("n_distinct") / n > 0.5, F.col("n_distinct") / n < 0.3))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda s, x: s + x)


def posterior(vote: Column, prior: Column, on_good: Column, on_bad: Column) -> Column:
    """Probability that a document is good, given its votes.

    ``on_good`` and ``on_bad`` hold how often each rule votes rightly on good
    and on bad documents; rules err independently of each other.
    """
    rates = F.arrays_zip(on_good.alias("good"), on_bad.alias("bad"))
    evidence = F.zip_with(vote, rates, lambda v, r: F.when(v == 1, F.log(r.good / (1 - r.bad)))
                          .when(v == -1, F.log((1 - r.good) / r.bad)).otherwise(0.0))
    return 1 / (1 + F.exp(-(F.log(prior / (1 - prior)) + _total(evidence))))


def estimate(voted: DataFrame, rules: int, sweeps: int = 40) -> tuple[float, list[float], list[float]]:
    """Share of good documents and each rule's accuracy on good and on bad ones.

    Expectation-maximisation over the number of documents per value of
    ``vote``. Accuracies on good documents stay between 0.97 and 0.985:
    rules are written to leave good documents alone, which keeps the two classes
    from changing places, but none is so sure that its bad vote could reject a
    document that all other rules like. Pseudo-documents keep rare rules away from certainty.
    """
    patterns = voted.groupBy("vote").agg(F.count("*").cast("double").alias("n"))
    table = patterns.agg(F.sort_array(F.collect_list(F.struct("vote", "n"))).alias("patterns"))

    def bounded(value: Column, low: float, high: float) -> Column:
        return F.least(F.greatest(value, F.lit(low)), F.lit(high))

    def step(model: Column, _) -> Column:
        scored = F.transform("patterns", lambda p: F.struct(p.vote.alias("vote"), (p.n * posterior(
            p.vote, model.prior, model.on_good, model.on_bad)).alias("good"), p.n.alias("n")))

        def good(j: int) -> Column:
            right = _total(F.transform(scored, lambda p: F.when(p.vote[j] == 1, p.good).otherwise(0.0)))
            cast = _total(F.transform(scored, lambda p: F.when(p.vote[j] != 0, p.good).otherwise(0.0)))
            return bounded((right + 9.7) / (cast + 10), 0.97, 0.985)

        def bad(j: int) -> Column:
            right = _total(F.transform(scored, lambda p: F.when(p.vote[j] == -1, p.n - p.good).otherwise(0.0)))
            cast = _total(F.transform(scored, lambda p: F.when(p.vote[j] != 0, p.n - p.good).otherwise(0.0)))
            return bounded((right + 5) / (cast + 10), 0.05, 0.99)

        share = (_total(F.transform(scored, lambda p: p.good)) + 8) / (_total(F.transform(scored, lambda p: p.n)) + 10)
        return F.struct(bounded(share, 0.05, 0.99).alias("prior"),
                        F.array(*map(good, range(rules))).alias("on_good"), F.array(*map(bad, range(rules))).alias("on_bad"))

    start = F.struct(F.lit(0.8).alias("prior"), F.array(*[F.lit(0.97)] * rules).alias("on_good"),
                     F.array(*[F.lit(0.5)] * rules).alias("on_bad"))
    model = table.select(F.aggregate(F.sequence(F.lit(1), F.lit(sweeps)), start, step).alias("m")).first()["m"]
    return model["prior"], list(model["on_good"]), list(model["on_bad"])


def judge(counted: DataFrame, least: float = 0.5) -> DataFrame:
    """Add ``quality``, the posterior probability of being good, and ``kept``.

    A text without a word is never kept.

    ``counted`` has the columns of ``add_counts``; it is stored once, then read
    for the estimation and for the result. Without rows the result is empty.
    """
    voted = stored(counted.withColumn("vote", votes()), "votes")
    prior, on_good, on_bad = estimate(voted, rules=RULES)
    quality = posterior(F.col("vote"), F.lit(prior), F.array(*map(F.lit, on_good)), F.array(*map(F.lit, on_bad)))
    return voted.withColumn("quality", quality).withColumn("kept", (F.col("quality") >= least) & (F.col("n_words") > 0)).drop("vote")
