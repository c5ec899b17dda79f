"""Toxicity by a chain of linear classifiers.

The categories are predicted one after the other. Each model sees the words of
a text, the word starts that are frequent in it, and the probabilities of the
categories before it. For training, those probabilities come from models that
were fitted without the document's fold, so a later model learns how far the
earlier ones can be trusted on unseen text. The same probabilities give each
category the threshold from which a document counts as a case of it.

Word starts find inflected and compound words, each of which is too rare to be
learned whole. Clean texts have such starts now and then, so what counts is
their share of a text's words.

The models are small: a category's features are those whose share of documents
differs most between its two classes. They are fitted on a bounded sample of
labelled documents and applied to whole texts with column functions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nordstat.operators.payloads import pin

START_LETTERS = 5
# A start is frequent at level k if k words, and k times this share of a text's distinct words, begin with it.
START_SHARE, START_LEVELS = 0.005, (1, 2, 3)


@dataclass(frozen=True)
class LinearModel:
    """Logistic regression on the presence of some words and word starts and on earlier probabilities."""

    intercept: float
    words: dict[int, float]  # by the 64-bit hash of the word, or of the start and its level
    earlier: list[float]
    threshold: float  # least probability of a case


@dataclass(frozen=True)
class Documents:
    """The sampled documents as sparse rows: word hashes, and where each document's begin and end."""

    words: np.ndarray
    ends: np.ndarray

    def presence(self, chosen: np.ndarray) -> np.ndarray:
        """Documents by ``chosen`` words (sorted): 1 where the document has the word."""
        table = np.zeros((len(self.ends), len(chosen)))
        if len(chosen):
            at = np.minimum(np.searchsorted(chosen, self.words), len(chosen) - 1)
            hit = np.flatnonzero(chosen[at] == self.words)
            table[np.searchsorted(self.ends, hit, side="right"), at[hit]] = 1.0
        return table

    def telling_words(self, label: np.ndarray, rows: np.ndarray, most: int, least_z: float = 4.0) -> np.ndarray:
        """The words of ``rows`` whose document shares differ most between the classes, by a two-proportion z-score."""
        document = np.repeat(np.arange(len(self.ends)), np.diff(self.ends, prepend=0))
        used = rows[document]
        found, word = np.unique(self.words[used], return_inverse=True)
        yes = np.bincount(word, weights=label[document[used]], minlength=len(found))
        every = np.bincount(word, minlength=len(found))
        n, positive = max(rows.sum(), 1), max(label[rows].sum(), 1)
        negative, common = max(n - positive, 1), every / n
        z = (yes / positive - (every - yes) / negative) / np.sqrt(
            np.maximum(common * (1 - common), 1 / n) * (1 / positive + 1 / negative))
        best = np.lexsort((found, -np.abs(z)))[:most]
        return np.sort(found[best[(np.abs(z[best]) >= least_z) & (every[best] >= 5)]])


def fit_logistic(table: np.ndarray, label: np.ndarray, ridge: float = 1.0, steps: int = 12) -> np.ndarray:
    """Coefficients of a ridge-penalised logistic regression by Newton's method; the first is the intercept."""
    table = np.column_stack([np.ones(len(table)), table])
    penalty, weights = np.full(table.shape[1], ridge), np.zeros(table.shape[1])
    penalty[0] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(table @ weights, -30, 30)))
        spread = np.maximum(p * (1 - p), 1e-6)
        weights -= np.linalg.solve((table.T * spread) @ table + np.diag(penalty), table.T @ (p - label) + penalty * weights)
    return weights


def add_word_hashes(docs: DataFrame, name: str, text: str = "text") -> DataFrame:
    """Add ``name``: hashes of the distinct words of a whole text in lower case, and of its frequent word starts."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{M}]+"))
    worded = pin(docs.withColumn("__distinct", words), "__distinct")
    # Equal starts become neighbours, so n of them are there if one equals the one n - 1 places before it.
    starts = F.sort_array(F.transform(F.filter("__distinct", lambda w: F.char_length(w) >= START_LETTERS),
                                      lambda w: F.xxhash64(F.substring(w, 1, START_LETTERS))))
    begun = pin(worded.withColumn("__starts", starts), "__starts")

    def frequent(level: int) -> Column:
        before = F.greatest(F.lit(level), F.ceil(F.size("__distinct") * F.lit(level * START_SHARE)).cast("int")) - 1
        found = F.filter("__starts", lambda s, i: F.coalesce(s == F.get("__starts", i - before), F.lit(False)))
        return F.transform(F.array_distinct(found), lambda s: F.xxhash64(s, F.lit(level)))

    hashes = F.concat(F.transform("__distinct", lambda w: F.xxhash64(w)), *map(frequent, START_LEVELS))
    return pin(begun.withColumn(name, hashes).drop("__distinct", "__starts"), name)


def safe_threshold(p: np.ndarray, label: np.ndarray, most: float = 0.5, alarm_cost: float = 5.0) -> float:
    """The threshold, ``most`` at most, that finds most cases when each document found wrongly costs ``alarm_cost`` of them.

    ``p`` are probabilities from models that have not seen the document. Some
    cases always lack their label; they look like wrong finds, but so few among right
    ones don't outweigh these. The threshold lies halfway to the next document
    that it leaves out. Without a labelled case it is 1, so nothing is found.
    """
    if not label.any():
        return 1.0
    levels, place = np.unique(-p, return_inverse=True)
    worth = np.cumsum(np.bincount(place, weights=np.where(label == 1, 1.0, -alarm_cost)))
    best = int(np.argmax(worth))
    if worth[best] <= 0:
        return most
    left_out = -levels[best + 1] if best + 1 < len(levels) else 0.0
    return min(most, float(left_out - levels[best]) / 2)


def sample_labels(labels: DataFrame, categories: list[str], most_rows: int = 8000) -> DataFrame:
    """About ``most_rows`` rows at most whose labels are all known, chosen by a hash over all of them."""
    known = labels.where(" AND ".join(f"`{c}` IS NOT NULL" for c in categories))
    share = min(1.0, most_rows / max(known.count(), 1))
    return known.where(F.shiftrightunsigned(F.xxhash64(*labels.columns), 11) / F.lit(float(2 ** 53)) < share)


def fit_chain(labelled: DataFrame, categories: list[str], most_words: int = 200, folds: int = 3) -> dict[str, LinearModel]:
    """One model per category, in the order given.

    ``labelled`` has ``text`` and a 0/1 column per category for the documents of
    ``sample_labels``. Their word hashes, but no texts, reach Spark's driver. A
    category that never varies, or has no rows, is learned as a constant.
    """
    rows = add_word_hashes(labelled.select("text", *categories), "words").drop("text").toArrow().combine_chunks()
    words = rows["words"].combine_chunks()
    docs = Documents(words.flatten().to_numpy(zero_copy_only=False), np.asarray(words.offsets)[1:] - words.offsets[0].as_py()
                     if len(words) else np.empty(0, np.int64))
    fold = np.arange(len(docs.ends)) % folds
    earlier, models = np.empty((len(docs.ends), 0)), {}
    for category in categories:
        label = rows[category].to_numpy().astype(float)

        def fit(used: np.ndarray, threshold: float = 0.5) -> tuple[LinearModel, np.ndarray]:
            chosen = docs.telling_words(label, used, most_words)
            table = np.column_stack([docs.presence(chosen), earlier])
            weights = fit_logistic(table[used], label[used])
            model = LinearModel(float(weights[0]), dict(zip(chosen.tolist(), weights[1:len(chosen) + 1].tolist())),
                                weights[len(chosen) + 1:].tolist(), threshold)
            return model, 1 / (1 + np.exp(-np.clip(weights[0] + table @ weights[1:], -30, 30)))

        unseen = np.zeros(len(label))
        for k in range(folds):
            unseen[fold == k] = fit(fold != k)[1][fold == k]
        models[category] = fit(np.ones(len(label), dtype=bool), safe_threshold(unseen, label))[0]
        earlier = np.column_stack([earlier, unseen])
    return models


def _probability(model: LinearModel, earlier: list[Column]) -> Column:
    """The model as an expression over ``__words``; only words that the model knows are looked up."""
    total = F.lit(model.intercept)
    if model.words:
        names, weights = F.array(*map(F.lit, model.words)), F.array(*map(F.lit, model.words.values()))
        found = F.array_intersect("__words", names)
        total = total + F.aggregate(found, F.lit(0.0), lambda s, w: s + F.get(weights, (F.array_position(names, w) - 1).cast("int")))
    for weight, p in zip(model.earlier, earlier):
        total = total + F.lit(weight) * p
    return 1 / (1 + F.exp(-total))


def score(docs: DataFrame, chain: dict[str, LinearModel]) -> DataFrame:
    """Add ``p_<category>`` for every category of the chain, from the whole text alone."""
    names = [f"p_{category}" for category in chain]
    rows = add_word_hashes(docs.drop(*names), "__words")
    for at, (name, model) in enumerate(zip(names, chain.values())):
        rows = rows.withColumn(name, _probability(model, [F.col(x) for x in names[:at]]))
    return rows.drop("__words")
