"""Collocations and ranked search against plain counting over the same rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from nordstat.llm import lexical_search, phrases, words

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, id string, score string"


@pytest.fixture(scope="module")
def docs():
    """Random texts made up for the tests, with NULL, empty, repeated and odd ones."""
    draw = random.Random(5)
    vocabulary = ["new", "York", "été", "ÉTÉ", "a\x00b", "c", "the", "\xa0", "Ω1", "x-y", "of"]
    texts = [None, "", " \t ", "...", "one"]
    for _ in range(120):
        parts = draw.choices(vocabulary, k=draw.randrange(1, 60)) + ["New york city hall"] * draw.randrange(3)
        texts.append("".join(word + draw.choice([" ", " ", " ", "\t", ", ", "\n", ".", "  "]) for word in parts))
    texts += texts[-9:] + ["the new York of " * 4000]
    ids = [None if i == 7 else 3 if i in (8, 9) else i * 2 for i in range(len(texts))]
    return [(i, text, [None, "en", "und", "de"][k % 4], "s", "clash", "clash") for k, (i, text) in enumerate(zip(ids, texts))]


def _brute_phrases(docs, least, longest, top):
    found, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in docs:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            said = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(said)
            for k in range(1, longest + 1):
                found[lang or "und"].update(tuple(said[i:i + k]) for i in range(len(said) - k + 1))
    result = []
    for lang, counts in found.items():
        often = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inner = {p[i:i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= often[p[i:i + k]]}
        rows = []
        for p in often.keys() - inner:
            score, k = min((1000 * often[p] * total[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -often[p], " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        result += [(lang, n + 1, p.decode(), -a, left, right, total[lang], -score) for n, (score, a, p, left, right) in enumerate(sorted(rows)[:top])]
    return sorted(result)


@pytest.mark.parametrize("least, longest, top", [(5, 5, 2000), (12, 3, 7)])
def test_collocations_equal_plain_counting(spark, docs, least, longest, top):
    got = phrases.mine_collocations(spark.createDataFrame(docs, SCHEMA).repartition(3), least, longest, top)
    assert sorted(map(tuple, got.collect())) == _brute_phrases(docs, least, longest, top)


def test_counts_alone_name_the_parts_of_a_phrase(spark, monkeypatch):
    draw = np.random.default_rng(2)
    left, right = draw.integers(-2 ** 63, 2 ** 63, (2, 1000))
    assert (phrases.last_part(phrases.pair_ids(left, right), left) == right).all()
    # With two leading bits most candidates are wrong ones.
    monkeypatch.setattr(phrases, "LEADING_BITS", 2)
    ids = draw.integers(-2 ** 63, 2 ** 63, 40)
    parts = spark.createDataFrame([(i, "en", f"w{k}") for k, i in enumerate(ids.tolist())], "id long, lang string, phrase string")
    pairs = phrases.pair_ids(ids[:-1], ids[1:])
    often = spark.createDataFrame([(p, (i % 2 ** 64) >> 62, 7) for p, i in zip(pairs.tolist(), ids.tolist())], "id long, leading int, a long")
    got = {tuple(r) for r in phrases._name_pairs(often, parts).collect()}
    assert got == {(p, "en", f"w{k} w{k + 1}", 7, *ids[k:k + 2].tolist()) for k, p in enumerate(pairs.tolist())}


def test_collocation_scores_pass_64_bits(spark):
    row = spark.createDataFrame([(9 * 10 ** 12, 10 ** 14)], "a long, n long")
    assert int(row.select(phrases._exact("a", "n") * 1000).first()[0]) == 9 * 10 ** 29


def test_no_collocations_without_documents(spark, docs):
    none = phrases.mine_collocations(spark.createDataFrame([], SCHEMA), 1)
    assert none.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"] and none.count() == 0


def _brute_search(docs, items, k):
    def terms(text):
        return Counter(x.translate(LOWER) for x in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or ""))

    bags = [terms(text) for _, text, *_ in docs]
    texts, total = sum(map(bool, bags)), sum(sum(bag.values()) for bag in bags)
    holders = Counter(term for bag in bags for term in bag)
    queries = defaultdict(set)
    for item, text, *_ in items:
        queries[item] |= set(terms(text))
    result = []
    for item, wanted in queries.items():
        scores = []
        for (doc, *_), bag in zip(docs, bags):
            m = 100 - 50 + (50 * sum(bag.values()) * texts) // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * texts + 2) / (2 * holders[t] + 1))) * ((10 ** 9 * bag[t]) // (1000 * bag[t] + 20 * m))
                        for t in wanted if t in bag)
            scores += [(-score, math.inf if doc is None else doc, doc)] if score else []
        result += [(item, n + 1, doc, -score) for n, (score, _, doc) in enumerate(sorted(scores, key=lambda x: x[:2])[:k])]
    return sorted(result, key=str)


@pytest.mark.parametrize("k, query_bytes", [(5, 2_000_000), (200, 40)])
def test_search_equals_scoring_every_document(spark, docs, monkeypatch, k, query_bytes):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", query_bytes)
    items = [(1, "new York, new YORK"), (2, None), (3, ""), (4, "nowhere"), (5, "été Ω1 of city"), (5, "hall"), (None, "c x y"), (6, docs[40][1])]
    table = spark.createDataFrame(docs, SCHEMA).repartition(3)
    got = lexical_search.search_documents(table, spark.createDataFrame(items, "item_id long, text string"), k)
    assert sorted(map(tuple, got.collect()), key=str) == _brute_search(docs, items, k)


def test_search_of_nothing(spark, docs):
    items = spark.createDataFrame([(1, "new")], "item_id long, text string")
    assert lexical_search.search_documents(spark.createDataFrame([], SCHEMA), items).count() == 0
    assert lexical_search.search_documents(spark.createDataFrame(docs, SCHEMA), items.limit(0)).count() == 0


def test_long_texts_are_cut_between_words():
    by = words.separators(b" ", b".")
    text = pa.array(["ab cd.ef gh. i" * 50, None, "x" * 400 + ". y", "", "z"])
    whole, cut = (list(words.split_words(text, by, limit)) for limit in (10_000, 30))
    assert len(cut) > 20

    def said(parts):
        return [(row, part.distinct[code].as_py()) for part in parts for row, code in zip(part.row.tolist(), part.code.tolist())]

    assert said(whole) == said(cut)
    assert sum((part.position[1:] - part.position[:-1] == 1).sum() for part in cut) == (whole[0].position[1:] - whole[0].position[:-1] == 1).sum()
