"""Training-data operators against brute force, exact round trips and held-out labels."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from nordstat.llm import (language_id, mixing, packing, quality_rules, queries, sharding, simhash, token_counts,
                          token_output, toxicity, winnowing)
from nordstat.llm.tokens import WordEncoder
from tests.conftest import data_dir

# Texts made up for the tests: NULL, empty, blank, copies, odd white space, other scripts, one very long.
TEXTS = [None, "", " \t\n", "one", "two words", "A a b \x1c c", "the same text twice " * 30, "the same text twice " * 30,
         "Ωμέγα ΣΑΣ İstanbul <|endoftext|> it's 1234", "x" * 5000, "été ... !?.\r\nnew\x0bline",
         " ".join(f"w{i % 700}" for i in range(9000)), "#$% |a| <b>\n#$% |a| <b>\n"]
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, [None, "en", "de"][i % 3], None if i == 4 else f"s{i % 2}", "kept as is") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, extra string").repartition(3)


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _ids(text):
    tokenizer = Tokenizer.from_file(_file("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")


def test_word_by_word_ids_equal_whole_text_ids():
    for limit in (0, 5, 100_000):
        texts = [*TEXTS, "Plain words, naïve ÉTÉ $$$ end... don't a's' «no». e\u0301,\u0301 ", "same words, naïve end..."]
        got = list(WordEncoder(_file("word_bpe_49k.json"), limit).encode(pa.array(texts), together=3))
        assert got == [_ids(text).tobytes() for text in texts]


def test_token_counts_equal_a_separate_search(docs):
    scores = token_counts.read_scores(_file("byte_bpe_50k.tiktoken"))

    def best(word):
        table = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            table.append(max(((table[k][0] + scores[word[k:end]], -table[k][1] - 1) for k in range(end)
                              if word[k:end] in scores), key=lambda x: x[0]))
            table[-1] = (table[-1][0], -table[-1][1])
        return table[-1][1]

    got = {r["doc_id"]: r for r in token_counts.count_tokens(docs, _file("byte_bpe_50k.tiktoken")).collect()}
    assert len(got) == len(TEXTS) and got[0]["n_tokens"] == got[1]["n_tokens"] == 0
    for i in (3, 4, 5, 8, 10, 12):
        words = token_counts.regex.findall(token_counts.PRE_TOKENS, TEXTS[i])
        assert got[i]["n_words"] == len(words)
        assert got[i]["n_tokens"] == sum(best(word.encode()) for word in words)


def test_quality_counts(docs):
    got = {r["doc_id"]: r for r in quality_rules.add_counts(docs).collect()}
    for i, text in enumerate(TEXTS):
        words, lines = WORDS.findall(text or ""), [x for x in (text or "").split("\n") if WORDS.search(x)]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {k + j for k, window in enumerate(windows) if often[window] > 1 for j in range(3)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
                    len(repeated))
        assert tuple(got[i][c] for c in quality_rules.COUNTS) == expected, i
        assert got[i]["extra"] == "kept as is"


def test_quality_verdicts_follow_held_out_labels(spark):
    judged = queries.quality_verdicts(spark, data_dir("sf0.01")).withColumnRenamed("quality", "posterior")
    labels = spark.read.parquet(os.path.join(data_dir("sf0.01"), "labels.parquet"))
    rows = judged.join(labels, "doc_id").where("NOT base_failed").collect()
    assert sum(r["kept"] == bool(r["quality"]) for r in rows) >= 0.97 * len(rows)


def test_packing_places_every_piece_once(docs):
    capacity = 256
    rows = packing.pack_documents(docs, _file("word_bpe_49k.json"), capacity).collect()
    sequences = {}
    for i, text in enumerate(TEXTS):
        ids, own = _ids(text), sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [(r["start"], r["length"], r["ids_crc32"]) for r in own] == [
            (at, len(ids[at:at + capacity]), zlib.crc32(ids[at:at + capacity].tobytes())) for at in range(0, len(ids), capacity)]
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(places)])]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= capacity


def test_packing_wastes_little():
    rng = np.random.default_rng(7)
    for lengths in (rng.integers(1, 2049, 50_000), np.minimum(2048, rng.lognormal(6, 1, 50_000).astype(int) + 1)):
        plan = packing.PackingPlan(dict(Counter(lengths.tolist())), 2048)
        assert plan.sequences <= 1.01 * lengths.sum() / 2048 + 1
    with pytest.raises(ValueError):
        packing.PackingPlan({3000: 1}, 2048)


def test_shards_move_only_into_the_new_one(spark):
    tree = sharding.even_tree(8)
    rows = spark.range(20_000).union(spark.range(1).select(F.lit(None).cast("long")))
    placed = sharding.assign_shards(sharding.assign_shards(rows, tree, "id"), sharding.with_new_region(tree, 8), "id", "grown").collect()
    assert all(r["grown"] in (r["shard"], 8) for r in placed)
    assert all(abs(n - 2500) < 300 for n in Counter(r["shard"] for r in placed).values())
    assert abs(sum(r["grown"] == 8 for r in placed) - 20_000 / 9) < 300


def test_changed_weight_stays_within_its_subtree(spark):
    tree = sharding.even_tree(8)
    heavier = {**tree, "region-0": {**tree["region-0"], "rack-0": {0: 1.5, 1: 0.5}}}
    rows = sharding.assign_shards(sharding.assign_shards(spark.range(5000), tree, "id"), heavier, "id", "after").collect()
    moved = {(r["shard"], r["after"]) for r in rows if r["shard"] != r["after"]}
    assert moved == {(1, 0)}


def test_slots_are_gapless(spark):
    rows = queries.document_shards(spark, data_dir("odd")).collect()
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_mix_meets_reachable_targets(spark):
    cells = [("a", "en", 800), ("a", "de", 100), ("b", "en", 60), (None, "de", 40)]
    docs = spark.createDataFrame([(i * 1000 + k, source, lang, "prose", 10) for i, (source, lang, n) in enumerate(cells) for k in range(n)],
                                 "doc_id long, source string, lang string, topic string, tokens long")
    mixed = mixing.mix(docs, keep=0.5).groupBy("lang").agg(F.sum(F.col("tokens") * F.col("probability")).alias("n")).collect()
    raised = {"en": 8600 ** 0.7, "de": 1400 ** 0.7}
    for r in mixed:
        assert r["n"] == pytest.approx(5000 * raised[r["lang"]] / sum(raised.values()), rel=0.02)
    assert mixing.mix(docs.limit(0)).count() == 0


def _fingerprint(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    found = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in found) > len(found))


def test_fingerprints_equal_a_separate_count():
    assert [simhash.simhash(text) for text in TEXTS] == [_fingerprint(text) for text in TEXTS]


@pytest.mark.parametrize("crowded", [256, 3])
def test_links_connect_what_brute_force_connects(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = np.random.default_rng(3)
    values = set()
    for _ in range(40):
        value = int(rng.integers(0, 2 ** 64, dtype=np.uint64))
        for _ in range(int(rng.integers(1, 12))):
            values.add(value)
            for bit in rng.integers(0, 64, int(rng.integers(1, 6))):
                value ^= 1 << int(bit)
    signed = sorted(np.array(sorted(values), dtype=np.uint64).view(np.int64).tolist())
    group = {v: v for v in signed}

    def root(v):
        while group[v] != v:
            v = group[v]
        return v

    for a, b in combinations(signed, 2):
        if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 3:
            low, high = sorted((root(a), root(b)))
            group[high] = low
    links = simhash.find_links(spark.createDataFrame([(v,) for v in signed], "simhash long"))
    got = {r["node"]: r["root"] for r in simhash.connected_groups(links).collect()}
    assert {v: got.get(v, v) for v in signed} == {v: root(v) for v in signed}


def test_near_duplicates_of_odd_texts(docs):
    got = {r["doc_id"]: r["component_id"] for r in simhash.group_near_duplicates(docs).collect()}
    assert len(got) == len(TEXTS) and got[0] == got[1] == got[2] == 0 and got[7] == 6


def test_one_row_stays_of_each_group_of_near_copies(spark):
    # Made up for the test: ids that repeat or are missing.
    first, second, third = (" ".join(f"{word}{i}" for i in range(60)) for word in ("red", "green", "blue"))
    rows = [(1, first), (1, first), (2, first), (2, second), (None, second), (None, third), (None, third)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert Counter((r["doc_id"], r["text"]) for r in kept) == Counter([(1, first), (2, second), (None, third)])


def test_toxicity_on_unseen_documents(spark):
    labels = spark.read.parquet(os.path.join(data_dir("sf0.1"), "labels.parquet"))
    rows = spark.read.parquet(os.path.join(data_dir("sf0.1"), "documents.parquet")).select("doc_id", "text").join(labels, "doc_id")
    chain = toxicity.fit_chain(rows.where("doc_id % 2 = 0"), ["quality", "toxic"])
    scored = toxicity.score(rows.where("doc_id % 2 = 1"), chain).select("toxic", (F.col("p_toxic") >= 0.5).alias("found")).collect()
    toxic, clean = [r["found"] for r in scored if r["toxic"]], [r["found"] for r in scored if not r["toxic"]]
    assert sum(toxic) >= 0.7 * len(toxic) and sum(clean) <= 0.005 * len(clean)
    assert len(chain["toxic"].earlier) == 1


def test_toxicity_is_found_in_every_language(spark):
    labels = spark.read.parquet(os.path.join(data_dir("sf0.1"), "labels.parquet"))
    rows = spark.read.parquet(os.path.join(data_dir("sf0.1"), "documents.parquet")).select("doc_id", "text", "lang").join(labels, "doc_id")
    chain = toxicity.fit_chain(rows.where("doc_id % 2 = 0"), ["quality", "toxic"])
    found = F.col("p_toxic") >= chain["toxic"].threshold
    shares = toxicity.score(rows.where("doc_id % 2 = 1"), chain).groupBy("lang", "toxic").agg(F.avg(found.cast("int")).alias("found")).collect()
    assert len(shares) == 8
    assert all(r["found"] >= 0.8 if r["toxic"] else r["found"] <= 0.005 for r in shares), shares


def test_threshold_leaves_unlabelled_documents_alone():
    p, label = np.array([0.01, 0.1, 0.3, 0.2, 0.9]), np.array([0, 0, 1, 1, 1])
    assert toxicity.safe_threshold(p, label) == pytest.approx(0.15)
    assert toxicity.safe_threshold(p, 1 - label) == 0.5 and toxicity.safe_threshold(p, 0 * label) == 1


def test_toxicity_of_odd_texts_and_without_labels(spark, docs):
    empty = spark.createDataFrame([], "text string, toxic int")
    chain = toxicity.fit_chain(empty, ["toxic"])
    scored = toxicity.score(docs, chain).collect()
    assert len(scored) == len(TEXTS) and all(0 <= r["p_toxic"] <= 1 for r in scored)
    assert not any(r["p_toxic"] >= chain["toxic"].threshold for r in scored)


def test_sequences_hold_every_id(docs):
    found = {}
    for r in token_output.write_sequences(docs, _file("word_bpe_49k.json"), capacity=512).collect():
        ids, positions = np.frombuffer(r["input_ids"], "<u4"), np.frombuffer(r["position_ids"], "<u4")
        assert r["segment_ends"][0] == 0 and r["segment_ends"][-1] == len(ids) == r["n_tokens"] <= 512
        for at, end, doc_id, start in zip(r["segment_ends"], r["segment_ends"][1:], r["doc_ids"], r["starts"]):
            assert (positions[at:end] == np.arange(end - at)).all()
            found.setdefault(doc_id, {})[start] = ids[at:end]
    for i, text in enumerate(TEXTS):
        assert (np.concatenate([found[i][start] for start in sorted(found[i])]) == _ids(text)).all()


def test_segment_tree_finds_the_tightest_sequence():
    rng = np.random.default_rng(1)
    tree, rooms = token_output.RoomTree(100), Counter()
    for _ in range(2000):
        room = int(rng.integers(0, 101))
        change = -1 if rooms[room] and rng.random() < 0.6 else 1
        rooms[room] += change
        tree.add(room, change)
        wanted = int(rng.integers(0, 101))
        assert tree.least_at_least(wanted) == min((r for r, n in rooms.items() if n and r >= wanted), default=None)


def test_winnowing_selects_rightmost_minima_and_keeps_the_guarantee(docs):
    k, window = 4, 8
    rows = winnowing.select_hashes(docs, "text", "found", k, window).select(
        "doc_id", winnowing.hashes(F.col("found")).alias("h"), winnowing.positions(F.col("found")).alias("p")).collect()
    got = {r["doc_id"]: list(zip(r["h"], r["p"])) for r in rows}
    assert got[0] == got[1] == got[2] == [] and len(got[3]) == 1 and got[6] == got[7]
    places = [p for _, p in got[11]]
    assert places == sorted(places) and max(np.diff(places)) <= window
    repeated = {p for _, p in got[6]}
    # The text repeats every four words, so equal minima tie and the rightmost of each window is taken.
    assert max(repeated) == max(p for p in range(117) if p % 4 == max(repeated) % 4)


def test_next_row_of_repeated_and_missing_keys(spark):
    keys = [k for k in range(40) for _ in range(3)] + [None] * 2
    rows = spark.createDataFrame([(k, f"text {i}") for i, k in enumerate(keys)], "id long, text string").repartition(3)
    found = winnowing.with_next(rows, "id", lambda x: x.withColumn("size", F.length("text")), rows_per_range=10).collect()
    ordered = sorted(keys, key=lambda k: -1 if k is None else k, reverse=True)
    assert Counter((r["id"], r["next"]["id"]) for r in found) == Counter(zip(ordered, ordered[1:] + ordered[:1]))
    assert {r["text"] for r in found} == {r["next"]["text"] for r in found} == {f"text {i}" for i in range(len(keys))}


def test_edit_resistance_of_a_table_delivered_twice(spark, tmp_path):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet"))
    docs.unionByName(docs).write.parquet(str(tmp_path / "documents.parquet"))
    found = Counter(r["doc_id"] for r in queries.edit_resistance(spark, str(tmp_path)).select("doc_id").collect())
    assert found == Counter({r["doc_id"]: 2 for r in docs.select("doc_id").collect()})


def test_languages_of_held_out_documents(spark, docs):
    found = queries.document_languages(spark, data_dir("sf0.1")).where("held_out")
    lang = spark.read.parquet(os.path.join(data_dir("sf0.1"), "documents.parquet")).select("doc_id", "lang")
    assert found.join(lang, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    odd = {r["doc_id"]: r for r in language_id.identify(docs, language_id.learn_profiles(docs)).collect()}
    assert odd[0]["lang_pred"] == odd[2]["lang_pred"] == "und" and odd[3]["lang_pred"] in ("en", "de")


OPERATORS = [lambda d: token_counts.count_tokens(d, _file("byte_bpe_50k.tiktoken")),
             lambda d: quality_rules.judge(quality_rules.add_counts(d)),
             lambda d: packing.pack_documents(d, _file("word_bpe_49k.json")),
             lambda d: sharding.assign_shards(d, sharding.even_tree(8), "doc_id"),
             lambda d: mixing.mix(mixing.describe(d)), simhash.group_near_duplicates,
             lambda d: token_output.write_sequences(d, _file("word_bpe_49k.json")),
             lambda d: winnowing.select_hashes(d, "text", "found"),
             lambda d: language_id.identify(d, language_id.learn_profiles(d))]


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_tables_and_clashing_columns(docs, operator):
    assert operator(docs.limit(0)).count() == 0
    clash = docs.withColumns({name: F.lit("x") for name in ("kept", "shard", "sequence_id", "simhash", "topic", "score", "found", "vote")})
    assert operator(clash.unionByName(clash)).count() > 0


def test_a_few_lost_labels_hardly_move_the_threshold():
    draw = np.random.default_rng(2)
    p = np.concatenate([draw.uniform(0, 0.1, 2000), draw.uniform(0.2, 1, 200)])
    label = np.repeat([0, 1], [2000, 200])
    lost = label.copy()
    lost[2000::20] = 0
    assert toxicity.safe_threshold(p, lost) == pytest.approx(toxicity.safe_threshold(p, label), abs=0.02)


def _plain_grams(text):
    """Every run of up to three characters, with one gap around and between words."""
    padded = f" {' '.join(''.join(c if c.isalpha() else ' ' for c in text.lower()).split())} "
    grams = [padded[at:at + n] for n in (1, 2, 3) for at in range(len(padded) - n + 1)] if padded.strip() else []
    return Counter(sum(ord(c) * (c != " ") << 21 * (len(g) - 1 - i) for i, c in enumerate(g)) for g in grams if g.strip())


@pytest.mark.parametrize("text", ["", " .. ", "a", "..a", "Ab, cé\n\nd", "ΑΣ ΣΑΣ İx ß", "one two  three 4 five"])
def test_grams_are_the_same_in_slices(text):
    for at_once in (1, 2, 3, 5, 1000):
        grams, counts = language_id.count_grams(text, at_once)
        assert dict(zip(grams.tolist(), counts.tolist())) == _plain_grams(text)


def test_long_words_have_the_counts_of_the_trie(monkeypatch):
    pieces = {b"a": -1.0, b"ab": -1.5, b"ba": -1.2, b"aba": -2.0, b"bb": -3.0}
    words = ["".join(np.random.default_rng(n).choice(list("abc"), n)) for n in range(1, 60)]
    want = [token_counts.ForwardTrie(pieces).count(word) for word in words]
    monkeypatch.setattr(token_counts, "LONG_WORD", 0)
    trie = token_counts.ForwardTrie(pieces)
    assert [trie.count(word) for word in words] == want and len(trie.score) == 1
