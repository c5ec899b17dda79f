"""Each operator applied to the whole ``documents`` table of a folder.

Every function takes the session and the folder that holds the tables, and
returns one row per document, piece or sequence.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordstat.llm import (language_id, lexical_search, mixing, packing, page_archive, phrases, quality_rules, sharding,
                          simhash, token_output, toxicity, winnowing)
from nordstat.llm.numbering import number_rows
from nordstat.llm.storage import shared_folder, stored
from nordstat.llm.token_counts import count_tokens
from nordstat.sources.tables import read_table

TOXIC_CHAIN = ["quality", "toxic"]


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and tokens of every document, to plan a training budget before anything is tokenized for good."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The counts of every document, the base test and the verdict of the weighted rules."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    judged = quality_rules.judge(quality_rules.add_counts(docs).drop("text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *quality_rules.COUNTS, failed.alias("base_failed"),
                         (~failed & F.col("kept")).alias("kept"), "quality")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    docs = read_table(spark, folder, "documents")
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), capacity=2048)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard (0 to 7) and slot of every document, and its shard once a ninth one is added."""
    docs = read_table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    tree = sharding.even_tree(8)
    placed = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                         F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = sharding.assign_shards(placed, tree, "doc_id")
    placed = sharding.assign_shards(placed, sharding.with_new_region(tree, 8), "doc_id", "grown_shard")
    numbered = number_rows(stored(placed, "shards"), ["shard"], ["doc_id", "text_crc32"], "slot")
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The cell, sampling probability and draw of every document."""
    docs = mixing.describe(read_table(spark, folder, "documents").select("doc_id", "text", "source", "lang")).drop("text")
    return mixing.mix(stored(docs, "described"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies it belongs to."""
    docs = read_table(spark, folder, "documents")
    found = simhash.group_near_duplicates(docs, shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probabilities of all categories and the verdict for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return judge_toxicity(docs, folder).drop("text")


def judge_toxicity(docs: DataFrame, folder: str) -> DataFrame:
    """Add the probabilities and ``is_toxic``, by a chain fitted on labelled documents of the folder."""
    spark = docs.sparkSession
    # The sample is bounded, so it is broadcast and no text is shuffled.
    labels = toxicity.sample_labels(read_table(spark, folder, "labels").select("doc_id", *TOXIC_CHAIN), TOXIC_CHAIN)
    labelled = read_table(spark, folder, "documents").select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    chain = toxicity.fit_chain(labelled, TOXIC_CHAIN)
    return toxicity.score(docs, chain).withColumn("is_toxic", F.col("p_toxic") >= chain["toxic"].threshold)


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed binary sequences of 2048 token ids."""
    docs = read_table(spark, folder, "documents")
    return token_output.write_sequences(docs, tokenizer_file("word_bpe_49k.json"), capacity=2048)


def edit_resistance(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each fingerprint survives when half of the text is replaced by the next document's."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = winnowing.with_next(docs, "doc_id", lambda rows: winnowing.select_hashes(rows, "text", "selected"))
    size = F.char_length("text").cast("int")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring(F.col("next.text"), F.lit(1), half))
    changed = winnowing.select_hashes(pairs.select(
        "doc_id", size.cast("long").alias("n_chars"), edited.alias("edited"), "selected",
        F.col("next.selected").alias("next_selected")), "edited", "edited_selected")
    return changed.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        winnowing.as_text(F.col("selected")).alias("fingerprint"),
        winnowing.as_text(F.col("edited_selected")).alias("edited_fingerprint"),
        winnowing.likeness(F.col("selected"), F.col("edited_selected")).alias("near_edited"),
        winnowing.likeness(F.col("selected"), F.col("next_selected")).alias("near_next"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from learning."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    profiles = language_id.learn_profiles(docs.where(~F.col("held_out")))
    return language_id.identify(docs.select("doc_id", "held_out", "text"), profiles).drop("text")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Size, digest and record type of every page, read back from web archives that all pages were written to."""
    path = f"{shared_folder(spark)}/pages-{uuid.uuid4().hex}"
    page_archive.archive_pages(read_table(spark, folder, "pages"), path)
    return page_archive.read_pages(spark, path)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together more often than chance."""
    return phrases.mine_collocations(read_table(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each benchmark item best, to find where a test set may have leaked into the corpus."""
    return lexical_search.search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
