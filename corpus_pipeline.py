"""From raw documents to packed training sequences, one stored table per stage.

``STAGES`` lists the stages in order. Each takes the session, the documents that
the stage before it kept, and the folder of the tables, and returns documents
again; the last returns the place of every piece in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordstat.llm import mixing, packing, quality_rules, simhash
from nordstat.llm.queries import judge_toxicity, tokenizer_file
from nordstat.llm.storage import stored
from nordstat.sources.tables import read_table

# Share of all words that the source mix keeps. Sources can only come near their targets
# if the common ones are sampled; a larger share leaves less room for that.
MIXED_SHARE = 0.5


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the weighted quality rules find good."""
    return quality_rules.judge(quality_rules.add_counts(docs)).where("kept").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the classifier chain does not find toxic."""
    return judge_toxicity(docs, folder).where("NOT is_toxic").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep exactly one row, one with the least id, of each group of near copies.

    Ids may repeat or be missing, so rows are told apart by a number of their
    own; a row without an id is kept only if its whole group has none.
    """
    # Stored with the rows, as numbers given anew in a second reading could differ.
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    keyed = rows.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row").alias("key"), "text")
    groups = simhash.group_near_duplicates(keyed, "key", shingle_words=3, max_bits=3)
    copies = groups.where("key != component_id").select("key.__row")
    return rows.join(copies, "__row", "left_anti").select(docs.columns)


def balance_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents with ``MIXED_SHARE`` of all words, so that sources, languages and topics come near their target weights."""
    return mixing.mix(stored(mixing.describe(docs), "described"), keep=MIXED_SHARE).where("sampled").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), capacity=2048)


STAGES = [
    ("quality rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mix", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; each stage's result is stored and read back."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
