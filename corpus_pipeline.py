"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, root) and returns a DataFrame. It works on all documents that the stage before kept, and its
decisions take effect: rejected, duplicate and contaminated documents leave, personal data is replaced. All but the last stage
return the columns of ``documents``; the last returns the token ids of each piece of each document and where they lie in the
packed sequences. A NULL text counts as empty and fails the quality rules. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.llm import decontaminate, packing, pii, quality, simhash
from fleetlake.llm.texts import stored, table


def reject_repetitive(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates: three-word shingles, at most three differing bits."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the ``benchmark`` table."""
    return decontaminate.drop_leaks(docs, table(spark, root, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return pii.redact(docs, pii.train_span_model(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every piece of every document, and where they lie in sequences of 2,048 tokens."""
    return packing.pack(packing.token_pieces(docs, packing.word_tokenizer(), keep_ids=True))


STAGES = [
    ("quality rules", reject_repetitive),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table, each one's result written to the shared folder and read by the next."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
