"""Token counts of whole texts from cached pre-token lengths.

A SentencePiece BPE model never merges over a word's start, so a text's count is the sum over its words. Words follow a
steep power law: the counts of frequent words are computed once and broadcast; each worker encodes and remembers the rest.
No word is shuffled on its way to its count.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.texts import table, texts

#: Words in the broadcast table: a few MB, whatever the corpus.
FREQUENT_WORDS = 50_000
#: Most frequent words that one task reports for that table, and words that it counts at a time.
TASK_WORDS, TASK_COUNTED = 5_000, 200_000
#: Words that a worker remembers besides, each of at most LONG_WORD characters.
CACHED_WORDS, LONG_WORD = 500_000, 64
MAX_TOKENS = 4096

_SPACED = re.compile(" +[^ ]*")


def pre_tokens(text: str) -> list[str]:
    """The words of a text as the model sees them: each with the spaces before it, less the one that starts every word."""
    text = text.replace("▁", " ")  # the model's own sign for a space
    words = text.split(" ")
    return words if "" not in words else [word[1:] for word in _SPACED.findall(" " + text)]


class WordLengths(dict):
    """Token counts by word: the frequent ones given, the others encoded when first asked for."""

    def __init__(self, model_path: str, frequent: dict[str, int]):
        super().__init__(frequent)
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.frequent = frequent

    def __missing__(self, word: str) -> int:
        n = len(self.model.encode(word)) if word else 1  # a lone space is a token, though the empty text has none
        if len(word) <= LONG_WORD:
            if len(self) >= CACHED_WORDS + len(self.frequent):
                self.clear()
                self.update(self.frequent)
            self[word] = n
        return n

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, pre_tokens(text))) if text else 0


_lengths: dict[tuple, WordLengths] = {}


def worker_lengths(model_path: str, frequent) -> WordLengths:
    """This worker's counts; they last over tasks while the broadcast table is the same."""
    key = (model_path, frequent.id if hasattr(frequent, "id") else id(frequent))
    if key not in _lengths:
        _lengths.clear()
        _lengths[key] = WordLengths(model_path, frequent.value)
    return _lengths[key]


def frequent_words(docs: DataFrame, text: str = "text", n: int = FREQUENT_WORDS) -> list[str]:
    """About the ``n`` most frequent words of all texts.

    Every task counts its own texts and reports its most frequent words only. A rare miscount costs speed, never a result.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for t in texts(batch.column(0)):
                counts.update(pre_tokens(t))
            if len(counts) > TASK_COUNTED:
                counts = Counter(dict(counts.most_common(TASK_COUNTED // 4)))
        top = [(w, c) for w, c in counts.most_common(TASK_WORDS) if 0 < len(w) <= LONG_WORD and c > 1]
        yield pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in top], pa.string()), pa.array([c for _, c in top], pa.int64())], names=["word", "n"])

    words = docs.select(text).mapInArrow(report, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [row.word for row in words.orderBy(F.desc("n"), "word").limit(n).collect()]


def with_token_count(docs: DataFrame, model_path: str, text: str = "text", max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every whole text; NULL counts as empty.

    Counts equal the library's for the whole text, without begin or end tokens.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    frequent = docs.sparkSession.sparkContext.broadcast({w: len(model.encode(w)) for w in frequent_words(docs, text)})

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lengths = worker_lengths(model_path, frequent)
        for batch in batches:
            yield pa.array([lengths.count(t) for t in texts(batch)], pa.int64())

    counted = docs.withColumn("n_tokens", count.asNondeterministic()(F.col(text)))
    return counted.withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long")).withColumn(
        "over_limit", F.col("n_tokens") > max_tokens)


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document under the 32k SentencePiece model in the folder ``tokenizers``."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = table(spark, root, "documents").select("doc_id", "text")
    return with_token_count(docs, path).select("doc_id", "n_bytes", "n_tokens", "over_limit")
