"""Token ids of documents as compact files in document order, and their reader.

Ids are replaced by their frequency rank, so that common tokens need one byte and others two or more. The widths of four
ranks share one control byte, and control bytes lie apart from the ranks' own bytes: numpy decodes a whole document by looking
up its control bytes in a table. The files are Parquet, written by Spark, so a lost executor or a store without local
paths is no concern of this module.

A folder written here holds ``tokens`` (a row for each document, in ascending id order), ``files`` (how many token ids lie before
each file) and ``vocabulary`` (the token id of each rank).
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from string import punctuation
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlake.llm.texts import stored, table, texts
from fleetlake.session import new_work_dir

#: Words that a worker remembers, each of at most LONG_WORD characters. A dict grows to twice its table beyond this number.
CACHED_WORDS, LONG_WORD = 1_398_000, 64

#: Unicode's white space, which the tokenizer's own pattern calls ``\s``. Python also counts four separators from 0x1C on.
_WHITE = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and not 0x1C <= ord(c) <= 0x1F)
_CHUNK = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
#: A line break at an end or beside other white space.
_JOINED_BREAK = re.compile(f"^\n|\n(?:[{_WHITE}]|\\Z)|[{_WHITE}]\n")
#: Latin, Greek or Cyrillic letters.
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ʯΑ-ΡΣ-ώЀ-ҁҊ-ԯ]+")
#: Byte-level vocabularies write these bytes as the characters from U+0100 on, and all others as the character of that number.
_SIGNS = {byte: 0x100 + i for i, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}

#: The bytes that each of a control byte's four ranks has among four: [control byte, rank, byte].
_KEPT = np.arange(4) <= (np.arange(256)[:, None, None] >> np.array([0, 2, 4, 6])[:, None]) % 4


def has_joined_space(text: str) -> bool:
    """Whether a space stands before more white space or the text's end, or at its start: tokens may reach over it."""
    # Most texts have few kinds of white space, and one character is found much faster than two.
    return text[:1] == " " or text[-1:] == " " or any(c in text and f" {c}" in text for c in _WHITE)


class WordIds(dict):
    """Token ids, as bytes, of words that follow ``lead`` (a space or nothing); encoded when first asked for."""

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype, lead: str):
        super().__init__()
        self.tokenizer, self.tokenize, self.lead = tokenizer, tokenizer.model.tokenize, lead
        self.kind = {2: "H", 4: "I"}[dtype.itemsize]
        self.marks: dict[str, bytes] = {}
        self.unspaced = self  # the words that follow nothing

    def _pre_token(self, text: str) -> bytes:
        signs = text.replace(" ", "Ġ") if text.isascii() else text.encode().decode("latin-1").translate(_SIGNS)
        return array(self.kind, [token.id for token in self.tokenize(signs)]).tobytes()

    def _after_letters(self, marks: str) -> bytes:
        """Token ids of punctuation after letters. Few kinds make up nearly all, so single and double marks are kept."""
        if len(marks) > 2:
            return self._pre_token(marks)
        if marks not in self.marks:
            self.marks[marks] = self._pre_token(marks)
        return self.marks[marks]

    def __missing__(self, word: str) -> bytes:
        # Letters or digits are one pre-token, and so is the punctuation after them.
        stem = word.rstrip(punctuation)
        if stem.isalnum() and (stem.isascii() and (stem.isalpha() or stem.isdecimal()) or _LETTERS.fullmatch(stem)):
            ids = self[stem] + self._after_letters(word[len(stem):]) if len(stem) < len(word) else self._pre_token(self.lead + word)
        elif "\n" in word and not _JOINED_BREAK.search(word):
            # A line break between two words is a pre-token too. The words are kept, their rare combination is not.
            before, *lines = word.split("\n")
            return self[before] + b"".join([self.unspaced["\n"] + self.unspaced[line] for line in lines])
        else:
            ids = array(self.kind, self.tokenizer.encode(self.lead + word, add_special_tokens=False).ids).tobytes()
        if len(word) <= LONG_WORD:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class TextIds:
    """Token ids of whole texts under a byte-level BPE tokenizer, equal to the library's.

    Its tokens never reach from a word over the space after it, so a text is encoded word by word.
    """

    def __init__(self, tokenizer_path: str):
        tokenizer = Tokenizer.from_file(tokenizer_path)
        self.dtype = id_type(tokenizer)
        self.first, self.spaced = WordIds(tokenizer, self.dtype, ""), WordIds(tokenizer, self.dtype, " ")
        self.spaced.unspaced = self.first

    def encode(self, text: str) -> bytes:
        if has_joined_space(text):
            return b"".join([self.spaced[c[1:]] if c[0] == " " else self.first[c] for c in _CHUNK.findall(text)])
        words = iter(text.split(" "))
        return self.first[next(words)] + b"".join(map(self.spaced.__getitem__, words))


def id_type(tokenizer: Tokenizer) -> np.dtype:
    """The narrowest unsigned type that holds every token id."""
    return np.dtype("<u2" if max(tokenizer.get_vocab().values()) < 1 << 16 else "<u4")


_text_ids: dict[str, TextIds] = {}


def worker_ids(tokenizer_path: str) -> TextIds:
    """This worker's encoder; its words last over tasks."""
    if tokenizer_path not in _text_ids:
        _text_ids[tokenizer_path] = TextIds(tokenizer_path)
    return _text_ids[tokenizer_path]


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """(control bytes, rank bytes) of the ranks, each in as few bytes as it needs."""
    more = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)  # bytes after the first, for whole control bytes
    more[: len(ranks)] = np.searchsorted([1 << 8, 1 << 16, 1 << 24], ranks, side="right")
    controls = (more.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    own = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    return controls.tobytes(), own[_KEPT[controls].reshape(-1, 4)[: len(ranks)]].tobytes()


def unpack_ranks(controls: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ranks that ``pack_ranks`` wrote."""
    own = np.zeros((n, 4), np.uint8)
    own[_KEPT[np.frombuffer(controls, np.uint8)].reshape(-1, 4)[:n]] = np.frombuffer(data, np.uint8)
    return own.view("<u4").ravel()


def encoded(docs: DataFrame, tokenizer_path: str, text: str = "text", end_id: int = 0) -> DataFrame:
    """``docs`` with ``text`` replaced by ``_ids``: its token ids and then ``end_id``, as bytes of the tokenizer's ``id_type``."""

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = worker_ids(tokenizer_path)
        end = np.array([end_id], words.dtype).tobytes()
        for batch in batches:
            yield pa.array([words.encode(t) + end for t in texts(batch)], pa.binary())

    rest = [F.col(f"`{c}`") for c in docs.columns if c != text]
    return docs.select(*rest, encode.asNondeterministic()(F.col(f"`{text}`")).alias("_ids"))


def ids_by_frequency(ids: DataFrame, dtype: np.dtype) -> np.ndarray:
    """All token ids that occur in the binary column of ``ids``, most frequent first. There are no more than the vocabulary has."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype), minlength=len(total))
            found[: len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], names=["id", "n"])

    counts = ids.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return np.array([row.id for row in counts.orderBy(F.desc("n"), "id").collect()], np.uint32)


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, key: str = "doc_id", text: str = "text") -> None:
    """Write the token ids of every whole text, each closed by id 0, as a new folder ``path`` in ascending order of ``key``.

    A NULL or empty text is the closing 0 alone. Columns other than ``key`` and ``text`` are left out. Rows that share a key
    all stay, and a NULL key comes first. An empty table gives a folder that reads back as no rows.
    """
    spark = docs.sparkSession
    dtype = id_type(Tokenizer.from_file(tokenizer_path))
    ids = stored(encoded(docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")), tokenizer_path), "token-ids")
    by_rank = ids_by_frequency(ids.select("_ids"), dtype)
    ranks = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    ranks[by_rank] = np.arange(len(by_rank))
    ranks_sent = spark.sparkContext.broadcast(ranks)

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            rows = [ranks_sent.value[np.frombuffer(value, dtype)] for value in batch.column("_ids").to_pylist()]
            lengths = np.array([len(row) for row in rows], np.int64)
            ends = before + np.cumsum(lengths)
            before = int(ends[-1]) if len(ends) else before
            packed = [pack_ranks(row) for row in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(ends - lengths), pa.array(lengths), pa.array([c for c, _ in packed], pa.binary()),
                 pa.array([d for _, d in packed], pa.binary())], names=["key", "start_in_file", "n_tokens", "controls", "data"])

    ordered = ids.select("key", "_ids").repartitionByRange("key").sortWithinPartitions("key", "_ids")
    schema = f"key {dict(ids.dtypes)['key']}, start_in_file long, n_tokens long, controls binary, data binary"
    ordered.mapInArrow(shorten, schema).withColumn("file", F.spark_partition_id()).write.parquet(f"{path}/tokens")

    # One row for each file, so one small window.
    sizes = spark.read.parquet(f"{path}/tokens").groupBy("file").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("file_start")).write.parquet(f"{path}/files")
    vocabulary = pa.table({"rank": pa.array(range(len(by_rank)), pa.int64()), "id": pa.array(by_rank, pa.int64())})
    spark.createDataFrame(vocabulary).coalesce(1).write.parquet(f"{path}/vocabulary")


def read_tokens(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """The documents in a folder of ``write_tokens``: ``key``, ``start`` (token ids of all documents before it), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit)."""
    rows = spark.read.parquet(f"{path}/vocabulary").orderBy("rank").collect()
    vocabulary = spark.sparkContext.broadcast(np.array([row.id for row in rows], "<u4"))

    @F.arrow_udf("binary")
    def decode(n_tokens: pa.Array, controls: pa.Array, data: pa.Array) -> pa.Array:
        columns = zip(controls.to_pylist(), data.to_pylist(), n_tokens.to_pylist())
        return pa.array([vocabulary.value[unpack_ranks(*row)].tobytes() for row in columns], pa.binary())

    tokens = spark.read.parquet(f"{path}/tokens").join(F.broadcast(spark.read.parquet(f"{path}/files")), "file")
    return tokens.select(F.col("key").alias(key), (F.col("file_start") + F.col("start_in_file")).alias("start"), "n_tokens",
                         decode("n_tokens", "controls", "data").alias("ids"))


def document_token_files(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents written as token files under the 50k byte-level tokenizer, and what the files say of each document."""
    path = new_work_dir(spark, "token-files")
    write_tokens(table(spark, root, "documents"), path, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

    @F.arrow_udf("bigint")
    def checksum(ids: pa.Array) -> pa.Array:
        return pa.array([crc32(value) for value in ids.to_pylist()], pa.int64())

    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32"))
