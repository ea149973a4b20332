"""Best-fit-decreasing packing of tokenized documents into fixed-length training sequences."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlake.llm.texts import stored, table, utf8

SEQUENCE_TOKENS = 2048
#: Pieces packed together. More fill sequences hardly better; one task holds this many lengths, not texts.
GROUP_PIECES = 50_000
CACHED_WORDS, LONG_WORD = 400_000, 64
#: What packing adds to a document's own columns, and uses on the way.
PIECE_COLUMNS = {"piece", "start", "length", "ids_crc32", "ids", "sequence_id", "offset", "_cut", "_row", "_group"}

#: Latin letters, then ASCII punctuation: two pre-tokens that the tokenizer treats apart.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-įı-ɏ]*)([!-/:-@\[-`{-~]*)")


def _byte_signs() -> dict[int, str]:
    """The printable sign that byte-level BPE writes for each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b if b in plain else next(others)) for b in range(256)}


class WordIds(dict):
    """Token ids (little-endian unsigned 32-bit) by white-space separated word, encoded when first asked for.

    The tokenizer drops white space and never merges over it, so a text's ids are its words' ids in order.
    """

    def __init__(self, tokenizer_path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.signs = _byte_signs()

    def _part(self, part: str) -> bytes:
        signs = part.encode().decode("latin-1").translate(self.signs)
        return array("I", [token.id for token in self.tokenizer.model.tokenize(signs)]).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if (plain := _PLAIN.fullmatch(text)) and "<|" not in text:
            letters, marks = plain.groups()
            ids = (self._part(letters.lower()) if letters else b"") + (self._part(marks) if marks else b"")
        else:
            ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(word) <= LONG_WORD:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


_word_ids: dict[str, WordIds] = {}


def worker_ids(tokenizer_path: str) -> WordIds:
    """This worker's word ids; they last over tasks."""
    if tokenizer_path not in _word_ids:
        _word_ids[tokenizer_path] = WordIds(tokenizer_path)
    return _word_ids[tokenizer_path]


class OpenSequences:
    """Sequences by free room, under a segment tree that finds the tightest one with enough room in logarithmic time."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.open = [0] * (2 * self.leaves)  # open sequences below each node
        self.by_room: list[list[int]] = [[] for _ in range(size + 1)]

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.open[node] += by
            node >>= 1

    def add(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        self._change(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """(sequence, its room) with the least room of at least ``length``; None if no open sequence fits."""
        count, node = self.open, self.leaves + length
        while not count[node]:
            while node & 1:  # a right child: go up
                node >>= 1
            if not node:
                return None
            node += 1
            if not node & (node - 1):  # past the last leaf of this level
                return None
        while node < self.leaves:
            node <<= 1
            node += not count[node]
        room = node - self.leaves
        self._change(room, -1)
        return self.by_room[room].pop(), room


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of pieces that come longest first, each put into the tightest sequence that has room."""
    sequences, offsets, opened = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    bins = OpenSequences(size)
    for i, length in enumerate(lengths.tolist()):
        found = bins.take_tightest(length)
        if found is None:
            found, opened = (opened, size), opened + 1
        sequence, room = found
        sequences[i], offsets[i] = sequence, size - room
        if room > length:
            bins.add(sequence, room - length)
    return sequences, offsets


def token_pieces(docs: DataFrame, tokenizer_path: str, text: str = "text", size: int = SEQUENCE_TOKENS,
                 keep_ids: bool = False) -> DataFrame:
    """``docs`` without their text, one row for each piece: ``piece``, ``start``, ``length``, ``ids_crc32``, and ``ids`` if asked for.

    A document is its token ids and then id 0. Only documents longer than ``size`` are cut. A NULL or
    empty text is the final 0 alone. Columns of ``docs`` with names that pieces or ``pack`` need are left out.
    """
    fields = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
    fields += [("ids", pa.binary())] * keep_ids
    ddl = "piece:int,start:bigint,length:bigint,ids_crc32:bigint" + ",ids:binary" * keep_ids

    @F.arrow_udf(f"array<struct<{ddl}>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = worker_ids(tokenizer_path)
        for batch in batches:
            found, ends = [], [0]
            for t in utf8(batch):
                ids = words.encode(t) + b"\0\0\0\0"
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    found.append((piece, at // 4, len(part) // 4, crc32(part), part))
                ends.append(len(found))
            columns = [pa.array([row[i] for row in found], kind) for i, (_, kind) in enumerate(fields)]
            rows = pa.StructArray.from_arrays(columns, names=[name for name, _ in fields])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)

    rest = [F.col(f"`{c}`") for c in docs.columns if c != text and c not in PIECE_COLUMNS]
    return docs.select(*rest, F.explode(cut.asNondeterministic()(F.col(text))).alias("_cut")).select(*rest, "_cut.*")


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` that best-fit decreasing gives them.

    Pieces are dealt at random into groups of about ``group_pieces``, whatever their document or source, and each group is
    packed on its own; it loses at most the room of its last few sequences. Ties go by row number, so a task that
    runs again gives the same sequences.
    """
    pieces = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    groups = max(1, -(-pieces.count() // group_pieces))

    def fit(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), ("_row", "ascending")])
        sequences, offsets = best_fit(rows.column("length").to_numpy(), size)
        first = rows.column("_group")[0].as_py() << 32
        return rows.append_column("sequence_id", pa.array(first + sequences)).append_column("offset", pa.array(offsets))

    group = F.pmod(F.xxhash64("_row"), F.lit(groups))
    lengths = pieces.select("_row", "length", group.alias("_group"))
    if "ids" in pieces.columns:  # token ids stay out of the packing task
        placed = lengths.groupBy("_group").applyInArrow(fit, "_row long, length long, _group long, sequence_id long, offset long")
        return pieces.join(placed.drop("length", "_group"), "_row").drop("_row")
    grouped = pieces.withColumn("_group", group)
    schema = grouped.limit(0).withColumn("sequence_id", F.lit(0).cast("long")).withColumn("offset", F.lit(0).cast("long")).schema
    return grouped.groupBy("_group").applyInArrow(fit, schema).drop("_row", "_group")


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences of pieces packed with their ``ids``: ``sequence_id``, ``n_tokens`` and ``ids`` in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), parts.alias("parts")).select(
        "sequence_id", "n_tokens", F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part.ids)).alias("ids"))


def word_tokenizer(folder: str | None = None) -> str:
    """The 49k word BPE tokenizer in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return pack(token_pieces(docs, word_tokenizer(tokenizers))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
