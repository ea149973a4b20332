"""Benchmark passages in training documents, also paraphrased ones, by latent semantic retrieval.

1. Passages of all documents give TF-IDF weights over hashed words.
2. A distributed randomised SVD of the passages' TF-IDF matrix, over the benchmark's own words, gives a latent space.
3. Every window of every document is a possible match of the benchmark items of its length. Windows without enough of an item's
   words in order cannot pass step 4 and are left out; the others are compared with the item by cosine in the latent space.
4. A near window counts if the longest common subsequence of its words covers the item, or covers most of it and also the
   item's closing sentence, its answer.

Words are ASCII words in lower case and other runs of characters; scripts that write no spaces count by character. An item of
fewer than ``SHORT_WORDS`` words says too little to be recognised inside other text: it counts only where it is a whole line or sentence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.texts import table, utf8

WORD_BITS = 16
PASSAGE_WORDS = 32
LATENT_DIMENSIONS = 64
#: Words before a window that are searched with it for an item's words.
LEAD = 4
#: Words whose benchmark words are counted together.
BLOCK_WORDS = 8
#: Benchmark items whose words are counted at a time.
COUNTED_ITEMS = 256
#: Words that a worker compares at a time, of several texts or of one long one.
SEARCHED_WORDS = 50_000
#: Benchmark items compared at a time; larger benchmarks take several passes.
BLOCK_ITEMS = 20_000
MIN_COSINE = 0.45
#: Share of an item's words found in order: enough by itself, or together with the answer.
COPIED, PARAPHRASED, ANSWERED = 0.8, 0.6, 0.6

#: Items of fewer words must stand alone.
SHORT_WORDS = 8

#: Thai, Lao, Burmese, Khmer, kana and Chinese characters: written without spaces.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
#: First bytes of these characters, and of few others.
_UNSPACED_BYTE = re.compile(b"[\xe0\xe1\xe3-\xe9\xef\xf0]")
_SENTENCE_END = re.compile("[.?!\n\u3002\uff01\uff1f]+")

_WORDS = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """A text's words in order: ASCII letters in lower case, ASCII punctuation left out."""
    if not text.isascii() and _UNSPACED_BYTE.search(text):
        text = _UNSPACED.sub(r" \g<0> ", text.decode()).encode()
    return text.translate(_WORDS).split()


def word_hashes(text: bytes) -> np.ndarray:
    """32-bit hashes of a text's words in order."""
    words = plain_words(text)
    return np.fromiter(map(crc32, words), np.int64, len(words))


def hashed_words(text: bytes) -> np.ndarray:
    """Columns of a text's words in the TF-IDF matrix, in order. Some words share a column."""
    return word_hashes(text) & ((1 << WORD_BITS) - 1)


def common_subsequence(places: dict[int, int], length: int, words: list[int]) -> int:
    """Length of the longest common subsequence of an item and ``words``; ``places`` has each item word's positions as bits."""
    full = (1 << length) - 1
    row = full
    for word in words:
        if at := places.get(word):
            met = row & at
            row = ((row + met) | (row - met)) & full
    return length - row.bit_count()


def _places(words: np.ndarray) -> dict[int, int]:
    found: dict[int, int] = {}
    for i, word in enumerate(words.tolist()):
        found[word] = found.get(word, 0) | 1 << i
    return found


@dataclass
class Item:
    """One benchmark item: the columns of its words, and the places of all its words and of its answer's, by their hashes.

    The answer is the closing sentence, at most half the item.
    """

    item_id: object
    words: np.ndarray
    answer: np.ndarray
    places: dict[int, int] = field(default_factory=dict)
    answer_places: dict[int, int] = field(default_factory=dict)

    @classmethod
    def of(cls, item_id: object, text: str) -> Item:
        words = word_hashes(text.encode())
        sentences = [word_hashes(s.encode()) for s in _SENTENCE_END.split(text)]
        closing = next((s for s in reversed(sentences) if len(s)), words)
        answer = closing[-max(3, len(words) // 2) :]
        return cls(item_id, hashed_words(text.encode()), answer, _places(words), _places(answer))

    def matches(self, words: list[int]) -> tuple[float, float] | None:
        """(share of the item, share of its answer) found in order in ``words``, if that makes it a copy or a paraphrase."""
        share = common_subsequence(self.places, len(self.words), words) / len(self.words)
        if share < PARAPHRASED:
            return None
        answer = common_subsequence(self.answer_places, len(self.answer), words) / len(self.answer)
        return (share, answer) if share >= COPIED or answer >= ANSWERED else None


class Counted:
    """Some benchmark items, laid out to look for places in many texts that hold enough of an item's words in order."""

    def __init__(self, numbers: np.ndarray, words: list[np.ndarray], reach: np.ndarray, vocabulary: int):
        """``numbers`` by rising ``reach``; ``words`` are rows below ``vocabulary``, the row of all other words."""
        self.numbers, self.reach = numbers, reach
        self.needed = np.ceil(PARAPHRASED * np.array([len(w) for w in words]) - 1e-9).astype(np.int32)
        self.has = np.zeros((vocabulary + 1, -(-len(words) // 8) * 8), np.uint8)
        self.pieces = np.array([-(-len(w) // 64) for w in words])  # a piece's positions are the bits of one number
        self.first = np.cumsum(self.pieces) - self.pieces
        self.places = np.zeros((int(self.pieces.sum()), vocabulary + 1), np.uint64)
        for column, own in enumerate(words):
            self.has[own, column] = 1
            at = np.arange(len(own))
            np.bitwise_or.at(self.places, (self.first[column] + at // 64, own), np.uint64(1) << (at % 64).astype(np.uint64))

    def possible(self, rows: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
        """(block, item) of the first ``blocks`` of ``rows`` where the words in reach may make a paraphrase; no other place can."""
        eight = self.has.view(np.uint64)  # adds eight counts at a time
        counts = eight[rows[:, 0]]
        for i in range(1, BLOCK_WORDS):
            counts += eight[rows[:, i]]
        running = np.zeros((len(rows) + 1, self.has.shape[1]), np.int32)
        np.cumsum(counts.view(np.uint8), axis=0, dtype=np.int32, out=running[1:])
        found = []
        for reach in np.unique(self.reach).tolist():
            low, high = np.searchsorted(self.reach, [reach, reach + 1])
            near = running[reach : reach + blocks, low:high] - running[:blocks, low:high] >= self.needed[low:high]
            block, column = np.divmod(np.flatnonzero(near), high - low)
            found.append((block, low + column))
        block, column = (np.concatenate(x) for x in zip(*found, strict=True))
        kept = self._common(rows, block, column) >= self.needed[column]
        return block[kept], self.numbers[column[kept]]

    def _common(self, rows: np.ndarray, block: np.ndarray, column: np.ndarray) -> np.ndarray:
        """Longest common subsequence of each item and the words in its reach; of items over 64 words, the sum over their pieces."""
        common = np.zeros(len(block), np.int64)
        for piece in range(int(self.pieces.max())):
            some = np.flatnonzero(self.pieces[column] > piece)
            places, reach = (self.first[column[some]] + piece) * self.places.shape[1], self.reach[column[some]]
            left = np.full(len(some), ~np.uint64(0))
            for i in range(int(reach.max(initial=0))):
                low = np.searchsorted(reach, i, "right")
                row, words = left[low:], rows[block[some[low:]] + i]
                for j in range(BLOCK_WORDS):
                    met = self.places.reshape(-1)[places[low:] + words[:, j]] & row
                    row[:] = (row + met) | (row - met)
            common[some] += np.bitwise_count(~left)
        return common


@dataclass
class LatentIndex:
    """Benchmark items in the latent space."""

    items: list[Item]
    rows: np.ndarray  # row of each hashed word in the projection; the last row is zero, for words outside the benchmark
    projection: np.ndarray
    vectors: np.ndarray  # latent vector of each item, of length one
    counted: tuple[int, Counted] | None = None  # the items counted last

    def __post_init__(self):
        """One more word, outside the benchmark, fills texts up to whole blocks."""
        self.rows = np.append(self.rows, len(self.projection) - 1)
        self.lengths = np.array([len(item.words) for item in self.items])
        self.slack = self.lengths // 2 + 2 * LEAD
        # Blocks that hold all words compared for any window that starts in the first of them.
        self.reach = -(-(BLOCK_WORDS - 1 + LEAD + self.lengths + self.slack) // BLOCK_WORDS)
        self.order = np.argsort(self.reach, kind="stable")

    def search(self, texts: list[bytes]) -> list[list[tuple[object, float, float, float]]]:
        """For each whole text (item_id, cosine, item share, answer share) of every benchmark item that it holds."""
        found: list[dict[int, tuple[object, float, float, float]]] = [{} for _ in texts]
        overlap = BLOCK_WORDS * int(self.reach.max())
        parts: list[tuple[int, np.ndarray]] = []
        size = 0
        for i, text in enumerate(texts):
            words = word_hashes(text)
            for at in range(0, len(words), SEARCHED_WORDS):
                part = words[max(0, at - LEAD) : at + SEARCHED_WORDS + overlap]
                parts.append((i, part))
                size += len(part)
                if size >= SEARCHED_WORDS:
                    self._search(parts, found)
                    parts, size = [], 0
        if parts:
            self._search(parts, found)
        return [[hits[number] for number in sorted(hits)] for hits in found]

    def _search(self, parts: list[tuple[int, np.ndarray]], found: list[dict]) -> None:
        """Compare every window of the texts' ``parts`` with the items of its length; add to ``found`` by text."""
        blocks = np.array([-(-(LEAD + len(words)) // BLOCK_WORDS) for _, words in parts])
        first = np.cumsum(blocks) - blocks
        filled = np.full((int(blocks.sum()) + int(self.reach.max()), BLOCK_WORDS), len(self.rows) - 1)
        for start, (_, words) in zip((first * BLOCK_WORDS + LEAD).tolist(), parts, strict=True):
            filled.reshape(-1)[start : start + len(words)] = words & ((1 << WORD_BITS) - 1)
        rows = self.rows[filled]
        owner = np.repeat(np.arange(len(parts)), blocks)
        for low in range(0, len(self.order), COUNTED_ITEMS):
            block, number = self._counted(low).possible(rows, len(owner))
            for at in range(0, len(block), 4096):
                some = block[at : at + 4096]
                self._compare(parts, found, rows, some, number[at : at + 4096], owner[some], some - first[owner[some]])

    def _counted(self, low: int) -> Counted:
        if self.counted is None or self.counted[0] != low:
            numbers = self.order[low : low + COUNTED_ITEMS]
            words = [self.rows[self.items[n].words] for n in numbers.tolist()]
            self.counted = low, Counted(numbers, words, self.reach[numbers], len(self.projection) - 1)
        return self.counted[1]

    def _compare(self, parts: list[tuple[int, np.ndarray]], found: list[dict], rows: np.ndarray, block: np.ndarray, number: np.ndarray,
                 part: np.ndarray, at: np.ndarray) -> None:
        """Compare the windows that start in each ``block``, number ``at`` of its part, with an item by cosine and word order."""
        for b, k, p, a in zip(block.tolist(), number.tolist(), part.tolist(), at.tolist(), strict=True):
            text, words = parts[p]
            if k in found[text]:
                continue
            item = self.items[k]
            # A text shorter than the item is compared as a whole.
            length = min(len(item.words), len(words))
            starts = np.arange(a * BLOCK_WORDS, min((a + 1) * BLOCK_WORDS, len(words) - length + 1))
            if not len(starts):
                continue
            near = self.projection[rows[b : b + self.reach[k]].reshape(-1)[LEAD : LEAD + len(starts) - 1 + length]]
            sums = np.cumsum(np.concatenate([near[:length].sum(axis=0)[None], near[length:] - near[: len(starts) - 1]]), axis=0)
            cosine = sums @ self.vectors[k] / np.maximum(np.linalg.norm(sums, axis=1), 1e-9)
            for start, c in zip(starts.tolist(), cosine.tolist(), strict=True):
                if c >= MIN_COSINE and (match := item.matches(words[max(0, start - LEAD) : start + length + self.slack[k]].tolist())):
                    found[text][k] = (item.item_id, c, *match)
                    break


def _passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of all texts, and the number of the passage that each word is in."""
    docs = [hashed_words(t) for t in texts]
    counts = np.array([-(-len(d) // PASSAGE_WORDS) for d in docs], np.int64)
    first = np.concatenate([[0], np.cumsum(counts)[:-1]])
    numbers = [at + np.arange(len(d)) // PASSAGE_WORDS for at, d in zip(first, docs, strict=True)]
    return np.concatenate([*docs, np.empty(0, np.int64)]), np.concatenate([*numbers, np.empty(0, np.int64)])


def word_weights(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Inverse frequency of every hashed word over the passages of all texts; a word seldom repeats within one passage."""
    size = 1 << WORD_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, passages = np.zeros(size, np.int64), 0
        for batch in batches:
            docs = [hashed_words(t) for t in utf8(batch.column(0))]
            seen += np.bincount(np.concatenate([*docs, np.empty(0, np.int64)]), minlength=size)
            passages += sum(-(-len(words) // PASSAGE_WORDS) for words in docs)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(seen[used], passages))], names=["word", "n"])

    rows = docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    words, n = rows.column("word").to_numpy(), rows.column("n").to_numpy()
    passages = int(n[words < 0].sum())
    frequency = np.zeros(size)
    frequency[words[words >= 0]] = n[words >= 0]
    return np.log((passages + 2) / (np.minimum(frequency, passages) + 1)).astype(np.float32)


def _run_sums(table: np.ndarray, picked: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of the ``picked`` rows over each run of them that begins at ``starts``. The table's last row is zero and fills runs up to eights."""
    counts = np.diff(np.append(starts, len(picked)))
    eights = -(-counts // 8)
    first = np.cumsum(eights) - eights
    laid = np.full(8 * int(eights.sum()), len(table) - 1)
    laid[np.repeat(8 * first - starts, counts) + np.arange(len(picked))] = picked
    laid = laid.reshape(-1, 8)
    sums = table.take(laid[:, 0], axis=0)
    for i in range(1, 8):
        sums += table.take(laid[:, i], axis=0)
    return np.add.reduceat(sums, first, axis=0)


def latent_space(docs: DataFrame, items: list[Item], weights: np.ndarray, text: str = "text", dimensions: int = LATENT_DIMENSIONS
                 ) -> tuple[np.ndarray, np.ndarray]:
    """(row of each word, projection) of a randomised SVD of the passages' TF-IDF matrix A over the items' words.

    The rows of A are all passages, each of length one over all its words, and the items. Tasks sum A'(AW) for a random W; one pass is
    enough (Nystrom's method for A'A), and the sums are as small as the vocabulary.
    """
    vocabulary = np.unique(np.concatenate([item.words for item in items]))
    rows = np.full(1 << WORD_BITS, len(vocabulary), np.int64)
    rows[vocabulary] = np.arange(len(vocabulary))
    own = weights[vocabulary].astype(np.float32)
    width = min(dimensions, len(vocabulary))
    test = np.random.default_rng(3).standard_normal((len(vocabulary), width), dtype=np.float32)
    height = -(-len(vocabulary) // 16)

    weighted = np.concatenate([test * own[:, None], np.zeros((1, width), np.float32)])

    def add(sums: np.ndarray, words: np.ndarray, numbers: np.ndarray) -> None:
        if not len(words):
            return
        total = np.bincount(numbers, weights[words] ** 2)
        use = np.flatnonzero((rows[words] < len(vocabulary)) & (total[numbers] > 0))
        row, number = rows[words[use]], numbers[use]
        cuts = np.searchsorted(number, np.arange(0, len(total) + 2048, 2048)).tolist()
        for low, high in pairwise(cuts):
            if low == high:
                continue
            row_, number_ = row[low:high].astype(np.uint16), number[low:high]
            starts = np.flatnonzero(np.concatenate(([True], number_[1:] != number_[:-1])))
            passage = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(number_))))
            seen = np.zeros((len(starts) + 1, width), np.float32)
            seen[:-1] = _run_sums(weighted, row_, starts) / total[number_[starts], None]
            order = np.argsort(row_, kind="stable")
            firsts = np.flatnonzero(np.concatenate(([True], np.diff(row_[order]) != 0)))
            word = row_[order][firsts]
            sums[word] += _run_sums(seen, passage[order], firsts) * own[word, None]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(vocabulary), width), np.float32)
        for batch in batches:
            add(sums, *_passages(utf8(batch.column(0))))
        parts = [sums[at : at + height].tobytes() for at in range(0, len(sums), height)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], names=["part", "sums"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(values, np.float32).astype(np.float64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([v.tobytes() for v in sums.values()], pa.binary())], names=["part", "sums"])

    schema = "part int, sums binary"
    parts = docs.select(text).mapInArrow(sketch, schema).repartition(16, "part").mapInArrow(total, schema).orderBy("part").collect()
    sums = np.zeros((len(vocabulary), width), np.float32)
    for i, item in enumerate(items):
        add(sums, item.words, np.full(len(item.words), i))
    sums = sums + np.concatenate([np.frombuffer(p.sums, np.float64) for p in parts]).reshape(-1, width)
    gram = test.T @ sums
    values, vectors = np.linalg.eigh((gram + gram.T) / 2)
    good = values > values.max() * 1e-6
    left, singular, _ = np.linalg.svd(sums @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)
    projection = left * own[:, None] / np.maximum(singular, singular.max() * 1e-3)  # all directions count alike
    return rows, np.concatenate([projection, np.zeros((1, projection.shape[1]))]).astype(np.float32)


def build_index(docs: DataFrame, items: list[Item], weights: np.ndarray, text: str = "text") -> LatentIndex:
    rows, projection = latent_space(docs, items, weights, text)
    vectors = np.stack([projection[rows[item.words]].sum(axis=0) for item in items])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]
    return LatentIndex(items, rows, projection, vectors)


class ShortItems:
    """Benchmark items that count only as a whole line or sentence."""

    def __init__(self, rows: list):
        self.items: dict[bytes, list] = {}
        for row in rows:
            self.items.setdefault(b" ".join(plain_words(row.text.encode())), []).append(row.item_id)
        self.most = max(map(len, self.items))

    def search(self, texts: list[bytes]) -> list[list[tuple[object, float, float, float]]]:
        """As ``LatentIndex.search``. Items of several sentences are looked up among as many lines or sentences in a row."""
        found = []
        for text in texts:
            lines = [b" ".join(plain_words(s.encode())) for s in _SENTENCE_END.split(text.decode())]
            lines = [line for line in lines if line]
            hits: dict[object, None] = {}
            for i in range(len(lines)):
                run = b""
                for line in lines[i : i + SHORT_WORDS]:
                    run = run + b" " + line if run else line
                    if len(run) > self.most:
                        break
                    hits.update(dict.fromkeys(self.items.get(run, ())))
            found.append([(item, 1.0, 1.0, 1.0) for item in hits])
        return found


def with_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``leaks``, an array of the benchmark items (item_id, text) that each text holds, with cosine and shares.

    A benchmark is a bounded question set, so its items go to every task, in blocks of ``BLOCK_ITEMS`` by text hash; each block scans all
    documents. Items without words match nothing. A NULL or empty text holds none. A column ``leaks`` is replaced.
    """
    id_type = dict(benchmark.dtypes)["item_id"]
    match = f"array<struct<item_id:{id_type},cosine:double,item_share:double,answer_share:double>>"
    items = benchmark.select("item_id", F.col("text").alias("text")).dropna(subset=["text"]).distinct()
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    weights = word_weights(docs, text)
    result = docs.withColumn("leaks", F.array().cast(match))
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        own = [item for item in (Item.of(row.item_id, row.text) for row in rows) if len(item.words)]
        if short := [row for row in rows if 0 < len(plain_words(row.text.encode())) < SHORT_WORDS]:
            result = result.withColumn("leaks", F.concat("leaks", _search(docs.sparkSession.sparkContext.broadcast(ShortItems(short)), match)(F.col(text))))
        own = [item for item in own if len(item.words) >= SHORT_WORDS]
        if own:
            index = docs.sparkSession.sparkContext.broadcast(build_index(docs, own, weights, text))
            result = result.withColumn("leaks", F.concat("leaks", _search(index, match).asNondeterministic()(F.col(text))))
    return result


def _search(index, match: str):
    @F.arrow_udf(match)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = ("item_id", "cosine", "item_share", "answer_share")
        for batch in batches:
            rows = [[dict(zip(names, hit, strict=True)) for hit in hits] for hits in index.value.search(utf8(batch))]
            yield pa.array(rows, pa.list_(pa.struct([
                ("item_id", pa.int64() if "item_id:bigint" in match else pa.int32() if "item_id:int" in match else pa.string()),
                *((name, pa.float64()) for name in names[1:])])))

    return search


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, with their own columns."""
    rows = docs.select(F.struct("*").alias("row"), F.col("text").alias("text"))
    return with_leaks(rows, benchmark).filter(F.size("leaks") == 0).select("row.*")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item and how much of it."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return with_leaks(docs, table(spark, root, "benchmark")).select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
