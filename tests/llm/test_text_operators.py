"""Quality rules, SimHash, token counts and packing against brute-force versions and the tokenizer libraries."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from fleetlake.llm import components, packing, quality, simhash, token_counts
from fleetlake.llm.texts import table

SPACE = r"[^\x20\x09-\x0D]+"
#: Made-up texts with unusual spacing, signs and scripts.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", " a", "a ", "a  b", "a\tb\r\nc", "a b", "a\x1cb", "a▁b", "▁", "<s> </s> <|endoftext|>x", "It's the dogs' we'll",
    "ÀÉÎ straße İstanbul ΣΑΣ", "étude", "漢字 かな 한글", "🙂🙂 ok", "x" * 3000, "1234 12.5% a_b", "the the the the the the the the the the the",
    "one two three four five six seven\n" * 5, "́ b", "AB<|startoftext|>", "ﬁ ①",
]


@pytest.fixture(scope="module")
def docs(spark, sf):
    """All documents of the small tables, and the odd texts under negative ids, one of them twice."""
    rows = [(-1 - i, t) for i, t in enumerate(ODD_TEXTS)] + [(-5, "a")]
    return table(spark, sf, "documents").select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string")).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {(r.doc_id, r.text or "") for r in docs.collect()}


def test_quality_measures_equal_a_plain_count(docs):
    found = quality.with_quality(docs).collect()
    assert len(found) == docs.count()
    for row in found:
        text, q = row.text or "", row.quality
        words = re.findall(SPACE, text)
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        inside = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(SPACE, x)]
        assert (q.n_words, q.word_chars, q.n_repeat_words) == (len(words), sum(map(len, words)), len(inside)), text[:50]
        assert (q.n_symbols, q.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert q.base_failed == (len(words) < 10 or 100 * len(inside) > 20 * len(words))
        assert not (q.base_failed and q.kept)


def test_quality_keeps_good_documents_and_rejects_repetition(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    labels = table(spark, root, "labels")
    rows = quality.with_quality(table(spark, root, "documents")).join(labels.withColumnRenamed("quality", "good"), "doc_id").select(
        "good", "quality.*").toPandas()
    assert rows[(rows.good == 1) & (rows.n_words >= 10)].kept.mean() > 0.985  # some labels are wrong
    assert not rows[rows.ngram_shares.str[0] > 0.5].kept.any()


def test_quality_keeps_clashing_columns(spark):
    rows = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(20)), 0.5, None)], "doc_id long, text string, quality double, row string")
    assert quality.keep_good(rows).collect() == rows.collect()


def fingerprint(text: str, n: int = 3) -> int:
    words = re.findall(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), text))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + n]).encode(), 42) for i in range(max(1, len(words) - n + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(rows: list[tuple[int, int]], max_bits: int = 3) -> dict[int, int]:
    """Smallest id in reach of each fingerprint, by comparing all pairs."""
    prints = np.array(sorted({p for _, p in rows}), np.uint64)
    first = {p: min(i for i, q in rows if q == p) for p in prints.tolist()}
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= max_bits
    label = np.array([first[p] for p in prints.tolist()])
    while True:
        lower = np.where(near, label[None], np.iinfo(np.int64).max).min(axis=1)
        if (lower == label).all():
            return dict(zip(prints.tolist(), label.tolist(), strict=True))
        label = lower


def test_components_equal_all_pairs(docs, texts):
    found = simhash.with_component(simhash.with_fingerprint(docs).drop("text")).collect()
    prints = {i: fingerprint(t) for i, t in texts if len(t) < 20_000}
    for row in found:
        if row.doc_id in prints and row.doc_id != -5:
            assert row.fingerprint % 2**64 == prints[row.doc_id]
    expected = classes([(r.doc_id, r.fingerprint % 2**64) for r in found])
    assert all(r.component_id == expected[r.fingerprint % 2**64] for r in found)
    assert sum(r.is_first for r in found) == len({r.component_id for r in found})


@pytest.mark.parametrize("max_bits", [0, 1, 3, 5])
def test_linked_fingerprints_share_an_anchor(max_bits):
    r = random.Random(max_bits)
    for _ in range(200):
        a = r.getrandbits(64)
        b = a
        for bit in r.sample(range(64), max_bits):
            b ^= 1 << bit
        at, part, anchor = simhash.anchors(np.array([a, b], np.uint64), max_bits)
        places = [{(p, x) for i, p, x in zip(at, part, anchor, strict=True) if i == k} for k in (0, 1)]
        assert places[0] & places[1]


def test_crowded_anchors_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 4)
    r = random.Random(1)
    centres = [r.getrandbits(63) for _ in range(4)]
    prints = [centres[i % 4] ^ (1 << r.randrange(62)) ^ (1 << r.randrange(62)) for i in range(300)]
    rows = [(i, p) for i, p in enumerate(prints)] + [(None, prints[0]), (None, 5)]
    found = simhash.with_component(spark.createDataFrame(rows, "doc_id long, fingerprint long")).collect()
    expected = classes(list(enumerate(prints)))
    assert all(x.component_id == expected.get(x.fingerprint) for x in found)
    assert sum(x.is_first for x in found) == len(set(expected.values())) + 1


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(3, text, "x"), (3, text, "x"), (4, text.upper(), None), (None, "other words entirely here", "y"), (9, None, None), (10, "", None)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    assert sorted(str(r.doc_id) for r in kept) == ["3", "9", "None"]
    assert not simhash.drop_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect()


def test_components_of_paths_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)] + [(300, 301), (301, 300), (302, 302)]
    r = random.Random(2)
    name = dict(zip(range(400), r.sample(range(-500, 500), 400), strict=True))
    found = dict(components.components(spark.createDataFrame([(name[a], name[b]) for a, b in links], "a long, b long")).collect())
    for group in (range(41), range(100, 160), (300, 301)):
        assert {found[name[i]] for i in group} == {min(name[i] for i in group)}


def test_token_counts_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in token_counts.with_token_count(docs, path, max_tokens=100).collect():
        n = len(model.encode(row.text or ""))
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (n, len((row.text or "").encode()), n > 100), repr((row.text or "")[:80])


def test_pieces_equal_the_library_and_fill_sequences(docs):
    tokenizer = Tokenizer.from_file(packing.word_tokenizer())
    rows = packing.pack(packing.token_pieces(docs.withColumn("n", docs.doc_id), packing.word_tokenizer(), keep_ids=True), group_pieces=700).toPandas()
    rows = rows[rows.doc_id != -5]
    ids = {i: np.append(np.array(tokenizer.encode(r or "", add_special_tokens=False).ids, "<u4"), np.uint32(0)).astype("<u4")
           for i, r in docs.filter("doc_id <> -5").collect()}
    assert rows.groupby("doc_id").length.sum().to_dict() == {i: len(x) for i, x in ids.items()}
    for r in rows.itertuples():
        part = ids[r.doc_id][r.start : r.start + r.length].tobytes()
        assert r.start == 2048 * r.piece and crc32(part) == r.ids_crc32 and part == r.ids


def test_sequences_are_gapless_and_few(docs, spark):
    packed = packing.pack(packing.token_pieces(docs, packing.word_tokenizer(), keep_ids=True))
    rows = packed.toPandas().sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id").length.cumsum()
    assert (ends - rows.length == rows.offset).all() and ends.max() <= 2048
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 2048) * 1.01 + 1
    whole = packing.sequences(packed).toPandas()
    assert (whole.ids.str.len() == 4 * whole.n_tokens).all() and whole.n_tokens.sum() == rows.length.sum()


def test_the_corpus_pipeline_ends_in_token_ids(spark):
    docs = spark.createDataFrame([(1, "Some words to train on."), (2, "Others.")], "doc_id long, text string")
    tokenizer = Tokenizer.from_file(packing.word_tokenizer())
    rows = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows} == {
        i: [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for i, text in docs.collect()}


def test_tightest_sequence_equals_a_search_of_all():
    r = random.Random(3)
    lengths = sorted((r.randint(1, 100) for _ in range(400)), reverse=True)
    sequences, offsets = packing.best_fit(np.array(lengths), 100)
    room: list[int] = []
    for length, offset in zip(lengths, offsets, strict=True):
        fits = [x for x in room if x >= length]
        assert 100 - offset == (min(fits) if fits else 100)
        if fits:
            room.remove(min(fits))
        room.append(100 - offset - length)
    assert len(set(sequences)) == len(room)


def test_packing_with_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b", 5, "s", "x", 7)], "doc_id long, text string, length int, `a.b` string, ids string, offset int")
    packed = packing.pack(packing.token_pieces(docs, packing.word_tokenizer(), keep_ids=True)).first()
    assert (packed.doc_id, packed["a.b"], packed.length, packed.offset, len(packed.ids)) == (1, "s", 3, 0, 12)
    assert corpus_pipeline.pack_sequences(spark, docs, "").count() == 1
