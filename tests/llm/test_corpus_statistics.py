"""Importance resampling, token files and source divergence against plain versions of the same arithmetic."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetlake.llm import divergence, resampling, token_files
from fleetlake.llm.texts import table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Made-up texts with unusual spacing, signs and scripts, and one long text.
ODD_TEXTS = [
    None, "", " ", "  ", "\n \n", "a", " a ", "a  b", "a \n b", "a\n  b\t c", "\xa0 x", "x \xa0", "a\x1c b", "It's the dogs' we'll '", "<|endoftext|>", "x <|endoftext|>  y",
    "İSTANBUL Straße", "漢字 かな", "🙂 ok ②", "x" * 3000, "1234 12.5% a_b", "same same same", "same same same", "\x00 nul", "in , out .", " 'sir",
    "one two three " * 60_000, "0 A a Z z @ [ ` { ~ \x7f é",
]
SCHEMA = "doc_id long, text string, lang string, source string, `key` int, `a.b` int, weight string, total long"


@pytest.fixture(scope="module")
def docs(spark, sf):
    """The documents of the small tables with the odd texts, and columns whose names the operators use themselves."""
    odd = spark.createDataFrame([(-1 - i, t, "xx" if i % 2 else None, "s" if i % 3 else None, 1, 2, "w", 3) for i, t in enumerate(ODD_TEXTS)], SCHEMA)
    return table(spark, sf, "documents").select("doc_id", "text", "lang", "source").unionByName(odd, allowMissingColumns=True).cache()


def test_checksums_of_slices():
    text = np.frombuffer(bytes(range(256)) * 3, np.uint8)
    starts = np.array([0, 5, 9, 9, 300, 1, 40])
    ends = starts + np.array([1, 0, 7, 7, 400, 128, 129])
    assert resampling.checksums(text, starts, ends).tolist() == [crc32(text[a:b]) for a, b in zip(starts, ends)]


def test_resampling_equals_plain_arithmetic(spark, sf, docs, monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK_WORDS", 1000)  # so that texts span blocks

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        return [crc32(" ".join(words[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    target = table(spark, sf, "benchmark")
    own = {r.doc_id: features(r.text) for r in docs.collect()}
    s, t = Counter(b for f in own.values() for b in f), Counter(b for r in target.collect() for b in features(r.text))
    all_s, all_t = s.total(), t.total()
    gain = [math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000)))) for b in range(10000)]
    want = {}
    for key, f in own.items():
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        want[key] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((k for k in own if len(own[k]) >= 57), key=lambda k: (-want[k][2], k))
    for rank, key in enumerate(able[: 5 * len(able) // 100], 1):
        want[key][3] = rank
    assert {r.doc_id: list(r)[1:] for r in resampling.resample(docs, target).collect()} == want


def test_token_files_read_back(spark, docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(docs, str(tmp_path / "tokens"), path)
    found = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_tokens(spark, str(tmp_path / "tokens")).collect()}
    library, at = Tokenizer.from_file(path), 0
    for key, text in sorted((r.doc_id, r.text or "") for r in docs.collect()):
        ids = [*library.encode(text, add_special_tokens=False).ids, 0]
        assert found[key] == (at, ids), text[:50]
        at += len(ids)
    assert len(found) == docs.count()


def test_ranks_of_every_width():
    for n in range(9):
        ranks = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1][:n], np.uint32)
        controls, data = token_files.pack_ranks(ranks)
        assert len(controls) == -(-n // 4) and token_files.unpack_ranks(controls, data, n).tolist() == ranks.tolist()


def test_source_divergence_equals_plain_arithmetic(docs):
    by_lang, by_group = defaultdict(Counter), defaultdict(Counter)
    for r in docs.collect():
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (r.text or "").translate(LOWER))
        by_lang[r.lang or ""].update(set(terms))
        by_group[r.lang or "", r.source or ""].update(terms)

    def shares(counts, kept):
        total = sum(counts[t] for t in kept)
        return {t: 1 + 1_000_000_000 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

    def apart(p, q):
        return (p - q) * (p - q) // (p + q)

    want = set()
    for lang, seen in by_lang.items():
        kept = [t for t, n in seen.items() if n >= 10]
        groups = {s: shares(c, kept) for (l, s), c in by_group.items() if l == lang}
        whole = shares(sum((c for (l, _), c in by_group.items() if l == lang), Counter()), kept)
        for source, p in groups.items():
            pairs = [(-sum(apart(p[t], q[t]) for t in kept), other.encode()) for other, q in groups.items() if other != source]
            own = [(-apart(p[t], whole[t]), t.encode()) for t in kept if by_group[lang, source][t] and p[t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(own)[:10])):
                want |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    found = [tuple(r) for r in divergence.source_divergence(docs).collect()]
    assert len(found) == len(want) and set(found) == want


@pytest.mark.parametrize("held", [3, 300_000])
def test_term_sets_decide_as_documents_do(docs, monkeypatch, held):
    monkeypatch.setattr(divergence, "HELD_TERMS", held)
    monkeypatch.setattr(divergence, "ROW_TERMS", 7)
    terms, rows = Counter(), Counter()
    for r in divergence.tagged_terms(docs).collect():
        terms.update(set(r.terms))
    for r in divergence.term_sets(docs, 4).collect():
        assert len(set(r.terms)) == len(r.terms) <= 7
        rows.update(r.terms)
    assert terms.keys() == rows.keys() and all(rows[t] == n if n < 4 else 4 <= rows[t] <= n for t, n in terms.items())


def test_empty_tables(spark, sf, docs, tmp_path):
    none, target = docs.limit(0), table(spark, sf, "benchmark")
    assert not resampling.resample(none, target).collect()
    assert resampling.resample(docs, target.limit(0)).count() == docs.count()
    assert not divergence.source_divergence(none).collect()
    token_files.write_tokens(none, str(tmp_path / "none"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert not token_files.read_tokens(spark, str(tmp_path / "none")).collect()


def test_spaces_that_tokens_may_reach_over_are_found():
    plain = ["", "a", "a b", "a\nb c", "a\n", "\na b", "\u3000a b", "a\x1cb \x1cc"]
    joined = [" ", " a", "a ", "a  b", "a \nb", "a \u3000b", "a \xa0b", "a \n"]
    assert [t for t in plain + joined if token_files.has_joined_space(t)] == joined


def test_punctuation_after_letters_has_the_tokenizers_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "One, two, three; (four), five... six... seven), eight), nine!? ten!?"
    ids = token_files.TextIds(path)
    assert np.frombuffer(ids.encode(text), ids.dtype).tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert set(ids.spaced.marks) == {",", ";", "),", "!?"}


def test_words_beside_a_line_break_are_kept_one_by_one():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, ids = Tokenizer.from_file(path), token_files.TextIds(path)
    # Made-up words in several scripts, with line breaks beside words and beside other white space.
    for text in ("Un café.\nÉlan, ночь\nΑώ 2024!", "a\n\nb c\n", "\na b", "a\n\tb c\r\nd", "x\x1c\ny \xadz ªµ 1a a1 's\n'sir <|endoftext|>\nx"):
        assert np.frombuffer(ids.encode(text), ids.dtype).tolist() == library.encode(text, add_special_tokens=False).ids, text
    assert {"café", "ночь"} <= ids.spaced.keys() and {"Élan", "Αώ"} <= ids.first.keys()
    assert "café.\nÉlan," not in ids.spaced
