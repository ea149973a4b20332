"""Personal data, page text, toxicity and benchmark leaks: strict patterns, round trips and held-out accuracy."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pytest

from fleetlake.llm import decontaminate, html_text, pii, toxicity
from fleetlake.llm.texts import table


@pytest.fixture(scope="module")
def span_model(spark):
    return pii.train_span_model(spark)


def luhn(digits: str) -> bool:
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str) -> list:
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 16 <= len(re.sub(r"\D", "", t)) <= 19 and luhn(re.sub(r"\D", "", t))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 8 <= len(re.sub(r"\D", "", t)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (pattern, good) in patterns.items() for m in re.finditer(pattern, text) if good(m[0])]


def test_certain_spans_equal_plain_patterns(spark, sf):
    r = random.Random(4)  # made-up texts, dense with the patterns' own signs
    noise = ["".join(r.choice("ab1290.@@-+ ()_%é") for _ in range(60)) for _ in range(3000)]
    noise += ["1.2.3.4.5.6.7.8 001.02.3.255 256.1.1.1", "4539 1488 0343 6467 4539148803436467", "a@b.c_d@e.f.g", "+1 (23) 4-5-6.7 8 +"]
    for text in [x.text for x in table(spark, sf, "documents").collect()] + noise:
        assert pii.certain_spans(text) == plain_spans(text)


def test_long_rows_of_numbers_take_linear_time():
    row = " ".join(map(str, range(10, 99))) + " "
    began = time.perf_counter()
    assert not [s for s in pii.candidates(row * 4000 + "16th") if s[0] == "card"]  # about a million characters
    assert time.perf_counter() - began < 30
    assert [s for s in pii.candidates("4111 1111 1111 1111") if s[0] == "card"] and not [s for s in pii.candidates("4111 1111 1111 1111x") if s[0] == "card"]


def test_candidate_selection_holds_on_new_candidates(span_model):
    rows = pii.labelled_candidates(3000, seed=99)
    scores = span_model.scores(np.array([pii.features(t, s) for t, s, _ in rows], float))
    chosen = scores >= np.array([span_model.thresholds[s[0]] for _, s, _ in rows])
    label = np.array([x for *_, x in rows])
    assert label[chosen].mean() > 0.97 and chosen[label == 1].mean() > 0.9


def test_sentences_written_by_hand(span_model):
    # Made-up addresses and numbers.
    for text in (
        "Lines 100-200-3000 of the file are empty.", "The coordinates 52 5200 13 4050 point to a square.", "Its hardware address is 12:34:56:78:9a:bc.",
        "Sizes 10 20 30 40 50 fit.", "It took 12:30:45 hours, from 2019-05-01 to 2020-06-30.", "Chapters 12-14 and 100-120, score 21-19.", "See 10.1000/182 and 3.14159 26535.",
    ):
        assert pii.redacted(text, span_model) == text
    for text, clean in (
        ("Please call 212-555-0143 after six.", "Please call [phone] after six."), ("Our office: (212) 555-0143, ask for Kim.", "Our office: [phone], ask for Kim."),
        ("Send it to kim [at] example [dot] com today.", "Send it to [email] today."), ("Server 2001:db8::8a2e:370:7334 is down.", "Server [ip] is down."),
    ):
        assert pii.redacted(text, span_model) == clean


def test_redaction_replaces_found_data_only(spark, span_model):
    # Made-up addresses and numbers.
    rows = [(1, "Write to a.b@mail.example.com or call (212) 555-0143 today", 9), (2, "Version 2.0 of 2024-01-05", None), (3, None, None), (4, "", 0),
            (5, "cards 4539148803436467 4539148803436467.", 1), (6, "x" * 200_000 + " 10.0.0.1", 1)]
    found = {r.doc_id: r for r in pii.redact(spark.createDataFrame(rows, "doc_id long, text string, n_chars long"), span_model).collect()}
    assert found[1].text == "Write to [email] or call [phone] today" and found[1].n_chars == len(found[1].text)
    assert (found[2].text, found[3].text, found[4].text) == (rows[1][1], None, "")
    assert found[5].text == "cards [card] [card]." and found[6].text.endswith("x [ip]")


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><p>no</p>";</script></head><body class="with-sidebar">
<header><a href="/">Site</a></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="cookie-notice">We use cookies here.</div>
<article><h1>Head &amp; shoulders</h1><p>First <b>bo</b>ld&nbsp;  text<br>goes on.<p title="a > b">Second <a href="/x">link</a>.</p>
<div class="ad">Buy this now, it is very good.</div><ul><li>One</li><li>Two</li></ul></article>
<section id="comments"><article><p>I liked this article a lot, it was long and full of good words.</p></article></section>
<form><label>Name</label><input name="n"></form><aside>More to read</aside><footer>&copy; Site</footer></body>"""


def test_main_text_of_a_page(spark):
    tree = html_text.train_block_tree(spark)
    assert html_text.main_text(PAGE, tree) == "Head & shoulders\nFirst bold text goes on.\nSecond link.\nOne\nTwo"
    plain = "<html><body><ul><li><a href=1>a</a></li><li><a href=2>b c</a></li></ul><div><p>" + "</p><p>".join(["word " * 40] * 3) + "</p></div></body></html>"
    assert html_text.main_text(plain, tree) == "\n".join([("word " * 40).strip()] * 3)
    rows = spark.createDataFrame([(1, None, "t"), (2, "", "t"), (3, "<p", "t"), (4, "<article><p>" + "long text " * 50_000, "t")], "page_id long, html string, text string")
    found = {r.page_id: r.text for r in html_text.with_main_text(rows, tree).collect()}
    assert (found[1], found[2], found[3]) == ("", "", "") and found[4] == ("long text " * 50_000).strip()


def test_main_text_where_names_mislead(spark):
    tree = html_text.train_block_tree(spark)
    long = " ".join(["word"] * 45)
    body = f"<h1>A title</h1><p>{long}</p><p>{long}</p>"
    rest = "<nav><a href='/'>Home</a></nav>", "<div class='sidebar'><p>More to read here.</p></div><footer>Imprint</footer>"
    for page in (
        f"<article><div class='entry-header'><h1>A title</h1></div><p>{long}</p><p>{long}</p></article>",
        f"<div class='content-with-sidebar'>{body}</div>",
        f"<div class='page sidebar-right'>{body}</div>",
        f"<div>{body}</div>",
        f"<main>{body}</main><a href='/b'><div>Another story of some length that you may like to read next</div><p>By someone</p></a>",
    ):
        assert html_text.main_text(page.join(rest), tree) == f"A title\n{long}\n{long}", page
    # An anchor without a target, a link left open and one closed too early are no reason to drop text.
    odd = "<article><p><a name=top>Short text.<p><a href=/x>Link</a> and text.<a href=/y><div>Linked</a> not linked at all, this part.</div><p>Last.</article>"
    assert html_text.main_text(odd, tree).endswith("Last.") and html_text.main_text(odd, tree).startswith("Short text.\nLink and text.")
    # Inside an article, text that is no link stays whatever its length and neighbours.
    sizes = [(words, links) for words in (0, 1, 5, 12, 30, 36, 60) for links in (0, 0.3, 1)]
    inside = [(words, 0.1, *before, *after, 1, 0, 0) for words, links in sizes[3::3] for before in sizes for after in sizes]
    assert (tree.predict(np.array(inside)) > 0.5).all()
    # Columns 0 and 1 describe the block, 2 to 5 its neighbours.
    assert 0 in tree.feature and set(tree.feature) & {2, 3, 4, 5}


def test_block_tree_on_new_layouts(spark):
    tree = html_text.train_block_tree(spark)
    rows = html_text.labelled_blocks(200, seed=123)
    right = (tree.predict(np.stack([x for x, _ in rows])) > 0.5) == np.array([y for _, y in rows])
    assert right.mean() > 0.97


def test_article_text_of_all_pages(spark, sf):
    """The given pages keep their text in one article element."""
    import html

    for row in html_text.with_main_text(table(spark, sf, "pages"), html_text.train_block_tree(spark)).collect():
        body = re.search(r"<article>(.*?)</article>", row.html, re.S)[1]
        blocks = [" ".join(html.unescape(re.sub(r"</?b>", "", b).replace("<br>", " ")).split()) for b in re.split(r"</?(?:p|h1)>", body)]
        assert row.text == "\n".join(b for b in blocks if b)


def test_toxicity_on_documents_outside_training(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    docs, labels = (table(spark, root, n) for n in ("documents", "labels"))
    model = toxicity.train_severity(docs, labels.filter("doc_id % 2 = 0"))
    assert (np.diff(model.thresholds) >= 0).all()
    rows = toxicity.with_severity(docs, model).drop("quality").join(labels.filter("doc_id % 2 = 1").withColumnRenamed("toxic", "label"), "doc_id").toPandas()
    assert rows[rows.toxic].label.mean() > 0.9 and rows[rows.label == 1].toxic.mean() > 0.8  # a few labels are wrong
    odd = toxicity.with_severity(spark.createDataFrame([(1, None, 1), (2, "", 2)], "doc_id long, text string, severity int"), model).collect()
    assert not any(r.toxic for r in odd)


def test_common_subsequence_equals_the_table_method():
    r = random.Random(5)
    for _ in range(200):
        a, b = ([r.randrange(6) for _ in range(r.randint(1, 80))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert decontaminate.common_subsequence(decontaminate._places(np.array(a)), len(a), b) == best[-1][-1]


def test_copies_and_paraphrases_are_found(spark, sf):
    """Benchmark items planted in other documents, as they are or with words left out and replaced (made up for the test)."""
    r = random.Random(6)
    items = [(x.item_id, x.text) for x in table(spark, sf, "benchmark").collect()]
    hosts = [x.text.split() for x in table(spark, sf, "documents").filter("length(text) between 800 and 3000").limit(200).collect()]
    rows, copied, changed = [(None, None), (-1, ""), (-2, "short")], set(), set()
    for k, (item, text) in enumerate(items):
        host, words = hosts[k], text.split()
        rows.append((2 * k, " ".join([*host[:50], *words, *host[50:]])))
        copied.add((2 * k, item))
        kept = [w if r.random() > 0.1 else r.choice(host) for w in words if r.random() > 0.05]
        rows.append((2 * k + 1, " ".join([*host[:31], *kept, *host[31:]])))
        changed.add((2 * k + 1, item))
    docs = spark.createDataFrame(rows, "doc_id long, text string").union(table(spark, sf, "documents").selectExpr("doc_id + 1000000", "text"))
    found = decontaminate.with_leaks(docs, table(spark, sf, "benchmark")).select("doc_id", "leaks.item_id").filter("doc_id < 1000000").collect()
    pairs = {(x.doc_id, i) for x in found for i in x.item_id}
    assert copied <= pairs and len(changed & pairs) >= 0.85 * len(changed)
    clean = [(x.doc_id, x.text) for x in table(spark, sf, "documents").collect()]
    assert len(pairs - copied - changed) <= sum(any(t in c for _, c in clean) for _, t in items)


COMMON = "we can see that the old house by the river is still in use for the school".split()
RARE = [f"{a}{b}" for a in ("bral", "cust", "dwim", "fask", "gorp") for b in ("ent", "ilo", "unda", "osk")]


def leaks_in(spark, text: str) -> set[int]:
    """Items found in ``text``: 1 is a sentence of common words, 2 is one of rare words (all texts are made up for the test)."""
    r = random.Random(8)
    others = [" ".join(r.sample(COMMON, len(COMMON)) + r.choices(["and", "then", "they", "went", "home"], k=15)) for _ in range(400)]
    docs = spark.createDataFrame([(0, text), *enumerate(others, 1)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(COMMON)), (2, " ".join(RARE))], "item_id long, text string")
    return {leak.item_id for leak in decontaminate.with_leaks(docs, benchmark).filter("doc_id = 0").first().leaks}


def test_a_copy_is_found_between_rare_words_of_other_items(spark):
    around = RARE[::-1] * 2
    for shift in range(4):
        assert leaks_in(spark, " ".join([*around[shift:], *COMMON, *around])) == {1}


def test_a_paraphrase_with_words_seen_nowhere_else_is_found(spark):
    names = [f"zq{i}x" for i in range(40)]
    changed = [names[i] if i in (3, 8, 12) else word for i, word in enumerate(COMMON)]
    assert leaks_in(spark, " ".join([*names[:20], *changed, *names[20:]])) == {1}


def test_every_passage_shapes_the_latent_space(spark):
    """Also passages that are mostly words outside the benchmark; with as many dimensions as words, the space inverts A'A."""
    r = random.Random(9)
    texts = [" ".join(r.choices(RARE[:8], k=4) + [f"zq{r.randrange(500)}x" for _ in range(28)]) for _ in range(300)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    item, weights = decontaminate.Item.of(1, " ".join(RARE[:8])), decontaminate.word_weights(docs)
    rows, projection = decontaminate.latent_space(docs, [item], weights)
    words = np.unique(item.words)
    matrix = []
    for passage in [decontaminate.hashed_words(t.encode()) for t in texts] + [item.words]:
        length = np.sqrt((weights[passage].astype(float) ** 2).sum())
        matrix.append([(passage == word).sum() * weights[word] / length for word in words])
    scaled = projection[rows[words]] / weights[words, None]
    np.testing.assert_allclose(scaled @ scaled.T @ (np.array(matrix).T @ np.array(matrix)), np.eye(len(words)), atol=0.01)


def test_scripts_without_spaces_and_short_items(spark, sf):
    signs, pick = [chr(0x4E00 + 37 * i) for i in range(300)], random.Random(5)
    items = [(i, "".join(pick.choices(signs, k=pick.randrange(12, 25))) + "。") for i in range(60)] + [(100, "The"), (101, "Yes. It is")]
    docs = table(spark, sf, "documents").select("doc_id", "text")
    copies = [(-1 - i, "x " + "".join(pick.choices(signs, k=30)) + items[i][1] + "".join(pick.choices(signs, k=30))) for i in range(20)]
    copies += [(-100, "First line\nthe\nlast line"), (-101, "He said: no.\nyes! It is."), (-102, "the yes it is")]
    rows = docs.union(spark.createDataFrame(copies, docs.schema))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.with_leaks(rows, benchmark).filter("size(leaks) > 0").select("doc_id", "leaks.item_id").collect()
    alone = {r.doc_id: [100] for r in rows.collect() if any(re.findall("[a-z0-9]+", s.lower()) == ["the"] for s in re.split("[.?!\n]", r.text or ""))}
    assert 0 < len(alone) < docs.count() / 5
    assert {r.doc_id: r.item_id for r in found} == {**{-1 - i: [i] for i in range(20)}, **alone, -101: [101]}
