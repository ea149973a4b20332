"""Personal data in texts: e-mail addresses, IP addresses, payment cards and phone numbers.

Strict patterns give the certain spans. Besides, high-recall generators propose overlapping candidates in other formats (national
phone numbers, spelled-out or international e-mail addresses, IPv6, cards that stand side by side). Gradient-boosted trees score
each candidate by its format and its context, and a threshold calibrated for each kind on held-out candidates selects those to redact.
"""

from __future__ import annotations

import ipaddress
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.texts import table, texts
from fleetlake.llm.trees import Tree, tree_of

KINDS = ("email", "ip", "card", "phone")
#: Share of selected held-out candidates that must be right.
PRECISION = 0.99
TRAINING_SPANS = 4000

Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, so these skip the runs' inner digits and stay linear.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]|[(\[{ ]at[)\]} ]|::")


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def certain_spans(text: str) -> list[Span]:
    """Matches of the strict patterns, by kind and then place; those of one kind do not overlap."""
    found: list[Span] = []
    at, end = text.find("@"), 0
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (host := _HOST.match(text, at + 1)):
            end = host.end()
            found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := digits_of(m[0])) <= 19 and luhn(digits):
            found.append(("card", m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 8 <= len(digits_of(m[0])) <= 15:
            found.append(("phone", m.start(), m.end()))
    return found


_WORD_EMAIL = re.compile(
    r"[\w.+-]{1,64}(?:@| ?[(\[{]at[)\]}] ?| at )[\w-]{1,63}(?:(?:\.| ?[(\[{]dot[)\]}] ?| dot )[\w-]{1,63}){1,6}")
_IPV6 = re.compile(r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])")
_DIGIT_RUN = re.compile(r"(?<!\w)[0-9](?:[ .-]?[0-9]){11,}+")
_DIGIT_GROUP = re.compile(r"[0-9]+")
_LOCAL_PHONE = re.compile(r"(?<![\w.+-])(?:\([0-9]{1,5}\)|[0-9]{2,5})(?:[ ./-]{1,2}\(?[0-9]{2,5}\)?){1,5}(?![\w-])(?!\.[0-9])")


def candidates(text: str) -> list[Span]:
    """Possible spans of each kind. They may overlap, and most of a hard text's are wrong."""
    found = [("email", m.start(), m.end()) for m in _WORD_EMAIL.finditer(text)]
    found += [("ip", m.start(), m.end()) for m in _IPV6.finditer(text)]
    found += [("ip", m.start(), m.end()) for m in _IP.finditer(text)]
    for run in _DIGIT_RUN.finditer(text):
        if text[run.end() : run.end() + 1].isalnum() or text.startswith("_", run.end()):
            continue  # tested here, as the pattern would start again at each of the run's numbers
        groups = [(m.start(), m.end()) for m in _DIGIT_GROUP.finditer(text, run.start(), run.end())]
        for i, (start, _) in enumerate(groups):  # whole groups of digits that together are as long as a card
            n = 0
            for low, high in groups[i:]:
                n += high - low
                if n > 19:
                    break
                if n >= 13:
                    found.append(("card", start, high))
    found += [("phone", m.start(), m.end()) for m in _LOCAL_PHONE.finditer(text)]
    return found


_CUES = [re.compile(p, re.I) for p in (
    r"\b(?:tel|phone|call|fax|mobile|cell|whatsapp|sms|dial|ring|contact)\b", r"\b(?:mail|e-mail|email|write|contact|address)\b",
    r"\b(?:card|visa|mastercard|amex|credit|debit|pay)\b", r"\b(?:ip|host|server|address|ping|ssh|login)\b",
    r"\b(?:version|release|v|section|chapter|build|isbn|order|invoice|no|nr|id|serial|part|ref|pages?|score|date|on|from|since)\b\W*\Z")]


def features(text: str, span: Span) -> list[float]:
    """Format and context of one candidate."""
    kind, start, end = span
    body, before, after = text[start:end], text[max(0, start - 30) : start], text[end : end + 2]
    digits, groups = digits_of(body), _DIGIT_GROUP.findall(body)
    try:
        valid_ip = bool(ipaddress.ip_address(body))
    except ValueError:
        valid_ip = False
    last = re.split(r"[^\w]", body)[-1]
    return [
        float(KINDS.index(kind)), len(body), len(digits), len(groups), len(groups[0]) if groups else 0, len(groups[-1]) if groups else 0,
        max(map(len, groups), default=0), float(len(digits) >= 13 and luhn(digits)), float(digits[:1] in ("3", "4", "5", "6") and digits != ""),
        len(set(digits)), valid_ip, body.count(":"), body.count("."), body.count("-"), body.count("/"), body.count("("), "@" in body,
        float(bool(re.search(r"[(\[{]", body))), len(last) if last.isalpha() else 0, before[-1:].isalnum(), after[:1].isalnum(),
        *(float(bool(cue.search(before))) for cue in _CUES),
    ]


def labelled_candidates(n: int = TRAINING_SPANS, seed: int = 11) -> list[tuple[str, Span, int]]:
    """(text, candidate, label) from made-up sentences; label 1 if the candidate is the personal data put there."""
    r = random.Random(seed)
    number = lambda k: "".join(r.choice("0123456789") for _ in range(k))
    word = lambda: "".join(r.choice("abcdefghilmnoprstuv") for _ in range(r.randint(2, 9)))

    def card(k: int = 16) -> str:
        head = r.choice("3456") + number(k - 2)
        return next(head + d for d in "0123456789" if luhn(head + d))

    def spaced(digits: str) -> str:
        gap = r.choice((" ", "-", ""))
        return gap.join(digits[i : i + 4] for i in range(0, len(digits), 4))

    host = lambda: f"{word()}.{r.choice(('com', 'org', 'net', 'example', 'de', 'fr', 'io'))}"
    good = [
        ("email", ("mail", "write to", "contact", ""), lambda: f"{word()}{r.choice(('@', ' (at) ', '[at]', ' at '))}{host()}"),
        ("email", ("mail", "contact", ""), lambda: f"{word()} [at] {word()} [dot] com"),
        ("email", ("", "mail"), lambda: f"{word()}é.{word()}@{word()}ü.{r.choice(('de', 'fr'))}"),
        ("ip", ("host", "server", "ip", ""), lambda: ":".join(f"{r.randrange(65536):x}" for _ in range(8))),
        ("ip", ("host", "from", ""), lambda: f"2001:db8::{r.randrange(65536):x}:{r.randrange(1, 65536):x}"),
        ("card", ("card", "visa", "pay with", "", ""), lambda: spaced(card())),
        ("card", ("amex", ""), lambda: card(15)),
        ("phone", ("call", "tel", "phone:", "fax", ""), lambda: f"({number(3)}) 555-{number(4)}"),
        ("phone", ("call", "tel.", "mobile"), lambda: f"0{number(3)} {number(3)} {number(4)}"),
        ("phone", ("call", "phone", "mobile"), lambda: f"{number(3)}-{number(3)}-{number(4)}"),
    ]
    # Rows of numbers may look like a phone number, so only the words before one tell; hardware addresses resemble IPv6.
    numbers = lambda gap: gap.join(number(r.randint(2, 5)) for _ in range(r.randint(2, 6)))
    hardware = lambda: r.choice(":-").join(f"{r.randrange(256):02x}" for _ in range(r.choice((6, 6, 8))))
    bad = [
        ("order", lambda: number(r.randint(13, 19))), ("", lambda: spaced(number(16))), ("version", lambda: ".".join(number(r.randint(1, 3)) for _ in range(r.randint(4, 5)))),
        ("", lambda: f"20{number(2)}-{number(2)}-{number(2)}"), ("on", lambda: f"{number(2)}/{number(2)}/20{number(2)}"),
        ("from", lambda: f"20{number(2)}-20{number(2)}"), ("at", lambda: f"{number(2)}:{number(2)}:{number(2)}"), ("pages", lambda: f"{number(3)}-{number(3)}"),
        ("isbn", lambda: f"978-{number(1)}-{number(4)}-{number(4)}-{number(1)}"), ("", lambda: f"{word()} at {word()}. {word()}"), ("", lambda: f"{number(3)} {number(3)}"),
        ("", lambda: f"{number(3)} {number(3)} {number(3)}"), ("score", lambda: f"{number(2)} - {number(2)}"), ("look", lambda: f"{word()} at {word()}.{word()}"),
        ("", lambda: f"{number(4)} {number(4)}"), ("id", lambda: f"{number(4)}-{number(4)}-{number(4)}"),
        ("", lambda: numbers("-")), ("", lambda: numbers(" ")), ("lines", lambda: numbers(r.choice(" ./-"))), ("", lambda: f"{number(3)}-{number(3)}-{number(4)}"),
        ("", hardware), ("device", hardware), ("address", hardware),
    ]
    rows: list[tuple[str, Span, int]] = []
    while len(rows) < n:
        left, right = " ".join(word() for _ in range(r.randint(0, 6))), " ".join(word() for _ in range(r.randint(1, 5)))
        kind, body = "", ""
        if r.random() < 0.5:
            kind, cues, make = r.choice(good)
            cue, body = r.choice(cues), make()
        else:
            cue, make = r.choice(bad)
            body = make()
        head = f"{left} {cue} ".lstrip() if cue else f"{left} ".lstrip()
        text = f"{head}{body}{r.choice((' ', '. ', ', '))}{right}"
        truth = (kind, len(head), len(head) + len(body))
        rows += [(text, span, int(span == truth)) for span in candidates(text)]
    return rows[:n]


@dataclass
class SpanModel:
    """Boosted trees over candidate features, with the score from which each kind is selected."""

    trees: list[Tree]
    weights: list[float]
    thresholds: dict[str, float]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        margin = sum(w * tree.predict(rows) for w, tree in zip(self.weights, self.trees, strict=True))
        return 1 / (1 + np.exp(-2 * margin))


def train_span_model(spark: SparkSession, n: int = TRAINING_SPANS, precision: float = PRECISION) -> SpanModel:
    """Boosted trees fitted on two thirds of ``n`` labelled candidates; thresholds calibrated on the rest."""
    rows = labelled_candidates(n)
    x, y = np.array([features(text, span) for text, span, _ in rows], float), np.array([label for *_, label in rows])
    held = np.arange(n) % 3 == 0
    fit = [(float(label), Vectors.dense(row.tolist())) for row, label in zip(x[~held], y[~held], strict=True)]
    frame = spark.createDataFrame(fit, ["label", "features"]).coalesce(1)
    fitted = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=1).fit(frame)
    model = SpanModel([tree_of(t) for t in fitted.trees], list(fitted.treeWeights), {})
    scores = model.scores(x[held])
    for i, kind in enumerate(KINDS):
        own = x[held][:, 0] == i
        order = np.argsort(-scores[own])
        ranked, right = scores[own][order], np.cumsum(y[held][own][order])
        good = np.flatnonzero(right / np.arange(1, len(right) + 1) >= precision)
        model.thresholds[kind] = max(0.5, float(ranked[good[-1]])) if len(good) else 1.1
    return model


def personal_spans(text: str, model: SpanModel) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, certain) by kind and place. A selected candidate never overlaps a certain span or a better candidate."""
    if not _TRIGGER.search(text):
        return []
    certain = certain_spans(text)
    spans = [(*span, True) for span in certain]
    taken = [(start, end) for _, start, end in certain]
    free = lambda start, end: all(end <= low or high <= start for low, high in taken)
    proposed = candidates(text)
    if taken:
        marks = np.array(sorted(taken))
        reach = np.maximum.accumulate(marks[:, 1])
        at = [int(np.searchsorted(marks[:, 0], end)) for _, _, end in proposed]
        proposed = [span for span, i in zip(proposed, at, strict=True) if i == 0 or reach[i - 1] <= span[1]]
    if proposed:
        scores = model.scores(np.array([features(text, span) for span in proposed], float))
        taken = []
        for i in np.argsort(-scores, kind="stable").tolist():
            kind, start, end = proposed[i]
            if scores[i] >= model.thresholds[kind] and free(start, end):
                spans.append((kind, start, end, False))
                taken.append((start, end))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("certain", pa.bool_())])


def with_personal_spans(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """``docs`` with ``spans``, an array of (kind, start, end, certain) in code points, end exclusive.

    The array is empty for a NULL or empty text. Every row and column of ``docs`` returns.
    """

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,certain:boolean>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = ("kind", "start", "end", "certain")
        for batch in batches:
            rows = [[dict(zip(names, span, strict=True)) for span in personal_spans(t, model)] for t in texts(batch)]
            yield pa.array(rows, pa.list_(_SPAN))

    return docs.withColumn("spans", find.asNondeterministic()(F.col(text)))


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with each personal span of ``text`` replaced by its kind in brackets, and ``n_chars`` to match where there is one.

    Texts without personal data, NULL ones too, stay as they are.
    """

    @F.arrow_udf("string")
    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([t and redacted(t, model) for t in batch.to_pylist()], pa.string())

    changed = docs.withColumn("text", clean.asNondeterministic()(F.col("text")))
    return changed.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars"))) if "n_chars" in docs.columns else changed


def redacted(text: str, model: SpanModel) -> str:
    parts, done = [], 0
    for kind, start, end, _ in sorted(personal_spans(text, model), key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts and digest of the certain spans, and all spans."""
    found = with_personal_spans(table(spark, root, "documents").select("doc_id", "text"), train_span_model(spark)).drop("text")
    certain = found.withColumn("certain", F.filter("spans", lambda s: s.certain))

    def count(kind: str) -> Column:
        return F.size(F.filter("certain", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return certain.select(
        "doc_id", *map(count, KINDS), F.sha2(_written(F.col("certain")).cast("binary"), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))
