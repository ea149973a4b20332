"""How far the sources of each language differ in their words, and which words set each source apart.

Each language keeps the terms that occur in enough of its documents. Every source's share of each term is a whole number of
billionths, so all sums are exact and do not depend on the order of the rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.texts import stored, table, utf8

MIN_DOCUMENTS = 10
TOP_TERMS = 10
#: Source and term counts that one task compares at a time, on average.
GROUP_COUNTS = 50_000
#: Different terms that a task counts before it passes them on, and terms of one row that it passes on.
HELD_TERMS = 300_000
ROW_TERMS = 5_000

#: Bytes of terms (ASCII letters and all bytes of other characters) with A-Z in lower case; others become a space.
_TERM_BYTE = bytes(b + 32 * (65 <= b <= 90) if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def _term_lists(text: pa.Array) -> Iterator[list[bytes]]:
    """Each text's terms in order: its runs of ASCII letters and of all other characters."""
    return (t.translate(_TERM_BYTE).split() for t in utf8(text))


def _strings(lists: Iterable[list[bytes]]) -> pa.Array:
    found, ends = [], [0]
    for terms in lists:
        found += terms
        ends.append(len(found))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found, pa.binary()).cast(pa.string()))


def tagged_terms(docs: DataFrame) -> DataFrame:
    """``docs`` with ``terms`` in place of ``text``, each followed by a space and the language."""

    @F.arrow_udf("array<string>")
    def cut(text: pa.Array, lang: pa.Array) -> pa.Array:
        return _strings([t + tag for t in terms] for terms, tag in zip(_term_lists(text), (b" " + name for name in utf8(lang))))

    return docs.select("lang", "source", cut.asNondeterministic()("text", "lang").alias("terms"))


def term_sets(docs: DataFrame, enough: int) -> DataFrame:
    """Rows of ``terms``, tagged with their language, from which a vectorizer learns which terms ``enough`` documents have.

    A task counts the documents of each term first, and puts the term in that many rows. A term that reaches ``enough`` documents within
    the task goes in ``enough`` rows, as that decides the matter. So common words are not passed on once for every document.
    """

    def rows(seen: dict[bytes, Counter[bytes]]) -> pa.RecordBatch:
        layers: list[list[bytes]] = [[] for _ in range(enough)]
        for lang, counts in seen.items():
            for term, n in counts.items():
                tagged = term + b" " + lang
                for layer in layers[:n]:
                    layer.append(tagged)
        # No term is in a layer twice, so a layer may be cut into several rows.
        cut = [layer[at : at + ROW_TERMS] for layer in layers for at in range(0, len(layer), ROW_TERMS)]
        return pa.RecordBatch.from_arrays([_strings(cut)], names=["terms"])

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, Counter[bytes]] = defaultdict(Counter)
        for batch in batches:
            for terms, lang in zip(_term_lists(batch.column("text")), utf8(batch.column("lang"))):
                seen[lang].update(set(terms))
            if sum(map(len, seen.values())) > HELD_TERMS:
                yield rows(seen)
                seen.clear()
        yield rows(seen)

    return docs.select("lang", "text").mapInArrow(combine, "terms array<string>")


def share(n: Column, total: Column, kept: Column) -> Column:
    """A smoothed share in billionths: one, and what ``n`` + 2 is of ``total`` and 2 for each kept term, rounded down.

    Long division in three steps of a thousand, as a billion times a count can exceed a long.
    """
    whole, rest, result = F.greatest(total + 2 * kept, F.lit(1)), n + 2, F.lit(0)
    for _ in range(3):
        result = result * 1000 + F.call_function("div", rest * 1000, whole)
        rest = rest * 1000 % whole
    return result + 1


def distance(p: Column, q: Column) -> Column:
    """The term's part in the triangular discrimination of two shares, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def term_counts(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> tuple[DataFrame, DataFrame]:
    """(``lang, source, index, n``: how often each group has each kept term; ``index, lang, term``: the kept terms).

    Terms carry their language, so one vectorizer holds a separate vocabulary for each. Every term of at least ``min_documents``
    documents of its language is kept: the vocabulary has no size limit.
    """
    vectorizer = CountVectorizer(inputCol="terms", outputCol="vector", minDF=float(min_documents), vocabSize=2**31 - 1)
    model = vectorizer.fit(term_sets(docs, min_documents))
    kept = pa.table({"index": pa.array(range(len(model.vocabulary)), pa.int32()), "tagged": pa.array(model.vocabulary, pa.string())})
    vocabulary = stored(docs.sparkSession.createDataFrame(kept).select(
        "index", F.expr("substring(tagged, instr(tagged, ' ') + 1)").alias("lang"), F.substring_index("tagged", " ", 1).alias("term")), "vocabulary")
    vector = F.unwrap_udt("vector")
    counted = model.transform(tagged_terms(docs)).select(
        "source", F.inline(F.arrays_zip(vector["indices"].alias("index"), vector["values"].alias("n"))))
    counts = counted.groupBy("source", "index").agg(F.sum("n").cast("long").alias("n"))  # an index belongs to one language
    return stored(counts.join(vocabulary.drop("term"), "index"), "term-counts"), vocabulary


def _common_terms(rows: pa.Table) -> pa.Table:
    """What the terms that two sources both have add to their distance, beyond the sum of what each term adds alone."""
    source = rows.column("source").combine_chunks().dictionary_encode()
    code, names = source.indices.to_numpy(), source.dictionary
    _, term = np.unique(rows.column("index").to_numpy(), return_inverse=True)
    p, none = rows.column("p").to_numpy(), rows.column("p_none").to_numpy()

    def f(a, b):
        return (a - b) ** 2 // (a + b)

    found = []
    for g in range(len(names)):
        own = code == g
        here = np.zeros(term.max() + 1, np.int64)
        here[term[own]] = p[own]
        q, q_none = here[term], none[own][0]
        both = np.flatnonzero((q > 0) & ~own)
        a, a_none, b = p[both], none[both], q[both]
        extra = f(a, b) - f(a, q_none) - f(a_none, b) + f(a_none, q_none)
        found.append(np.bincount(code[both], extra, len(names)))  # whole numbers, exact in doubles
    value = np.array(found).astype(np.int64).ravel()
    n = len(names)
    return pa.table({"lang": pa.repeat(rows.column("lang")[0], n * n), "source": names.take(pa.array(np.repeat(np.arange(n), n))),
                     "item": names.take(pa.array(np.tile(np.arange(n), n))), "value": value})


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: for every source of every language, its distance to each other source of the language
    (part ``pair``) and the terms that it has more of than its language (part ``term``), by falling value.

    NULL texts, languages and sources count as empty. Other columns are ignored. A language without kept terms has
    distances of 0. An empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts, vocabulary = term_counts(docs, min_documents)

    kept = vocabulary.groupBy("lang").agg(F.count("*").alias("kept"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kept, "lang", "left").fillna(0)
    groups = stored(groups.withColumn("p_none", share(F.lit(0), F.col("total"), F.col("kept"))), "groups")
    shares = stored(counts.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("kept"))), "shares")

    # The distance of two sources is the sum of: all terms as if neither source had them, the change that each source's own
    # terms make to that, and a correction for the terms that both have.
    other = groups.select("lang", F.col("source").alias("item"), F.col("p_none").alias("q_none"))
    apart = F.col("source") != F.col("item")
    neither = distance(F.col("p_none"), F.col("q_none"))
    base = groups.join(other, "lang").where(apart).select("lang", "source", "item", (F.col("kept") * neither).alias("value"))
    levels = shares.groupBy("lang", "source", "p", "p_none").agg(F.count("*").alias("terms"))
    alone = levels.join(other, "lang").where(apart).groupBy("lang", "source", "item").agg(
        F.sum(F.col("terms") * (distance(F.col("p"), F.col("q_none")) - neither)).alias("value"))
    turned = alone.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    parts = -(-shares.count() // GROUP_COUNTS)
    common = shares.select("lang", "source", "index", "p", "p_none").groupBy(
        "lang", F.pmod(F.xxhash64("index"), F.lit(max(1, parts)))).applyInArrow(_common_terms, "lang string, source string, item string, value long")
    pairs = base.union(alone).union(turned).union(common.where(apart)).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    whole = counts.groupBy("lang", "index").agg(F.sum("n").alias("lang_n"))
    lang_total = counts.groupBy("lang").agg(F.sum("n").alias("lang_total"))
    q = share(F.col("lang_n"), F.col("lang_total"), F.col("kept"))
    typical = shares.join(whole.join(lang_total, "lang"), ["lang", "index"]).withColumn("q", q).where("p > q")
    typical = typical.select("lang", "source", "index", distance(F.col("p"), F.col("q")).alias("value")).join(
        vocabulary.select("index", F.col("term").alias("item")), "index")

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumns({"part": F.lit("pair"), "rank": place}).select(columns).union(
        typical.withColumns({"part": F.lit("term"), "rank": place}).where(F.col("rank") <= top_terms).select(columns))


def document_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Distances between the sources of each language in the ``documents`` table, and the terms typical of each source."""
    return source_divergence(table(spark, root, "documents"))
