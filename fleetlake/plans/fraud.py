"""Card-fraud data work: feature matrix, card velocity, splits, samples and metrics.

Transactions carry a power-law card distribution (one card can make a large share of
them), so no order-dependent feature uses a window over a whole card: windows cover
ranges of cards and time, or one card and day. Fitted lookups (category frequencies, card counts, medians, kept columns) are
small tables keyed by value; they are written as tables so batch and stream scoring
rebuild features exactly as training did.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.operators.ordering import positions, previous_values, ranges_for, running_sums, seeded_hash
from fleetlake.operators.quantiles import approx_medians, exact_medians, present
from fleetlake.session import checkpointed, new_work_dir
from fleetlake.sources.tables import read_table

# Sparse columns are dropped when fewer than this share of a frame's rows hold a value.
KEEP_SHARE = 0.3
# Columns kept whatever their fill rate.
ALWAYS_KEEP = ("P_emaildomain", "R_emaildomain", "DeviceType", "DeviceInfo")
# Sender e-mail domains treated as risky (matched as substrings, case-sensitive).
RISKY_DOMAINS = ("protonmail.com", "mail.ru", "yandex.ru", "tutanota.com")
# Raw numeric columns that enter the model after cleaning, in feature order.
BASE_FEATURES = ("card2", "card3", "card5", "addr1", "addr2", "dist1", "dist2")
# Derived features, in feature order.
DERIVED_FEATURES = ("TransactionAmt", "TransactionHour", "ProductCD_freq", "TxCount_24h", "RiskyEmail", "TimeSinceLastTx")
# Reach of the velocity windows, in seconds.
HOUR, DAY = 3600, 86400
# Fill for a feature that is still missing when the model sees it.
MODEL_MISSING = -1.0


def _numeric_columns(df: DataFrame, skip: Sequence[str] = ("TransactionID", "isFraud", "TransactionDT")) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)) and f.name not in skip]


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def with_identity(tx: DataFrame, identity: DataFrame) -> DataFrame:
    """Transactions left-joined to their (at most one) identity row."""
    return tx.join(identity, "TransactionID", "left")


# ------------------------------------------------------------------- fitted lookups


@dataclass
class Lookups:
    """Fitted lookups: value frequencies, card counts and per-column fill statistics."""

    product_freq: DataFrame  # ProductCD, ProductCD_freq
    card_counts: DataFrame  # card1, TxCount_24h
    fills: DataFrame  # column, present_count, rows, kept, median

    def save(self, path: str) -> None:
        self.product_freq.write.mode("errorifexists").parquet(f"{path}/product_freq")
        self.card_counts.write.mode("errorifexists").parquet(f"{path}/card_counts")
        self.fills.write.mode("errorifexists").parquet(f"{path}/fills")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Lookups":
        return cls(
            spark.read.parquet(f"{path}/product_freq"),
            spark.read.parquet(f"{path}/card_counts"),
            spark.read.parquet(f"{path}/fills"),
        )


def fit_fills(frame: DataFrame) -> DataFrame:
    """Per numeric and string column: present count, row count, kept flag, exact median."""
    numeric = _numeric_columns(frame)
    strings = [c for c in _string_columns(frame) if c != "ProductCD"]
    rows = frame.count()
    med = exact_medians(frame, numeric, partitions=ranges_for(frame.sparkSession, rows * len(numeric)))
    present_str = frame.agg(*[F.count(c).alias(c) for c in strings]) if strings else None
    parts = [med.select("column", "present_count", "median")]
    if present_str is not None:
        parts.append(present_str.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("long").alias("present_count"),
                     F.lit(None).cast("double").alias("median"))
            for c in strings
        ])).alias("s")).select("s.*"))
    allcols = frame.sparkSession.createDataFrame([(c,) for c in numeric + strings], "column string")
    stats = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    # A column never present in the frame has no statistics row; it counts as 0 present.
    stats = allcols.join(stats, "column", "left")
    filled = F.coalesce("present_count", F.lit(0))
    return stats.select(
        "column",
        filled.cast("long").alias("present_count"),
        F.lit(rows).cast("long").alias("rows"),
        (F.col("column").isin(*ALWAYS_KEEP) | (filled >= F.lit(KEEP_SHARE * rows))).alias("kept"),
        "median",
    )


def fit_lookups(train: DataFrame, fills: DataFrame | None = None) -> Lookups:
    """Fit category frequencies and card counts on the training frame (and its fills)."""
    n = train.count()
    freq = train.groupBy("ProductCD").agg(F.count(F.lit(1)).alias("c")).select(
        "ProductCD", (F.col("c") / F.lit(float(max(n, 1)))).alias("ProductCD_freq")
    )
    cards = train.groupBy("card1").agg(F.count(F.lit(1)).alias("TxCount_24h"))
    return Lookups(freq, cards, fills if fills is not None else fit_fills(train))


def _fill_map(fills: DataFrame) -> tuple[dict[str, float | None], set[str]]:
    """The fill statistics as driver-side values: one row per column, bounded by schema width."""
    rows = fills.select("column", "kept", "median").collect()
    return {r["column"]: r["median"] for r in rows}, {r["column"] for r in rows if r["kept"]}


def clean(frame: DataFrame, fills: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Cleaned ``columns``: NaN as missing, numeric fill by median, strings by 'missing'.

    A column dropped by the keep rule comes out NULL so the schema stays fixed.
    """
    medians, kept = _fill_map(fills)
    types = {f.name: f.dataType for f in frame.schema.fields}
    out = []
    for c in columns:
        if c not in kept:
            out.append(F.lit(None).cast(types[c]).alias(c))
        elif isinstance(types[c], T.StringType):
            out.append(F.coalesce(F.col(c), F.lit("missing")).alias(c))
        else:
            value = F.when(present(c), F.col(c))
            m = medians.get(c)
            out.append((F.coalesce(value, F.lit(m).cast("double")) if m is not None else value).alias(c))
    return out


def risky_email(domain: Column) -> Column:
    hit = None
    for d in RISKY_DOMAINS:
        cond = F.coalesce(domain.contains(d), F.lit(False))
        hit = cond if hit is None else hit | cond
    return F.when(hit, 1).otherwise(0).cast("int")


def time_since_last(frame: DataFrame, by: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """Add TimeSinceLastTx: seconds since the card's previous row (by time, then id) in ``by``."""
    prev = previous_values(frame, [*by, "card1"], ["TransactionDT", "TransactionID"], ["TransactionDT"], partitions)
    return prev.withColumn("TimeSinceLastTx", F.col("TransactionDT") - F.col("prev_TransactionDT")).drop(
        "prev_TransactionDT"
    )


def apply_features(
    frame: DataFrame, lookups: Lookups, fills: DataFrame | None = None, keep: Sequence[str] = (),
    raw: Sequence[str] = BASE_FEATURES,
) -> DataFrame:
    """Feature rows for ``frame`` (already carrying TimeSinceLastTx) from fitted lookups.

    ``raw`` are the numeric columns that become features once cleaned; ``keep`` are further columns of ``frame`` carried
    through unchanged.
    """
    fills = fills if fills is not None else lookups.fills
    cleaned = frame.select(
        "TransactionID", *[c for c in ("subset",) if c in frame.columns], "isFraud", "TransactionDT",
        "TransactionAmt", "ProductCD", "card1", "TimeSinceLastTx", *keep,
        *clean(frame, fills, [*[c for c in raw if c != "card1"], "P_emaildomain"]),
    )
    joined = cleaned.join(lookups.product_freq, "ProductCD", "left").join(lookups.card_counts, "card1", "left")
    return joined.select(
        "TransactionID", *[c for c in ("subset",) if c in frame.columns], "isFraud", "TransactionAmt",
        F.pmod(F.floor(F.col("TransactionDT") / 3600), F.lit(24)).cast("long").alias("TransactionHour"),
        "ProductCD_freq",
        F.col("TxCount_24h").cast("long").alias("TxCount_24h"),
        risky_email(F.col("P_emaildomain")).alias("RiskyEmail"),
        F.col("TimeSinceLastTx").cast("long").alias("TimeSinceLastTx"),
        *raw, *keep,
    )


def default_split_dt(tx: DataFrame) -> int:
    """Time split at 80% of the table's TransactionDT span (one scalar aggregate)."""
    lo, hi = tx.agg(F.min("TransactionDT"), F.max("TransactionDT")).first()
    return int(lo + 0.8 * (hi - lo)) if lo is not None else 0


def fraud_feature_matrix(
    tx: DataFrame, identity: DataFrame, split_dt: int | None = None, lookup_dir: str | None = None
) -> DataFrame:
    """Feature matrix of a time split: train before ``split_dt``, test from it on.

    Each frame is cleaned with its own keep rule and medians; frequencies and card
    counts are fitted on train and looked up for both (unseen values give NULL).
    TimeSinceLastTx looks back within the frame. Lookups are written under
    ``lookup_dir`` when given.
    """
    split = default_split_dt(tx) if split_dt is None else int(split_dt)
    joined = with_identity(tx, identity).withColumn(
        "subset", F.when(F.col("TransactionDT") < split, F.lit("train")).otherwise(F.lit("test"))
    )
    # Written once to the shared checkpoint folder: the fills, lookups and both feature
    # frames all read it, and each would otherwise re-run the join and the ordered step.
    joined = checkpointed(time_since_last(joined, ["subset"]))
    train, test = joined.where(F.col("subset") == "train"), joined.where(F.col("subset") == "test")
    lookups = fit_lookups(train)
    test_fills = fit_fills(test)
    if lookup_dir:
        lookups.save(lookup_dir)
        test_fills.write.mode("errorifexists").parquet(f"{lookup_dir}/test_fills")
    out = apply_features(train, lookups).unionByName(apply_features(test, lookups, test_fills))
    medians, kept = _fill_map(lookups.fills)
    dropped = [c for c in BASE_FEATURES if c not in kept]
    return out.drop(*dropped)


#: Columns whose values' shares among past transactions are features; a NULL domain counts as a value of its own.
SHARE_COLUMNS = ("ProductCD", "P_emaildomain", "R_emaildomain")
DEFAULT_SPLIT_DT = 12614400


def _known(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit("missing")).alias(c)


def fit_rarity(train: DataFrame, path: str) -> None:
    """Save the mean amount of every card and the share of every value of ``SHARE_COLUMNS`` as tables."""
    train.groupBy("card1").agg(F.avg("TransactionAmt").alias("mean_amt")).write.parquet(f"{path}/card_means")
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), _known(c).alias("value")) for c in SHARE_COLUMNS]))
    counts = train.select(values.alias("v")).groupBy("v.column", "v.value").agg(F.count(F.lit(1)).alias("n"))
    in_column = F.sum("n").over(Window.partitionBy("column"))  # one row per distinct value
    counts.select("column", "value", (F.col("n") / in_column).alias("share")).write.parquet(f"{path}/value_shares")


def rarity_features(tx: DataFrame, lookup_dir: str, split_dt: int = DEFAULT_SPLIT_DT) -> DataFrame:
    """Per transaction: its amount against its card's usual one, and how common its product and e-mail domains are.

    What is usual comes from transactions before ``split_dt`` alone and is saved under ``lookup_dir``. Cards and values not
    seen there give NULL.
    """
    past = F.col("TransactionDT") < split_dt
    fit_rarity(tx.where(past), lookup_dir)
    means = tx.sparkSession.read.parquet(f"{lookup_dir}/card_means")
    shares = tx.sparkSession.read.parquet(f"{lookup_dir}/value_shares")
    rows = tx.select(
        "TransactionID", F.when(past, "train").otherwise("test").alias("subset"), "card1", "TransactionAmt", *map(_known, SHARE_COLUMNS)
    ).join(means, "card1", "left")
    for c in SHARE_COLUMNS:
        share = shares.where(F.col("column") == c).select(F.col("value").alias(c), F.col("share").alias(f"{c}_freq"))
        rows = rows.join(share, c, "left")
    usual = F.when(F.col("mean_amt") == 0, 1.0).otherwise(F.col("mean_amt"))
    return rows.select(
        "TransactionID", "subset", (F.col("TransactionAmt") / usual).alias("AmtPerCard"), *[f"{c}_freq" for c in SHARE_COLUMNS]
    )


RARITY_FEATURES_SQL = """
WITH t AS (SELECT * REPLACE (coalesce(P_emaildomain, 'missing') AS P_emaildomain, coalesce(R_emaildomain, 'missing') AS R_emaildomain)
           FROM card_transactions),
p AS (SELECT * FROM t WHERE TransactionDT < 12614400), n AS (SELECT count(*) AS n FROM p),
m AS (SELECT card1, avg(TransactionAmt) AS mean FROM p GROUP BY 1),
a AS (SELECT ProductCD AS v, count(*) AS c FROM p GROUP BY 1), b AS (SELECT P_emaildomain AS v, count(*) AS c FROM p GROUP BY 1),
d AS (SELECT R_emaildomain AS v, count(*) AS c FROM p GROUP BY 1)
SELECT TransactionID, CASE WHEN TransactionDT < 12614400 THEN 'train' ELSE 'test' END AS subset,
       TransactionAmt / CASE WHEN mean = 0 THEN 1 ELSE mean END AS AmtPerCard,
       a.c / n AS ProductCD_freq, b.c / n AS P_emaildomain_freq, d.c / n AS R_emaildomain_freq
FROM t CROSS JOIN n LEFT JOIN m USING (card1) LEFT JOIN a ON a.v = ProductCD LEFT JOIN b ON b.v = P_emaildomain
LEFT JOIN d ON d.v = R_emaildomain
"""


# ------------------------------------------------------------------------ velocity


def card_velocity(tx: DataFrame) -> DataFrame:
    """Per transaction: the card's count in the last hour and mean amount in the last day
    (strictly earlier seconds only), and seconds since its previous transaction.

    Transactions are first summed per card and second. Each second then adds its totals one
    second later and takes them back when it leaves the hour and the day, so a running sum
    is the total of the window. The sums run within one card and day, to which the seconds
    of the day before are copied: at most 172,800 seconds, however busy the card is. No pair
    of transactions is formed, and sums reach back two days at most, so rounding stays small.
    """
    seconds = tx.groupBy("card1", F.col("TransactionDT").alias("t")).agg(
        F.count(F.lit(1)).alias("n"), F.count("TransactionAmt").alias("paid"), F.sum("TransactionAmt").alias("amt")
    )
    day = F.floor(F.col("t") / DAY)

    def change(after: int, hour: int, last_day: int, seen: Column) -> Column:
        """What a second changes in the totals ``after`` seconds later: adds (1), takes back (-1) or neither (0)."""
        return F.struct(
            (F.col("t") + after).alias("at"), (F.col("n") * hour).alias("n_1h"), (F.col("paid") * last_day).alias("n_24h"),
            (F.coalesce("amt", F.lit(0.0)) * last_day).alias("amt_24h"), seen.alias("seen"),
            F.lit(None).cast("long").alias("asked"),
        )

    unseen = F.lit(None).cast("long")
    ask = change(0, 0, 0, unseen).withField("asked", F.col("t"))
    changes = [change(1, 1, 1, F.col("t")), change(HOUR + 1, -1, 0, unseen), change(DAY + 1, 0, -1, unseen)]
    copies = F.array(F.struct(day.alias("day"), F.array(ask, *changes).alias("changes")),
                     F.struct((day + 1).alias("day"), F.array(*changes).alias("changes")))
    events = seconds.select("card1", F.explode(copies).alias("c")).select("card1", "c.day", F.explode("c.changes").alias("e"))
    events = events.select("card1", "day", "e.*")
    # A card's last second before each of its active days, for gaps of more than a day.
    days = seconds.groupBy("card1", day.alias("day")).agg(F.max("t").alias("seen"))
    following = F.lead("day").over(Window.partitionBy("card1").orderBy("day"))
    idle = days.select("card1", following.alias("day"), F.col("seen").alias("at"), "seen").where("day is not null")

    upto = Window.partitionBy("card1", "day").orderBy(F.col("at"), F.col("asked").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    stats = events.unionByName(idle, allowMissingColumns=True).select(
        "card1", F.col("asked").alias("TransactionDT"), *[F.sum(c).over(upto).alias(c) for c in ("n_1h", "n_24h", "amt_24h")],
        F.max("seen").over(upto).alias("seen"),
    ).where(F.col("TransactionDT").isNotNull())

    same_second = Window.partitionBy("card1", "TransactionDT").orderBy("TransactionID")
    rows = tx.select("TransactionID", "card1", "TransactionDT", F.row_number().over(same_second).alias("nth"))
    return rows.join(stats, ["card1", "TransactionDT"]).select(
        "TransactionID", "card1", F.coalesce("n_1h", F.lit(0)).cast("long").alias("tx_count_1h"),
        F.when(F.col("n_24h") > 0, F.col("amt_24h") / F.col("n_24h")).alias("mean_amt_24h"),
        F.when(F.col("nth") > 1, 0).otherwise(F.col("TransactionDT") - F.col("seen")).cast("long").alias("seconds_since_last"),
    )


CARD_VELOCITY_SQL = """
SELECT t.TransactionID, t.card1,
  (SELECT count(*) FROM card_transactions u WHERE u.card1 = t.card1
     AND u.TransactionDT BETWEEN t.TransactionDT - 3600 AND t.TransactionDT - 1) AS tx_count_1h,
  (SELECT avg(u.TransactionAmt) FROM card_transactions u WHERE u.card1 = t.card1
     AND u.TransactionDT BETWEEN t.TransactionDT - 86400 AND t.TransactionDT - 1) AS mean_amt_24h,
  t.TransactionDT - lag(t.TransactionDT) OVER (PARTITION BY t.card1 ORDER BY t.TransactionDT, t.TransactionID)
    AS seconds_since_last
FROM card_transactions t
"""


# ---------------------------------------------------------------- splits, samples


def class_distribution(tx: DataFrame) -> DataFrame:
    """Rows and percent of all rows per fraud class; the total is a window over two rows."""
    counts = tx.groupBy("isFraud").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.select(
        "isFraud", "row_count", (F.lit(100.0) * F.col("row_count") / F.sum("row_count").over(Window.partitionBy()))
        .alias("percent"),
    )


CLASS_DISTRIBUTION_SQL = """
SELECT isFraud, count(*) AS row_count, 100.0 * count(*) / sum(count(*)) OVER () AS percent
FROM card_transactions GROUP BY isFraud
"""


def _valid_quota(class_counts: dict, test_size: float) -> dict:
    """Valid rows per class: floor shares, the remainder to the largest fractions."""
    total = sum(class_counts.values())
    want = math.ceil(test_size * total - 1e-9)
    exact = {k: test_size * v for k, v in class_counts.items()}
    quota = {k: min(class_counts[k], math.floor(e + 1e-9)) for k, e in exact.items()}
    order = sorted(class_counts, key=lambda k: (-(exact[k] - quota[k]), str(k)))
    i = 0
    while sum(quota.values()) < want and order:
        k = order[i % len(order)]
        if quota[k] < class_counts[k]:
            quota[k] += 1
        i += 1
    return quota


def stratified_split(df: DataFrame, test_size: float = 0.2, seed: int = 42, label: str = "isFraud",
                     key: str = "TransactionID", partitions: int | None = None) -> DataFrame:
    """Add ``subset`` ('train' / 'valid'), keeping each class's share in valid.

    Rows are ordered within their class by a seeded hash of the key, so the split
    depends only on the key and the seed. The class sizes (one row per class) decide
    each class's quota; positions come from a skew-safe running count, since a class
    holds most of the table.
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quota = _valid_quota(counts, test_size)
    partitions = partitions or ranges_for(df.sparkSession, sum(counts.values()))
    ranked = positions(
        df.withColumn("_h", seeded_hash(seed, key)), ["_h", key], by=[label], name="_pos", partitions=partitions
    )
    limit = None
    for cls, q in quota.items():
        cond = F.col(label).isNull() if cls is None else (F.col(label) == F.lit(cls))
        limit = F.when(cond, F.lit(q)) if limit is None else limit.when(cond, F.lit(q))
    return ranked.withColumn(
        "subset", F.when(F.col("_pos") <= limit, F.lit("valid")).otherwise(F.lit("train"))
    ).drop("_h", "_pos")


def sample_rows(tx: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` transactions: the ``n`` smallest seeded hashes of the id.

    A top-n by (hash, id) depends only on ids and the seed, and a larger ``n`` gives a
    superset. Spark runs it as a per-task top-n merged once (or a sort for huge ``n``).
    """
    return (
        tx.select("TransactionID", "isFraud", "TransactionAmt", "card1")
        .withColumn("_h", seeded_hash(seed, "TransactionID"))
        .orderBy("_h", "TransactionID")
        .limit(n)
        .drop("_h")
    )


# ------------------------------------------------------------------------ metrics


def amount_score(tx: DataFrame) -> DataFrame:
    """Stand-in score: amount over the table's largest amount (one scalar aggregate)."""
    top = tx.agg(F.max("TransactionAmt")).first()[0]
    return tx.select(F.col("isFraud").alias("label"), (F.col("TransactionAmt") / F.lit(top)).alias("score"))


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label", partitions: int | None = None,
            by: Sequence[str] = ()) -> DataFrame:
    """Exact AUC (ties count half) per ``by`` group, from per-score class counts and a running negative count.

    Only one row per distinct score is ordered, through a range-tagged running sum.
    """
    per = scored.groupBy(*by, F.col(score).alias("s")).agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("pos"),
        F.count(F.when(F.col(label) == 0, 1)).alias("neg"),
    )
    cum = running_sums(per, by, ["s"], ["neg"], partitions)
    part = cum.select(
        *by, "pos", "neg", (F.col("pos") * ((F.col("neg_cum") - F.col("neg")) + F.col("neg") / 2.0)).alias("w")
    )
    tot = part.groupBy(*by).agg(F.sum("w").alias("w"), F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    return tot.select(
        *by, F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("w") / (F.col("n_pos").cast("double") * F.col("n_neg")))
        .alias("auc"),
        F.coalesce("n_pos", F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("long").alias("n_neg"),
    )


ROC_AUC_SQL = """
WITH s AS (SELECT isFraud AS label, TransactionAmt / (SELECT max(TransactionAmt) FROM card_transactions) AS score
           FROM card_transactions),
p AS (SELECT score FROM s WHERE label = 1), n AS (SELECT score FROM s WHERE label = 0)
SELECT (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END)
        FROM p, n) / ((SELECT count(*) FROM p) * (SELECT count(*) FROM n)) AS auc,
       (SELECT count(*) FROM p) AS n_pos, (SELECT count(*) FROM n) AS n_neg
"""


def confusion_counts(scored: DataFrame, threshold: float, score: str = "score", label: str = "label") -> DataFrame:
    pred = F.col(score) > F.lit(threshold)
    return scored.agg(
        F.count(F.when((F.col(label) == 0) & ~pred, 1)).alias("tn"),
        F.count(F.when((F.col(label) == 0) & pred, 1)).alias("fp"),
        F.count(F.when((F.col(label) == 1) & ~pred, 1)).alias("fn"),
        F.count(F.when((F.col(label) == 1) & pred, 1)).alias("tp"),
    )


def confusion_matrix(scored: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Two rows (actual_0, actual_1) of predicted-0 and predicted-1 counts."""
    c = confusion_counts(scored, threshold)
    return c.select(F.explode(F.array(
        F.struct(F.lit("actual_0").alias("actual"), F.col("tn").alias("pred_0"), F.col("fp").alias("pred_1")),
        F.struct(F.lit("actual_1").alias("actual"), F.col("fn").alias("pred_0"), F.col("tp").alias("pred_1")),
    )).alias("r")).select("r.*")


CONFUSION_MATRIX_SQL = """
WITH s AS (SELECT isFraud AS label, TransactionAmt / (SELECT max(TransactionAmt) FROM card_transactions) > 0.3 AS p
           FROM card_transactions)
SELECT 'actual_0' AS actual, count(*) FILTER (WHERE label = 0 AND NOT p) AS pred_0,
       count(*) FILTER (WHERE label = 0 AND p) AS pred_1 FROM s
UNION ALL
SELECT 'actual_1', count(*) FILTER (WHERE label = 1 AND NOT p), count(*) FILTER (WHERE label = 1 AND p) FROM s
"""


def _ratio(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def classification_report(scored: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy, macro and weighted means."""
    c = confusion_counts(scored, threshold)
    tn, fp, fn, tp = (F.col(x).cast("double") for x in ("tn", "fp", "fn", "tp"))
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1 = _ratio(2 * p1 * r1, p1 + r1)
    f0 = _ratio(2 * p0 * r0, p0 + r0)
    s0, s1 = tn + fp, fn + tp
    n = s0 + s1
    acc = _ratio(tp + tn, n)

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        s.cast("long").alias("support"))

    return c.select(F.explode(F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", acc, acc, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", _ratio(p0 * s0 + p1 * s1, n), _ratio(r0 * s0 + r1 * s1, n), _ratio(f0 * s0 + f1 * s1, n), n),
    )).alias("r")).select("r.*")


def impute_missing_approx(tx: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Per double column: present and missing counts and an approximate median fill."""
    cols = [f.name for f in tx.schema.fields if isinstance(f.dataType, T.DoubleType)]
    return approx_medians(tx, cols, relative_error)


# -------------------------------------------------------------------------- jobs


def _tx(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "card_transactions")


def fraud_feature_matrix_job(spark: SparkSession, root: str, split_dt: int | None = None) -> DataFrame:
    lookup_dir = new_work_dir(spark, "fraud_lookups")
    return fraud_feature_matrix(_tx(spark, root), read_table(spark, root, "card_identity"), split_dt, lookup_dir)


def rarity_features_job(spark: SparkSession, root: str, split_dt: int = DEFAULT_SPLIT_DT) -> DataFrame:
    return rarity_features(_tx(spark, root), new_work_dir(spark, "rarity_lookups"), split_dt)


def card_velocity_job(spark: SparkSession, root: str) -> DataFrame:
    return card_velocity(_tx(spark, root))


def class_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return class_distribution(_tx(spark, root))


def stratified_split_job(spark: SparkSession, root: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    return stratified_split(_tx(spark, root).select("TransactionID", "isFraud"), test_size, seed)


def sample_rows_job(spark: SparkSession, root: str, n: int = 1000, seed: int = 42) -> DataFrame:
    return sample_rows(_tx(spark, root), n, seed)


def roc_auc_job(spark: SparkSession, root: str) -> DataFrame:
    return roc_auc(amount_score(_tx(spark, root)))


def confusion_matrix_job(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    return confusion_matrix(amount_score(_tx(spark, root)), threshold)


def classification_report_job(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    return classification_report(amount_score(_tx(spark, root)), threshold)


def impute_missing_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return impute_missing_approx(_tx(spark, root))
