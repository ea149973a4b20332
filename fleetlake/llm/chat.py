"""Chat training text from conversation turns, with Spark expressions only.

Adjacent turns of one role share a block; the turns inside it stay apart by a mark, so the text can be read back turn by turn:

    <|user|>first question<|and|>second question<|end|>
    <|assistant|>answer<|end|>

Texts cannot forge a mark: every ``&`` is written ``&amp;`` and every ``<|`` is written ``&lt;|``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEXT, END = "<|and|>", "<|end|>\n"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<|"), F.lit("&lt;|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;|"), F.lit("<|")), F.lit("&amp;"), F.lit("&"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``turns`` (conv_id, turn, role, text) with its ``segments``.

    The training text is the segments' ``text`` in order; ``learned`` marks those that the loss covers, the assistant's
    words without any marks. Turns go by number, ties by role and then text, NULL first; repeated rows are kept. A NULL role or text
    is empty. Rows without a ``conv_id`` form one conversation. Other columns are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    n = F.size("turns")

    def segments(t: Column, i: Column) -> Column:
        opens = (i == 0) | (F.get("turns", i - 1).role != t.role)
        closes = (i == n - 1) | (F.get("turns", i + 1).role != t.role)
        role = F.replace(escape(t.role), F.lit("|>"), F.lit("|&gt;"))
        head = F.when(opens, F.concat(F.lit("<|"), role, F.lit("|>"))).otherwise("")
        parts = [(head, F.lit(False)), (escape(t.text), t.role == LEARNED_ROLE),
                 (F.when(closes, F.lit(END)).otherwise(F.lit(NEXT)), F.lit(False))]
        return F.array(*[F.struct(text.alias("text"), learned.alias("learned")) for text, learned in parts])

    return ordered.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))


def formatted_text(segments: str = "segments") -> Column:
    """The whole training text of a formatted conversation."""
    return F.array_join(F.col(segments).text, "")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a training text, as they were before formatting."""
    blocks = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda b: b != "")

    def turns(block: Column) -> Column:
        role = F.substring_index(F.substring(block, 3, 1 << 30), "|>", 1)
        body = block.substr(F.length(role) + 5, F.length(block))
        name = unescape(F.replace(role, F.lit("|&gt;"), F.lit("|>")))
        return F.transform(F.split(body, r"<\|and\|>"), lambda t: F.struct(name.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Each conversation formatted and read back: its turns' and its learned text's count and SHA-256, and its length."""
    formatted = format_conversations(turns).select(
        "conv_id",
        formatted_text().alias("formatted"),
        unescape(F.array_join(F.filter("segments", lambda s: s.learned).text, "")).alias("learned"),
    )
    read = formatted.withColumn("turns", read_turns(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
