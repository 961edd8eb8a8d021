"""Format conversations as training text with a mask of what is learned.

A formatted conversation looks like this::

    <turn user>
    a question<part>sent in two turns</turn>
    <turn assistant>
    an answer</turn>

Consecutive turns of one role share a header.  Where a text itself holds a
control string, a backslash after its ``<`` marks it as text (``<\\/turn>``);
texts that already hold such a form get one more backslash, so reading back
restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLOSE, PART = "</turn>\n", "<part>"
# Written in a role's name instead of the characters that end a header.
ROLE_ESCAPES = [("%", "%25"), ("<", "%3C"), (">", "%3E")]


def escape(text: Column) -> Column:
    """Mark control strings inside a text."""
    return F.regexp_replace(text, r"<(\\*)(/?turn|part)", r"<\\$1$2")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)(/?turn|part)", "<$1$2")


def _escape_role(role: Column) -> Column:
    for plain, escaped in ROLE_ESCAPES:
        role = F.replace(role, F.lit(plain), F.lit(escaped))
    return role


def _unescape_role(role: Column) -> Column:
    for plain, escaped in reversed(ROLE_ESCAPES):
        role = F.replace(role, F.lit(escaped), F.lit(plain))
    return role


def _merged(turns: Column) -> Column:
    """Blocks of role and texts: adjacent turns of one role become one block."""
    block = "array<struct<role:string,texts:array<string>>>"

    def add(blocks: Column, turn: Column) -> Column:
        last = F.element_at(blocks, -1)
        longer = F.struct(last["role"].alias("role"),
                          F.array_append(last["texts"], turn["text"]).alias("texts"))
        new = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
        return (F.when((F.size(blocks) > 0) & (F.try_element_at(blocks, F.lit(-1))["role"] == turn["role"]),
                       F.concat(F.slice(blocks, 1, F.size(blocks) - 1), F.array(longer)))
                .otherwise(F.concat(blocks, F.array(new))).cast(block))

    return F.aggregate(turns, F.array().cast(block), add)


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One formatted text for each conversation.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Returns ``conv_id``, ``formatted`` and ``loss_spans``, the
    places (``start`` from 1, ``length``, in characters) of the texts of
    ``learned_role``, without markers.  Turns are ordered by number, equal
    numbers by role and text, a null number first; repeated rows are all
    formatted.  A null role or text is empty; rows with a null conv_id are one
    conversation.  An empty table gives an empty table.
    """
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce(F.col("role"), empty).alias("role"),
                    F.coalesce(F.col("text"), empty).alias("text"))
    blocks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", _merged(F.col("turns")).alias("blocks"))

    # Pieces of the output in order; the learned ones are texts under the mask.
    def pieces(block: Column) -> Column:
        header = F.concat(F.lit("<turn "), _escape_role(block["role"]), F.lit(">\n"))
        texts = F.transform(block["texts"], lambda text, i: F.array(
            F.struct(F.when(i == 0, header).otherwise(F.lit(PART)).alias("text"),
                     F.lit(False).alias("learned")),
            F.struct(escape(text).alias("text"),
                     (block["role"] == learned_role).alias("learned"))))
        end = F.struct(F.lit(CLOSE).alias("text"), F.lit(False).alias("learned"))
        return F.array_append(F.flatten(texts), end)

    written = blocks.select("conv_id", F.flatten(F.transform("blocks", pieces)).alias("pieces"))
    start = F.struct(F.lit(1).cast("long").alias("at"),
                     F.array().cast("array<struct<start:long,length:long>>").alias("spans"))

    def advance(state: Column, piece: Column) -> Column:
        length = F.length(piece["text"]).cast("long")
        span = F.struct(state["at"].alias("start"), length.alias("length"))
        return F.struct((state["at"] + length).alias("at"),
                        F.when(piece["learned"], F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return written.select(
        "conv_id", F.array_join(F.col("pieces")["text"], "").alias("formatted"),
        F.aggregate("pieces", start, advance, lambda state: state["spans"]).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation, in order."""
    blocks = F.split(formatted, CLOSE)

    def turns(block: Column) -> Column:
        role = _unescape_role(F.substring_index(F.substring(block, 7, 1 << 30), ">\n", 1))
        body = F.substring(block, F.instr(block, ">\n") + 2, F.length(block))
        return F.transform(F.split(body, PART), lambda text: F.struct(
            role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns))


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the mask, as they were before formatting."""
    return F.transform(loss_spans, lambda span: unescape(
        F.substring(formatted, span["start"].cast("int"), span["length"].cast("int"))))
