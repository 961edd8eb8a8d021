"""Drop single rows of a document table by what was decided about them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intakeflow.operators.common import has_rows, materialise

KEY = ["doc_id", "text_key"]


def text_key() -> Column:
    """Together with doc_id this tells rows apart that share an id."""
    return F.xxhash64(F.col("text").cast("string")).alias("text_key")


def _keyed(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Join on doc_id, where null equals null, and text."""
    other = keys.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__text"))
    same = (docs["doc_id"].cast("long").eqNullSafe(other["__id"])
            & (F.xxhash64(docs["text"].cast("string")) == other["__text"]))
    return docs.join(other, same, how)


def keep_rows(docs: DataFrame, decisions: DataFrame, one_of_each: bool = False) -> DataFrame:
    """The rows of ``docs`` that were decided to stay, with all their columns.

    ``decisions`` has ``doc_id``, ``text_key`` and ``kept`` for each row.  Rows that
    repeat both id and text stay when one of them does; with ``one_of_each`` a
    single one of them is left.
    """
    known = materialise(decisions.groupBy(*KEY).agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("rows")))
    left = _keyed(docs, known.where("not kept"), "left_anti")
    repeated = known.where("kept and rows > 1")
    if not one_of_each or not has_rows(repeated):
        return left
    single = _keyed(left, repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    return _keyed(left, repeated, "left_anti").unionByName(single)
