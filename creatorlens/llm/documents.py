"""Rows of a table of documents, told apart by what they hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def content_key(doc_id: str, text: str, *others: str) -> Column:
    """A digest of a row's id, text and ``others``. Only repeated rows share one, and operators give these equal results."""
    parts = [F.coalesce(F.col(doc_id).cast("string"), F.lit("")), F.lit("\n"), F.coalesce(text, F.lit(""))]
    if others:
        parts.insert(0, F.to_json(F.struct(*others)))
    return F.unhex(F.md5(F.concat(*parts)))


def apart(rows: DataFrame, keys: DataFrame, bits: int = 25) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` is surely not in ``keys.key``, and the others, of which a few may not be there either.

    A bitmap of fixed size tells them apart, so that a join by key need not shuffle the rows that it can't match.
    """
    slot = F.shiftrightunsigned(F.xxhash64("key"), 64 - bits)
    bit = F.expr("shiftleft(1L, cast(_slot & 63 as int))")
    marks = keys.select(slot.alias("_slot")).groupBy(F.shiftright("_slot", 6).alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    marked = rows.withColumn("_slot", slot).withColumn("_word", F.shiftright("_slot", 6)).join(F.broadcast(marks), "_word", "left")
    found = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
    return tuple(marked.where(which).select(*rows.columns) for which in (~found, found))


def without(docs: DataFrame, rejected: DataFrame, doc_id: str = "doc_id", text: str = "text", *others: str) -> DataFrame:
    """``docs`` without the rows whose content key is in ``rejected.key``, and with their own columns alone."""
    whole = docs.select(F.struct(*docs.columns).alias("row"), content_key(doc_id, text, *others).alias("key"))
    kept, doubtful = apart(whole, rejected)
    return kept.union(doubtful.join(rejected.select("key"), "key", "left_anti").select("row", "key")).select("row.*")
