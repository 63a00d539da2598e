"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medstrata.sources.files import read_table

#: A word is a run of anything but space, tab, newline, vertical tab, form feed and return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def text_bytes(df: DataFrame, id_column: str, *keep: str) -> DataFrame:
    """The id as a string, the other named columns and ``body``, the text as UTF-8 bytes (NULL stays NULL).

    Pandas turns whole numbers beside NULLs into floats, which would round large ids;
    ``restore_id`` gives the id its own type again.
    """
    return df.select(F.col(id_column).cast("string"), *keep, F.col("text").cast("binary").alias("body"))


def restore_id(found: DataFrame, source: DataFrame, column: str = "doc_id") -> DataFrame:
    """``found`` with its id column in the type that it has in ``source``."""
    return found.withColumn(column, F.col(column).cast(source.schema[column].dataType))


def word_count(text: F.Column) -> F.Column:
    """Number of words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def is_held_out(doc_id: F.Column, folds: int, fold: int) -> F.Column:
    """True for documents whose crc32 of the id's text falls in the held-out fold."""
    crc = F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary"))
    return F.pmod(crc, F.lit(folds)) == fold


def row_key() -> F.Column:
    """A hash of a row's text and its id: what is found in one text holds for every row with this key."""
    text = F.coalesce(F.md5(F.col("text").cast("binary")), F.lit("-" * 32))
    return F.concat(text, F.coalesce(F.concat(F.lit(":"), F.col("doc_id").cast("string")), F.lit("")))


def drop_rows(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows whose text ``find`` doesn't return, with or without an id.

    ``find`` gets ``text`` with a key of the row as ``doc_id``, and returns the keys of rows to drop.
    """
    keyed = docs.withColumn("__row", row_key())
    gone = find(keyed.select(F.col("__row").alias("doc_id"), "text")).select(F.col("doc_id").alias("__gone")).distinct()
    return keyed.join(gone, F.col("__row") == F.col("__gone"), "left_anti").drop("__row")
