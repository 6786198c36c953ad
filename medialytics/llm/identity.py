"""Join keys that identify documents by id and text, regardless of their other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITMAP_WORDS = 1 << 21


def document_key() -> Column:
    """Build a null-safe join key that is equal for rows with the same id and text.

    Keys sort by id, nulls last, and then by text hash.
    """
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("content"),
    ).alias("key")


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its columns nested in a ``row`` struct to avoid name collisions."""
    return documents.select(document_key(), F.struct("*").alias("row"))


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the rows whose ``key`` is in ``keys``, plus a few false positives, without shuffling ``df``.

    The keys are hashed into a broadcast bitmap of at most 16 MB, regardless of their count. The false positive
    rate grows as the bitmap fills, so callers must follow this with an exact join.
    """
    word_index = F.pmod(F.xxhash64("key"), F.lit(_BITMAP_WORDS)).alias("word")
    bit_mask = F.expr("shiftleft(1L, int(shiftrightunsigned(xxhash64(key), 58)))")
    bitmap = keys.groupBy(word_index).agg(F.bit_or(bit_mask).alias("bits"))
    joined = df.select("*", word_index).join(F.broadcast(bitmap), "word")
    return joined.filter(F.col("bits").bitwiseAND(bit_mask) != 0).select(*df.columns)


def unpack_row_columns(original: DataFrame, **changed: Column) -> list[Column]:
    """Extract the columns of ``original`` from the ``row`` struct, replacing or adding those in ``changed``.

    Column names are matched case-insensitively, as in Spark.
    """
    names = [
        name.lower() if name.lower() in changed else name for name in original.columns
    ]
    columns = {name: F.col("row")[name] for name in names} | changed
    return [column.alias(name) for name, column in columns.items()]
