"""Embedding vector expressions. Sums use double precision and a fixed element order to preserve ties."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PHOTO_DIMENSIONS = 64
FACE_DIMENSIONS = 32


def dot(left: str, right: str, dimensions: int) -> Column:
    """Compute the dot product of two fixed-length vector columns, unrolled to allow Spark code generation."""
    return F.expr(
        " + ".join(
            f"double(get(`{left}`, {i})) * get(`{right}`, {i})"
            for i in range(dimensions)
        )
    )


def is_valid_vector(vector: Column | str, dimensions: int) -> Column:
    """Check whether a vector has exactly ``dimensions`` finite elements, not all zero."""
    # NaN sorts above infinity, so the largest magnitude is finite only if every element is.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    # For an absent value, array_contains returns null instead of false if and only if the array contains a null.
    has_no_nulls = F.array_contains(vector, F.lit("Infinity").cast("float")).isNotNull()
    return (
        (F.array_size(vector) == dimensions)
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )
