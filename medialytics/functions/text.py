"""Small text helpers shared by the log, rule and catalog readers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column | str) -> Column:
    """Lowercase and trim text for comparing titles, languages and labels."""
    return F.lower(F.trim(text))


def null_if_empty(text: Column | str) -> Column:
    """Return ``text``, or null if it is empty."""
    return F.nullif(text, F.lit(""))


def last_token(text: Column | str) -> Column:
    """Extract the last whitespace-delimited token in linear time."""
    return F.regexp_extract(text, r"(?<!\S)(\S++)\s*+\z", 1)


def has_extension(name: Column | str, extensions: tuple[str, ...]) -> Column:
    """Check case-insensitively whether a file name has one of ``extensions``, given in lowercase without the dot."""
    return F.contains(name, F.lit(".")) & F.lower(
        F.substring_index(name, ".", -1)
    ).isin(*extensions)
