"""Join and union helpers, including joins for skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medialytics.workspace import get_task_count


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on shared column names, using null-safe equality.

    There is no broadcast hint: Spark broadcasts ``lookup_df`` only if its size is under the session's
    threshold. Above that, adaptive query execution splits a skewed partition across tasks, but only
    if both sides come directly from a shuffle that no adjacent aggregate shares. A null-safe
    comparison hashes differently from a grouping on the same columns, so this join always qualifies.
    """
    aliases = {name: f"_lookup_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def unseen(df: DataFrame, existing_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` with no matching key in ``existing_df``. ``df`` is read twice.

    An anti join alone would shuffle all of ``existing_df``. A semi join filters it first, which needs only a scan as
    long as ``df`` is small enough to broadcast.
    """
    return lookup_join(
        df,
        lookup_join(existing_df.select(*on), df.select(*on), on, "left_semi"),
        on,
        "left_anti",
    )


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like :func:`lookup_join`, but salt hot keys across all tasks regardless of their size in bytes.

    Each ``lookup_df`` row is replicated once per distinct salt of its key in ``df``, so rare keys need only one copy.
    ``df`` is read twice and should be materialized.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*df.columns), F.lit(get_task_count(df.sparkSession)))
    )
    replicated = lookup_join(
        salted.select(*on, "_salt").distinct(), lookup_df, on, "inner"
    )
    return lookup_join(salted, replicated, [*on, "_salt"], how).drop("_salt")


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], block_rows: int = 256
) -> DataFrame:
    """Inner join on keys that may have many rows on both sides.

    Such a key can have a small shuffle size but a huge join output, which adaptive query execution does not
    detect. Its ``right`` rows are therefore salted into blocks and its ``left`` rows replicated to each block,
    keeping each task's output proportional to its input.
    """
    block_counts = right.groupBy(*on).agg(
        F.ceil(F.count("*") / block_rows).alias("_blocks")
    )
    salted = lookup_join(right, block_counts, on).withColumn(
        "_block", F.pmod(F.xxhash64(*right.columns), "_blocks")
    )
    block_index = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    replicated = lookup_join(left, block_counts, on, "inner").withColumn(
        "_block", block_index
    )
    return lookup_join(
        replicated.drop("_blocks"), salted.drop("_blocks"), [*on, "_block"], "inner"
    ).drop("_block")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
