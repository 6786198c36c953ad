"""Change tracking that lets an incremental job find stored results derived from facts that have since changed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medialytics.operators.joins import lookup_join, union_by_name
from medialytics.sources.store import UpsertTable
from medialytics.workspace import materialize_with_metrics

SUBJECT_KEY = ["kind", "id"]


class FactChangeTracker:
    """Compare the facts a job has applied, stored at ``path``, with ``current_facts`` for the duration of a run.

    A ``fact`` is a string describing a subject, whose ``id`` is a value of the column named by ``kind``. A subject
    with no row has a null fact. Facts are recorded before use and deleted only after their results are recomputed,
    so an interrupted run never loses track of one, even if it reverts to its earlier value in the meantime.
    """

    def __init__(self, current_facts: DataFrame, path: str):
        self._facts = current_facts
        self._table = UpsertTable(
            current_facts.sparkSession,
            path,
            "kind string, id string, fact string",
            [*SUBJECT_KEY, "fact"],
        )
        joined = lookup_join(
            self._table.read(),
            current_facts.withColumnRenamed("fact", "now"),
            SUBJECT_KEY,
        )
        self._outdated, metrics = materialize_with_metrics(
            joined.filter(~F.col("fact").eqNullSafe(F.col("now"))),
            kinds=F.collect_set("kind"),
        )
        self._kinds = metrics["kinds"]

    def changed(self) -> list[DataFrame]:
        """Return one DataFrame of changed subject ids per affected kind, with its column named after the kind."""
        return [
            self._outdated.filter(F.col("kind") == kind).select(F.col("id").alias(kind))
            for kind in self._kinds
        ]

    def book(self, df: DataFrame, kinds: Sequence[str]) -> None:
        """Upsert the current facts for the changed subjects and for those in the ``kinds`` columns of ``df``."""
        subjects = (
            union_by_name([self._outdated, df.unpivot([], list(kinds), *SUBJECT_KEY)])
            .select(*SUBJECT_KEY)
            .distinct()
        )
        self._table.upsert_changed(lookup_join(subjects, self._facts, SUBJECT_KEY))

    def strike_outdated(self) -> None:
        """Delete the outdated facts. Call this once no stored result depends on them."""
        if self._kinds:
            self._table.upsert(self._outdated.limit(0), deletes=self._outdated)
