"""Candidate screening for the Jaccard join: one full corpus scan that finds the few sets that may have a match.

To be a candidate, a set must share a known minimum number of its PartEnum signatures with other sets. Signatures are
computed once per text. Those of each distinct set are packed many per row, at six bytes each, and then counted.
Neither texts nor shingles are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medialytics.llm.arrays import (
    to_binary_array,
    to_list_array,
    find,
    from_binary_array,
    lengths_to_offsets,
    map_text_batches,
)
from medialytics.llm.identity import document_key
from medialytics.llm.partenum import SUBSETS, PartEnum, hash_sets
from medialytics.llm.words import splitmix64
from medialytics.workspace import materialize, materialize_steps

_SUMMARY_SCHEMA = "n_shingles long, high long, low long, n_signatures long, needed array<long>, signatures array<binary>"
_SIGNATURES_PER_SHARD = 1 << 20
_TEXTS_PER_WITNESS = 256
_MAX_COMMON_SIGNATURES = 1 << 16
_SHARED_TAG = 0

# Each set has up to two probes, with ids starting at 2 * set_id. A probe id is a page number plus this many slot bits.
_SLOT_BITS = 16


def screen_candidates(
    documents: DataFrame, scheme: PartEnum
) -> tuple[DataFrame, DataFrame]:
    """Return two materialized DataFrames: per-document metadata, and the distinct sets that may have a match.

    The first has the document's ``key``, ``n_shingles``, and a 128-bit ``fingerprint`` of its shingle set. The
    second has the ``fingerprint``, the smallest ``key`` with that fingerprint, a ``set_id`` and ``n_signatures``.
    """
    screened = materialize_steps(
        documents, [lambda df: _compute_signatures(df, scheme), _flag_candidates]
    )
    candidates = screened.filter("hopeful").select(
        "fingerprint", "key", "set_id", "n_signatures"
    )
    return screened.select("key", "n_shingles", "fingerprint"), materialize(candidates)


def shard_count(sets: DataFrame) -> int:
    """Return the number of shards needed for each to fit in a task, based on the total ``n_signatures``."""
    return (
        1 + (sets.agg(F.sum("n_signatures")).first()[0] or 0) // _SIGNATURES_PER_SHARD
    )


def _compute_signatures(documents: DataFrame, scheme: PartEnum) -> DataFrame:
    summary = map_text_batches(
        lambda texts: _summarize_texts(texts, scheme), _SUMMARY_SCHEMA, "text"
    ).alias("summary")
    summary_df = documents.select(document_key(), summary).select("key", "summary.*")
    id_columns = {
        "fingerprint": F.struct("high", "low"),
        "set_id": F.monotonically_increasing_id(),
    }
    return summary_df.withColumns(id_columns).drop("high", "low")


def _flag_candidates(signed: DataFrame) -> DataFrame:
    """Flag each set's first row as ``hopeful`` if it shares enough signatures, and drop the signatures.

    ``signed`` must be materialized.
    """
    with_counts = signed.drop("signatures").join(
        _count_shared_signatures(_deduplicate_sets(signed)), "set_id", "left"
    )
    meets_threshold = F.zip_with(
        "shared", "needed", lambda shared, needed: shared >= needed
    )
    return with_counts.withColumn(
        "hopeful", F.array_contains(meets_threshold, True)
    ).drop("shared", "needed")


def _summarize_texts(texts: pa.Array, scheme: PartEnum) -> pa.Array:
    shingles, offsets = scheme.shingle_sets(texts)
    probes, signatures, _ = scheme.signatures(shingles, offsets)
    lengths = probes.groups * len(SUBSETS)
    order = np.argsort(probes.sets, kind="stable")
    probe_offsets = np.searchsorted(probes.sets[order], np.arange(len(offsets)))
    columns = {
        "n_shingles": np.diff(offsets),
        "high": hash_sets(shingles, offsets),
        "low": hash_sets(splitmix64(shingles), offsets),
        "n_signatures": np.diff(lengths_to_offsets(lengths[order])[probe_offsets]),
        "needed": to_list_array(probes.needed()[order], probe_offsets),
        "signatures": to_list_array(
            to_binary_array(signatures.ravel(), lengths_to_offsets(lengths)).take(
                order
            ),
            probe_offsets,
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _deduplicate_sets(signed: DataFrame) -> DataFrame:
    """Keep the row with the smallest key for each set. Rows of the same page stay contiguous.

    The rows to keep are marked in a materialized bitmap, which avoids shuffling the signatures as long as Spark
    can broadcast it.
    """
    page = F.shiftright("set_id", _SLOT_BITS - 1).alias("page")
    word = F.shiftright("set_id", 6)
    bit = F.expr("shiftleft(1L, int(set_id % 64))")
    bitmap = (
        signed.groupBy("fingerprint")
        .agg(F.min_by("set_id", "key").alias("set_id"))
        .groupBy(page, word.alias("word"))
        .agg(F.bit_or(bit).alias("bits"))
        .groupBy("page")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words")
        )
    )
    with_bitmap = signed.select("set_id", "n_signatures", "signatures", page).join(
        materialize(bitmap), "page"
    )
    return with_bitmap.filter(
        F.try_element_at("words", word).bitwiseAND(bit) != 0
    ).drop("page", "words")


def _iter_pages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the signatures and their probe ids for each run of consecutive sets in the same page."""
    for batch in batches:
        row_indices = pc.list_parent_indices(batch["signatures"]).to_numpy()
        if not len(row_indices):
            continue
        probe_ids = (
            batch["set_id"].to_numpy()[row_indices] * 2
            + np.arange(len(row_indices))
            - np.searchsorted(row_indices, row_indices)
        )
        signatures, offsets = from_binary_array(batch["signatures"].flatten(), np.int64)
        page_boundaries = offsets[np.flatnonzero(np.diff(probe_ids >> _SLOT_BITS)) + 1]
        yield from zip(
            np.split(signatures, page_boundaries),
            np.split(np.repeat(probe_ids, np.diff(offsets)), page_boundaries),
        )


def _find_common_signatures(sets: DataFrame) -> np.ndarray:
    """Return signatures that repeat even in a small sample. They only mitigate skew and do not affect results."""

    def extract_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"signature": signatures})
            for signatures, _ in _iter_pages(batches)
        )

    sampled = sets.sample(1 / _TEXTS_PER_WITNESS, seed=0).mapInArrow(
        extract_signatures, "signature long"
    )
    repeated = sampled.groupBy("signature").count().filter(F.col("count") > 1)
    return np.sort(
        repeated.orderBy(F.desc("count"))
        .limit(_MAX_COMMON_SIGNATURES)
        .toArrow()["signature"]
        .to_numpy()
    )


def _count_shared_signatures(sets: DataFrame) -> DataFrame:
    """Return an upper bound on each probe's ``shared`` signature count, by ``set_id``. The sets must be distinct.

    Signatures are sharded by hash, and each is shuffled as a 32-bit tag plus its probe's slot. A common signature
    would skew its shard, so it is assumed to be shared and is sharded by set id instead.
    """
    num_shards = shard_count(sets)
    common_broadcast = sets.sparkSession.sparkContext.broadcast(
        _find_common_signatures(sets)
    )

    def shard_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for signatures, probe_ids in _iter_pages(batches):
            is_common, _ = find(common_broadcast.value, signatures)
            shard_ids = (
                np.where(is_common, probe_ids >> 1, signatures) % num_shards
            ).astype(np.min_scalar_type(num_shards))
            order = np.argsort(shard_ids, kind="stable")
            tags, slots = np.where(is_common, _SHARED_TAG, signatures >> 32).astype(
                np.int32
            ), probe_ids.astype(np.uint16)
            unique_shard_ids, starts = np.unique(shard_ids[order], return_index=True)
            packed = [
                to_binary_array(values[order], np.append(starts, len(order)))
                for values in (tags, slots)
            ]
            page = np.full(len(unique_shard_ids), probe_ids[0] >> _SLOT_BITS)
            yield pa.record_batch(
                [unique_shard_ids.astype(np.int64), page, *packed],
                ["shard", "page", "tags", "slots"],
            )

    def count_shared(shard: pa.Table) -> pa.Table:
        tags, offsets = from_binary_array(shard["tags"].combine_chunks(), np.int32)
        slots, _ = from_binary_array(shard["slots"].combine_chunks(), np.uint16)
        probe_ids = (
            np.repeat(shard["page"].to_numpy() << _SLOT_BITS, np.diff(offsets)) | slots
        )
        sorted_entries = np.sort(tags.astype(np.int64) << 32 | np.arange(len(tags)))
        tags = sorted_entries >> 32
        matches_next = np.diff(sorted_entries >> 32) == 0
        is_shared = (
            np.append(matches_next, False)
            | np.append(False, matches_next)
            | (tags == _SHARED_TAG)
        )
        unique_probe_ids, counts = np.unique(
            probe_ids[sorted_entries[is_shared] & 0xFFFFFFFF], return_counts=True
        )
        return pa.table({"probe": unique_probe_ids, "shared": counts})

    sharded = sets.mapInArrow(
        shard_signatures, "shard long, page long, tags binary, slots binary"
    )
    partial_counts = sharded.groupBy("shard").applyInArrow(
        count_shared, "probe long, shared long"
    )
    probe_totals = (
        F.sum(F.when(F.col("probe") % 2 == probe_index, F.col("shared")))
        for probe_index in range(2)
    )
    return partial_counts.groupBy(F.shiftright("probe", 1).alias("set_id")).agg(
        F.array(*probe_totals).alias("shared")
    )
