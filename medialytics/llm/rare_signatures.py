"""Prefix filtering for the Jaccard join: assign each set to a bucket for each of its rarest PartEnum signatures.

Consider the rarest signature that two similar sets share. All rarer signatures of either set are mismatches, which
must fit within the difference budget: a group's first mismatch costs one difference, and its third costs another. A
set therefore only needs its rarest signatures until the budget is exhausted, which excludes boilerplate signatures.

Signatures are never exploded into rows. Each size-bounded batch of sets (a ``run``) counts its distinct signatures
and sends each shard its partial counts as packed arrays; the shard returns global totals in the same order. Even a
signature that occurs in every set is therefore shuffled only once per batch.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from medialytics.llm.arrays import (
    to_binary_array,
    to_list_array,
    batch_by_size,
    from_binary_array,
    lengths_to_offsets,
    parent_indices,
)
from medialytics.llm.partenum import SUBSETS, PartEnum
from medialytics.llm.words import deduplicate_per_group, splitmix64
from medialytics.workspace import materialize

_RUN_WEIGHT = 1 << 19
_SIGNATURE_SCHEMA = """
    run long,
    probe struct<set_id: long, weight: long, budget: long, codes: binary>,
    tally struct<shard: long, signatures: binary, holders: binary, marks: binary>"""


def find_rarest_buckets(
    sets: DataFrame, scheme: PartEnum, num_shards: int
) -> DataFrame:
    """Return ``set_id``, ``weight`` and ``buckets`` for sets with at least one bucket. Similar sets always share one.

    Signatures that occur in exactly the same sets map to one bucket, whose id is the sum of the hashed set ids.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _build_signature_batch(batch[run], scheme, num_shards)
                for run in batch_by_size(batch["weight"], _RUN_WEIGHT)
            )

    # Materialize so that the probes and totals use the same batch boundaries even if tasks are retried.
    signatures_df = materialize(sets.mapInArrow(compute_signatures, _SIGNATURE_SCHEMA))
    probes, partial_counts = (
        signatures_df.dropna(subset=name).select("run", f"{name}.*")
        for name in ("probe", "tally")
    )
    totals = partial_counts.groupBy("shard").applyInArrow(
        _aggregate_shard_counts, "run long, shard long, holders binary, buckets binary"
    )
    cogrouped = probes.groupBy("run").cogroup(totals.groupBy("run"))
    return cogrouped.applyInArrow(
        _select_rarest_buckets, "set_id long, weight long, buckets array<long>"
    )


def _build_signature_batch(
    run: pa.RecordBatch, scheme: PartEnum, num_shards: int
) -> pa.RecordBatch:
    """Build one row per ``probe`` and one ``tally`` row of partial counts per shard. Codes index into those counts."""
    probes, signatures, probe_indices = scheme.signatures(
        *from_binary_array(run["shingles"], np.uint64)
    )
    set_ids = run["set_id"].to_numpy()[probes.sets]
    distinct, codes, counts = np.unique(
        signatures.ravel().view(np.int64), return_inverse=True, return_counts=True
    )
    id_hash_sums = _sum_by_code(
        codes, np.repeat(splitmix64(set_ids)[probe_indices], len(SUBSETS))
    )
    order = np.argsort(distinct % num_shards, kind="stable")
    shard_ids, starts = np.unique(distinct[order] % num_shards, return_index=True)
    packed = [
        to_binary_array(values[order], np.append(starts, len(order)))
        for values in (distinct, counts, id_hash_sums)
    ]
    packed_codes = to_binary_array(
        np.argsort(order).astype(np.int32)[codes],
        lengths_to_offsets(probes.groups * len(SUBSETS)),
    )
    probe_rows = pa.StructArray.from_arrays(
        [set_ids, run["weight"].take(probes.sets), probes.budgets, packed_codes],
        ["set_id", "weight", "budget", "codes"],
    )
    count_rows = pa.StructArray.from_arrays(
        [shard_ids, *packed], ["shard", "signatures", "holders", "marks"]
    )
    return pa.record_batch(
        {
            "run": pa.repeat(run["set_id"][0], len(probe_rows) + len(count_rows)),
            "probe": pa.concat_arrays(
                [probe_rows, pa.nulls(len(count_rows), probe_rows.type)]
            ),
            "tally": pa.concat_arrays(
                [pa.nulls(len(probe_rows), count_rows.type), count_rows]
            ),
        }
    )


def _aggregate_shard_counts(shard: pa.Table) -> pa.Table:
    """Replace a shard's per-batch signature counts and id hash sums with their totals across all batches."""
    signatures, offsets = _unpack_column(shard, "signatures")
    _, codes = np.unique(signatures, return_inverse=True)
    counts, buckets = (
        _sum_by_code(codes, _unpack_column(shard, name)[0])[codes]
        for name in ("holders", "marks")
    )
    packed = [
        to_binary_array(values, offsets) for values in (counts, buckets * (counts > 1))
    ]
    return pa.table(
        [shard["run"], shard["shard"], *packed], ["run", "shard", "holders", "buckets"]
    )


def _select_rarest_buckets(probes: pa.Table, totals: pa.Table) -> pa.Table:
    """Select the buckets for each set in a batch.

    All sets use the same signature ordering: by frequency, then bucket id, then position in the probe.
    """
    counts, buckets = (
        _unpack_column(totals.sort_by("shard"), name)[0]
        for name in ("holders", "buckets")
    )
    codes, offsets = _unpack_column(probes, "codes", np.int32)
    ranks = _dense_ranks(_dense_ranks(counts) << 32 | _dense_ranks(buckets))[codes]
    costs = np.ones((len(codes) // len(SUBSETS), len(SUBSETS)), np.int64)
    costs[
        np.arange(len(costs)),
        np.argsort(ranks.reshape(costs.shape), kind="stable")[:, 1],
    ] = 0
    probe_indices = parent_indices(offsets)
    order = np.argsort(probe_indices << 32 | ranks, kind="stable")
    codes = codes[order]
    cumulative_costs = lengths_to_offsets(costs.ravel()[order])
    is_selected = (
        cumulative_costs[:-1] - cumulative_costs[offsets[probe_indices]]
        <= probes["budget"].to_numpy()[probe_indices]
    ) & (counts[codes] > 1)
    _, first_indices, set_indices = np.unique(
        probes["set_id"].to_numpy(), return_index=True, return_inverse=True
    )
    bucket_ids, bucket_offsets = deduplicate_per_group(
        buckets[codes[is_selected]],
        set_indices[probe_indices[is_selected]],
        len(first_indices),
    )
    bucketed = (
        probes.select(["set_id", "weight"])
        .take(first_indices)
        .append_column("buckets", to_list_array(bucket_ids, bucket_offsets))
    )
    return bucketed.filter(np.diff(bucket_offsets) > 0)


def _unpack_column(
    rows: pa.Table, column: str, dtype: type = np.int64
) -> tuple[np.ndarray, np.ndarray]:
    return from_binary_array(rows[column].combine_chunks(), dtype)


def _sum_by_code(codes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum the values for each code, modulo 2^64."""
    sums = np.zeros(codes.max(initial=-1) + 1, values.dtype)
    np.add.at(sums, codes, values)
    return sums


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]
