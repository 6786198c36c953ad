import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from medialytics.llm import mixing, queries
from tests.llm.corpus import documents
from tests.support import read_raw_rows, collect_records

WEIGHTS_AND_SIZES = st.lists(
    st.tuples(st.integers(1, 40), st.integers(1, 40)), min_size=1, max_size=12
)


def reference_fair_shares(weights: dict, block_counts: dict) -> list[dict]:
    """Return each source's cumulative fair share after 0, 1, 2... slots.

    Each slot is split by weight among the sources that still have blocks.
    """
    history = [dict.fromkeys(weights, Fraction(0))]
    for _ in range(sum(block_counts.values())):
        shares, remaining = dict(history[-1]), Fraction(1)
        while remaining:
            active = {
                source: Fraction(weights[source])
                for source in weights
                if shares[source] < block_counts[source]
            }
            max_step = min(
                (block_counts[source] - shares[source]) / weight
                for source, weight in active.items()
            )
            step = min(max_step, remaining / sum(active.values()))
            shares |= {
                source: shares[source] + step * weight
                for source, weight in active.items()
            }
            remaining -= step * sum(active.values())
        history.append(shares)
    return history


def earliest_deadline_first(weights: dict, block_counts: dict) -> list:
    """Return the source assigned to each slot by a naive earliest-deadline-first scheduler."""
    history = reference_fair_shares(weights, block_counts)
    order = []
    for slot in range(sum(block_counts.values())):
        counts = Counter(order)
        released = [
            source for source in weights if history[slot + 1][source] > counts[source]
        ]
        order.append(
            min(
                released,
                key=lambda source: sum(
                    shares[source] < counts[source] + 1 for shares in history
                ),
            )
        )
    return order


def collect_ordered_mix(mix_df) -> list[dict]:
    return sorted(
        (row for row in collect_records(mix_df) if row["in_mix"]),
        key=lambda row: row["position"],
    )


@settings(deadline=None, database=None)
@given(WEIGHTS_AND_SIZES)
def test_sources_stay_within_one_block_of_fair_share(weights_and_sizes):
    weights, sizes = zip(*weights_and_sizes)
    assignments = mixing.MixSchedule(weights, sizes, 1).turns(0, sum(sizes))
    counts = Counter()
    history = reference_fair_shares(dict(enumerate(weights)), dict(enumerate(sizes)))
    for (scheduled_source, *_), fair_shares in zip(
        assignments, history[1:], strict=True
    ):
        counts[scheduled_source] += 1
        assert all(
            abs(counts[source] - share) < 1 for source, share in fair_shares.items()
        )


@settings(deadline=None, database=None)
@given(WEIGHTS_AND_SIZES, st.integers(1, 4))
def test_schedule_resumes_from_any_slot(weights_and_sizes, block_docs):
    schedule = mixing.MixSchedule(*zip(*weights_and_sizes), block_docs)
    expected = list(schedule.turns(0, schedule.slots))
    assert all(
        list(schedule.turns(start, start + 20)) == expected[start : start + 20]
        for start in range(len(expected))
    )


def test_integer_weights_preserve_ratios():
    assert mixing.to_integer_weights([0.5, 0.3, 0.2]) == [5, 3, 2]
    weights = mixing.to_integer_weights([math.pi, 1, 1e-12])
    assert [weight / weights[1] for weight in weights] == [math.pi, 1, 1e-12]


def test_long_stream_does_not_drift_from_target_weights():
    sizes = [1_000_000, *[105_263] * 19]
    weights = [size**queries.MIX_EXPONENT for size in sizes]
    targets = [weight / sum(weights) for weight in weights]
    drift = max(
        max(slot * targets[source] - block, block + 1 - (slot + 1) * targets[source])
        for source, block, _, _, slot, _ in mixing.MixSchedule(
            mixing.to_integer_weights(weights), sizes, 4
        ).turns(0, 600_000)
    )
    assert drift < 1


def test_mix_follows_earliest_deadline_first_until_sources_are_exhausted(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "_STRETCH_SLOTS", 17)
    sources = [None] * 9 + ["a"] * 60 + ["b"] * 30 + ["unwanted"] * 2
    rows = [(doc_id, None, None, source) for doc_id, source in enumerate(sources)]
    corpus_df = documents(spark, [*rows, rows[0], (None, "", None, "a")])
    weights = {None: 2, "a": 5, "b": 3}
    mix_df = mixing.mix_sources(
        corpus_df, {**weights, "absent": 9}, block_docs=2, epochs=2
    )

    order = earliest_deadline_first(weights, {None: 9, "a": 61, "b": 30})
    expected = [source for source in order for _ in range(2)]
    mixed_rows = collect_ordered_mix(mix_df)
    assert [(row["position"], row["source"]) for row in mixed_rows] == list(
        enumerate(expected)
    )
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in mixed_rows)
    assert Counter(row["doc_id"] for row in collect_records(mix_df)) == dict.fromkeys(
        [*range(len(rows)), None], 2
    )

    sorted_rows = collect_records(
        mixing.sort_by_mix_order(corpus_df.distinct(), mix_df)
    )
    assert [row["doc_id"] for row in sorted_rows] == [
        row["doc_id"] for row in mixed_rows
    ]
    assert list(sorted_rows[0]) == corpus_df.columns


def test_single_null_source_row_does_not_drop_documents(spark):
    corpus_df = spark.range(10_001).selectExpr(
        "id AS doc_id", "if(id < 10000, string(id % 20), null) AS source"
    )
    mixed_rows = collect_ordered_mix(
        mixing.mix_sources(
            corpus_df,
            mixing.compute_temperature_weights(corpus_df, queries.MIX_EXPONENT),
        )
    )
    assert len(mixed_rows) == 10_001
    assert (
        [row["position"] for row in mixed_rows]
        == sorted(row["doc_id"] for row in mixed_rows)
        == list(range(10_001))
    )


def test_handles_empty_mix_and_rejects_negative_weights(spark):
    assert collect_records(mixing.mix_sources(documents(spark, []), {"a": 1})) == []
    assert (
        collect_ordered_mix(
            mixing.mix_sources(documents(spark, [(1, "x", "en", "a")]), {"a": 0})
        )
        == []
    )
    with pytest.raises(ValueError, match="negative"):
        mixing.mix_sources(documents(spark, []), {"a": -1})


def test_sample_data_mix_stays_within_one_block_of_target_weights(spark, datasets):
    mixed_rows = collect_ordered_mix(queries.source_mix(spark, datasets["sf0.01"]))
    weights = {row["source"]: row["weight"] for row in mixed_rows}
    doc_counts = Counter()
    assert len(mixed_rows) > 500 and sum(weights.values()) == pytest.approx(1)
    sizes = Counter(
        row["source"] for row in read_raw_rows(datasets["sf0.01"], "documents")
    )
    assert Counter(row["source"] for row in mixed_rows) == sizes
    first_exhausted_at = min(
        {row["source"]: length for length, row in enumerate(mixed_rows, 1)}.values()
    )
    for length, row in enumerate(mixed_rows[:first_exhausted_at], 1):
        doc_counts[row["source"]] += 1
        assert all(
            abs(doc_counts[source] - weight * length) < 4
            for source, weight in weights.items()
        )

    order = list({row["slot"]: row["source"] for row in mixed_rows}.values())
    block_counts = Counter()
    for scheduled_source, fair_shares in zip(
        order, reference_fair_shares(weights, Counter(order))[1:], strict=True
    ):
        block_counts[scheduled_source] += 1
        assert all(
            abs(block_counts[source] - share) < 1
            for source, share in fair_shares.items()
        )
