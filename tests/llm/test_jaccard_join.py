import random
import statistics
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from medialytics.llm import jaccard_join, rare_signatures, screening
from medialytics.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_components,
    find_similar_pairs,
)
from medialytics.llm.partenum import PartEnum
from medialytics.session import session_settings
from tests.llm.corpus import documents, generate_text
from tests.support import NO_BROADCAST_CONF, get_executed_plan, collect_records, values


def shingles(text: str | None, size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    )


def reference_jaccard_pairs(
    sets: list[frozenset], threshold: Fraction
) -> dict[tuple[int, int], float]:
    return {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and len(a & b) >= threshold * len(a | b)
    }


def reference_components(num_nodes: int, edges) -> list[int]:
    components = list(range(num_nodes))
    for edge in edges:
        low, high = sorted(components[node] for node in edge)
        components = [
            low if component == high else component for component in components
        ]
    return components


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Return near-duplicate groups around the threshold, a transitive chain, texts sharing a passage and edge cases."""
    rng, corpus = random.Random(1), []
    for seed, length in enumerate([3, 9, 14, 22, 40, 60, 90, 150, 150, 400]):
        for _ in range(25):
            words = generate_text(seed, length).split()
            for _ in range(rng.randint(0, 1 + length // 50)):
                words[rng.randrange(length)] = generate_text(
                    rng.getrandbits(32), rng.randint(0, 2)
                )
            corpus.append(" ".join(words[: length - rng.randint(0, length // 7)]))
    corpus += [
        " ".join(generate_text(50, 400).split()[start : start + 100])
        for start in range(0, 300, 6)
    ]
    corpus += [
        f"{generate_text(60, 70)} {generate_text(100 + seed, 3 + seed)}"
        for seed in range(40)
    ]
    corpus += [
        None,
        None,
        "",
        " \n",
        "A\tb",
        "a B ",
        "É",
        "é",
        "a b",
        generate_text(70, 30_000),
        generate_text(70, 27_000),
    ]
    rng.shuffle(corpus)
    return corpus


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(1, 600),
    st.floats(0, 1),
    st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(17, 20)]),
)
def test_sets_at_threshold_share_required_signatures(
    num_common, split_ratio, threshold
):
    num_different = int(num_common / threshold) - num_common
    elements = np.random.default_rng(num_common).integers(
        0, 2**64, num_common + num_different, np.uint64
    )
    num_first_only = round(num_different * split_ratio)
    first = elements[: num_common + num_first_only]
    second = elements[num_first_only:]
    offsets = np.cumsum([0, len(first), len(second)])
    probes, signatures, probe_ids = PartEnum(4, threshold).signatures(
        np.append(first, second), offsets
    )
    shared_signatures = np.intersect1d(
        signatures[probes.sets[probe_ids] == 0], signatures[probes.sets[probe_ids] == 1]
    )
    match_counts = np.bincount(
        probe_ids, np.isin(signatures, shared_signatures).sum(axis=1), len(probes.sets)
    )
    assert not num_different or set(
        probes.sets[(match_counts >= probes.needed()) & (match_counts > 0)]
    ) == {0, 1}


@pytest.mark.parametrize(
    "size, threshold, block_shingles",
    [(4, Fraction(17, 20), 1000), (5, Fraction(4, 5), 1 << 17)],
)
def test_connected_components_match_brute_force(
    spark, texts, size, threshold, block_shingles, monkeypatch
):
    monkeypatch.setattr(screening, "_TEXTS_PER_WITNESS", 8)
    sets = [shingles(text, size) for text in texts]
    expected = zip(
        range(len(sets)),
        map(len, sets),
        reference_components(len(sets), reference_jaccard_pairs(sets, threshold)),
    )
    components_df = near_duplicate_components(
        documents(spark, enumerate(texts)), size, float(threshold), block_shingles
    )
    assert sorted(
        values(components_df, "doc_id", "n_shingles", "component_id")
    ) == list(expected)


def test_fine_grained_partitioning_finds_all_pairs_without_skew(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(screening, "_SIGNATURES_PER_SHARD", 2000)
    monkeypatch.setattr(rare_signatures, "_RUN_WEIGHT", 3000)
    monkeypatch.setattr(jaccard_join, "_LOAD_WEIGHT", 20_000)
    captured, original_loads = [], jaccard_join._loads
    monkeypatch.setattr(
        jaccard_join,
        "_loads",
        lambda *args: captured.append(original_loads(*args)) or captured[-1],
    )
    distinct_texts = list(
        {frozenset(shingles(text, 5)): text for text in texts}.values()
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        pairs_df, _ = find_similar_pairs(
            documents(spark, enumerate(distinct_texts)), block_shingles=2000
        )
        actual = values(pairs_df, "left_id", "right_id")
        assert "hashpartitioning(load" not in get_executed_plan(pairs_df)
    assert actual == list(
        reference_jaccard_pairs(
            [shingles(text, 5) for text in distinct_texts], Fraction(4, 5)
        )
    )
    ((assignments_df, num_loads),) = captured
    load_sizes = values(assignments_df.groupBy("load").count(), "count")
    assert num_loads >= len(load_sizes) > 8 and max(
        load_sizes
    ) <= 3 * statistics.median(load_sizes)


def test_finds_all_similar_pairs_of_equivalence_classes_with_scores(spark, texts):
    sets = [shingles(text, 5) for text in texts]
    class_ids = {
        doc_id: sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    }
    pairs_df, members_df = find_similar_pairs(
        documents(spark, enumerate(texts)), block_shingles=2000
    )
    assert dict(values(members_df, "doc_id", "class_id")) == class_ids
    assert sorted(values(pairs_df, "left_id", "right_id", "similarity")) == [
        (i, j, similarity)
        for (i, j), similarity in reference_jaccard_pairs(sets, Fraction(4, 5)).items()
        if (class_ids[i], class_ids[j]) == (i, j)
    ]


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (None, text),
        (7, f"{text} more"),
        (3, text),
        (3, text),
        (3, other_text),
        (None, "alone"),
        (8, None),
        (9, None),
    ]
    corpus_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    actual = values(deduplicated_df, "doc_id", "text")
    assert len(actual) == 5 and set(actual) == {
        (3, text),
        (3, other_text),
        (None, "alone"),
        (8, None),
        (9, None),
    }


def test_empty_input_has_no_components(spark):
    assert collect_records(near_duplicate_components(documents(spark, []))) == []
