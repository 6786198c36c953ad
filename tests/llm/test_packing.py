import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from medialytics.llm import queries
from medialytics.llm.cutting_stock import (
    find_best_patterns,
    plan_bins,
    solve_relaxation,
)
from medialytics.llm.packing import assemble_sequences, pack
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_text,
    unpack_token_ids,
    with_conflicting_columns,
)
from tests.support import frame, read_raw_rows, collect_records, values

PIECES_SCHEMA = "doc_id long, start long, length long, Offset string"


def validate_and_group_pieces(
    pieces: list[dict], capacity: int
) -> dict[int, list[dict]]:
    """Group pieces by sequence ID, asserting that they are contiguous and fit within ``capacity``."""
    sequences = defaultdict(list)
    for piece in sorted(
        pieces, key=lambda piece: (piece["offset"], piece["length"] or 0)
    ):
        assert piece["offset"] == sum(
            previous["length"] or 0 for previous in sequences[piece["sequence_id"]]
        )
        assert piece["offset"] + (piece["length"] or 0) <= capacity
        sequences[piece["sequence_id"]].append(piece)
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


def assert_each_token_packed_once(pieces: list[dict], tokens_by_doc: dict) -> None:
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        doc_tokens = np.array(tokens_by_doc[piece["doc_id"]], "<u4")
        assert (piece["start"], piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(doc_tokens),
        )
        assert piece["length"] > 0 and piece["ids_crc32"] == zlib.crc32(
            doc_tokens[piece["start"] :][: piece["length"]]
        )
        packed_counts[piece["doc_id"]] += piece["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }


def test_lp_relaxation_reaches_known_optimum():
    _, pattern_counts = solve_relaxation(
        np.array([45, 36, 31, 14]), np.array([97, 610, 395, 211]), 100, gap=0
    )
    assert pattern_counts.sum() == pytest.approx(452.25)


def test_column_generation_beats_greedy_packing():
    # Greedy largest-first packing needs 110 bins for this input.
    assert plan_bins({51: 60, 27: 60, 26: 60, 23: 120}, 100) == {
        (51, 26, 23): 60,
        (27, 27, 23, 23): 30,
    }


def test_uniformly_distributed_sizes_pack_near_optimally():
    assert (
        sum(plan_bins(dict.fromkeys(range(1, 512), 400), 512).values())
        <= 1.001 * 511 * 200
    )


def test_knapsack_finds_best_pattern_containing_each_size():
    sizes = np.array([7, 5, 3])
    prices = np.array([0.55, 0.41, 0.2])
    feasible_patterns = [
        counts for counts in product(range(6), repeat=3) if sizes @ counts <= 16
    ]
    expected = [
        max(prices @ counts for counts in feasible_patterns if counts[i])
        for i in range(3)
    ]
    assert find_best_patterns(sizes, prices, 16) @ prices == pytest.approx(expected)


@settings(max_examples=60, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 50) | st.integers(1, 10**11)))
def test_bin_plan_meets_demand_exactly(demand):
    allocated = Counter()
    for pattern, count in plan_bins(demand, 32).items():
        assert sum(pattern) <= 32
        for size in pattern:
            allocated[size] += count
    assert allocated == demand


def test_edge_case_documents_round_trip_through_packing(spark):
    texts = [*EDGE_CASE_TEXTS, "a " * 4095, "a " * 4096, generate_text(0, 20_000)]
    packed_df = pack(
        queries.tokenize_into_pieces(documents(spark, enumerate(texts))), 4096
    )
    sequences = {
        row["sequence_id"]: unpack_token_ids(row["ids"])
        for row in collect_records(assemble_sequences(packed_df, 4096, 9))
    }
    pieces = collect_records(packed_df)
    reconstructed = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        reconstructed[piece["doc_id"]] += sequences[piece["sequence_id"]][
            piece["offset"] :
        ][: piece["length"]]
    assert reconstructed == {
        doc_id: [*token_ids, 2]
        for doc_id, token_ids in enumerate(reference_token_ids(texts))
    }
    for sequence_id, sequence_pieces in validate_and_group_pieces(pieces, 4096).items():
        token_count = sum(piece["length"] for piece in sequence_pieces)
        assert sequences[sequence_id][token_count:] == [9] * (4096 - token_count)


def test_packs_duplicate_and_null_pieces_and_preserves_columns(spark):
    rows = [{"doc_id": 1, "start": 0, "length": 5}] * 5 + [{"length": 5}, {"doc_id": 2}]
    pieces = collect_records(
        pack(with_conflicting_columns(frame(spark, PIECES_SCHEMA, rows)), 11)
    )
    assert len(pieces) == 7 and {piece["size"] for piece in pieces} == {"extra"}
    assert len(validate_and_group_pieces(pieces, 11)) == 3


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert values(pack(frame(spark, PIECES_SCHEMA), 8), "sequence_id") == []
    with pytest.raises(ValueError, match="longer"):
        pack(frame(spark, PIECES_SCHEMA, [{"length": 9}]), 8)


def test_packs_sample_data_with_little_padding(spark, datasets):
    rows = read_raw_rows(datasets["sf0.01"], "documents")
    tokens_by_doc = {
        row["doc_id"]: [*token_ids, 2]
        for row, token_ids in zip(
            rows, reference_token_ids(row["text"] for row in rows)
        )
    }
    pieces = collect_records(queries.packed_pieces(spark, datasets["sf0.01"]))
    assert_each_token_packed_once(pieces, tokens_by_doc)
    assert sum(map(len, tokens_by_doc.values())) > 0.99 * 4096 * len(
        validate_and_group_pieces(pieces, 4096)
    )
    assert len(
        {piece["doc_id"] for piece in pieces if piece["start"] % 4096}
    ) < 0.05 * len(tokens_by_doc)


@pytest.mark.parametrize("shortest", [2100, 1400])
def test_splits_poorly_fitting_documents_to_reduce_padding(spark, tmp_path, shortest):
    rng = np.random.default_rng(0)
    texts = [
        " ".join(rng.choice(list("abcdefgh"), shortest + rng.integers(200)))
        for _ in range(300)
    ]
    pq.write_table(
        pa.table({"doc_id": range(300), "text": texts}), tmp_path / "documents.parquet"
    )
    tokens_by_doc = {
        doc_id: [*token_ids, 2]
        for doc_id, token_ids in enumerate(reference_token_ids(texts))
    }
    pieces = collect_records(queries.packed_pieces(spark, str(tmp_path)))
    assert_each_token_packed_once(pieces, tokens_by_doc)
    assert len(pieces) > len(texts)
    assert sum(map(len, tokens_by_doc.values())) > 0.99 * 4096 * len(
        validate_and_group_pieces(pieces, 4096)
    )


def test_source_order_follows_stream_and_extrapolates_past_its_end(spark):
    rows = [{"length": 8, "source": source} for source in ["a"] * 5 + [None] * 3]
    stream_rows = [
        {"source": source, "position": n} for n, source in enumerate(["a", "a", None])
    ]
    stream_df = frame(spark, "source string, position long", stream_rows)
    packed_df = pack(
        frame(spark, f"{PIECES_SCHEMA}, source string", rows), 8, stream=stream_df
    )
    assert values(packed_df, "sequence_id", "source") == list(
        enumerate(["a", "a", None, "a", "a", "a", None, None])
    )
