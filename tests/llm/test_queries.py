from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from medialytics.llm import queries
from medialytics.llm.__main__ import main
from medialytics.llm.token_files import read_token_files
from medialytics.workspace import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_text,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    read_raw_rows,
    collect_records,
)

QUERIES_WITH_SQL = [
    queries.deduplicated_lines,
    queries.shingle_components,
    queries.top_inner_products,
    queries.infilling_examples,
    queries.archived_pages,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, datasets, query):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages"):
            connection.read_parquet(
                f"{datasets['sf0.01']}/{table}.parquet"
            ).create_view(table)
        expected = connection.sql(
            queries.read_query_sql(query.__name__)
        ).to_arrow_table()
    assert_same_rows(
        collect_records(query(spark, datasets["sf0.01"])), expected.to_pylist()
    )


def test_cli_writes_token_files_and_query_result(spark, datasets, out):
    main(
        [
            "stored_tokens",
            "--data",
            datasets["sf0.001"],
            "--out",
            f"{out}/tokens",
            "--save",
            f"{out}/result",
        ]
    )
    assert (
        read_token_files(spark, f"{out}/tokens").count()
        == spark.read.parquet(f"{out}/result").count()
        > 0
    )


def test_each_pipeline_stage_produces_expected_documents(spark, tmp_path):
    passage = "\n".join(generate_text(seed, 20) for seed in (901, 902, 903))
    texts = {doc_id: generate_text(doc_id, 80) for doc_id in range(100)}
    # "grobnak" is a made-up placeholder for a toxic word.
    texts |= {
        doc_id: f"{generate_text(doc_id, 80)} grobnak" for doc_id in range(100, 130)
    }
    texts |= {
        200: f"{generate_text(200, 30)}\n{passage}",
        201: f"{passage}\nown words",
        202: passage,
        203: f"{texts[0]} too",
    }
    texts |= dict(enumerate([*EDGE_CASE_TEXTS, generate_text(300, 30_000)], 300))
    rows = [
        (doc_id, text, None, "large" if doc_id < 130 else None)
        for doc_id, text in texts.items()
    ]
    labels = [{"doc_id": doc_id, "toxic": int(doc_id >= 100)} for doc_id in range(120)]
    pq.write_table(make_arrow_table(LABELS_SCHEMA, labels), tmp_path / "labels.parquet")

    docs_df = corpus_df = documents(
        spark, [*rows, rows[1], (None, "no id", None, None)]
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == corpus_df.columns
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        outputs[name] = {row["doc_id"]: row for row in collect_records(docs_df)}

    assert texts.keys() - outputs["toxicity"] == set(range(100, 130))
    assert outputs["toxicity"].keys() - outputs["line_dedup"] == {202}
    assert (
        outputs["line_dedup"][201]["text"],
        outputs["line_dedup"][201]["n_chars"],
    ) == ("own words", 9)
    assert outputs["line_dedup"].keys() - outputs["jaccard_join"] == {203}
    assert outputs["mixing"] == outputs["jaccard_join"]
    assert outputs["packing"].keys() == outputs["mixing"].keys()


def test_sequence_order_follows_mixing_stage_not_document_length(spark):
    sources = ["large"] * 240 + ["medium"] * 90 + [None] * 40
    rows = [
        (n, "a " * (100 + n * 37 % 2500), None, source)
        for n, source in enumerate(sources)
    ]
    weights = {
        source: sum(len(row[1]) for row in rows if row[3] == source) ** 0.7
        for source in set(sources)
    }
    unmixed_df = materialize(documents(spark, rows).orderBy("doc_id"))

    def collect_packed_pieces(docs_df) -> list[dict]:
        pieces = collect_records(
            corpus_pipeline.pack_sequences(spark, docs_df, "").drop("ids")
        )
        return sorted(pieces, key=lambda piece: piece["sequence_id"])

    def compute_max_drift(pieces: list[dict]) -> float:
        order = [piece["source"] for piece in pieces if piece["offset"] == 0]
        assert all(piece["source"] == order[piece["sequence_id"]] for piece in pieces)
        first_exhausted_at = min(
            {source: length for length, source in enumerate(order, 1)}.values()
        )
        shares = {
            source: weight / sum(weights.values()) for source, weight in weights.items()
        }
        return max(
            abs(order[:n].count(source) - shares[source] * n)
            for n in range(first_exhausted_at + 1)
            for source in shares
        )

    mixed_pieces = collect_packed_pieces(
        materialize(corpus_pipeline.mix_to_weights(spark, unmixed_df, ""))
    )
    assert (
        compute_max_drift(mixed_pieces)
        < 4
        < compute_max_drift(collect_packed_pieces(unmixed_df))
    )
    assert (
        abs(
            np.corrcoef(
                [(piece["sequence_id"], piece["length"]) for piece in mixed_pieces],
                rowvar=False,
            )[0, 1]
        )
        < 0.2
    )


def test_token_totals_are_idempotent_and_match_reference_counts(spark, datasets, out):
    rows = read_raw_rows(datasets["sf0.001"], "documents")
    expected = Counter()
    for row, token_ids in zip(rows, reference_token_ids(row["text"] for row in rows)):
        expected[row["source"], row["lang"]] += len(token_ids)
    for _ in range(2):
        totals_df = queries.token_totals(spark, datasets["sf0.001"], out).filter(
            "level = 'source_and_lang'"
        )
        assert {
            (row["source"], row["lang"]): row["tokens"]
            for row in collect_records(totals_df)
        } == expected


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    for name, schema in (("documents", DOCUMENTS_SCHEMA), ("labels", LABELS_SCHEMA)):
        pq.write_table(make_arrow_table(schema, []), tmp_path / f"{name}.parquet")
    assert collect_records(corpus_pipeline.run(spark, str(tmp_path))) == []
