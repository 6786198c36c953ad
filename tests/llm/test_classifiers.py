import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from medialytics.llm import queries
from medialytics.llm.labelled import Fold, classify, sample_training_documents
from medialytics.llm.quality import QualityModel, fit_quality
from medialytics.llm.toxicity import FtrlSettings, fit_toxicity, fit_ftrl_proximal
from tests.llm.corpus import LABELS_SCHEMA, EDGE_CASE_TEXTS, documents, generate_text
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    frame,
    read_raw_rows,
    collect_records,
    values,
)


def labels(spark, rows):
    return frame(
        spark,
        LABELS_SCHEMA,
        (
            {"doc_id": doc_id, "quality": label, "toxic": label}
            for doc_id, label in rows
        ),
    )


def scores(spark, model, texts) -> list[float]:
    scored_df = classify(
        documents(spark, enumerate(texts)), model.score(spark), 0.3, Fold(2, 0)
    )
    return [score for _, score in sorted(values(scored_df, "doc_id", "score"))]


@pytest.mark.parametrize(
    "query, label, folds, remainder, least_recall",
    [
        (queries.toxicity_scores, "toxic", 4, 2, 0.85),
        (queries.quality_scores, "quality", 5, 0, 0.97),
    ],
)
def test_held_out_recall_meets_minimum_for_both_classes(
    spark, datasets, query, label, folds, remainder, least_recall
):
    true_labels = {
        row["doc_id"]: row[label] for row in read_raw_rows(datasets["sf0.1"], "labels")
    }
    rows = collect_records(query(spark, datasets["sf0.1"]))
    assert len(rows) == len(read_raw_rows(datasets["sf0.1"], "documents"))
    for row in rows:
        assert row["held_out"] == (
            zlib.crc32(str(row["doc_id"]).encode()) % folds == remainder
        )
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    for target in (0, 1):
        correct = [
            row["predicted"] == target
            for row in rows
            if row["held_out"] and true_labels.get(row["doc_id"]) == target
        ]
        assert np.mean(correct) >= (least_recall if target else 0.97)


def test_toxicity_model_learns_skip_gram_and_detects_it_in_long_text(spark):
    # "zib ... zab" is a placeholder for an insult; all texts here are synthetic.
    phrases = ["zib {} zab", "zab {} zib", "zib {}", "{} zab"]
    rows = [
        (
            i,
            f"{generate_text(i, 20)} {phrases[i % 4].format(generate_text(-i, 1))} {generate_text(i + 999, 20)}",
        )
        for i in range(400)
    ]
    model = fit_toxicity(
        documents(spark, rows), labels(spark, ((i, int(i % 4 == 0)) for i, _ in rows))
    )
    assert len(model.weights) < 50
    long_text = generate_text(5000, 50_000)
    texts = ["ZIB, new “zab”!", f"{long_text} zib so zab", "zab so zib", long_text]
    short_toxic_score, long_toxic_score, *clean_scores = scores(spark, model, texts)
    assert min(short_toxic_score, long_toxic_score) > 0.8 and max(clean_scores) < 0.1


@pytest.mark.parametrize("fit, unknown", [(fit_toxicity, 0.0), (fit_quality, 0.5)])
def test_edge_case_texts_and_missing_labels_produce_valid_scores(spark, fit, unknown):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (None, "no id")]
    label_rows = [
        (0, 0),
        (1, None),
        (3, 1),
        (3, 0),
        (4, 1),
        (5, 0),
        (6, 7),
        (99, 1),
        (None, 1),
    ]
    model = fit(documents(spark, rows), labels(spark, label_rows))
    null_score, empty_score, *other_scores = scores(
        spark, model, [*EDGE_CASE_TEXTS, generate_text(0, 50_000)]
    )
    assert null_score == empty_score and all(
        0 <= score <= 1 for score in (empty_score, *other_scores)
    )
    assert scores(spark, model, []) == []
    assert (
        scores(
            spark, fit(documents(spark, []), labels(spark, label_rows)), [None, "words"]
        )
        == [unknown] * 2
    )


def test_training_sample_is_bounded_and_deduplicated(spark):
    corpus_df = documents(spark, ((i, f"text {i % 50:05}") for i in range(200)))
    labels_df = labels(spark, ((i, 1) for i in range(200)))
    for max_docs, max_bytes, expected in (
        (1000, 10_000, 50),
        (20, 10_000, 20),
        (20, 75, 7),
    ):
        texts = values(
            sample_training_documents(
                corpus_df, labels_df, "toxic", max_docs, max_bytes
            ),
            "text",
        )
        assert len(texts) == len(set(texts)) == expected


def test_knn_votes_are_cosine_weighted_and_include_ties():
    vectors = np.array([[1, 0], [0.6, 0.8], [0.6, -0.8], [0, 1]])
    model = QualityModel(
        np.zeros((0, 2)), vectors, np.array([0, 1, 1, 1]), neighbours=2
    )
    assert model.vote(np.array([[1.0, 0], [0, 1], [-1, 0], [0, 0]])) == pytest.approx(
        [1.2 / 2.2, 1, 0.75, 0]
    )


def test_quality_scores_match_brute_force_knn(spark, datasets):
    corpus_df, labels_df = (
        queries.read_table(spark, datasets["sf0.01"], name)
        for name in ("documents", "labels")
    )
    model = fit_quality(corpus_df, labels_df.filter(~queries.QUALITY_HELD_OUT.holds()))
    expected = {}
    for row in collect_records(corpus_df):
        cosines = model.vectors @ model.embed(pa.array([row["text"]]))[0]
        kth_cosine = sorted(cosines)[-9]
        neighbours = [
            (cosine, label)
            for cosine, label in zip(cosines, model.labels)
            if cosine >= max(kth_cosine - 1e-9, 0)
        ]
        expected[row["doc_id"]] = sum(
            cosine * label for cosine, label in neighbours
        ) / sum(cosine for cosine, _ in neighbours)
    assert dict(
        values(queries.quality_scores(spark, datasets["sf0.01"]), "doc_id", "score")
    ) == pytest.approx(expected)


def test_ftrl_matches_published_per_coordinate_algorithm():
    rng = np.random.default_rng(1)
    settings = FtrlSettings(alpha=0.5, beta=1.0, l1=1.5, l2=0.1, epochs=2)
    examples = [np.flatnonzero(rng.random(30) < 0.2) for _ in range(80)]
    x = rng.uniform(0.2, 1, 30)
    targets = np.array([int(3 in features or 7 in features) for features in examples])
    z = [0.0] * 30
    n = [0.0] * 30

    def compute_weight(i: int) -> float:
        denominator = (settings.beta + math.sqrt(n[i])) / settings.alpha + settings.l2
        return (
            0.0
            if abs(z[i]) <= settings.l1
            else -(z[i] - math.copysign(settings.l1, z[i])) / denominator
        )

    shuffle_rng = np.random.default_rng(0)
    for index in [*shuffle_rng.permutation(80), *shuffle_rng.permutation(80)]:
        error = (
            1 / (1 + math.exp(-sum(compute_weight(i) * x[i] for i in examples[index])))
            - targets[index]
        )
        for i in examples[index]:
            gradient = error * x[i]
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / settings.alpha * compute_weight(i)
            n[i] += gradient**2
    weights = fit_ftrl_proximal(examples, targets, x, settings)
    assert (
        weights == pytest.approx([compute_weight(i) for i in range(30)])
        and 0 < np.count_nonzero(weights) < 30
    )


@pytest.mark.parametrize(
    "query, fold",
    [
        (queries.toxicity_scores, queries.TOXICITY_HELD_OUT),
        (queries.quality_scores, queries.QUALITY_HELD_OUT),
    ],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, datasets, tmp_path, query, fold
):
    label_rows = read_raw_rows(datasets["sf0.001"], "labels")
    for row in label_rows:
        if zlib.crc32(str(row["doc_id"]).encode()) % fold.folds == fold.remainder:
            row |= {"quality": 1 - row["quality"], "toxic": 1 - row["toxic"]}
    pq.write_table(
        make_arrow_table(LABELS_SCHEMA, label_rows), tmp_path / "labels.parquet"
    )
    pq.write_table(
        pq.read_table(f"{datasets['sf0.001']}/documents.parquet"),
        tmp_path / "documents.parquet",
    )
    assert_same_rows(
        collect_records(query(spark, str(tmp_path))),
        collect_records(query(spark, datasets["sf0.001"])),
    )
