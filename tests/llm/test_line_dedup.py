import random

from medialytics.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import documents
from tests.support import collect_records, values


def reference_line_dedup(texts: list[str]) -> list[str]:
    seen, cleaned = set(), []
    for text in texts:
        lines, duplicate_indices = text.split("\n"), set()
        for start in range(len(lines) - 2):
            window = tuple(lines[start : start + 3])
            if window in seen and "".join(window).strip():
                duplicate_indices.update(range(start, start + 3))
            seen.add(window)
        cleaned.append(
            "\n".join(
                line
                for index, line in enumerate(lines)
                if index not in duplicate_indices
            )
        )
    return cleaned


def test_line_dedup_matches_reference_on_random_texts(spark):
    rng = random.Random(0)
    texts = [
        "\n".join(rng.choices(["", " ", *"abcdefgh"], k=rng.randint(0, 25)))
        for _ in range(120)
    ]
    texts.append("\n".join(str(i // 2 % 40_000) for i in range(100_000)))
    deduped_df = remove_repeated_lines(documents(spark, enumerate(texts)))
    assert dict(values(deduped_df, "doc_id", "text")) == dict(
        enumerate(reference_line_dedup(texts))
    )


def test_merges_spans_and_preserves_columns_for_edge_case_rows(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (1, "a\nb\nc\nd"),
        (2, "x\na\nb\nc\nd\ny\nb\nc\nd\na\nb\nc"),
        (None, "a\nb\nc"),
        (3, None),
        (4, ""),
        (5, "a\nb"),
        (6, "\n\n\n\n"),
    ]
    corpus_df = documents(spark, rows).withColumnRenamed("rank", "removed_lines")
    deduped_df = remove_repeated_lines(corpus_df)
    assert deduped_df.columns == [*corpus_df.columns, "removed_spans"]
    actual = collect_records(deduped_df)
    assert sorted(
        (row["doc_id"] or 0, row["text"], row["removed_lines"]) for row in actual
    ) == [
        (0, "", 3),
        (1, "a\nb\nc\nd", 0),
        (1, "a\nb\nc\nd", 0),
        (2, "x\ny", 10),
        (3, None, 0),
        (4, "", 0),
        (5, "a\nb", 0),
        (6, "\n\n\n\n", 0),
    ]
    [spans] = [row["removed_spans"] for row in actual if row["doc_id"] == 2]
    assert spans == [{"start": 1, "stop": 5}, {"start": 6, "stop": 12}]
    assert {(row["lines"], row["a.b"]) for row in actual} == {("extra", "extra")}


def test_replaces_existing_column_case_insensitively(spark, out):
    remove_repeated_lines(
        documents(spark, [(1, "a")]).withColumnRenamed("rank", "Removed_Lines")
    ).write.parquet(out)
    assert values(spark.read.parquet(out), "removed_lines") == [0]


def test_empty_input_returns_no_rows(spark):
    assert collect_records(remove_repeated_lines(documents(spark, []))) == []


def test_physical_plan_has_no_python_udfs(spark, datasets, capsys):
    remove_repeated_lines(
        spark.read.parquet(f"{datasets['sf0.001']}/documents.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan
