"""Tests comparing log index searches with a brute-force scan. All log lines are synthetic."""

import re
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from medialytics.cli import main
from medialytics.functions.patterns import extract_required_literals
from medialytics.jobs.log_index import (
    LogIndex,
    build_regex_searches,
    build_literal_searches,
)
from medialytics.operators import postings
from medialytics.sources.store import AppendTable
from medialytics.sources.tables import read_table
from tests.streams import crash_after
from tests.support import frame, count_stored_rows, unreadable, values, write_files

QUANTIFIERS = st.sampled_from(["", "", "", "?", "*", "+", "+?", "{0,2}", "{2}"])
PATTERNS = st.recursive(
    st.tuples(
        st.sampled_from(["a", "b", "c", r"\.", ".", "[ab|(]", "[^]a]", r"\w"]),
        QUANTIFIERS,
    ).map("".join),
    lambda children: st.lists(children, max_size=4).map("".join)
    | st.lists(children, min_size=2, max_size=3).map("|".join)
    | st.builds("({}){}".format, children, QUANTIFIERS),
    max_leaves=8,
)


def logs(spark, lines: dict):
    rows = [
        {"line_id": line_id, "log_file": "a.log", "message": text}
        for line_id, text in lines.items()
    ]
    return frame(spark, "service_logs", rows)


def texts(spark, *literals: str | None):
    return build_literal_searches(
        frame(spark, "text string", [{"text": text} for text in literals]), "text"
    )


@pytest.mark.parametrize(
    "pattern, ways",
    [
        ("a+bc.*(d|e)", [["a", "bc", "d"], ["a", "bc", "e"]]),
        (r"status=5[0-9]{2}\.", [["status=5", "."]]),
        ("colou?r|(?:x|y)?z", [["colo", "r"], ["z"]]),
        ("(?i)abc", [[]]),
        (r"ab\x41", [[]]),
    ],
)
def test_extracts_required_literals_from_pattern(pattern, ways):
    assert extract_required_literals(pattern) == ways


@settings(max_examples=400, deadline=None, database=None)
@given(PATTERNS, st.lists(st.text("abc.", max_size=6), min_size=10))
def test_every_match_contains_required_literals(pattern, lines):
    for line in filter(re.compile(pattern).search, lines):
        assert any(
            all(literal in line for literal in branch)
            for branch in extract_required_literals(pattern)
        )


def test_edge_case_searches_match_full_scan_after_interrupted_indexing(spark, out):
    lines = {
        -1: "Été 100% [x]",
        0: "",
        1: None,
        63: "ends in q",
        64: "first\nsecond",
        65: "abcd xbcdy",
        2**62: "日本",
    }
    lines |= {66: "z" * 200_000 + " Up"}
    index = LogIndex(spark, out, grams_per_search=2)
    index.add(logs(spark, {n: lines[n] for n in (-1, 0, 64)}))
    with crash_after(AppendTable, "append", InterruptedError):
        index.add(logs(spark, lines))
    index.add(logs(spark, lines).union(logs(spark, lines)))
    assert count_stored_rows(index.lines.path) == len(lines) - 1

    literals = ["ÉTÉ", "% [", "q", "up", "é", "本", "abcdy", "nowhere", "."]
    patterns = ["first.second", "^$", "(q|up)$", r"\d+"]
    searches_df = texts(spark, *literals, "Q", "", None).unionByName(
        build_regex_searches(spark, patterns)
    )
    regex_by_search = {
        text.lower(): re.escape(text.lower()) for text in literals
    } | dict(zip(patterns, patterns))
    assert values(index.search(searches_df), "search_text", "line_id") == sorted(
        (text, line_id)
        for text, regex in regex_by_search.items()
        for line_id, line in lines.items()
        if line is not None and re.search(regex, line.lower(), re.DOTALL)
    )


def test_selective_search_prunes_candidate_lines_and_files(spark, datasets, out):
    index = LogIndex(spark, out)
    rare_line_df = logs(spark, {-5: "Download of Zebra Quartz failed"})
    index.add(read_table(spark, datasets["sf0.01"], "service_logs").union(rare_line_df))
    files = list(Path(index.lines.path).rglob("*.parquet"))
    unrelated_files = [
        path
        for path in files
        if -5 not in pq.ParquetFile(path).read()["line_id"].to_pylist()
    ]
    assert len(unrelated_files) > 0.9 * len(files)
    with unreadable(unrelated_files):
        searches_df = texts(spark, "zebra quartz").unionByName(
            build_regex_searches(spark, ["download.*quartz (failed|ok)"])
        )
        assert values(index.candidates(searches_df), "line_id") == [-5, -5]


def test_searches_with_shared_ngrams_return_exact_candidates_for_sparse_line_ids(
    spark, out, monkeypatch
):
    monkeypatch.setattr(postings, "_TERMS_PER_TILE", 500)
    titles = [
        "".join(parts)
        for parts in product(
            ["ka", "lo", "mi", "nu"], ["re", "si", "to", "vu"], ["da", "fe"]
        )
    ]
    # The most selective n-grams of every search come from the shared suffix.
    lines = {
        n * 1000: f"saw {titles[n % 32]}{' (remastered)' * (n % 301 == 0)}"
        for n in range(40_000)
    }
    index = LogIndex(spark, out)
    index.add(logs(spark, lines))
    assert count_stored_rows(index.postings.path) < len(lines)
    candidates_df = index.candidates(
        texts(spark, *(f"{title} (remastered)" for title in titles))
    )
    assert values(candidates_df, "search_text", "line_id") == sorted(
        (line[4:], n) for n, line in lines.items() if "(" in line
    )


def test_rejects_legacy_index_layout(spark, out):
    write_files(Path(out), {"postings/_SUCCESS": ""})
    with pytest.raises(ValueError, match="earlier layout"):
        LogIndex(spark, out)


def test_cli_indexes_and_searches_log_files(tmp_path, out, capsys, spark):
    main(
        [
            "index-logs",
            write_files(
                tmp_path / "logs", {"a.log": "all well\nDisk FULL\nstatus=503"}
            ),
            "--out",
            out,
        ]
    )
    main(["search-logs", out, "disk full", "status=5.."])
    assert sorted(capsys.readouterr().out.splitlines()) == [
        "a.log: Disk FULL",
        "a.log: status=503",
    ]
