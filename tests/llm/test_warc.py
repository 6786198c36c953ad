"""Tests for WARC archives and record boundary detection.

All pages and records, including forged and corrupt ones, are synthetic.
"""

import base64
import gzip
import hashlib
import io
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from medialytics.llm import warc
from medialytics.llm.boundary_chains import find_candidate_links, reachable
from medialytics.sources.file_tree import list_files
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import at, frame, collect_records, values, write_files

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = at("2025-05-06 07:08:09")


def pages(spark, rows):
    return with_conflicting_columns(
        frame(
            spark,
            PAGES_SCHEMA,
            (dict(zip(("page_id", "url", "html"), row)) for row in rows),
        )
    )


def resource(block: bytes, claimed: int | None = None) -> bytes:
    header = (
        b"WARC/1.0\r\nwarc-type: resource\r\nNote: one\r\n two\r\nContent-Length: %d"
        % (claimed or len(block))
    )
    return header + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_warc_sequentially(path: str) -> list[tuple[dict, bytes]]:
    """Read a WARC file sequentially and return each record's header fields and content block."""
    raw_bytes, records = Path(path).read_bytes(), []
    file = io.BytesIO(gzip.decompress(raw_bytes) if path.endswith(".gz") else raw_bytes)
    while version := file.readline():
        fields = dict(
            line.decode().removesuffix("\r\n").split(": ", 1)
            for line in iter(file.readline, b"\r\n")
        )
        records.append((fields, file.read(int(fields["Content-Length"]))))
        assert (version, file.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
    return records


def make_expected_record(
    page_id: int | None, html: str | None, original_id: int | None = None
) -> tuple:
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (
        page_id,
        len(payload),
        digest,
        "response" if original_id is None else "revisit",
        original_id,
    )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(0, 60), st.integers(1, 6)), st.integers(0, 10))
def test_pointer_jumping_matches_sequential_traversal(lengths, start_offset):
    offsets = np.array(sorted(lengths), int)
    visited = []
    position = start_offset
    while position in lengths:
        visited.append(position)
        position += lengths[position]
    successors = np.array([offset + lengths[offset] for offset in offsets], int)
    assert offsets[reachable(offsets, successors, start_offset)].tolist() == visited


@pytest.mark.parametrize(
    "gzip_level, split_bytes", [(None, 997), (0, 997), (6, 1 << 20)]
)
def test_edge_case_pages_round_trip_with_deduplicated_payloads(
    spark, out, gzip_level, split_bytes
):
    embedded_records = (resource(b"forged") * 40).decode()
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        embedded_records,
        "copy",
        "copy",
        "copy",
    ]
    rows = [
        (page_id, f"http://a.test/{page_id}", html)
        for page_id, html in enumerate(texts)
    ]
    rows += [
        (None, None, "copy"),
        rows[3],
        (50, "http://a.test/é \r\nWARC-Type: x" + "y" * 20_000, "odd address"),
    ]
    warc.write_archive(
        pages(spark, rows),
        out,
        CAPTURED_AT,
        warc.ArchiveSettings(gzip_level, file_bytes=30_000),
    )
    files_df = warc.list_archive_files(spark, out)
    records_df = warc.read_records(files_df, split_bytes=split_bytes)

    original_ids = {0: 1, 9: 11, 10: 11, None: 11}
    resolved_df = warc.resolve_revisits(records_df)
    assert sorted(values(resolved_df, *resolved_df.columns), key=repr) == sorted(
        (
            make_expected_record(page_id, html, original_ids.get(page_id))
            for page_id, _, html in rows
        ),
        key=repr,
    )
    expected_payloads = sorted(
        (html or "").encode()
        for page_id, _, html in rows
        if page_id not in original_ids
    )
    assert (
        values(records_df.filter("record_type = 'response'"), "content")
        == expected_payloads
    )
    assert values(records_df.filter("page_id = 50"), "url")[0].startswith(
        "http://a.test/é%20%0D%0AWARC-Type:%20xy"
    )

    records_by_file = [
        read_warc_sequentially(path) for path in values(files_df, "path")
    ]
    assert all(records[0][0]["WARC-Type"] == "warcinfo" for records in records_by_file)
    assert sorted(
        fields["WARC-Record-ID"] for records in records_by_file for fields, _ in records
    ) == values(records_df, "record_id")
    assert {
        fields["WARC-Date"] for records in records_by_file for fields, _ in records
    } == {"2025-05-06T07:08:09Z"}


@pytest.mark.parametrize("split_bytes", [61, 1 << 20])
def test_records_embedded_in_payloads_are_candidates_but_not_returned(
    spark, tmp_path, split_bytes
):
    last_record = resource(b"last")
    # The forged records end at real record boundaries, so only traversal from the start of the file rules them out.
    blocks = [
        resource(b"inner") * 3,
        resource(b"joins")[:-4],
        resource(b"", len(last_record))[:-4],
        b"last",
    ]
    member = gzip.compress(resource(random.Random(0).randbytes(300)))
    members = [gzip.compress(resource(block), 0) for block in (member * 3, b"plain")]
    root = write_files(
        tmp_path,
        {
            "a.warc": b"".join(map(resource, blocks)),
            "b.warc.gz": b"".join(members),
            "c": b"",
        },
    )
    files_df = list_files(spark, root)
    assert sum(
        map(len, values(find_candidate_links(files_df, split_bytes), "offsets"))
    ) == (4 + 5) + (2 + 3)
    records_df = warc.read_records(files_df, split_bytes=split_bytes)
    assert values(records_df, "content", "error") == sorted(
        (block, None) for block in (*blocks, member * 3, b"plain")
    )
    assert {dict(fields)["note"] for fields in values(records_df, "fields")} == {
        "one two"
    }


def test_reports_corrupt_records_with_path_and_offset(spark, tmp_path):
    valid_record = resource(b"good")
    wrong_digest = b"WARC-Payload-Digest: sha1:" + b"A" * 32
    corrupt_files = {
        "cut.warc": valid_record + valid_record[:-1],
        "cut.warc.gz": gzip.compress(valid_record)[:-1],
        "digest.warc": valid_record.replace(b"Note: one\r\n two", wrong_digest),
        "gap.warc": valid_record * 2 + b"junk" + valid_record,
        "short.warc": resource(b"good", 3),
    }
    files_df = list_files(spark, write_files(tmp_path, corrupt_files)).selectExpr(
        "'file://' || path AS path", "size_bytes"
    )
    records_df = warc.read_records(files_df, split_bytes=100)
    errors = values(records_df.dropna(subset="error"), "path", "offset", "error")
    assert [(Path(path).name, offset, error) for path, offset, error in errors] == [
        ("cut.warc", len(valid_record), "no whole record begins here"),
        ("cut.warc.gz", 0, "no whole record begins here"),
        ("digest.warc", 0, "the payload fails its digest"),
        ("gap.warc", 2 * len(valid_record), "no whole record begins here"),
        ("short.warc", 0, "the record does not end where its length says"),
        ("short.warc", len(valid_record) - 1, "no whole record begins here"),
    ]
    assert values(records_df.filter("error IS NULL"), "content") == [b"good"] * 3
    with pytest.raises(ValueError, match="short.warc"):
        warc.resolve_revisits(records_df)


def test_small_payloads_are_not_deduplicated_and_orphan_files_are_ignored(spark, out):
    rows = [
        (page_id, None, html)
        for page_id, html in enumerate(["abc", "abc", "four", "four"])
    ]
    warc.write_archive(
        pages(spark, rows), out, CAPTURED_AT, warc.ArchiveSettings(min_revisit_bytes=4)
    )
    write_files(Path(out), {"pages-of-a-lost-task.warc.gz": b"half"})
    resolved_df = warc.resolve_revisits(
        warc.read_records(warc.list_archive_files(spark, out))
    )
    assert values(resolved_df, "page_id", "refers_to") == [
        (0, None),
        (1, None),
        (2, 3),
        (3, None),
    ]


def test_empty_input_produces_empty_archive(spark, out):
    warc.write_archive(pages(spark, []), out, CAPTURED_AT)
    assert (
        collect_records(
            warc.resolve_revisits(
                warc.read_records(warc.list_archive_files(spark, out))
            )
        )
        == []
    )
