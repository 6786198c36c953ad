import json
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from tokenizers import AddedToken

from medialytics.llm import queries, token_files
from medialytics.llm.token_files import (
    TokenFileReader,
    TokenFileWriter,
    read_token_files,
    write_token_files,
)
from medialytics.llm.tokens import BroadcastTokenizer, WordEncoder
from medialytics.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    load_reference_tokenizer,
    generate_text,
    unpack_token_ids,
)
from tests.support import frame, read_raw_rows, collect_records, values

EDGE_CASE_TEXT_STRATEGY = st.text("aZé×Éÿs'.,!1 \n\r\t \u0085 ́Σ語", max_size=24)


def split(token_ids: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    return [doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_reference_tokenizer(name):
    tokenizer = load_reference_tokenizer(name)
    encoder = WordEncoder(tokenizer.to_str(), remembered_bytes=500)

    @settings(max_examples=400, deadline=None, database=None)
    @given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), min_size=1))
    def assert_matches_reference(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert split(*encoder.encode(pa.array(texts))) == expected

    assert_matches_reference()


@pytest.mark.parametrize(
    "name, special_id", [("word_bpe_49k.json", 49407), ("byte_bpe_50k.json", 50256)]
)
def test_encodes_special_token_text_as_its_id(name, special_id):
    tokenizer = load_reference_tokenizer(name)
    encoder = WordEncoder(tokenizer.to_str())
    # These texts and their special-token markers are synthetic test data.
    texts = [
        "<|endoftext|>",
        "a  <|endoftext|> b",
        "",
        "a b",
        "<|startoftext|>x\n\n<|endoftext|>.",
        "<|ENDOFTEXT|>",
    ]
    for _ in range(2):
        token_ids = split(*encoder.encode(pa.array(texts)))
        assert token_ids[0] == [special_id] and token_ids == reference_token_ids(
            texts, name
        )


@pytest.mark.parametrize(
    "token", [AddedToken("zqx", normalized=False), AddedToken("zq x", normalized=True)]
)
def test_encodes_special_tokens_that_resemble_plain_words(token):
    tokenizer = load_reference_tokenizer()
    tokenizer.add_special_tokens([token])
    texts = ["zqx", "azqxb", "so ZQ X then", "a b"]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert split(*WordEncoder(tokenizer.to_str()).encode(pa.array(texts))) == expected


def test_encodes_full_text_when_normalizer_crosses_word_boundaries():
    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    config = json.loads(tokenizer.to_str())
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    assert split(*WordEncoder(json.dumps(config)).encode(pa.array(["so a b"]))) == [
        tokenizer.encode("so c").ids
    ]


def test_replaces_invalid_utf8_bytes(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    invalid_df = spark.range(1).select(F.lit(b"ok \xff").cast("string").alias("text"))
    [packed_ids] = values(
        invalid_df.select(
            BroadcastTokenizer(spark, queries.VOCABULARY).ids("text", 2).alias("ids")
        ),
        "ids",
    )
    assert [unpack_token_ids(packed_ids)[:-1]] == reference_token_ids(["ok �"])


def test_token_files_round_trip_and_filter_by_doc_id(spark, out):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        *(generate_text(seed, 40) for seed in range(1, 30)),
    ]
    rows = [
        *zip(range(-6, 1000, 2), texts),
        (500, "same id"),
        (500, "same id"),
        (500, "same id, other text"),
    ]
    tokenizer = BroadcastTokenizer(spark, queries.VOCABULARY)
    write_token_files(
        documents(spark, [*reversed(rows), (None, "no id")]),
        tokenizer,
        2,
        out,
        frame_tokens=200,
    )

    expected, start = [], 0
    for (doc_id, _), token_ids in zip(
        rows, reference_token_ids(text for _, text in rows)
    ):
        expected.append(
            (
                start,
                doc_id,
                len(token_ids) + 1,
                np.array([*token_ids, 2], "<u4").tobytes(),
            )
        )
        start += len(token_ids) + 1
    columns = ("start", "doc_id", "n_tokens", "ids")
    assert sorted(values(read_token_files(spark, out), *columns)) == expected

    requested_ids = [-99, -6, 1, 20, 20, 500, 9999, None]
    filtered_df = read_token_files(
        spark,
        out,
        frame(spark, "doc_id long", ({"doc_id": doc_id} for doc_id in requested_ids)),
    )
    assert sorted(values(filtered_df, *columns)) == [
        row for row in expected if row[1] in requested_ids
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, rows), tokenizer, 2, out)


def test_file_rollover_never_splits_a_doc_id(spark, out, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_DOCS", 2)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        corpus_df = documents(spark, ((doc_id, "") for doc_id in (1, 2, 2, 3, 4, 5, 6)))
        write_token_files(
            corpus_df, BroadcastTokenizer(spark, queries.VOCABULARY), 2, out
        )
    assert values(spark.read.parquet(f"{out}/manifest"), "first_id", "last_id") == [
        (1, 3),
        (4, 5),
        (6, 6),
    ]
    assert values(read_token_files(spark, out), "start") == list(range(7))


def test_empty_corpus_reads_back_empty(spark, out):
    write_token_files(
        documents(spark, []), BroadcastTokenizer(spark, queries.VOCABULARY), 2, out
    )
    assert read_token_files(spark, out).isEmpty()


def make_token_file(token_ids: np.ndarray) -> bytes:
    """Build an in-memory token file with ten documents of ten tokens each, two documents per frame."""
    stream = pa.BufferOutputStream()
    writer = TokenFileWriter(stream, token_ids.max(), frame_tokens=20, level=1)
    writer.add(token_ids, np.arange(0, 101, 10))
    writer.finish(np.arange(10))
    return stream.getvalue().to_pybytes()


@pytest.mark.parametrize("first, id_type", [(0, "<u2"), (70_000, "<u4")])
def test_token_file_is_valid_zstandard(first, id_type):
    token_ids = np.arange(first, first + 100)
    stream = zstandard.ZstdDecompressor().stream_reader(
        make_token_file(token_ids), read_across_frames=True
    )
    assert stream.read() == token_ids.astype(id_type).tobytes()


def test_corrupt_frame_fails_checksum_and_other_frames_stay_readable():
    # The first frame is corrupted on purpose.
    corrupt_bytes = bytearray(make_token_file(np.arange(100)))
    corrupt_bytes[20] ^= 1
    reader = TokenFileReader(pa.BufferReader(bytes(corrupt_bytes)))
    [batch] = reader.documents([3])
    assert unpack_token_ids(batch["ids"][0].as_py()) == list(range(30, 40))
    with pytest.raises((ValueError, zstandard.ZstdError), match="checksum"):
        list(reader.documents([1]))


def test_stored_tokens_match_reference_tokenizer_on_sample_data(spark, datasets):
    rows = sorted(
        read_raw_rows(datasets["sf0.001"], "documents"), key=lambda row: row["doc_id"]
    )
    token_arrays = [
        np.array([*token_ids, 2], "<u4")
        for token_ids in reference_token_ids(row["text"] for row in rows)
    ]
    starts = np.cumsum([0, *map(len, token_arrays)]).tolist()
    assert sorted(
        tuple(row.values())
        for row in collect_records(queries.stored_tokens(spark, datasets["sf0.001"]))
    ) == [
        (row["doc_id"], start, len(token_ids), zlib.crc32(token_ids))
        for row, start, token_ids in zip(rows, starts, token_arrays)
    ]
