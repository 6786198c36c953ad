import pytest
from pyspark.sql import functions as F

from medialytics.llm import token_ledger
from medialytics.llm.token_ledger import (
    TokenLedger,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from medialytics.llm.tokens import BroadcastTokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_text,
)
from tests.support import frame, values


def make_token_counts_df(spark, *rows):
    records = (
        {"source": source, "lang": lang, "tokenizer": "v1", "n_tokens": n}
        for source, lang, n in rows
    )
    return frame(
        spark,
        "source string, lang string, tokenizer string, n_tokens long, sign string",
        records,
    )


def totals(ledger):
    return set(values(ledger.totals(), "source", "lang", "documents", "tokens"))


def test_counts_tokens_for_every_row_and_tokenizer_version(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 30_000), "twice", "twice"]
    names = ("word_bpe_49k.json", "byte_bpe_50k.json")
    tokenizers = [BroadcastTokenizer(spark, name) for name in names]
    counts_df = count_tokens(
        documents(spark, ((None, text) for text in texts)), tokenizers
    )
    assert sorted(values(counts_df, "tokenizer", "n_tokens")) == sorted(
        (tokenizer.version, len(token_ids))
        for name, tokenizer in zip(names, tokenizers)
        for token_ids in reference_token_ids(texts, name)
    )


def test_aggregates_inserts_updates_and_deletes_and_ignores_replays(spark, out):
    ledger = TokenLedger(spark, out)
    assert totals(ledger) == set()
    initial_load_df = build_insert_deltas(
        make_token_counts_df(
            spark, ("a", "en", 10), ("a", "en", 10), ("b", "en", 5), (None, None, None)
        )
    )
    assert ledger.commit(initial_load_df, 0)
    assert ledger.commit(
        build_update_deltas(
            make_token_counts_df(spark, ("a", "en", 10)),
            make_token_counts_df(spark, ("a", "de", 7)),
        ),
        "fix/1",
    )
    assert ledger.commit(
        build_delete_deltas(make_token_counts_df(spark, ("b", "en", 5))), 2
    )
    assert ledger.commit(build_insert_deltas(make_token_counts_df(spark)), 3)
    assert not TokenLedger(spark, out).commit(initial_load_df, 0)
    assert totals(ledger) == {("a", "en", 1, 10), ("a", "de", 1, 7), (None, None, 1, 0)}
    subtotals_df = ledger.rollup().filter(F.col("level").isin("source", "all"))
    assert set(values(subtotals_df, "level", "source", "documents", "tokens")) == {
        ("source", "a", 2, 17),
        ("source", None, 1, 0),
        ("all", None, 3, 17),
    }


def test_batch_retried_after_failed_commit_is_counted_once(spark, out, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError

    ledger = TokenLedger(spark, out)
    batch_df = build_insert_deltas(make_token_counts_df(spark, ("a", "en", 3)))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(token_ledger, "touch", raise_connection_error)
        ledger.commit(batch_df, 7)
    assert totals(ledger) == set()
    assert ledger.commit(batch_df, 7)
    assert totals(ledger) == {("a", "en", 1, 3)}
