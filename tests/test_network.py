"""Tests for DNS rule files, persisted filter verdicts and daily distinct-count sketches."""

import pytest

from medialytics.jobs import network as jobs
from medialytics.plans import sql
from medialytics.plans.network import queries
from medialytics.sources.rules import read_rule_files
from medialytics.sources.store import read_published
from tests.support import at, frame, run_sql, count_stored_rows, values, write_files


def make_dns_queries_df(
    spark, qnames: list[str], day: str = "2025-12-01", client: str = "10.0.0.1"
):
    rows = [
        {"query_id": i, "ts": at(day), "client_ip": client, "qname": qname}
        for i, qname in enumerate(qnames)
    ]
    return frame(spark, "dns_queries", rows)


def test_filter_queries_applies_rule_files_and_is_idempotent(spark, tmp_path, out):
    rule_files = {
        "block/ads.txt": "! made-up list\nads.shop.test\n||track.test^\n||lan.test^\n",
        "rewrites.conf": "*.lan.test 192.0.2.10\nno-answer.test\n",
        "ranges.conf": "10.0.0.0/8 allow\n10.0.0.0/40 refuse\n",
    }
    expected = {
        "ads.shop.test": ("blocked", "0.0.0.0"),
        "x.ads.shop.test": ("forwarded", None),
        "shop.test": ("forwarded", None),
        "a.b.track.test": ("blocked", "0.0.0.0"),
        "a.films.lan.test": ("rewritten", "192.0.2.10"),
        "lan.test": ("blocked", "0.0.0.0"),
        "mylan.test": ("forwarded", None),
        "": ("invalid", None),
    }
    rules_df = read_rule_files(spark, write_files(tmp_path / "rules", rule_files))
    for _ in range(2):
        verdicts_df = jobs.filter_queries(
            make_dns_queries_df(spark, list(expected)), rules_df, out
        )
    assert values(verdicts_df, "domain", "verdict", "answer") == sorted(
        (domain, *verdict) for domain, verdict in expected.items()
    )
    unusable_rules = values(
        read_published(spark, f"{out}/unusable_rules"), "rule_file", "line_no"
    )
    assert unusable_rules == [("ranges.conf", 2), ("rewrites.conf", 2)]


def test_reloading_blocklist_replaces_only_its_own_entries(spark, tmp_path, out):
    def load_blocklists(dir_name: str, files: dict[str, str]) -> list:
        entries_df = jobs.load_blocklists(
            read_rule_files(spark, write_files(tmp_path / dir_name, files)), out
        )
        return values(entries_df, "list_name", "domain")

    load_blocklists(
        "first",
        {
            "block/a": "kept.test\nold.test\n# note\n\n@@||x.test^",
            "block/b": "old.test",
            "block/c": "gone.test",
        },
    )
    assert values(read_published(spark, f"{out}/unusable_rules"), "rule_text") == [
        "@@||x.test^"
    ]
    entries = load_blocklists(
        "second", {"block/a": "kept.test\nnew.test", "block/c": "# emptied"}
    )
    assert entries == [
        ("block/a", "kept.test"),
        ("block/a", "new.test"),
        ("block/b", "old.test"),
    ]
    assert count_stored_rows(f"{out}/blocklist") == 4 + 3


@pytest.mark.parametrize("dataset", ["odd", "sf0.1"])
def test_approximate_distinct_counts_are_within_tolerance(spark, datasets, dataset):
    exact_counts = run_sql(
        datasets[dataset],
        f"""SELECT coalesce(ts::DATE::VARCHAR, 'all') AS period, count(DISTINCT nullif(domain, '')) AS domains,
                   count(DISTINCT nullif(client_ip, '')) AS clients
            FROM ({sql.build_statement("asked_domains")}) GROUP BY ROLLUP (ts::DATE) ORDER BY period""",
    )
    estimates_df = queries.dns_distinct_estimates(spark, datasets[dataset])
    assert values(estimates_df, *estimates_df.columns) == [
        (
            row["period"],
            pytest.approx(row["domains"], rel=0.05, abs=2),
            pytest.approx(row["clients"], rel=0.05, abs=2),
        )
        for row in exact_counts.to_pylist()
    ]


def test_late_and_duplicate_queries_merge_into_daily_sketches(spark, out):
    jobs.update_daily_sketches(make_dns_queries_df(spark, ["a.test", "b.test"]), out)
    jobs.update_daily_sketches(
        make_dns_queries_df(spark, ["B.test.", "c.test"], client="10.0.0.2"), out
    )
    estimates_df = jobs.update_daily_sketches(
        make_dns_queries_df(spark, ["a.test", ""], "2025-12-02", client=None), out
    )
    assert values(estimates_df, *estimates_df.columns) == [
        ("2025-12-01", 3, 2),
        ("2025-12-02", 1, 0),
        ("all", 3, 2),
    ]
