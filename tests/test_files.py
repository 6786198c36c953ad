"""Tests for backups, photo library mirroring and symlink chain resolution."""

from medialytics.jobs import backups as jobs
from medialytics.operators import symlinks
from medialytics.plans.files import queries
from medialytics.sources.store import read_published
from tests.support import at, frame, collect_records, values, write_tables


def file(path: str, size_bytes: int | None = 1, modified: str = "2025-01-01") -> dict:
    return {
        "file_path": path,
        "kind": "file",
        "size_bytes": size_bytes,
        "modified_at": at(modified),
    }


def link(path: str, target: str) -> dict:
    return {"file_path": path, "kind": "link", "link_target": target}


def test_mirror_copies_new_and_changed_files_without_deleting(spark, tmp_path, out):
    listing = [
        *(
            file("/up/new"),
            file("/up/grown", 2),
            file("/up/same", None, "2025-01-01 00:00:00.999"),
        ),
        *(
            file("/mirror/grown"),
            file("/mirror/same", None),
            file("/mirror/deleted at home"),
        ),
    ]
    data_dir = write_tables(tmp_path, file_listings=listing)
    queries.mirror_photo_library(spark, data_dir, out, "/up/", "/mirror/")
    to_copy = values(
        read_published(spark, f"{out}/copy_list"), "relative_path", "size_bytes"
    )
    assert to_copy == [("grown", 2), ("new", 1)]
    rerun_df = queries.mirror_photo_library(spark, data_dir, out, "/up/", "/mirror/")
    assert values(rerun_df, "status") == ["backup_only", "same", "same", "same"]
    assert read_published(spark, f"{out}/copy_list").isEmpty()

    # A later scan includes the copied files, but another file is now missing from the mirror.
    rescan_dir = write_tables(
        tmp_path,
        file_listings=[*listing[:3], file("/mirror/new"), file("/mirror/grown", 2)],
    )
    queries.mirror_photo_library(spark, rescan_dir, out, "/up/", "/mirror/")
    assert values(read_published(spark, f"{out}/copy_list"), "relative_path") == [
        "same"
    ]


def test_backup_manifest_respects_roots_exclusions_and_timestamp(spark, out):
    included = ["etc/a/database.txt", "etc/data/x", "etc/a.logs", "notes"]
    excluded = [
        "etc/a/data/x",
        "etc/a/b/data",
        "etc/a.log",
        "etc/old.log/x",
        "notes/x",
        "etcetera/x",
    ]
    listing_df = frame(
        spark,
        "file_listings",
        [file(f"/stack/{path}", 600) for path in included + excluded],
    )
    manifest_df = jobs.back_up_configuration(
        listing_df,
        "/stack/",
        at("2025-02-03 04:05:06"),
        out,
        ["etc/", "notes"],
        ["etc/*/data", "*.log"],
    )
    assert values(manifest_df, "relative_path") == sorted(included)
    assert all(
        "/backup_20250203_040506/" in path and path.endswith(".zstd.parquet")
        for path in manifest_df.inputFiles()
    )
    totals_df = read_published(spark, f"{out}/backup_20250203_040506/totals", "json")
    assert collect_records(totals_df) == [{"bytes": 2400, "files": 4, "size": "2.4 kB"}]


def test_rotation_lists_eighth_newest_archive_for_removal(spark, out):
    archives = [
        file(f"/b/tv/tv-config-{9 - day}.tar.gz", modified=f"2025-01-0{day}")
        for day in range(1, 9)
    ]
    unrelated_files = [
        file("/b/tv/tv-config-0.tar.gz.tmp"),
        file("/b/radio/radio-config-1.tar.gz", modified="2020-01-01"),
    ]
    jobs.rotate_archives(
        frame(spark, "file_listings", archives + unrelated_files), "/b/", out
    )
    assert values(read_published(spark, f"{out}/removal_list"), "file_path") == [
        "/b/tv/tv-config-8.tar.gz"
    ]


def test_resolves_long_symlink_chains_and_detects_cycles(spark):
    length = 700
    chain = [link(f"/chain/{hops}", str(hops - 1)) for hops in range(1, length + 1)]
    cycle = [link(f"/cycle/{i}", str((i + 1) % 300)) for i in range(300)]
    listing_df = frame(
        spark,
        "file_listings",
        [file("/chain/0"), *chain, *cycle, link("/into", "cycle/7")],
    )
    resolved = values(
        symlinks.resolve_chains(listing_df), "status", "hops", "final_path"
    )
    assert resolved == [("loop", None, None)] * 301 + [
        ("ok", hops, "/chain/0") for hops in range(1, length + 1)
    ]
