"""Tests for extracting and importing photo exports. All archives, including corrupt ones, are synthetic."""

import hashlib
import json
import random
import zipfile
from pathlib import Path

import pytest

from medialytics.jobs import photo_import
from medialytics.jobs.photo_import import PhotoLibrary, import_exports
from medialytics.operators.hooks import FileHook
from medialytics.plans.photos import queries
from medialytics.sources import archives as archive_source
from medialytics.sources.store import read_published
from tests import plain_photos
from tests.support import (
    JPEG_TEMPLATE,
    assert_same_rows,
    at,
    frame,
    read_raw_rows,
    collect_records,
    count_stored_rows,
    values,
    write_files,
    make_zip,
)

EXPORT = make_zip(
    [
        ("Photos from 2024/a.jpg", JPEG_TEMPLATE % b"a"),
        (
            "Photos from 2024/a.jpg.json",
            json.dumps({"taken": 86_400, "geo": {"lat": 1, "lon": 2}}).encode(),
        ),
        ("Trip/a.jpg", JPEG_TEMPLATE % b"a"),
        ("Trip/known.jpg", JPEG_TEMPLATE % b"known"),
        ("Trip/empty.png", b""),
    ]
)
EXISTING_ASSET = {
    "asset_id": 40,
    "owner_id": "ana",
    "checksum": hashlib.sha256(JPEG_TEMPLATE % b"known").hexdigest(),
    "albums": ["Old"],
}


def make_archives_df(spark, *contents: bytes | None, owner: str = "ana"):
    metadata = {
        "owner_id": owner,
        "export_account": "mail",
        "archive_name": "export.zip",
    }
    return frame(
        spark,
        "photo_archives",
        [
            metadata | {"archive_id": n, "zip_bytes": content}
            for n, content in enumerate(contents)
        ],
    )


@pytest.fixture
def library(spark, out) -> PhotoLibrary:
    seeded_library = PhotoLibrary(spark, out)
    seeded_library.start_from(frame(spark, "photo_assets", [EXISTING_ASSET]))
    return seeded_library


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def worked_out(request, datasets) -> tuple[str, dict[str, list[dict]]]:
    data_dir = datasets[request.param]
    exports = read_raw_rows(data_dir, "photo_archives")
    assets = read_raw_rows(data_dir, "photo_assets")
    media = plain_photos.media(exports, assets)
    return data_dir, {
        "unpack_photo_archives": plain_photos.extract_archive_members(exports),
        "attach_sidecars": media,
        "check_media_integrity": media,
        "photo_import_dry_run": media,
        "merge_export_accounts": plain_photos.merge_accounts(media),
        "albums_from_folders": plain_photos.albums(media),
        "import_photo_exports": plain_photos.library(media, assets),
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.unpack_photo_archives,
        queries.attach_sidecars,
        queries.check_media_integrity,
        queries.photo_import_dry_run,
        queries.merge_export_accounts,
        queries.albums_from_folders,
        queries.import_photo_exports,
    ],
)
def test_query_matches_python_reference(spark, worked_out, query):
    data_dir, expected = worked_out
    result_df = query(spark, data_dir)
    assert expected[query.__name__]
    assert_same_rows(
        collect_records(result_df),
        (
            {name: row[name] for name in result_df.columns}
            for row in expected[query.__name__]
        ),
    )


def test_corrupt_archives_and_members_are_quarantined_with_reason(spark, out):
    corrupt_zip = make_zip([("bad.jpg", b"original"), ("good.jpg", b"fine")]).replace(
        b"original", b"modified"
    )
    members_df = photo_import.unpack(
        make_archives_df(spark, None, EXPORT[:-10], corrupt_zip), out
    )
    assert values(members_df, "member_path") == ["good.jpg"]
    quarantined = values(
        read_published(spark, f"{out}/damaged_entries"),
        "archive_id",
        "member_path",
        "damage",
    )
    assert [entry[:2] for entry in quarantined] == [
        (0, None),
        (1, None),
        (2, "bad.jpg"),
    ]
    assert "not a zip file" in quarantined[1][2] and "CRC" in quarantined[2][2]


def test_hook_failures_are_recorded_per_file(spark):
    def get_length(file) -> dict:
        content = file.read()
        if content == b"raise":
            raise KeyError
        return {"length": "no number" if content == b"wrong" else len(content)}

    export = make_zip(
        [(f"{name}.jpg", name.encode()) for name in ("fine", "raise", "wrong")]
    )
    entries_df = archive_source.scan_entries(
        make_archives_df(spark, export), FileHook(get_length, "length int")
    )
    valid_row, exception_row, wrong_type_row = values(
        entries_df, "member_path", "length", "error"
    )
    assert (valid_row[1:], exception_row[1:]) == ((4, None), (None, "KeyError"))
    assert wrong_type_row[1] is None and wrong_type_row[2]


def test_zip_is_extracted_in_multiple_splits_and_stored_in_chunks(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(archive_source, "CHUNK_BYTES", 100)
    rng = random.Random(1)
    files = {f"Trip/{size}.mov": rng.randbytes(size) for size in range(0, 1000, 50)}
    export = make_zip(files.items(), compression=zipfile.ZIP_DEFLATED)
    exports_dir = write_files(
        tmp_path / "exports",
        {
            "ana/mail/_big.ZIP": export,
            "ana/mail/cut.zip": export[:3000],
            "notes.txt": "",
        },
    )
    splits_df = archive_source.list_archives(spark, exports_dir, split_bytes=1024)
    assert splits_df.count() > 10

    library = PhotoLibrary(spark, out)
    assert values(
        import_exports(splits_df, library), "owner_id", "member_path"
    ) == sorted(("ana", name) for name in files)
    assert values(library.read_files(library.assets.read()), "content") == sorted(
        files.values()
    )
    assert values(read_published(spark, f"{out}/damaged_entries"), "archive_name") == [
        "cut.zip"
    ]


def test_import_is_idempotent(spark, library):
    import_exports(make_archives_df(spark, EXPORT), library)
    initial_row_count = count_stored_rows(library.path)
    assert set(
        values(import_exports(make_archives_df(spark, EXPORT), library), "action")
    ) == {"already_present"}
    assert count_stored_rows(library.path) == initial_row_count
    assert values(
        library.assets.read(), "asset_id", "file_name", "taken_at", "lat"
    ) == [
        (40, None, None, None),
        (41, "a.jpg", at("1970-01-02"), 1.0),
        (42, "empty.png", at("2024-05-06 07:08:10"), None),
    ]
    assert values(library.originals.read(), "content") == [b"", JPEG_TEMPLATE % b"a"]
    assert values(library.album_members.read(), "album", "asset_id") == [
        ("Trip", 40),
        ("Trip", 41),
        ("Trip", 42),
    ]


def test_content_is_deduplicated_across_owners_but_assets_are_not(spark, library):
    for owner in ("ana", "bo"):
        import_exports(
            make_archives_df(spark, make_zip([("a.jpg", b"same")]), owner=owner),
            library,
        )
    assert values(library.assets.read(), "owner_id", "asset_id") == [
        ("ana", 40),
        ("ana", 41),
        ("bo", 42),
    ]
    assert values(library.originals.read(), "content") == [b"same"]


def test_interrupted_import_resumes(spark, library, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PhotoLibrary, "add", interrupt)
        import_exports(make_archives_df(spark, EXPORT), library)
    import_exports(make_archives_df(spark, EXPORT), library)
    assert library.originals.read().count() == 2
    assert values(library.contents(), "origin", "assets", "albums") == [
        ("existing", 1, ["Old", "Trip"]),
        *[("imported", 1, ["Trip"])] * 2,
    ]


def test_import_verification_fails_when_assets_are_missing(spark, library, monkeypatch):
    monkeypatch.setattr(PhotoLibrary, "add", lambda *_: None)
    with pytest.raises(RuntimeError, match="did not reach"):
        import_exports(make_archives_df(spark, EXPORT), library)


def test_dry_run_writes_nothing(spark, library):
    paths_before = sorted(Path(library.path).rglob("*"))
    actions_df = import_exports(
        make_archives_df(spark, EXPORT, None), library, dry_run=True
    )
    assert values(actions_df, "action") == [
        "already_present",
        "duplicate_in_batch",
        "upload",
        "upload",
    ]
    assert sorted(Path(library.path).rglob("*")) == paths_before


def test_deduplication_and_album_creation_can_be_disabled(spark, library):
    for _ in range(2):
        import_exports(
            make_archives_df(spark, EXPORT),
            library,
            create_albums=False,
            skip_duplicates=False,
        )
    assert values(library.contents(), "assets", "albums") == [
        (1, []),
        (2, ["Old"]),
        (2, []),
    ]
