"""Pure-Python reference implementations of the photo export queries."""

import hashlib
import io
import json
import re
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Iterable
from contextlib import suppress
from datetime import UTC, datetime

EXTENSIONS_BY_KIND = {
    "media": (".jpg", ".jpeg", ".png", ".heic", ".mp4", ".mov"),
    "sidecar": ".json",
    "other": "",
}


def group_rows(rows: Iterable[dict], *keys: str) -> list[tuple[dict, list[dict]]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return [(dict(zip(keys, key)), group) for key, group in groups.items()]


def extract_archive_members(archives: list[dict]) -> list[dict]:
    members = {}
    for archive in sorted(
        archives, key=lambda archive: (archive["archive_name"], archive["archive_id"])
    ):
        with suppress(zipfile.BadZipFile), zipfile.ZipFile(
            io.BytesIO(archive["zip_bytes"])
        ) as zip_file:
            for entry in zip_file.infolist():
                name = entry.filename
                with suppress(zipfile.BadZipFile, zlib.error):
                    content = zip_file.read(entry)
                    kind = next(
                        kind
                        for kind, extensions in EXTENSIONS_BY_KIND.items()
                        if name.lower().endswith(extensions)
                    )
                    members[archive["owner_id"], archive["export_account"], name] = (
                        archive
                        | {
                            "member_path": name,
                            "kind": kind,
                            "size_bytes": len(content),
                            "modified_at": datetime(*entry.date_time, tzinfo=UTC),
                            "checksum": hashlib.sha256(content).hexdigest(),
                            "content": content,
                        }
                    )
    return [
        member
        for _, member in sorted(members.items())
        if not member["member_path"].endswith("/")
    ]


def media(archives: list[dict], assets: list[dict]) -> list[dict]:
    """Return sorted media members with their sidecar metadata, album, validation result and import action."""
    members = extract_archive_members(archives)
    contents = {
        (row["owner_id"], row["export_account"], row["member_path"]): row["content"]
        for row in members
    }
    existing_asset_ids = {
        tuple(key.values()): min(row["asset_id"] for row in rows)
        for key, rows in group_rows(assets, "owner_id", "checksum")
    }
    media_rows, seen = [], set()
    for row in members:
        if row["kind"] == "media":
            dedup_key = (row["owner_id"], row["checksum"])
            action_if_new = "duplicate_in_batch" if dedup_key in seen else "upload"
            action = (
                "already_present" if dedup_key in existing_asset_ids else action_if_new
            )
            seen.add(dedup_key)
            sidecar = contents.get(
                (row["owner_id"], row["export_account"], row["member_path"] + ".json")
            )
            folder = ["", *row["member_path"].split("/")][-2]
            album = (
                folder
                if folder and not re.fullmatch(r"Photos from [0-9]{4}", folder)
                else None
            )
            import_plan = {
                "album": album,
                "action": action,
                "existing_asset_id": existing_asset_ids.get(dedup_key),
            }
            media_rows.append(
                row
                | _parse_sidecar(sidecar, row["modified_at"])
                | _validate_media(row["content"])
                | import_plan
            )
    return media_rows


def merge_accounts(files: list[dict]) -> list[dict]:
    return [
        key
        | {
            "accounts": sorted({row["export_account"] for row in rows}),
            "copies": len(rows),
            "size_bytes": rows[0]["size_bytes"],
        }
        for key, rows in group_rows(files, "owner_id", "checksum")
    ]


def albums(files: list[dict]) -> list[dict]:
    return [
        key
        | {
            "assets": len({row["checksum"] for row in rows}),
            "first_taken_at": min(row["taken_at"] for row in rows),
            "last_taken_at": max(row["taken_at"] for row in rows),
        }
        for key, rows in group_rows(files, "owner_id", "album")
        if key["album"]
    ]


def library(files: list[dict], assets: list[dict]) -> list[dict]:
    library_rows = []
    for key, rows in group_rows(
        [*sorted(assets, key=lambda asset: asset["asset_id"]), *files],
        "owner_id",
        "checksum",
    ):
        existing_count = sum("asset_id" in row for row in rows)
        album_names = {
            name
            for row in rows
            for name in [row.get("album"), *(row.get("albums") or [])]
            if name is not None
        }
        summary = {
            "origin": "existing" if existing_count else "imported",
            "assets": existing_count or 1,
            "albums": sorted(album_names),
        }
        library_rows.append(rows[0] | key | summary)
    return library_rows


def _parse_sidecar(sidecar: bytes | None, modified_at: datetime) -> dict:
    metadata = None
    with suppress(ValueError):
        metadata = json.loads((sidecar or b"").decode("utf-8"))
    state = (
        "missing"
        if sidecar is None
        else "ok" if isinstance(metadata, dict) else "malformed"
    )
    taken, geo = (
        (metadata.get("taken"), metadata.get("geo")) if state == "ok" else (None, None)
    )
    lat, lon = (
        (geo.get("lat"), geo.get("lon")) if isinstance(geo, dict) else (None, None)
    )
    has_valid_location = (
        {type(lat), type(lon)} <= {int, float}
        and abs(lat) <= 90
        and abs(lon) <= 180
        and (lat or lon)
    )
    return {
        "sidecar_state": state,
        "taken_at": (
            datetime.fromtimestamp(taken, UTC) if type(taken) is int else modified_at
        ),
        "time_source": "sidecar" if type(taken) is int else "file",
        "lat": float(lat) if has_valid_location else None,
        "lon": float(lon) if has_valid_location else None,
    }


def _validate_media(content: bytes) -> dict:
    signatures = {
        rb"": (None, "empty"),
        rb"(?=\xff\xd8\xff).*\xff\xd9": ("jpeg", None),
        rb"\xff\xd8\xff.*": (None, "truncated"),
        rb"\x89PNG\r\n\x1a\n.*": ("png", None),
        rb"....ftyp.*": ("iso_media", None),
        rb".*": (None, "unknown_format"),
    }
    result = next(
        result
        for pattern, result in signatures.items()
        if re.fullmatch(pattern, content, re.DOTALL)
    )
    return dict(zip(("media_format", "error"), result))
