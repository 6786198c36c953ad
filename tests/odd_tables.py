"""Small raw tables covering boundary values, nulls, ties and duplicates.

All data is synthetic, including the deliberately corrupted messages and archives.
Values are sampled from short lists with a fixed seed, so they collide often and in many combinations.
"""

import hashlib
import json
import random
from datetime import timedelta
from itertools import product

from tests.support import JPEG_TEMPLATE, at, message, make_zip

TICK = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)

USERS = ["ana", "Ana", "bo", "cy", "dee", "émile"]
ITEMS = [f"item{number}" for number in range(40)]
TITLES = [
    "Kite",
    " kite ",
    "KITE",
    "Été",
    "ÉTÉ",
    "Été",
    "A  B",
    "a b",
    "Uncutting",
    "Director’s Cut",
    "",
    None,
]
TITLES += [f"Plain {number}" for number in range(8)]
CLIENTS = [
    *(
        "192.168.0.0",
        "192.168.255.255",
        "192.169.0.0",
        "100.64.0.0",
        "100.127.255.255",
        "100.128.0.0",
    ),
    *(
        "10.0.0.1",
        "10.2.0.1",
        "10.2.7.9",
        "10.3.0.1",
        "255.255.255.255",
        "127.0.0.1",
        "192.168.01.1",
    ),
    *(
        "192.168.1.256",
        "192.168.1.1:80",
        " 192.168.1.1",
        "192.168.1.1\n",
        "192.168.1",
        "::1",
        "",
        None,
    ),
]
# Intervals at and around the boundaries of the rewatch window, sessions and the history audit.
BOUNDARY_INTERVALS = [
    boundary + offset
    for boundary in (timedelta(), MINUTE, 30 * MINUTE, 60 * MINUTE, 90 * DAY, 180 * DAY)
    for offset in (-TICK, timedelta(), TICK)
]
START = at("2025-01-06 00:00:00")


def build(seed: int = 7) -> dict[str, list[dict]]:
    draw = random.Random(seed)
    builders = {
        "playback_webhooks": _generate_webhooks,
        "watch_lookups": _generate_lookups,
        "catalog_titles": _generate_catalog,
        "viewers": _generate_viewers,
        "library_movies": _generate_library,
        "conversion_attempts": _attempts,
        "service_logs": _generate_logs,
        "file_listings": _generate_listings,
        "photo_archives": _generate_archives,
        "photo_assets": _assets,
        "dns_queries": _generate_dns_queries,
        "network_rules": _generate_rules,
        "download_history": _generate_requests,
    }
    return {name: builder(draw) for name, builder in builders.items()}


def _random_fields(draw: random.Random, **choices: list) -> dict:
    return {name: draw.choice(options) for name, options in choices.items()}


def _random_array(
    draw: random.Random, make_element, max_length: int = 4
) -> list | None:
    """Generate a null, empty or short array with occasional null elements."""
    if draw.random() < 0.1:
        return None
    return [
        None if draw.random() < 0.1 else make_element()
        for _ in range(draw.randint(0, max_length))
    ]


def _with_duplicates(draw: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + draw.choices(rows, k=len(rows) // 5)
    draw.shuffle(rows)
    return rows


def _generate_webhooks(draw: random.Random) -> list[dict]:
    valid = json.dumps(message(item="item1"))
    payloads = [
        *(
            None,
            "",
            " ",
            "null",
            "[]",
            "7",
            '"text"',
            "{}",
            "{",
            f"[{valid}]",
            valid[:-1],
            f"{valid} x",
            valid + valid,
        ),
        *(
            f"{valid},{valid}",
            f"{valid}]",
            f"{valid},0]",
            valid.replace('"', "'"),
            f" \n{valid}\t",
        ),
        valid.replace("PlaybackStop", "Playback\\u0053top"),
        valid.replace("UserId", "userid"),
        json.dumps(
            message()
            | {"User": "ana", "Item": [100], "Session": None, "Extra": {"Event": "x"}}
        ),
        json.dumps(message() | {"Event": {"Name": "PlaybackStop"}}),
    ]
    for _ in range(1500):
        fields = _random_fields(
            draw,
            event=["PlaybackStop"] * 14
            + ["PlaybackStart", "PlaybackProgress", "playbackstop", 1, None],
            user=USERS * 3 + ["stranger", "", 7, True, None],
            item=ITEMS + ["item0"] * 20 + ["gone", "", ["item1"], None],
            position=[900, 1000] * 8
            + [899, 1200, 0, -1, 1, 2**63 - 1, 2**63, 950.5, "950", None],
            runtime=[1000] * 16 + [0, -1000, 2**63 - 1, 1000.0, "1000", None],
            client_ip=[*CLIENTS, 5],
        )
        payloads.append(json.dumps(message(**fields), ensure_ascii=draw.random() < 0.5))
    timestamps = [START + draw.choice(BOUNDARY_INTERVALS) for _ in payloads]
    for second in range(0, 900, 100):
        payloads.append(json.dumps(message("PlaybackStart", item="item2")))
        timestamps.append(START + timedelta(seconds=second))
    rows = [
        {
            "event_id": number - 5,
            "ts": ts,
            "received_at": START + draw.randint(0, 400) * DAY,
            "payload": payload,
        }
        for number, (ts, payload) in enumerate(zip(timestamps, payloads))
    ]
    return _with_duplicates(draw, rows)


def _generate_lookups(draw: random.Random) -> list[dict]:
    def make_play() -> dict:
        timestamps = [START + interval for interval in BOUNDARY_INTERVALS] + [
            START + 270 * DAY,
            START + 300 * DAY,
            None,
        ]
        return _random_fields(
            draw,
            played_at=timestamps,
            play_ms=[1, 2, None],
            percent_watched=[90.0, 100.0, 95.0, 89.99, None],
        )

    fetch_times = [START, START + DAY, START + DAY + TICK]
    return [
        {"lookup_id": number, "plays": _random_array(draw, make_play)}
        | _random_fields(
            draw, user_id=USERS, item_id=[*ITEMS[:30], "gone"], fetched_at=fetch_times
        )
        | _random_fields(draw, play_count=[0, 3, None], is_favorite=[True, False, None])
        for number in range(400)
    ]


def _generate_catalog(draw: random.Random) -> list[dict]:
    def make_seeder_check() -> dict:
        return _random_fields(
            draw,
            checked_at=[START, START + MINUTE, START + 90 * DAY, None],
            seeders=[9, 10, 50, 70, None],
        )

    genres = ["Drama", "Horror", "Comedy", "family", " drama"] * 4 + [
        "Family",
        "Animation",
        "Silent",
    ]
    return [
        {
            "item_id": item,
            "genres": _random_array(draw, lambda: draw.choice(genres), 2),
            "seeder_checks": _random_array(draw, make_seeder_check),
        }
        | _random_fields(
            draw, title=TITLES, item_type=["Movie"] * 4 + ["movie", "Episode", None]
        )
        | _random_fields(
            draw,
            release_year=[2000] * 8 + [1989, 1990, 2025, None],
            rating=[6.9, 7.0, 7.5, 8.0, 8.4, 8.5, None],
        )
        | _random_fields(
            draw,
            votes=[0, 49_999, 50_000, 60_000, 70_000, None],
            lang=["en", " EN", "ta", " TA ", "", None],
        )
        | _random_fields(
            draw,
            size_bytes=[0, 10**9, 3 * 10**10, None],
            manual_rule=[None] * 5 + ["always", "never", "Never"],
        )
        for item in ITEMS
    ]


def _random_vector(draw: random.Random, dimensions: int) -> list | None:
    """Generate a vector, usually a duplicate or near-duplicate of one of a few base vectors.

    Integer-valued components keep cosine similarity ties exact.
    """
    base_rng = random.Random(draw.randrange(5))
    vector = [float(base_rng.randint(-20, 20)) for _ in range(dimensions)]
    if draw.random() < 0.2:
        invalid_vectors = (
            [value, *vector[1:]]
            for value in (None, float("nan"), float("inf"), -float("inf"))
        )
        return draw.choice(
            [None, [], [0.0] * dimensions, vector[1:], [*vector, 1.0], *invalid_vectors]
        )
    noise = draw.choice([0, 0, 1, 3, 6])
    scale = draw.choice([1, 1, 4])
    return [scale * (value + draw.randint(-noise, noise)) for value in vector]


def _generate_viewers(draw: random.Random) -> list[dict]:
    def make_grant() -> dict:
        kinds = ["partner", "album", "link", "owner", "Album", None]
        return _random_fields(
            draw, kind=kinds, subject=["ana", "bo", "trip", "key", None]
        )

    def make_search() -> dict:
        kind, dimensions = draw.choice(
            [("text", 64), ("face", 32)] * 3 + [("Text", 64), ("face", 64), (None, 64)]
        )
        return {"kind": kind, "embedding": _random_vector(draw, dimensions)}

    return [
        {
            "user_id": user,
            "user_name": user,
            "tracked": tracked,
            "watch_threshold": draw.choice([0, 1, 3, None]),
            "excluded_genres": _random_array(
                draw, lambda: draw.choice(["Horror", "drama"]), 2
            ),
            "photo_grants": _random_array(draw, make_grant, 12),
            "searches": _random_array(draw, make_search, 10),
        }
        for user, tracked in zip(USERS, [True, False, True, None, True, True])
    ]


def _generate_library(draw: random.Random) -> list[dict]:
    folders = [
        "/data/media/a",
        "/data/media/b",
        "/data/media/b/",
        "/data/media",
        "/data/media-old/a",
        "/links",
        "/dead",
        "",
        None,
    ]
    cutoff = at("2026-01-01") - 180 * DAY
    return [
        {
            "movie_id": 37 * number - 150,
            "tags": _random_array(
                draw, lambda: draw.choice(["favorite", "Favorite", ""]), 2
            ),
        }
        | _random_fields(
            draw, title=TITLES, release_year=[2000] * 6 + [1990, None], folder=folders
        )
        | _random_fields(
            draw, has_file=[True] * 4 + [False, None], size_bytes=[0, 10**9, None]
        )
        | _random_fields(
            draw,
            imported_at=[
                START - TICK,
                START,
                START + 90 * DAY,
                cutoff - TICK,
                cutoff,
                cutoff + 170 * DAY,
                None,
            ],
        )
        | _random_fields(
            draw,
            queue_state=[
                "queued",
                "started",
                "Queued",
                "failed",
                "completed",
                None,
                None,
            ],
        )
        for number in range(120)
    ]


def _generate_requests(draw: random.Random) -> list[dict]:
    timestamps = [START + interval for interval in BOUNDARY_INTERVALS]
    return [
        {"request_id": number, "movie_id": 37 * draw.randrange(125) - 150}
        | _random_fields(
            draw,
            reason=["rewatch", "classic", "Classic", "unknown", None],
            size_bytes=[0, 7, 10**9, None],
        )
        | _random_fields(
            draw, state=["completed"] * 5 + ["failed"] * 3 + ["Failed", "queued", None]
        )
        | _random_fields(
            draw,
            requested_at=timestamps[:3],
            ended_at=[*timestamps, None],
            removed_at=[*timestamps, *[None] * 6],
        )
        for number in range(220)
    ]


def _attempts(draw: random.Random) -> list[dict]:
    outcomes = [True] * 8 + [False, None]
    return [
        {
            "conversion_id": number**3 - 9,
            "file_path": f"/data/media/a/{draw.randrange(120)}.mkv",
        }
        | _random_fields(
            draw,
            attempted_at=[START - TICK, START, START + 62 * DAY, None],
            hdr_type=["SDR", "sdr", "", None],
        )
        | _random_fields(
            draw,
            release_group=["A"] * 30
            + ["a", "A ", "", None]
            + [f"G{group}" for group in range(40)],
        )
        | _random_fields(
            draw,
            container=["mkv"] * 6 + [" M.KV", "MP4", "avi", None],
            codec=["hevc", "H.264", "H.265 ", "AV1", None],
        )
        | _random_fields(
            draw,
            input_bytes=[1000] * 6 + [0, None],
            output_bytes=[899, 900, 1000, 1050, 1051, 0, None],
        )
        | _random_fields(
            draw,
            duration_s=[0, 600, None],
            success=outcomes,
            output_exists=outcomes,
            integrity_ok=outcomes,
        )
        | _random_fields(
            draw, error_text=[None] * 40 + ["", " two\nlines ", "é🎞" * 20_000]
        )
        for number in range(500)
    ]


def _generate_logs(draw: random.Random) -> list[dict]:
    timestamps = [
        "2025-10-31 23:59:59",
        "2025-11-01 00:00:00",
        "2025-11-02 01:30:00",
        "2025-11-02 02:00:00",
    ] * 3
    timestamps += [
        "2025-02-30 00:00:00",
        "2025-11-01 24:00:00",
        "2025-11-01T00:00:00",
        "2025-1-1 0:0:0",
        "0000-01-01 00:00:00",
        "",
    ]
    messages = [
        *(
            f"DOWNLOAD TRIGGERED: x item=old item={item} - Reason: Rare"
            for item in [*ITEMS[:20], "gone", ""]
        ),
        *(
            "DOWNLOAD TRIGGERED: Reason: a Reason: b item=item1",
            "DOWNLOAD TRIGGERED",
            "download triggered",
        ),
        *(
            "No download needed: DOWNLOAD TRIGGERED - Reason: x ",
            "No download needed - Reason: \n  at line 2",
        ),
        *(
            "Watch count for A: 01",
            "Watch count for A: 1 \t\n",
            "Watch count for A: -1",
            "Watch count for A:2",
        ),
        *(
            "Watch count for No download needed: 3",
            f"Watch count for A: {'9' * 30}",
            "Watch count for " + "x" * 50_000,
        ),
        *(
            f"Event processing time: {duration_ms} ms"
            for duration_ms in (0, 4999, 5000, 70, "1.5", "-3", "x")
        ),
        *(
            "Received playback event: WebHook",
            "Received playback event: processing time: 4 ms",
            "WEBHOOK",
            "",
        ),
    ]
    files = ["smart_download.log", "smart_download.log.1"] * 3 + [
        "old_smart_download.log",
        "webhook_server.log",
    ]
    files += [
        "conversion_20251101.log",
        "conversion_20251301.log",
        "conversion_20251101.log.1",
    ]
    lines = [
        (draw.choice(files), f"{draw.choice(timestamps)} INFO {draw.choice(messages)}")
        for _ in range(900)
    ]
    lines += [(name, text) for name in files for text in (None, "")]

    urls = [
        "http://Films.test./a",
        "https://u:p@films.test:80?x",
        "http://films.test#@x",
        "http://a.films.test",
        "http://",
    ]
    urls += [
        "HTTP://films.test",
        "ftp://films.test",
        "/films.test",
        "",
        "http://[::1]:80/",
        "http://photos.test url=x",
    ]
    lines += [("access.log.2", f"request url={url} status=200") for url in urls]
    lines.append(("access.log", "url=http://films.test"))

    for service, failure_rate in (("db", 0.8), ("cache", 0.6), ("dead", 1.0)):
        for _ in range(120):
            timestamp = f"{START + draw.randrange(90) * 10 * MINUTE:%Y-%m-%d %H:%M:%S}"
            probe = f"ok={str(draw.random() >= failure_rate).lower()} uptime_s={draw.choice([29, 30, 100, 100])} grace_s=30"
            suffix = draw.choice([""] * 15 + [" ", "\n"])
            lines.append(
                (
                    draw.choice(["health.log", "health.log.1"]),
                    f"{timestamp} INFO probe service={service} {probe}{suffix}",
                )
            )
    rows = [
        {"line_id": number, "log_file": name, "message": text}
        for number, (name, text) in enumerate(lines)
    ]
    return _with_duplicates(draw, rows)


def _generate_listings(draw: random.Random) -> list[dict]:
    candidates = [
        f"/data/media/a/{number}.{extension}"
        for number in range(130)
        for extension in ("mkv", "mp4")
    ]
    candidates += [
        f"/remote/{folder}/{name}"
        for folder in ("magnets", "history", "links")
        for name in "abcdeÉé"
    ]
    photos = [
        f"{folder}/{number}.jpg"
        for folder in ("thumbs", "Thumbs", "a/thumbs", "encoded-video")
        for number in range(20)
    ]
    candidates += [
        root + photo
        for root in ("/data/photos/upload/", "/backup/photos/")
        for photo in photos
    ]
    segments = [
        "services",
        "scripts",
        "a",
        "data",
        "config",
        "cache",
        "logs",
        "downloads",
        "backups",
        ".git",
        "agit",
        "database",
    ]
    candidates += [
        f"/srv/stack/services/{'/'.join(draw.choices(segments, k=draw.randint(1, 4)))}"
        for _ in range(300)
    ]
    candidates += [
        f"/data/backups/{series}/{series}-config-{number}.tar.gz"
        for series in ("a.b", "c")
        for number in range(14)
    ]
    files = [path for path in dict.fromkeys(candidates) if draw.random() < 0.7]
    files += [
        "/top",
        "/data/media/b/X.MKV",
        "/data/media/b/X.MP4",
        "/data/media/b/mkv",
        "/data/media/b/deep/y.avi",
    ]
    files += [
        "/remote/magnets/v",
        "/data/backups/a.b/axb-config-1.tar.gz",
        "/data/backups/c/old/c-config-1.tar.gz",
    ]
    files += [
        f"/srv/stack/{name}"
        for name in (
            ".env",
            ".env.bak",
            "README.md",
            "scripts",
            "docs/a",
            "scripts/data/a",
        )
    ]
    files += [
        "/srv/stack/services/x/y/config/cache/z",
        "/srv/stack/scripts/services/x\ny/data",
        "/data/backups/c/c-config-.tar.gz",
    ]

    targets = [
        "/top",
        "../top",
        "../../../top",
        ".//./0.mkv",
        "/data/cloud/v",
        "/data/cloud/links/v",
        "/data/cloud/history/none",
    ]
    targets += [
        "/data/media",
        "/top/",
        "/TOP",
        "/a/.../../../top",
        "/",
        "",
        None,
        "/chain/0",
        "/ring/0",
    ]
    links = {f"/links/{number}.mkv": target for number, target in enumerate(targets)}
    links |= {f"/chain/{number}": str(number + 1) for number in range(17)} | {
        "/chain/17": "/top"
    }
    links |= {f"/ring/{number}": str((number + 1) % 3) for number in range(3)}
    links |= {
        "/dead/self.avi": "self.avi",
        "/dead/null.mp4": "/links/13.mkv",
        "/remote/history/link": "/nowhere",
    }

    def make_entry(path: str, kind: str) -> dict:
        sizes = [999, 1000, 7 * 10**12, None]
        timestamps = [START, START + TICK, START - TICK, None]
        entry = {"file_path": path, "kind": kind, "link_target": links.get(path)}
        return entry | _random_fields(draw, size_bytes=sizes, modified_at=timestamps)

    return _with_duplicates(
        draw,
        [make_entry(path, "file") for path in files]
        + [make_entry(path, "link") for path in links],
    )


JPEG_CONTENTS = [JPEG_TEMPLATE % bytes([number]) for number in range(12)]
JPEG_CONTENTS += [
    b"",
    b"\xff\xd8\xff",
    b"\xff\xd8\xff\xd9",
    b"\x89PNG\r\n\x1a\n",
    b"\0\0\0\x18ftypisom",
    b"ftyp",
    b"text",
]


def _generate_archives(draw: random.Random) -> list[dict]:
    folders = [
        "Export/Photos from 2024/",
        "Export/Photos from 24/",
        "Export/Trip/",
        "Export/trip /",
        "a/Fête/",
        "",
    ]
    names = ["a.jpg", "_DSC1.JPG", ".jpg", "100% [é] #1.mov", "jpg", "notes.txt"]
    locations = [
        {"lat": 1.5, "lon": -2},
        {"lat": 0, "lon": 0.0},
        {"lat": -90, "lon": 1.8e2},
        {"lat": 90.1, "lon": 1},
    ]
    locations += [
        {"lat": "1", "lon": 2},
        {"lat": True, "lon": 2},
        {"lat": 3},
        {"lat": 0, "lon": 1e-7},
        [1, 2],
        None,
    ]
    sidecars = [
        json.dumps({"taken": taken, "geo": location}).encode()
        for taken, location in product(
            [1_700_000_000, -5, 0, 1.5, "17", True, None], locations
        )
    ]
    invalid_utf8 = [b'{"title": "\xff"}', '{"taken": 1}'.encode("utf-16")]
    sidecars += [
        b"",
        b"[]",
        b"{}",
        b'{"taken": 1',
        b'{"taken": 1} x',
        *invalid_utf8,
    ] * 3
    sidecars += [
        b'{"title": "a", "title": "b", "taken": 5, "taken": 7, "geo": {"lat": 1.5, "lon": 2}}'
    ] * 6

    def make_members() -> list[tuple[str, bytes]]:
        paths = [draw.choice(folders) + draw.choice(names) for _ in range(30)]
        sidecar_members = [
            (path + draw.choice([".json"] * 5 + [".JSON"]), draw.choice(sidecars))
            for path in paths[10:]
        ]
        return [
            ("Export/", b""),
            *((path, draw.choice(JPEG_CONTENTS)) for path in paths[:20]),
            *sidecar_members,
        ]

    corrupt_zip = make_zip(
        [*make_members(), ("Export/Trip/a.jpg", b"before the damage")]
    ).replace(b"before the", b"after  the")
    files = [
        make_zip(make_members(), (2020 + number, 3, 9, 2, 30, 0), number % 2 * 8)
        for number in range(8)
    ]
    files += [
        corrupt_zip,
        None,
        b"",
        b"not a zip",
        make_zip(make_members())[:-30],
        make_zip([]),
    ]
    return [
        {"archive_id": number, "zip_bytes": content}
        | _random_fields(
            draw,
            owner_id=["ana", "bo"],
            export_account=["one", "One"],
            archive_name=["a.zip", "B.zip"],
        )
        for number, content in enumerate(files)
    ]


def _assets(draw: random.Random) -> list[dict]:
    def make_detection() -> dict:
        return _random_fields(
            draw,
            label=["car", " Car", "DOG ", "dog", "cart", " ", None],
            score=[0.1, 0.69, 0.7, 0.9, None],
        )

    checksums = [
        hashlib.sha256(content).hexdigest() for content in JPEG_CONTENTS[:4]
    ] * 4
    checksums += [f"{number:064x}" for number in range(300)]
    timestamps = [
        at("2024-01-01") - TICK,
        at("2024-01-01"),
        at("2025-01-01") - TICK,
        at("2025-01-01"),
        at("1969-12-31 23:00"),
    ]
    return [
        {
            "asset_id": 3 * number - 10,
            "file_name": f"{number}.jpg",
            "albums": _random_array(
                draw, lambda: draw.choice(["trip", "Trip", "key", "é", ""])
            ),
            "link_keys": _random_array(
                draw, lambda: draw.choice(["key", "trip", "other"]), 1
            ),
            "embedding": _random_vector(draw, 64),
            "faces": _random_array(
                draw,
                lambda: {
                    "score": draw.choice([0.1, None]),
                    "embedding": _random_vector(draw, 32),
                },
            ),
            "detections": _random_array(draw, make_detection, 6),
        }
        | _random_fields(
            draw,
            owner_id=["ana"] * 20 + ["bo"] * 8 + ["Ana", "stranger"],
            checksum=checksums,
        )
        | _random_fields(
            draw, modified_at=timestamps, taken_at=[*timestamps, None, None]
        )
        | _random_fields(
            draw,
            lat=[0.0, -0.25, -10.0, 60.0, 90.0, 90.5, None],
            lon=[0.0, 0.0, -30.0, 90.0, -180.0, 181.0, None],
        )
        for number in range(240)
    ]


def _generate_dns_queries(draw: random.Random) -> list[dict]:
    domains = [
        "ads.test",
        " ADS.test. ",
        "ads.test..",
        "a.ads.test",
        "b.a.ads.test",
        ".ads.test",
        "bads.test",
        "wide.test",
    ]
    domains += [
        "x.wide.test",
        "x.in.wide.test",
        "plain.test",
        "x.plain.test",
        "lan",
        "a.lan",
        "a.lab.lan",
        "printer.lab.lan",
    ]
    domains += [
        "*.lan",
        "mylan",
        "test",
        "two.test",
        "x." * 3000 + "wide.test",
        ".",
        " ",
        "",
        None,
    ]
    rows = [
        {"query_id": number}
        | _random_fields(
            draw,
            ts=[START - TICK, START, START + 60 * MINUTE],
            client_ip=CLIENTS + ["10.0.0.1"] * 10,
            qname=domains,
        )
        for number in range(900)
    ]
    return _with_duplicates(draw, rows)


def _generate_rules(draw: random.Random) -> list[dict]:
    files = {
        "block/hosts.txt": [
            "0.0.0.0 ads.test two.test bad..test # three.test",
            "127.0.0.1\tADS.test.\r",
            "0.0.0.0 0.0.0.0",
            "0.0.0.0",
            "127.0.0.1 localhost",
            "10.0.0.1 other.test",
            "0.0.0.0 ||x.test^",
            "0.0.0.0 wide.test a.lan",
            "# no.test",
            "",
        ],
        "block/filter.txt": [
            *(
                "||wide.test^",
                "||in.wide.test.^",
                "||a.ads.test^",
                "wide.test",
                "! ||no.test^",
                "@@||no.test^",
                "||^",
            ),
            *("||no.test^$third-party", "no.test##.banner", "||test^", "||no.test^ x"),
        ],
        "block/plain.txt": [
            "plain.test",
            "Plain.test.",
            "no.test..",
            "_a-1.b2",
            "a.1",
            "1.a",
            "é.test",
            "*.no.test",
        ],
        "block/unused.txt": ["unused.test"],
        "block/void.txt": ["# nothing"],
        "blocklist.txt": ["no.test"],
        "ranges.conf": [
            "10.0.0.0/8 allow",
            "10.2.9.9/16\trefuse",
            " 10.2.7.0/24 allow # staff",
            "10.3.0.0/16 allow",
            "10.3.0.0/16 refuse",
            *(
                "0.0.0.0/0 refuse",
                "255.255.255.255/32 allow",
                "192.168.0.0/16 allow\r",
                "127.0.0.0/33 allow",
            ),
            "127.0.0.0/8 Allow",
            "127.0.0.0/8 allow now",
            "127.00.0.0/8 allow",
            "127.0.0.1 allow",
            "100.64.0.0/10 allow",
        ],
        "rewrites.conf": [
            "*.lan 1.1.1.1",
            "*.LAN 2.2.2.2",
            "*.lab.lan 3.3.3.3",
            "Printer.lab.lan Host.lan",
            "lone.test",
            "a b c",
        ],
        "routes.conf": [
            "# host service port",
            "FILMS.test Films 80",
            "films.test other 81",
            "photos.test photos x",
            "[::1] self 1",
        ],
    }
    rows = [
        {"rule_file": name, "line_no": line_no, "rule_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    draw.shuffle(rows)
    return rows
