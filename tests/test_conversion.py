"""Tests for conversion outcomes, reports and the tracker database import."""

import pytest
from medialytics.jobs.conversion_reports import HEADINGS, ConversionReports, read_report
from tests.support import at, frame, values


def attempt(conversion_id: int, path: str, **overrides) -> dict:
    defaults = {
        "container": "mkv",
        "codec": "hevc",
        "input_bytes": 1000,
        "output_bytes": 1000,
    }
    success_flags = {"success": True, "output_exists": True, "integrity_ok": True}
    return (
        {"conversion_id": conversion_id, "file_path": path}
        | defaults
        | success_flags
        | overrides
    )


def test_reports_summarize_conversion_attempts(spark, out):
    runs = [(11, "SDR", True)] * 7 + [(11, "Dolby Vision", True)] * 8
    runs += [(11, "HDR10", True), (13, "Dolby Vision", True), (14, "SDR", False)]
    attempts = [
        attempt(
            index,
            str(index),
            attempted_at=at(f"2025-10-{day}"),
            hdr_type=hdr_type,
            success=success,
        )
        | {
            "input_bytes": 9_330_000_000,
            "duration_s": 7620,
            "release_group": "NEW" if index == 0 else "GOOD" if index < 13 else "BAD",
        }
        for index, (day, hdr_type, success) in enumerate(runs)
    ]
    ConversionReports(frame(spark, "conversion_attempts", attempts)).write(out)
    reports = {
        name: [" ".join(line.split()) for line in read_report(spark, out, name)]
        for name in HEADINGS
    }

    assert reports["summary"] == [
        "All conversions",
        "all 18 files, 17 succeeded (94.44%), 1 failed (5.56%); "
        "167.9 GB in all; mean size 9.33 GB; mean length 127 min",
    ]
    assert reports["success-summary"][1].startswith(
        "all 17 files, 17 succeeded (100.00%)"
    )
    assert [line.partition(";")[0] for line in reports["hdr"][1:]] == [
        "Dolby Vision 9 files, 9 succeeded (100.00%), 0 failed (0.00%)",
        "SDR 8 files, 7 succeeded (87.50%), 1 failed (12.50%)",
        "HDR10 1 files, 1 succeeded (100.00%), 0 failed (0.00%)",
    ]
    assert [line.split()[:2] for line in reports["recent"][1:]] == [
        ["2025-10-14", "1"],
        ["2025-10-13", "1"],
        ["2025-10-11", "16"],
    ]
    assert reports["recommended"][1:] == [
        "1 GOOD prefer score 75.7, 12 of 12 succeeded",
        "2 BAD avoid score 37.6, 4 of 5 succeeded",
    ]
    assert reports["quality-scores"][1:] == [
        *reports["recommended"][1:],
        "- NEW unrated score 20.7, 1 of 1 succeeded",
    ]
