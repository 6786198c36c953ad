"""Tests for log file ingestion and reports with no SQL equivalent. All log lines are synthetic."""

import gzip
import math
from datetime import date

import pytest
from medialytics.plans import sql
from medialytics.plans.logs import queries
from medialytics.session import session_settings
from medialytics.sources.text_files import read_lines
from tests.support import at, frame, values, write_files


def log(spark, log_file: str, messages: list[str]):
    rows = [
        {"line_id": i, "log_file": log_file, "message": text}
        for i, text in enumerate(messages, start=1)
    ]
    return frame(spark, "service_logs", rows)


def test_read_lines_preserves_line_numbers_across_file_splits(spark, tmp_path):
    files = {
        "a b+%é.log": "\n".join(map(str, range(1, 400))),
        "sub/c.log": "1\r\n2\r\n",
    }
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines = values(
            read_lines(spark, write_files(tmp_path / "my logs", files)),
            "file",
            "line_no",
            "text",
        )
    assert lines == [
        (name, int(line), line) for name, text in files.items() for line in text.split()
    ]
