"""Queries on the service logs, and the dashboard built from them."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from medialytics.jobs.dashboard import refresh_dashboard
from medialytics.jobs.log_index import (
    LogIndex,
    build_regex_searches,
    build_literal_searches,
)
from medialytics.jobs.playback import store_webhooks, sync_history
from medialytics.plans.inputs import read_log_lines
from medialytics.policy import DEFAULT_POLICY, DownloadPolicy
from medialytics.sources.tables import read_table, read_tables
from medialytics.streaming import monitoring
from medialytics.workspace import make_unique_folder_uri

# The first searches to run when troubleshooting downloads.
DEFAULT_SEARCHES = ()
SEARCH_START = datetime(2025, 11, 1, tzinfo=UTC)
# Match watch counts stuck at zero, failed webhook deliveries and HTTP 5xx errors.
ERROR_PATTERNS = (
    "watch count for .*: 0",
    "webhook.*(failed|timed out)",
    "status=5[0-9][0-9]",
)
