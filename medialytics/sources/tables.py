"""Schemas and readers for the service's raw tables."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "playback_webhooks": """
        event_id bigint, ts timestamp, received_at timestamp, sender_key string, payload string""",
    "watch_lookups": """
        lookup_id bigint, user_id string, item_id string, fetched_at timestamp,
        plays array<struct<played_at: timestamp, play_ms: bigint, percent_watched: double>>,
        play_count bigint, is_favorite boolean""",
    "catalog_titles": """
        item_id string, title string, item_type string, release_year int, rating double, votes bigint,
        lang string, genres array<string>, size_bytes bigint, manual_rule string,
        seeder_checks array<struct<checked_at: timestamp, seeders: bigint>>""",
    "viewers": """
        user_id string, user_name string, tracked boolean, watch_threshold int,
        excluded_genres array<string>, photo_grants array<struct<kind: string, subject: string>>,
        searches array<struct<kind: string, phrase: string, embedding: array<float>>>""",
    "library_movies": """
        movie_id bigint, title string, release_year int, external_id bigint, folder string,
        has_file boolean, tags array<string>, imported_at timestamp, size_bytes bigint,
        queue_state string""",
    "conversion_attempts": """
        conversion_id bigint, attempted_at timestamp, file_path string, release_group string,
        hdr_type string, container string, codec string, input_bytes bigint, duration_s bigint,
        success boolean, output_exists boolean, integrity_ok boolean, output_bytes bigint,
        error_text string""",
    "service_logs": """
        line_id bigint, log_file string, message string""",
    "file_listings": """
        file_path string, kind string, size_bytes bigint, modified_at timestamp, link_target string""",
    "photo_archives": """
        archive_id bigint, owner_id string, export_account string, archive_name string,
        zip_bytes binary""",
    "photo_assets": """
        asset_id bigint, owner_id string, file_name string, checksum string, modified_at timestamp,
        taken_at timestamp, lat double, lon double, albums array<string>, link_keys array<string>,
        embedding array<float>, faces array<struct<score: double, embedding: array<float>>>,
        detections array<struct<label: string, score: double>>""",
    "dns_queries": """
        query_id bigint, ts timestamp, client_ip string, qname string, qtype string""",
    "network_rules": """
        rule_file string, line_no int, rule_text string""",
    "download_history": """
        request_id bigint, movie_id bigint, user_id string, reason string, requested_at timestamp,
        state string, ended_at timestamp, removed_at timestamp, size_bytes bigint""",
    "photo_files": """
        file_id bigint, owner_id string, file_path string, modified_at timestamp, content binary""",
    "vision_filters": """
        filter_id bigint, kind string, label string, bias int, weights array<int>""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``NAME.parquet`` (a file or a directory) from ``data_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the same order."""
    return [read_table(spark, data_dir, name) for name in names]


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)
