"""Command-line interface for running predefined queries and jobs on folders of raw files."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from medialytics.jobs import (
    conversion_reports,
    logs,
    network,
    photo_import,
    photo_index,
    thumbnails,
)
from medialytics.jobs.conversion import import_tracker, reconcile_tracker
from medialytics.jobs.downloads import record_requests
from medialytics.jobs.log_index import LogIndex, build_regex_searches
from medialytics.jobs.playback import load_exports, load_history
from medialytics.learning.thresholds import apply_thresholds
from medialytics.operators import dns
from medialytics.operators.decisions import enrich_titles
from medialytics.plans.index import SUBJECTS, get_all_queries, get_subject_queries
from medialytics.policy import DEFAULT_POLICY, DownloadPolicy
from medialytics.session import build_session
from medialytics.sources.archives import list_archives
from medialytics.sources.database import DatabaseTable
from medialytics.sources.logs import read_log_files
from medialytics.sources.rules import read_rule_files
from medialytics.sources.snapshots import SnapshotStore
from medialytics.sources.store import RevisionLog, read_published
from medialytics.sources.tables import SCHEMAS, read_table, read_tables
from medialytics.streaming import (
    conversion,
    downloads,
    managed,
    monitoring,
    playback,
    sessions,
)
from medialytics.streaming.runner import StreamSettings, read_file_stream
from medialytics.workspace import materialize, make_unique_folder_uri

# Maps each streaming job to its raw input table and start function.
STREAMS = {
    "downloads": ("playback_webhooks", downloads.start_downloads),
    "managed-downloads": ("playback_webhooks", managed.start_managed_downloads),
    "sessions": ("playback_webhooks", sessions.start_sessions),
    "watch-state": ("playback_webhooks", playback.start_watch_state),
    "loops": ("playback_webhooks", playback.start_loop_alerts),
    "throttle": ("playback_webhooks", playback.start_throttle),
    "imports": ("conversion_attempts", conversion.start_import_planning),
    "decision-rates": ("service_logs", monitoring.start_decision_rates),
    "dns-rates": ("dns_queries", monitoring.start_verdict_rates),
}

_DATA_HELP = (
    "folder with the raw tables as NAME.parquet, or with what the loading jobs stored"
)
_OUT_HELP = "folder for the job's tables; reuse it to continue from an earlier run"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("medialytics").setLevel(logging.INFO)
    options.command(options)


def list_queries(options: argparse.Namespace) -> None:
    """List the predefined queries with their descriptions."""
    for subject in SUBJECTS:
        print(subject)
        for name, query in get_subject_queries(subject).items():
            print(f"  {name:<28} {inspect.getdoc(query).splitlines()[0]}")


def run_query(options: argparse.Namespace) -> None:
    """Run a predefined query on a folder of raw tables."""
    query = get_all_queries()[options.query]
    query_params = inspect.signature(query).parameters
    policy = _build_policy(options)
    optional_args = {
        "out": options.out,
        "as_of": options.as_of,
        "limit": options.limit,
        "budget_bytes": options.budget_bytes,
        "last_tuned": options.last_tuned,
        "reconcile": options.reconcile or None,
        "policy": None if policy == DEFAULT_POLICY else policy,
    }
    kwargs = {name: value for name, value in optional_args.items() if value is not None}
    if unsupported := sorted(kwargs.keys() - query_params.keys()):
        raise SystemExit(f"{options.query} has no use for: {', '.join(unsupported)}")
    if "as_of" in query_params:
        kwargs.setdefault("as_of", datetime.now(UTC))
    result = query(build_session(options.master), options.data, **kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=60)


def report_conversions(options: argparse.Namespace) -> None:
    """Print a conversion quality report."""
    spark = build_session(options.master)
    out = options.out or make_unique_folder_uri(spark, "conversion-reports")
    attempts = read_table(spark, options.data, "conversion_attempts")
    conversion_reports.ConversionReports(attempts, options.zone).write(
        out, [options.report]
    )
    for line in conversion_reports.read_report(spark, out, options.report):
        print(line)


def import_photos(options: argparse.Namespace) -> None:
    """Import a folder of zipped photo exports, laid out as OWNER/ACCOUNT/NAME.zip, into a library."""
    spark = build_session(options.master)
    actions = photo_import.import_exports(
        list_archives(spark, options.folder),
        photo_import.PhotoLibrary(spark, options.out),
        options.dry_run,
        options.create_albums,
        options.skip_duplicates,
    )
    _print_counts(actions, "action")


def import_folder(options: argparse.Namespace) -> None:
    """Upload plain photo folders, laid out as OWNER/PATH, into a library."""
    spark = build_session(options.master)
    files = photo_import.read_folder_files(spark, options.folder)
    _print_counts(
        photo_import.import_files(files, photo_import.PhotoLibrary(spark, options.out)),
        "action",
    )


def make_thumbnails(options: argparse.Namespace) -> None:
    """Generate missing thumbnails for a library's imported files."""
    library = photo_import.PhotoLibrary(build_session(options.master), options.library)
    _print_counts(
        thumbnails.make_thumbnails(library, options.size_limit).fillna(
            {"error": "stored"}
        ),
        "error",
    )


def index_folder(options: argparse.Namespace) -> None:
    """Index the photos and videos of a folder tree in place."""
    index = photo_index.index_folder(
        build_session(options.master), options.folder, options.out
    )
    print(f"indexed: {index.count()}")


def ingest_logs(options: argparse.Namespace) -> None:
    """Load a folder of plain-text log files into typed tables."""
    lines = read_log_files(
        build_session(options.master), options.folder, options.log_name
    )
    _print_counts(logs.ingest_logs(lines, options.out), "kind")


def index_logs(options: argparse.Namespace) -> None:
    """Add new lines from a folder of plain-text log files to the search index."""
    spark = build_session(options.master)
    LogIndex(spark, f"{options.out}/log_index").add(
        read_log_files(spark, options.folder, options.log_name)
    )


def search_logs(options: argparse.Namespace) -> None:
    """Print the indexed log lines that match any of the given regular expressions."""
    spark = build_session(options.master)
    matches = LogIndex(spark, f"{options.folder}/log_index").search(
        build_regex_searches(spark, options.patterns)
    )
    for line in (
        matches.drop("search_text")
        .distinct()
        .orderBy("logged_at", "line_id")
        .toLocalIterator()
    ):
        print(f"{line.log_file}: {line.message}")


def load_blocklists(options: argparse.Namespace) -> None:
    """Compile the blocklists in the block/ subfolder of a rules folder."""
    rules = read_rule_files(build_session(options.master), options.folder)
    _print_counts(network.load_blocklists(rules, options.out), "list_name")


def load_catalog(options: argparse.Namespace) -> None:
    """Load exported JSON responses from the items/, user_items/ and movies/ subfolders."""
    tables = load_exports(
        build_session(options.master), options.folder, options.out, options.whole_files
    )
    _print_counts(tables.entities(), "entity")


def load_history_responses(options: argparse.Namespace) -> None:
    """Merge a folder of the history service's JSON responses into the watch history."""
    plays = load_history(
        build_session(options.master), options.folder, options.out, options.whole_files
    )
    _print_counts(plays, "status")


def copy_tracker(options: argparse.Namespace) -> None:
    """Incrementally import conversion tracker rows from a SQL database."""
    source = DatabaseTable(
        build_session(options.master), options.url, options.table, options.id_column
    )
    print(f"new rows: {import_tracker(source, options.out, options.readers)}")


def repair_tracker(options: argparse.Namespace) -> None:
    """Reconcile the imported conversion tracker with updates, late inserts and deletes in the source database."""
    source = DatabaseTable(
        build_session(options.master), options.url, options.table, options.id_column
    )
    _print_counts(reconcile_tracker(source, options.out), "change")


def take_snapshot(options: argparse.Namespace) -> None:
    """Back up a raw table as a compressed snapshot named after the current time."""
    spark = build_session(options.master)
    print(
        SnapshotStore(spark, options.out).take(
            read_table(spark, options.data, options.table), datetime.now(UTC)
        )
    )


def restore_snapshot(options: argparse.Namespace) -> None:
    """Validate a snapshot and write its rows to a new folder."""
    SnapshotStore(build_session(options.master), options.folder).restore(
        options.name
    ).write.parquet(options.save)


def publish_facts(options: argparse.Namespace) -> None:
    """Give managed-downloads the present titles, library, viewers, tuned thresholds and download history."""
    spark = build_session(options.master)
    thresholds_path = f"{options.out}/watch_thresholds"
    catalog, viewers, library = read_tables(
        spark, options.data, "catalog_titles", "viewers", "library_movies"
    )
    if RevisionLog(spark, thresholds_path).current():
        viewers = apply_thresholds(viewers, read_published(spark, thresholds_path))
    titles = enrich_titles(catalog, library, _build_policy(options))
    managed.VersionedDimensions(spark, options.out).publish(
        titles, viewers, options.since or datetime.now(UTC)
    )
    record_requests(read_table(spark, options.data, "download_history"), options.out)


def watch(options: argparse.Namespace) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    if options.job in ("downloads", "dns-rates") and not options.data:
        raise SystemExit(
            f"{options.job} needs --data for the tables that do not stream"
        )
    spark = build_session(options.master)
    table, start_stream = STREAMS[options.job]
    if "policy" in inspect.signature(start_stream).parameters:
        start_stream = partial(start_stream, policy=_build_policy(options))
    if options.job == "downloads":
        catalog, viewers, library = read_tables(
            spark, options.data, "catalog_titles", "viewers", "library_movies"
        )
        titles = materialize(enrich_titles(catalog, library, _build_policy(options)))
        start_stream = partial(start_stream, titles=titles, viewers=viewers)
    elif options.job == "dns-rates":
        start_stream = partial(
            start_stream,
            rules=dns.compile_rules(read_table(spark, options.data, "network_rules")),
        )
    input_stream = read_file_stream(spark, options.folder, table, options.format)
    start_stream(
        input_stream, options.out, settings=StreamSettings(options.every)
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="medialytics", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    def add_folder_args(subparser: argparse.ArgumentParser) -> argparse.ArgumentParser:
        subparser.add_argument("folder", help="folder with the input files")
        subparser.add_argument("--out", required=True, help=_OUT_HELP)
        return subparser

    add_command("list", list_queries)

    run = add_command("run", run_query)
    run.add_argument(
        "query",
        choices=get_all_queries(),
        metavar="QUERY",
        help="a name from the list command",
    )
    run.add_argument("--data", required=True, help=_DATA_HELP)
    run.add_argument("--out", help=_OUT_HELP)
    run.add_argument(
        "--save",
        help="write the whole result to this new folder instead of showing its start",
    )
    run.add_argument(
        "--as-of",
        type=_parse_timestamp,
        help="an ISO 8601 time to use in place of the current one",
    )
    run.add_argument("--limit", type=int, help="the length of a top list")
    run.add_argument(
        "--budget-bytes", type=int, help="how much local disk the movies may take"
    )
    run.add_argument(
        "--last-tuned",
        type=_parse_timestamp,
        help="when the thresholds in force were last tuned",
    )
    run.add_argument(
        "--reconcile",
        action="store_true",
        help="trust the scan of the mirror over the copies booked",
    )
    _add_policy_options(run)

    conversions = add_command("conversions", report_conversions)
    conversions.add_argument("report", choices=conversion_reports.HEADINGS)
    conversions.add_argument("--data", required=True, help=_DATA_HELP)
    conversions.add_argument("--out", help="folder to keep the report in")
    conversions.add_argument("--zone", default="UTC", help="time zone of the days")

    photos = add_folder_args(add_command("import-photos", import_photos))
    photos.add_argument(
        "--dry-run", action="store_true", help="only say what would be uploaded"
    )
    photos.add_argument(
        "--create-albums", action=argparse.BooleanOptionalAction, default=True
    )
    photos.add_argument(
        "--skip-duplicates", action=argparse.BooleanOptionalAction, default=True
    )

    add_folder_args(add_command("index-folder", index_folder))
    add_folder_args(add_command("import-folder", import_folder))
    add_folder_args(add_command("load-blocklists", load_blocklists))

    previews = add_command("thumbnails", make_thumbnails)
    previews.add_argument("library", help="folder that photos were imported into")
    previews.add_argument(
        "--size-limit", type=int, default=32, help="the longer side, in pixels"
    )

    for name, handler in (("ingest-logs", ingest_logs), ("index-logs", index_logs)):
        log_files = add_folder_args(add_command(name, handler))
        log_files.add_argument(
            "--log-name",
            help="the log that all files belong to, if they are not named after it",
        )

    search = add_command("search-logs", search_logs)
    search.add_argument("folder", help="folder that logs were indexed into")
    search.add_argument(
        "patterns",
        nargs="+",
        metavar="PATTERN",
        help="in lower case, as the lines are seen",
    )

    for name, handler in (
        ("load-catalog", load_catalog),
        ("load-history", load_history_responses),
    ):
        exports = add_folder_args(add_command(name, handler))
        exports.add_argument(
            "--whole-files",
            action="store_true",
            help="each file is one response, not each line",
        )

    for name, tracker_handler in (
        ("reconcile-tracker", repair_tracker),
        ("import-tracker", copy_tracker),
    ):
        tracker = add_command(name, tracker_handler)
        tracker.add_argument("url", help="JDBC URL of the database")
        tracker.add_argument("table")
        tracker.add_argument("--out", required=True, help=_OUT_HELP)
        tracker.add_argument(
            "--id-column",
            default="conversion_id",
            help="as the database's SQL spells it",
        )
    commands.choices["import-tracker"].add_argument(
        "--readers", type=int, default=8, help="connections to read with"
    )

    snapshot = add_command("snapshot", take_snapshot)
    snapshot.add_argument("table", choices=SCHEMAS, metavar="TABLE")
    snapshot.add_argument("--data", required=True, help=_DATA_HELP)
    snapshot.add_argument(
        "--out", required=True, help="folder of this table's snapshots"
    )

    restore = add_command("restore", restore_snapshot)
    restore.add_argument("folder", help="folder of a table's snapshots")
    restore.add_argument("name", help="the snapshot's time as yyyyMMdd_HHmmss")
    restore.add_argument("--save", required=True, help="new folder for the rows")

    facts = add_command("publish-facts", publish_facts)
    facts.add_argument("--data", required=True, help=_DATA_HELP)
    facts.add_argument(
        "--out",
        required=True,
        help="folder of the managed-downloads job, which may be running",
    )
    facts.add_argument(
        "--since",
        type=_parse_timestamp,
        help="an ISO 8601 time from which they hold, if not from now",
    )
    _add_policy_options(facts)

    stream = add_command("watch", watch)
    stream.add_argument("job", choices=STREAMS)
    add_folder_args(stream)
    stream.add_argument("--data", help=_DATA_HELP)
    stream.add_argument("--format", choices=("parquet", "json"), default="parquet")
    stream.add_argument(
        "--every",
        type=_parse_seconds,
        help="keep running, with a batch every so many seconds",
    )
    _add_policy_options(stream)
    return parser


def _add_policy_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("download policy")
    group.add_argument(
        "--completion-pct", type=int, default=DEFAULT_POLICY.completion_pct
    )
    group.add_argument(
        "--watch-threshold", type=int, default=DEFAULT_POLICY.watch_threshold
    )
    group.add_argument(
        "--window-days", type=int, default=DEFAULT_POLICY.rewatch_window.days
    )
    group.add_argument(
        "--classic-rating", type=float, default=DEFAULT_POLICY.classic_rating
    )
    group.add_argument(
        "--rare",
        action=argparse.BooleanOptionalAction,
        default=DEFAULT_POLICY.rare_enabled,
    )
    group.add_argument(
        "--rare-seeders", type=int, default=DEFAULT_POLICY.rarity.seeders_below
    )
    group.add_argument("--idle-days", type=int, default=DEFAULT_POLICY.idle_limit.days)
    group.add_argument("--local-root", default=DEFAULT_POLICY.local_root)


def _build_policy(options: argparse.Namespace) -> DownloadPolicy:
    return DownloadPolicy(
        completion_pct=options.completion_pct,
        watch_threshold=options.watch_threshold,
        rewatch_window=timedelta(days=options.window_days),
        classic_rating=options.classic_rating,
        rare_enabled=options.rare,
        rarity=replace(DEFAULT_POLICY.rarity, seeders_below=options.rare_seeders),
        idle_limit=timedelta(days=options.idle_days),
        local_root=options.local_root,
    )


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _print_counts(df: DataFrame, column: str) -> None:
    for value, count in df.groupBy(column).count().orderBy(column).toLocalIterator():
        print(f"{value}: {count}")
