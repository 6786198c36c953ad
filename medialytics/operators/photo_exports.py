"""From the entries of zipped exports to media with metadata, albums and an import plan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medialytics.functions.logic import first_match
from medialytics.functions.paths import file_name, parent_folder
from medialytics.operators.joins import lookup_join
from medialytics.operators.photo_library import has_valid_location
from medialytics.operators.ranking import first_per_key
from medialytics.sources.archives import ARCHIVE_COLUMNS, SIDECAR_SUFFIX
from medialytics.sources.strict_json import with_json_fields

MEMBER_KEY = ("owner_id", "export_account", "member_path")
CONTENT_KEY = ("owner_id", "checksum")

SIDECAR_SCHEMA = {
    "taken": ("taken", "integer"),
    "lat": ("geo.lat", "number"),
    "lon": ("geo.lon", "number"),
}

# The first and last whole second that a timestamp can hold.
_EPOCH_SECONDS_RANGE = (-(2**63 // 10**6), 2**63 // 10**6)


def get_readable_members(entries: DataFrame) -> DataFrame:
    """One row per account and path: of several readable copies, that of the last archive."""
    order = [F.desc("archive_name"), F.desc("archive_id"), F.desc("entry_no")]
    # The kind follows from the path. As part of the key, a filter on it is applied before the shuffle.
    return first_per_key(
        entries.filter(F.col("damage").isNull()), [*MEMBER_KEY, "kind"], order
    )


def damaged_entries(entries: DataFrame) -> DataFrame:
    """The archives and members that could not be read, with the reason."""
    return (
        entries.filter(F.col("damage").isNotNull())
        .select(*ARCHIVE_COLUMNS, "member_path", "damage")
        .distinct()
    )


def filter_media_members(members: DataFrame) -> DataFrame:
    """The photos and videos."""
    return members.filter(F.col("kind") == "media")


def attach_sidecars(members: DataFrame) -> DataFrame:
    """The media members with capture time and place from the sidecar of the same account and path."""
    path, taken = F.col("member_path"), F.col("taken")
    files = members.filter((F.col("kind") == "sidecar") & path.endswith(SIDECAR_SUFFIX))
    sidecars = with_json_fields(
        files, F.try_validate_utf8(F.col("content").cast("string")), SIDECAR_SCHEMA
    ).select(
        "owner_id",
        "export_account",
        F.left(path, F.length(path) - len(SIDECAR_SUFFIX)).alias("member_path"),
        F.when(F.col("is_object"), "ok").otherwise("malformed").alias("sidecar_state"),
        F.when(taken.between(*_EPOCH_SECONDS_RANGE), F.timestamp_seconds(taken)).alias(
            "taken_at"
        ),
        "lat",
        "lon",
    )
    paired = (
        filter_media_members(members)
        .drop("content")
        .join(sidecars, list(MEMBER_KEY), "left")
    )
    return paired.withColumns(
        {
            "sidecar_state": F.coalesce("sidecar_state", F.lit("missing")),
            "taken_at": F.coalesce("taken_at", "modified_at"),
            "time_source": F.when(F.col("taken_at").isNull(), "file").otherwise(
                "sidecar"
            ),
            "lat": F.when(has_valid_location(), F.col("lat")),
            "lon": F.when(has_valid_location(), F.col("lon")),
        }
    )


def album_name() -> Column:
    """The folder that directly holds a member, unless that only files it by year; else null."""
    folder = file_name(parent_folder("member_path"))
    return F.when(~folder.rlike(r"\A(Photos from \d{4})?\z"), folder)


def albums_from_folders(media: DataFrame) -> DataFrame:
    """Each owner's albums with their distinct files and date span, from :func:`attach_sidecars`."""
    return (
        media.withColumn("album", album_name())
        .filter(F.col("album").isNotNull())
        .groupBy("owner_id", "album")
        .agg(
            F.count_distinct("checksum").alias("assets"),
            F.min("taken_at").alias("first_taken_at"),
            F.max("taken_at").alias("last_taken_at"),
        )
    )


def build_import_plan(
    media: DataFrame, assets: DataFrame, order: Sequence[str] = MEMBER_KEY
) -> DataFrame:
    """Add ``action`` and ``existing_asset_id``: an owner's new content is uploaded once, from its first copy."""
    place = F.struct(*order)
    present = assets.groupBy(*CONTENT_KEY).agg(
        F.min("asset_id").alias("existing_asset_id")
    )
    contents = (
        media.groupBy(*CONTENT_KEY)
        .agg(F.min(place).alias("first_copy"))
        .join(present, list(CONTENT_KEY), "left")
    )
    action = first_match(
        {
            "already_present": F.col("existing_asset_id").isNotNull(),
            "upload": place == F.col("first_copy"),
        },
        "duplicate_in_batch",
    )
    return (
        lookup_join(media, contents, CONTENT_KEY)
        .withColumn("action", action)
        .drop("first_copy")
    )


def merge_accounts(media: DataFrame) -> DataFrame:
    """Each owner's distinct files, with the accounts they came from and how many copies there are."""
    return media.groupBy(*CONTENT_KEY).agg(
        F.sort_array(F.collect_set("export_account")).alias("accounts"),
        F.count("*").alias("copies"),
        F.min("size_bytes").alias("size_bytes"),
    )
