"""Photo library queries by capture time, location, detected objects and access permissions."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medialytics.functions.logic import pushdown_barrier
from medialytics.functions.text import normalize_text
from medialytics.functions.times import utc_date
from medialytics.operators.joins import many_to_many_join
from medialytics.operators.ranking import top_per_key

# The ways a user can gain access to an asset, ordered from most to least direct.
ACCESS_ROUTES = ("owner", "partner", "album", "link")


def captured_at() -> Column:
    """Return an asset's capture time, falling back to its file modification time."""
    return F.coalesce("taken_at", "modified_at")


def has_valid_location() -> Column:
    """Check that ``lat`` and ``lon`` are in range and not (0, 0), which cameras write without a GPS fix."""
    lat, lon = F.col("lat"), F.col("lon")
    return lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))


def filter_assets(
    assets: DataFrame,
    period: tuple[datetime, datetime] | None = None,
    latitudes: tuple[float, float] | None = None,
    longitudes: tuple[float, float] | None = None,
) -> DataFrame:
    """Filter assets by a half-open capture period and an inclusive bounding box. Each filter is optional."""
    if period:
        start, end = map(F.lit, period)
        taken_at = F.col("taken_at")
        modified_at = F.col("modified_at")
        # Filter each column separately: a predicate on their coalesce would not be pushed down to Parquet.
        assets = assets.filter(
            ((taken_at >= start) & (taken_at < end))
            | (taken_at.isNull() & (modified_at >= start) & (modified_at < end))
        )
    for coordinate, bounds in (("lat", latitudes), ("lon", longitudes)):
        if bounds:
            assets = assets.filter(
                F.col(coordinate).between(*bounds) & has_valid_location()
            )
    return assets.select(
        "asset_id", "owner_id", captured_at().alias("captured_at"), "lat", "lon"
    )


def build_timeline(assets: DataFrame) -> DataFrame:
    """Count each owner's assets by UTC day, then roll the daily counts up to months and years."""
    daily_counts = assets.groupBy(
        "owner_id", utc_date(captured_at()).alias("day")
    ).count()
    return (
        daily_counts.withColumns(
            {grain: F.trunc("day", grain) for grain in ("month", "year")}
        )
        .unpivot(
            ["owner_id", "count"], ["day", "month", "year"], "grain", "period_start"
        )
        .groupBy("owner_id", "grain", "period_start")
        .agg(F.sum("count").alias("assets"))
    )


def count_assets_by_map_cell(assets: DataFrame, cell_degrees: float = 0.5) -> DataFrame:
    """Count each owner's assets per map grid cell."""
    cells = (
        F.floor(F.col(axis) / cell_degrees).cast("int").alias(f"{axis}_cell")
        for axis in ("lat", "lon")
    )
    return (
        assets.filter(has_valid_location())
        .groupBy("owner_id", *cells)
        .agg(F.count("*").alias("assets"))
    )


def build_album_memberships(assets: DataFrame, min_score: float = 0.7) -> DataFrame:
    """Return the highest ``score`` per asset and label, ignoring detections below ``min_score``."""
    return (
        assets.select("owner_id", "asset_id", F.inline("detections"))
        .withColumn("label", normalize_text("label"))
        .filter((F.col("score") >= min_score) & (F.col("label") != ""))
        .groupBy("owner_id", "label", "asset_id")
        .agg(F.max("score").alias("score"))
    )


def smart_albums(memberships: DataFrame, min_assets: int = 3) -> DataFrame:
    """Build an album per owner and label with at least ``min_assets`` assets. The top-scoring asset is the cover."""
    cover = F.min(F.struct((-F.col("score")).alias("doubt"), "asset_id"))["asset_id"]
    albums = memberships.groupBy("owner_id", "label").agg(
        F.count("*").alias("assets"), cover.alias("cover_asset_id")
    )
    return albums.filter(F.col("assets") >= min_assets)


def object_search(assets: DataFrame, labels: Sequence[str], k: int = 10) -> DataFrame:
    """Return each owner's top ``k`` assets matching all labels, ranked by their lowest label score."""

    def max_label_score(label: str) -> Column:
        label_detections = F.filter(
            "detections",
            lambda detection: normalize_text(detection["label"])
            == normalize_text(F.lit(label)),
        )
        return F.array_max(label_detections["score"])

    # Nulls sort first, so an asset missing any label gets a null score.
    lowest_score = F.get(F.sort_array(F.array(*map(max_label_score, labels))), 0)
    matches = assets.select(
        "owner_id", "asset_id", pushdown_barrier(lowest_score).alias("match_score")
    ).dropna(subset="match_score")
    top_matches = top_per_key(
        matches, ["owner_id"], [F.desc("match_score"), "asset_id"], k
    )
    return top_matches.select("owner_id", "place", "asset_id", "match_score")


def visible_assets(assets: DataFrame, viewers: DataFrame) -> DataFrame:
    """Return one row per user and accessible asset, with the most direct access route.

    Users and assets are both exploded into (route, subject) keys, so a single join covers all routes.
    """
    routes = F.lit(list(ACCESS_ROUTES))
    owner_grant = F.struct(
        F.lit("owner").alias("kind"), F.col("user_id").alias("subject")
    )
    shared_grants = F.filter(
        "photo_grants", lambda grant: grant["kind"].isin(*ACCESS_ROUTES[1:])
    )
    all_grants = F.array_append(
        F.coalesce(F.array_distinct(shared_grants), F.array()), owner_grant
    )
    user_grants = viewers.select("user_id", F.inline(all_grants)).select(
        "user_id",
        (F.array_position(routes, F.col("kind")) - 1).cast("int").alias("route"),
        "subject",
    )
    subjects = F.array(F.array("owner_id"), F.array("owner_id"), "albums", "link_keys")
    asset_acl = assets.select(
        "asset_id", F.posexplode(subjects).alias("route", "subjects")
    ).select(
        "asset_id", "route", F.explode(F.array_distinct("subjects")).alias("subject")
    )
    return (
        many_to_many_join(asset_acl, user_grants.dropna(), ["route", "subject"])
        .groupBy("user_id", "asset_id")
        .agg(F.get(routes, F.min("route")).alias("via"))
    )
