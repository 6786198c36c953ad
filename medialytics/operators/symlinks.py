"""Symlinks into the cloud mount: detect broken links, resolve chains, and find unplayable movies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medialytics.functions.logic import first_match, holds, pushdown_barrier
from medialytics.functions.paths import resolve_link_target, parent_folder
from medialytics.functions.text import has_extension
from medialytics.operators.joins import lookup_join
from medialytics.operators.listings import DEFAULT_MOUNT, CloudMount
from medialytics.workspace import materialize_with_metrics

VIDEO_EXTENSIONS = ("mkv", "mp4", "avi")


def get_link_targets(listing: DataFrame) -> DataFrame:
    """Return the distinct symlinks with their absolute ``target`` paths."""
    links = (
        listing.filter(F.col("kind") == "link")
        .select("file_path", "link_target")
        .distinct()
    )
    return links.select(
        "file_path",
        pushdown_barrier(
            resolve_link_target(F.col("file_path"), F.col("link_target"))
        ).alias("target"),
    )


def list_existing_paths(
    listing: DataFrame, mount: CloudMount = DEFAULT_MOUNT
) -> DataFrame:
    """Return every path in the listing or exposed through the mount, as ``target`` and ``is_link``."""
    path = F.col("file_path")
    path_variants = F.array(
        F.struct(path.alias("target"), (F.col("kind") == "link").alias("is_link")),
        F.struct(
            mount.mounted_path(path).alias("target"), F.lit(False).alias("is_link")
        ),
    )
    paths = listing.select(F.inline(path_variants)).filter(F.col("target").isNotNull())
    return paths.groupBy("target").agg(F.bool_or("is_link").alias("is_link"))


def broken_symlinks(listing: DataFrame, mount: CloudMount = DEFAULT_MOUNT) -> DataFrame:
    """Return symlinks whose target is missing, with a ``proposed_target`` if the mount's layout change moved it."""
    existing = list_existing_paths(listing, mount).select("target")
    broken = lookup_join(get_link_targets(listing), existing, ["target"], "left_anti")
    mounted = existing.filter(F.col("target").startswith(mount.mount_point))
    repairs = mounted.select(
        F.col("target").alias("moved"), F.col("target").alias("proposed_target")
    )
    return lookup_join(
        broken.withColumn("moved", mount.moved_path(F.col("target"))),
        repairs,
        ["moved"],
    ).drop("moved")


def resolve_chains(listing: DataFrame, mount: CloudMount = DEFAULT_MOUNT) -> DataFrame:
    """Resolve every symlink chain and classify it as ``ok``, ``broken`` or ``loop``.

    Uses pointer jumping: in each iteration, an unresolved link takes the target and status of the link it
    points to. This doubles the distance covered, so a chain of n links takes about log2(n) iterations.
    Every iteration resolves at least one link while a finite chain remains unresolved, so any links left
    after an iteration with no progress lead into a cycle.
    """
    status = F.col("status")
    is_unresolved = status.isNull()
    initial_status = first_match(
        {"broken": F.col("is_link").isNull(), "ok": ~F.col("is_link")}
    )
    first_hop = lookup_join(
        get_link_targets(listing), list_existing_paths(listing, mount), ["target"]
    )
    links, metrics = materialize_with_metrics(
        first_hop.select(
            "file_path",
            "target",
            initial_status.alias("status"),
            F.lit(1).cast("bigint").alias("hops"),
        ),
        unfinished=F.count_if(is_unresolved),
    )

    # Most links resolve in one hop and are not the target of another link, so exclude them from the iterations.
    referenced_paths = (
        links.filter(is_unresolved)
        .select(F.col("target").alias("file_path"))
        .distinct()
    )
    chained = links.filter(is_unresolved).unionByName(
        links.filter(~is_unresolved).join(referenced_paths, "file_path", "left_semi")
    )
    previous_count = None
    unresolved_count = metrics["unfinished"]
    while unresolved_count and unresolved_count != previous_count:
        chained, metrics = materialize_with_metrics(
            _advance_unresolved_links(chained), unfinished=F.count_if(is_unresolved)
        )
        previous_count = unresolved_count
        unresolved_count = metrics["unfinished"]

    resolved = links.filter(~is_unresolved).unionByName(
        chained.filter(F.col("hops") > 1)
    )
    return resolved.select(
        "file_path",
        F.coalesce(status, F.lit("loop")).alias("status"),
        F.when(~is_unresolved, F.col("target")).alias("final_path"),
        F.when(~is_unresolved, F.col("hops").cast("int")).alias("hops"),
    )


def unplayable_movies(
    library: DataFrame, listing: DataFrame, chains: DataFrame
) -> DataFrame:
    """Return movies marked ``has_file`` whose folder contains no video, or only unresolvable symlinks."""
    videos = listing.filter(
        has_extension("file_path", VIDEO_EXTENSIONS) & F.col("file_path").contains("/")
    )
    folders = (
        videos.select("file_path", "kind")
        .distinct()
        .join(chains.select("file_path", "status"), "file_path", "left")
        .groupBy(parent_folder("file_path").alias("folder"))
        .agg(
            F.count("*").alias("videos"),
            F.bool_or((F.col("kind") == "file") | (F.col("status") == "ok")).alias(
                "playable"
            ),
        )
    )
    return (
        lookup_join(library.filter("has_file"), folders, ["folder"])
        .filter(~holds("playable"))
        .select(
            "movie_id",
            "title",
            "folder",
            F.coalesce("videos", F.lit(0)).alias("videos"),
            F.when(F.col("videos").isNull(), "no_video")
            .otherwise("broken_link")
            .alias("problem"),
        )
    )


def _advance_unresolved_links(links: DataFrame) -> DataFrame:
    next_hops = links.select(
        F.col("file_path").alias("target"),
        F.struct("target", "status", "hops").alias("next"),
    )
    advanced = lookup_join(
        links.filter(F.col("status").isNull()), next_hops, ["target"]
    ).select(
        "file_path",
        "next.target",
        "next.status",
        (F.col("hops") + F.col("next.hops")).alias("hops"),
    )
    return links.filter(F.col("status").isNotNull()).unionByName(advanced)
