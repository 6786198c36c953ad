"""Incrementally cluster duplicate photos and faces without comparing existing photos to each other again.

A group's ID is its smallest member ID. New members are linked to each other and to similar existing members, each of
which represents its whole group. Only the groups merged by these links are rewritten. The tables are bucketed by
owner, so an import reads only its owners' buckets.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medialytics.operators import duplicates
from medialytics.operators.faces import FACE_MATCH_LSH, face_id
from medialytics.operators.graph import connected_components
from medialytics.operators.joins import lookup_join, union_by_name, unseen
from medialytics.operators.photo_exports import CONTENT_KEY
from medialytics.operators.similarity import (
    LshScheme,
    HyperplaneLsh,
    find_spanning_edges,
)
from medialytics.sources.store import AppendTable, UpsertTable
from medialytics.workspace import materialize, materialize_with_metrics

_BY_OWNER = ["owner_id"]


def duplicate_flags_table(spark: SparkSession, out: str) -> UpsertTable:
    """Return the table of each asset's current duplicate group and the earlier asset it was a ``duplicate_of`` on import."""
    schema = "asset_id bigint, owner_id string, import_no int, duplicate_of bigint, group_id bigint, checksum string"
    return UpsertTable(
        spark, f"{out}/duplicate_flags", schema, ["asset_id"], bucket_by=_BY_OWNER
    )


def signatures_table(spark: SparkSession, out: str) -> AppendTable:
    """Return the table of LSH band ``codes`` per distinct embedding in an import, keyed by its first asset's ``id``."""
    schema = "owner_id string, id bigint, codes array<bigint>, embedding array<float>"
    return AppendTable(spark, f"{out}/signatures", schema, ["id"], bucket_by=_BY_OWNER)


def flag_duplicates(
    assets: DataFrame,
    import_no: int,
    out: str,
    lsh: HyperplaneLsh = duplicates.NEAR_DUPLICATE_LSH,
) -> None:
    """Merge an import into the stored groups. The result equals ``assign_duplicate_groups`` over all assets so far.

    Existing assets are skipped, so replaying an import is idempotent. Always use the same ``lsh`` for a given folder.
    """
    flags = duplicate_flags_table(assets.sparkSession, out)
    signatures = signatures_table(assets.sparkSession, out)
    new_assets, bucket_filter = _find_new_members(
        assets.select("asset_id", *CONTENT_KEY, "embedding"), flags
    )
    if new_assets.isEmpty():
        return
    points = materialize(lsh.with_codes(duplicates.deduplicate_embeddings(new_assets)))
    stored_codes, new_codes = (
        df.withColumn("code", F.explode("codes"))
        for df in (signatures.read(bucket_filter), points)
    )
    candidates = lookup_join(
        stored_codes,
        new_codes.select("owner_id", "code").distinct(),
        ["owner_id", "code"],
        "left_semi",
    )
    groups = flags.read(
        bucket_filter, among=candidates.select(F.col("id").alias("asset_id")).distinct()
    )
    existing = signatures.read(bucket_filter).join(
        groups.select("asset_id", "group_id").toDF("id", "root"), "id"
    )
    existing = materialize(existing.drop("codes").dropDuplicates(["id"]))

    checksum_groups = flags.read(
        bucket_filter, among=new_assets.select(*CONTENT_KEY).distinct()
    )
    checksum_groups = checksum_groups.groupBy(*CONTENT_KEY).agg(
        F.min("group_id").alias("root")
    )
    exact_matches = lookup_join(
        new_assets, checksum_groups, CONTENT_KEY, "inner"
    ).withColumnRenamed("asset_id", "id")
    known_roots = materialize(
        union_by_name(
            df.select("owner_id", "id", "root") for df in (existing, exact_matches)
        )
    )
    asset_roots, group_roots = _resolve_group_roots(
        new_assets,
        "asset_id",
        duplicates.build_duplicate_edges(new_assets, points, lsh, existing),
        known_roots,
    )
    originals = group_roots.groupBy("root").agg(F.min("stored").alias("duplicate_of"))
    flagged = lookup_join(asset_roots, originals, ["root"]).withColumn(
        "import_no", F.lit(import_no)
    )
    # Signatures are ignored until their assets are stored, so a failure between these two writes is harmless.
    signatures.append(points)
    _upsert_groups(flags, "group_id", bucket_filter, flagged, group_roots)


def people_table(spark: SparkSession, out: str, model_version: str) -> UpsertTable:
    """Return one model's table of faces, embeddings and person IDs. Embeddings are not comparable across models."""
    schema = """
        owner_id string, checksum string, face_no int, embedding array<double>, person_id string, id string,
        model_version string"""
    return UpsertTable(
        spark, f"{out}/people/{model_version}", schema, ["id"], bucket_by=_BY_OWNER
    )


def recognise_faces(
    photos: DataFrame, out: str, model_version: str, lsh: LshScheme = FACE_MATCH_LSH
) -> None:
    """Assign the ``faces`` in analysed photos to per-owner person clusters. Clusters may merge, but never split.

    A face with a null or all-zero embedding forms a singleton cluster. Existing faces are skipped.
    """
    table = people_table(photos.sparkSession, out, model_version)
    faces = photos.select(
        "asset_id",
        *CONTENT_KEY,
        F.posexplode("faces.embedding").alias("position", "embedding"),
    )
    new_faces, bucket_filter = _find_new_members(
        faces.withColumn("face_no", F.col("position") + 1).withColumn("id", face_id()),
        table,
    )
    if new_faces.isEmpty():
        return
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    stored_faces = table.read(
        bucket_filter, among=new_faces.select("owner_id").distinct()
    ).filter(is_nonzero)
    existing = materialize(
        stored_faces.select(
            "owner_id", "id", "embedding", F.col("person_id").alias("root")
        )
    )
    face_roots, group_roots = _resolve_group_roots(
        new_faces,
        "id",
        find_spanning_edges(new_faces.filter(is_nonzero), lsh, existing),
        existing,
    )
    _upsert_groups(
        table,
        "person_id",
        bucket_filter,
        face_roots.withColumn("model_version", F.lit(model_version)),
        group_roots,
    )


def _find_new_members(df: DataFrame, table: UpsertTable) -> tuple[DataFrame, Column]:
    """Return the rows not yet in ``table`` and a filter that selects the input owners' buckets."""
    df, metrics = materialize_with_metrics(df, slots=F.collect_set(table.slot()))
    bucket_filter = table.in_slots(metrics["slots"])
    return (
        materialize(unseen(df, table.read_all_versions(bucket_filter), table.key))
        if table.exists()
        else df
    ), bucket_filter


def _resolve_group_roots(
    new_members: DataFrame, id_col: str, edges: DataFrame, known_roots: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the connected component ``root`` of each new member and of each ``stored`` group in ``known_roots``."""
    root_edges = known_roots.select(
        "owner_id", F.col("id").alias("left"), F.col("root").alias("right")
    )
    roots = connected_components(
        union_by_name([edges, root_edges]).hint("rebalance", "owner_id")
    )

    def attach_root(df: DataFrame, node_col: str) -> DataFrame:
        joined = df.join(roots.withColumnRenamed("node", node_col), node_col, "left")
        return joined.withColumn("root", F.coalesce("root", node_col))

    return attach_root(new_members, id_col), attach_root(
        known_roots.select(F.col("root").alias("stored")).distinct(), "stored"
    )


def _upsert_groups(
    table: UpsertTable,
    group_col: str,
    bucket_filter: Column,
    new_members: DataFrame,
    group_roots: DataFrame,
) -> None:
    """Upsert the new members and the reassigned members of merged groups in a single write.

    A group ID that is still in use has never been superseded, so all row versions with that ID are current.
    """
    merged_groups = group_roots.filter(
        F.col("root") != F.col("stored")
    ).withColumnRenamed("stored", group_col)
    reassigned = lookup_join(
        table.read_all_versions(bucket_filter), merged_groups, [group_col], "inner"
    )
    table.upsert(
        union_by_name([new_members, reassigned]).withColumn(group_col, F.col("root"))
    )
