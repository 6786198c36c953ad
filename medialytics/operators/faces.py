"""Unsupervised clustering of each owner's faces into people."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medialytics.operators.cross_polytopes import CrossPolytopeLsh
from medialytics.operators.graph import connected_components
from medialytics.operators.photo_search import get_face_embeddings
from medialytics.operators.similarity import LshScheme, find_spanning_edges

FACE_MATCH_LSH = CrossPolytopeLsh(threshold=0.8, assured=0.85)


def face_id() -> Column:
    """Return the face identifier, formatted as ``ASSET:FACE``."""
    return F.format_string("%d:%d", "asset_id", "face_no")


def group_faces(assets: DataFrame, lsh: LshScheme = FACE_MATCH_LSH) -> DataFrame:
    """Label each face with a ``person_id``, the minimum :func:`face_id` in its cluster.

    Each cluster is a connected component of matching faces.
    """
    faces = get_face_embeddings(assets).withColumn("id", face_id())
    roots = connected_components(
        find_spanning_edges(faces, lsh).hint("rebalance", "owner_id")
    )
    clustered = faces.join(roots.withColumnRenamed("node", "id"), "id", "left")
    return clustered.select(
        "asset_id", "face_no", "owner_id", F.coalesce("root", "id").alias("person_id")
    )
