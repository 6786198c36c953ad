"""Exact Jaccard similarity self-join on document word shingles, using PartEnum signatures.

Text is split on ASCII whitespace, with A to Z lowercased. Each document is represented by its set of distinct
shingles, as 64-bit hashes; a document shorter than one shingle uses its whole word sequence. Null or blank
text gives an empty set, which matches nothing. Columns other than ``doc_id`` and ``text`` are ignored.

Documents with identical sets are processed once. Sets that pass screening are assigned to one bucket for each of
their rarest signatures. Sets that share buckets are grouped into bounded blocks, and each tile (a pair of blocks) is
compared exactly with one matrix product, so a large near-duplicate cluster never expands to one row per pair.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medialytics.llm.arrays import (
    to_binary_array,
    from_binary_array,
    from_list_array,
    parent_indices,
    map_text_batches,
)
from medialytics.llm.identity import document_key, to_keyed_rows, prefilter_by_keys
from medialytics.llm.partenum import PartEnum
from medialytics.llm.rare_signatures import find_rarest_buckets
from medialytics.llm.screening import screen_candidates, shard_count
from medialytics.operators.graph import label_components, connected_components
from medialytics.operators.joins import many_to_many_join, lookup_join, union_by_name
from medialytics.operators.running import with_running_aggregates
from medialytics.workspace import materialize, materialize_with_metrics, get_task_count

BLOCK_SHINGLES = 1 << 17

# Fixed overhead added to each set's shingle count, which bounds the number of sets in a block.
_SET_WEIGHT = 256
_LOAD_WEIGHT = 1 << 22
_COLUMNS_PER_BATCH = 4096
_EDGES_PER_TASK = 1_000_000


def near_duplicate_components(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the lowest id in its connected component) for each row.

    Two documents are linked if their similarity is at least ``threshold``. Duplicate rows each get an output row.
    A row with a null id is linked like any other, but never supplies the component id.
    """
    members = _find_components(
        documents, _build_signature_scheme(shingle_words, threshold), block_shingles
    )
    return members.select(
        "key.doc_id", "n_shingles", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the lowest id in each component, with all its columns. Duplicate rows are kept only once."""
    members = _find_components(
        documents, _build_signature_scheme(shingle_words, threshold), BLOCK_SHINGLES
    )
    representatives = members.filter(F.col("key") == F.col("leader"))
    return (
        to_keyed_rows(documents)
        .join(representatives, "key", "semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def find_similar_pairs(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of equivalence classes (documents with identical sets), and each row's class.

    The first DataFrame has one row per pair, with ``left_id``, ``right_id`` and the exact ``similarity``. The second
    has ``doc_id`` and ``class_id``, the lowest id with the same set. The number of pairs is quadratic in the size
    of a near-duplicate cluster; :func:`near_duplicate_components` avoids generating most of them.
    """
    scheme = _build_signature_scheme(shingle_words, threshold)
    summaries, screened = screen_candidates(documents, scheme)
    sets = _build_shingle_sets(documents, screened, scheme)
    blocks = _with_blocks(
        _find_candidates(sets, scheme, shard_count(screened)), block_shingles
    )
    links = _compare_blocks(
        _find_block_pairs(blocks, blocks), blocks, sets, scheme, every_link=True
    ).distinct()
    for side in ("left", "right"):
        ids = screened.select(
            F.col("set_id").alias(side), F.col("key.doc_id").alias(f"{side}_id")
        )
        links = lookup_join(links, ids, [side])
    ordered_ids = [
        F.least("left_id", "right_id").alias("left_id"),
        F.greatest("left_id", "right_id").alias("right_id"),
    ]
    members = _with_representatives(summaries, _equivalence_classes(summaries))
    return links.select(*ordered_ids, "similarity"), members.select(
        "key.doc_id", F.col("leader.doc_id").alias("class_id")
    )


def _build_signature_scheme(shingle_words: int, threshold: float) -> PartEnum:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    return PartEnum(shingle_words, Fraction(threshold).limit_denominator(10**6))


def _find_components(
    documents: DataFrame, scheme: PartEnum, block_shingles: int
) -> DataFrame:
    """Return ``key``, ``n_shingles`` and ``leader`` (the minimum key in its component) for each row.

    The first pass compares each block only with the first block in each of its buckets. At linear cost, this resolves
    buckets with one or two blocks and connects most related sets in larger ones. In those larger buckets, a set is
    unresolved if it is outside the bucket's largest component. Only links involving an unresolved set can change
    the components, so the second pass checks all of those.
    """
    summaries, screened = screen_candidates(documents, scheme)
    sets = _build_shingle_sets(documents, screened, scheme)
    blocks = _with_blocks(
        _find_candidates(sets, scheme, shard_count(screened)), block_shingles
    )
    bucket_blocks = _entries(blocks, "block").distinct()
    first_blocks = bucket_blocks.groupBy("bucket").agg(
        F.min("block").alias("other"), F.count("*").alias("blocks")
    )
    roots = _find_roots(
        _compare_blocks(
            lookup_join(bucket_blocks, first_blocks, ["bucket"]), blocks, sets, scheme
        )
    )
    unresolved = _find_unresolved_candidates(
        _with_roots(blocks, roots), first_blocks.filter(F.col("blocks") > 2)
    )
    if not unresolved.isEmpty():
        unresolved = _with_blocks(unresolved, block_shingles)
        roots = _find_roots(
            _compare_blocks(
                _find_block_pairs(unresolved, blocks),
                blocks.unionByName(unresolved),
                sets,
                scheme,
            ).union(roots)
        )
    labelled = _with_roots(screened, roots)
    components = lookup_join(
        labelled, labelled.groupBy("root").agg(F.min("key").alias("leader")), ["root"]
    )
    classes = _equivalence_classes(summaries).unionByName(
        components.select("fingerprint", "leader")
    )
    return _with_representatives(summaries, classes)


def _equivalence_classes(summaries: DataFrame) -> DataFrame:
    return summaries.filter(F.col("n_shingles") > 0).select(
        "fingerprint", F.col("key").alias("leader")
    )


def _with_representatives(summaries: DataFrame, classes: DataFrame) -> DataFrame:
    """Add the minimum ``leader`` in ``classes`` for each row's fingerprint. Rows with empty sets use their own key."""
    representatives = classes.groupBy("fingerprint").agg(
        F.min("leader").alias("leader")
    )
    return lookup_join(summaries, representatives, ["fingerprint"]).withColumn(
        "leader", F.coalesce("leader", "key")
    )


def _build_shingle_sets(
    documents: DataFrame, screened: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Materialize each candidate's ``set_id``, binary ``shingles`` and the ``weight`` it contributes to a block."""
    # A single groupBy both matches texts to candidates and deduplicates rows, so each text is shuffled only once.
    combined = union_by_name(
        [
            prefilter_by_keys(documents.select(document_key(), "text"), screened),
            screened.select("key", "set_id"),
        ]
    )
    texts = (
        combined.groupBy("key")
        .agg(*(F.first(name, True).alias(name) for name in ("set_id", "text")))
        .dropna()
    )
    shingles = map_text_batches(
        lambda batch: to_binary_array(*scheme.shingle_sets(batch)), "binary", "text"
    ).alias("shingles")
    weight = F.floor(F.length("shingles") / 8) + _SET_WEIGHT
    return materialize(texts.select("set_id", shingles).withColumn("weight", weight))


def _find_candidates(sets: DataFrame, scheme: PartEnum, num_shards: int) -> DataFrame:
    """Materialize each set's ``weight``, ``home`` and ``buckets``. Any two similar sets share a bucket.

    ``home`` is the blocking key: the maximum set id within two hops through shared buckets. This gives a
    near-duplicate cluster a single key even though it spans many overlapping buckets.
    """
    candidates = materialize(
        find_rarest_buckets(sets, scheme, num_shards).withColumn(
            "home", F.col("set_id")
        )
    )
    for _ in range(2):
        bucket_labels = (
            _entries(candidates, "home")
            .groupBy("bucket")
            .agg(F.max("home").alias("home"))
        )
        grouped = lookup_join(
            _entries(candidates, "set_id", "weight"), bucket_labels, ["bucket"]
        ).groupBy("set_id", "weight")
        candidates = materialize(
            grouped.agg(
                F.max("home").alias("home"), F.collect_list("bucket").alias("buckets")
            )
        )
    return candidates


def _entries(candidates: DataFrame, *columns: str) -> DataFrame:
    return candidates.select(F.explode("buckets").alias("bucket"), *columns)


def _with_blocks(candidates: DataFrame, block_shingles: int) -> DataFrame:
    """Materialize the candidates with a ``block`` id, hashing each ``home`` group into as few blocks as possible."""
    block_counts = candidates.groupBy("home").agg(
        F.ceil(F.sum("weight") / block_shingles).alias("parts")
    )
    block_id = F.xxhash64("home", F.pmod(F.xxhash64("set_id"), "parts"))
    return materialize(
        lookup_join(candidates, block_counts, ["home"]).select(
            *candidates.columns, block_id.alias("block")
        )
    )


def _find_block_pairs(probe_blocks: DataFrame, blocks: DataFrame) -> DataFrame:
    """Pair each ``block`` in ``probe_blocks`` with every block in ``blocks`` that shares a bucket, as ``other``."""
    other_blocks = (
        _entries(blocks, "block").distinct().withColumnRenamed("block", "other")
    )
    return many_to_many_join(
        _entries(probe_blocks, "block").distinct(), other_blocks, ["bucket"]
    )


def _compare_blocks(
    tiles: DataFrame,
    blocks: DataFrame,
    sets: DataFrame,
    scheme: PartEnum,
    every_link: bool = False,
) -> DataFrame:
    """Return each tile's (``left``, ``right``) links: all if ``every_link``, otherwise enough to preserve connectivity."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        shingles, offsets = from_binary_array(
            tile["shingles"].combine_chunks(), np.uint64
        )
        set_ids = tile["set_id"].to_numpy()
        sizes = np.diff(offsets)
        intersection = _count_intersections(shingles, offsets)
        union = sizes[:, None] + sizes - intersection
        left, right = np.nonzero(np.triu(scheme.links(intersection, union), 1))
        if every_link:
            return pa.table(
                [set_ids[left], set_ids[right], (intersection / union)[left, right]],
                ["a", "b", "similarity"],
            )
        roots = set_ids[label_components(len(sizes), left, right)]
        return pa.table(
            [set_ids[roots != set_ids], roots[roots != set_ids]], ["a", "b"]
        )

    def compare_partition(partition: pa.Table) -> pa.Table:
        partition = partition.combine_chunks()
        tile_ids, offsets = from_list_array(partition["tiles"].chunk(0))
        order = np.argsort(tile_ids)
        rows = np.split(
            parent_indices(offsets)[order], np.flatnonzero(np.diff(tile_ids[order])) + 1
        )
        return pa.concat_tables(
            compare_tile(partition.take(tile_rows)) for tile_rows in rows
        ).combine_chunks()

    assignments, num_partitions = _loads(tiles, blocks)
    grouped = (
        lookup_join(sets.drop("weight"), assignments, ["set_id"], "inner")
        .repartitionById(num_partitions, "load")
        .groupBy("load")
    )
    links = grouped.applyInArrow(
        compare_partition, "a long, b long" + ", similarity double" * every_link
    )
    return links.select(
        F.least("a", "b").alias("left"),
        F.greatest("a", "b").alias("right"),
        *links.columns[2:],
    )


def _loads(tiles: DataFrame, blocks: DataFrame) -> tuple[DataFrame, int]:
    """Assign tiles to partitions balanced by weight, one per task.

    Returns a materialized DataFrame of ``load`` (the partition id), ``set_id`` and ``tiles``, and the partition count.
    A block's tiles are consecutive, and each set is shuffled to a partition once, however many tiles use it there.
    """
    pairs = tiles.select(
        F.array_distinct(F.sort_array(F.array("block", "other"))).alias("tile")
    ).distinct()
    weight_sum = F.sum("weight").alias("weight")
    tile_block = F.explode("tile").alias("block")
    block_weights = lookup_join(
        pairs.select("tile", tile_block),
        blocks.groupBy("block").agg(weight_sum),
        ["block"],
        "inner",
    )
    tile_weights, metrics = materialize_with_metrics(
        block_weights.groupBy("tile").agg(weight_sum),
        all=F.sum("weight"),
        most=F.max("weight"),
    )
    total_weight = metrics["all"] or 1
    max_weight = metrics["most"] or 1
    capacity = min(
        max(max_weight, -(-total_weight // get_task_count(tiles.sparkSession))),
        _LOAD_WEIGHT,
    )
    partition_blocks = (
        with_running_aggregates(tile_weights, [], ["tile"], {"weight": F.sum})
        .select(
            F.expr(f"int((weight - 1) div {capacity})").alias("load"),
            "tile",
            tile_block,
        )
        .groupBy("load", "block")
        .agg(F.collect_list(F.xxhash64("tile")).alias("tiles"))
    )
    assignments = lookup_join(
        partition_blocks, blocks.select("set_id", "block"), ["block"], "inner"
    )
    return materialize(assignments.drop("block")), -(-total_weight // capacity)


def _count_intersections(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise set intersection sizes. Only off-diagonal entries are meaningful."""
    _, codes, frequencies = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = frequencies[codes] > 1
    rows = parent_indices(offsets)[is_shared]
    columns = (np.cumsum(frequencies > 1) - 1)[codes[is_shared]]
    intersections = np.zeros((len(offsets) - 1,) * 2, np.int64)
    num_shared = np.count_nonzero(frequencies > 1)
    for start in range(0, num_shared, _COLUMNS_PER_BATCH):
        in_batch = (columns >= start) & (columns < start + _COLUMNS_PER_BATCH)
        incidence = np.zeros(
            (len(intersections), min(_COLUMNS_PER_BATCH, num_shared - start)),
            np.float32,
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _find_roots(links: DataFrame) -> DataFrame:
    """Return ``node`` and component ``root`` for the linked sets. Edges are coalesced to reduce the number of passes."""
    edges, metrics = materialize_with_metrics(links, links=F.count("*"))
    return connected_components(edges.coalesce(1 + metrics["links"] // _EDGES_PER_TASK))


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    return joined.withColumn("root", F.coalesce("root", "set_id"))


def _find_unresolved_candidates(
    candidates: DataFrame, unresolved_buckets: DataFrame
) -> DataFrame:
    """Materialize candidates outside an unresolved bucket's largest component, with only those buckets and a new ``home``."""
    largest_components = (
        _entries(candidates, "root")
        .groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(F.max(F.struct("count", "root"))["root"].alias("largest"))
        .join(unresolved_buckets, "bucket", "semi")
    )
    entries = lookup_join(
        _entries(candidates, "set_id", "weight", "home", "root"),
        largest_components,
        ["bucket"],
        "inner",
    )
    unresolved = entries.filter(F.col("root") != F.col("largest")).withColumn(
        "home", F.xxhash64("home")
    )
    return materialize(
        unresolved.groupBy("set_id", "weight", "home").agg(
            F.collect_list("bucket").alias("buckets")
        )
    )
