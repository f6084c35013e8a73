"""Cluster similar rows into connected components from candidate buckets, without materializing the pairs.

Identical rows collapse into one node. Nodes are grouped into families by their largest bucket, so a cluster of
near-duplicates mostly lands in one family, and families are split into blocks of bounded weight. A block and the
lighter blocks that share a bucket with it form tiles of bounded weight, and one task compares a tile's two sides
as matrices. Each node pair belongs to only one tile, so links are counted exactly once, and a tile emits at most
one row per node. The tiles of a huge cluster are distributed across all tasks.

Counting links is quadratic in the size of a near-duplicate cluster. When only the components are needed, a huge
family is first compared against one of its own blocks. The nodes this connects form a core, whose blocks need
not be compared with each other. The resulting components are the same.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm.arrays import groups
from fleetspark.llm.frames import get_shuffle_partitions, store
from fleetspark.operators.components import connected_components
from fleetspark.operators.keyed import lookup, union_by_name

# Maps two blocks of nodes to a boolean matrix that is true for linked pairs.
Comparison = Callable[[pa.RecordBatch, pa.RecordBatch], np.ndarray]

_HUGE_FAMILY_BLOCKS = 8


def assign_components(
    members: DataFrame,
    nodes: DataFrame,
    postings: DataFrame,
    compare: Comparison,
    block_weight: int,
    count_links: bool = True,
) -> DataFrame:
    """Add ``component_id`` (the smallest reachable ``id``) to ``members``, and a ``class_key`` for linked members.

    ``members`` has ``id`` and ``node`` columns. Members sharing a node are all linked; a null node is never linked.
    ``nodes`` has ``node``, ``weight`` and any columns ``compare`` needs. ``postings`` is the materialized output of
    ``filter_candidate_postings``. ``n_links`` is null unless ``count_links`` is set.
    """

    def compare_block_pairs(pairs: DataFrame, blocks: DataFrame) -> DataFrame:
        tiles = _build_tiles(pairs, blocks, block_weight).join(
            nodes.drop("weight"), "node"
        )
        tiles = tiles.repartition(
            get_shuffle_partitions(nodes.sparkSession), "tile"
        ).sortWithinPartitions("tile", "second")
        return store(
            tiles.mapInArrow(
                partial(_link_tiles, compare), "node long, root long, links long"
            )
        )

    node_stats = members.dropna(subset=["node"]).groupBy("node")
    node_stats = store(
        node_stats.agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    )
    families = postings.groupBy("node").agg(
        F.max(F.struct("size", "bucket"))["bucket"].alias("family")
    )
    candidates = nodes.select(
        "node", "weight", F.lit(None).cast("long").alias("core")
    ).join(node_stats, "node")
    blocks, prepass_links = (
        store(_assign_blocks(candidates.join(families, "node"), block_weight)),
        [],
    )
    huge_families = blocks.filter(F.col("total") > _HUGE_FAMILY_BLOCKS * block_weight)
    if not count_links and not huge_families.isEmpty():
        pivot_blocks = huge_families.groupBy("family").agg(F.max("block").alias("host"))
        prepass_links.append(
            compare_block_pairs(lookup(huge_families, pivot_blocks, ["family"]), blocks)
        )
        blocks = store(
            _assign_blocks(
                _split_out_cores(blocks, prepass_links[0], block_weight), block_weight
            )
        )
    links = union_by_name(
        [
            *prepass_links,
            compare_block_pairs(_find_candidate_block_pairs(blocks, postings), blocks),
        ]
    )

    linked_nodes = (
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(node_stats, "node")
    )
    linked_nodes = linked_nodes.join(
        connected_components(links.select("node", "root")), "node", "left"
    )
    linked_nodes = store(
        linked_nodes.withColumn("component", F.coalesce("component", "node"))
    )
    min_ids = linked_nodes.groupBy("component").agg(F.min("first").alias("lowest"))
    node_components = node_stats.join(
        lookup(linked_nodes, min_ids, ["component"]).drop("first", "copies"),
        "node",
        "left",
    )
    link_count = F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("links")
    return lookup(members, node_components, ["node"]).select(
        *members.columns,
        F.when(link_count > 0, F.coalesce("component", "node")).alias("class_key"),
        F.when(F.lit(count_links), link_count).alias("n_links"),
        F.coalesce("lowest", "first", "id").alias("component_id"),
    )


def filter_candidate_postings(postings: DataFrame) -> DataFrame:
    """Return the postings that can produce candidate pairs, with their bucket ``size``.

    A posting assigns a ``node`` to a ``bucket``, either as its ``home`` bucket or as a probe. Two probes never
    form a candidate pair.
    """
    buckets = postings.groupBy("bucket").agg(
        F.count("*").alias("size"), F.max("home").alias("inhabited")
    )
    buckets = buckets.filter((F.col("size") > 1) & F.col("inhabited")).select(
        "bucket", "size"
    )
    return lookup(postings, buckets, ["bucket"], "inner")


def _assign_split(key_col: str, total_weight: Column, block_weight: int) -> Column:
    """Hash-partition rows by ``key_col`` into as many splits as their total weight requires."""
    return F.pmod(F.xxhash64(key_col), F.ceil(total_weight / block_weight))


def _assign_blocks(nodes: DataFrame, block_weight: int) -> DataFrame:
    """Add each node's ``total`` family weight and its ``block``, a struct of expected weight, id and core."""
    with_totals = lookup(nodes, _sum_weights(nodes, "family"), ["family"])
    total_weight = F.col("total")
    block_id = F.xxhash64("family", _assign_split("node", total_weight, block_weight))
    block = F.struct(
        F.least(total_weight, F.lit(block_weight)).alias("weight"),
        block_id.alias("id"),
        "core",
    )
    return with_totals.select(
        "node", "weight", "copies", "family", "total", block.alias("block")
    )


def _sum_weights(nodes: DataFrame, key_col: str) -> DataFrame:
    return nodes.groupBy(key_col).agg(F.sum("weight").alias("total"))


def _split_out_cores(
    blocks: DataFrame, links: DataFrame, block_weight: int
) -> DataFrame:
    """Move each connected component heavier than ``block_weight`` into its own family and mark it as a ``core``."""
    nodes = blocks.drop("total").join(
        connected_components(links.select("node", "root")), "node", "left"
    )
    core = F.when(F.col("total") > block_weight, F.col("component"))
    with_totals = lookup(nodes, _sum_weights(nodes, "component"), ["component"])
    return store(
        with_totals.withColumns(
            {"core": core, "family": F.coalesce(core, "family")}
        ).drop("total")
    )


def _find_candidate_block_pairs(blocks: DataFrame, postings: DataFrame) -> DataFrame:
    """Pair each ``host`` block with itself and every lighter ``block``, wherever a bucket yields a candidate pair."""
    bucket_blocks = postings.join(blocks, "node").groupBy("bucket", "block")
    bucket_blocks = store(
        bucket_blocks.agg(F.max("home").alias("home"), F.count("*").alias("nodes"))
    )
    non_core_blocks = bucket_blocks.filter(F.isnull("block.core"))
    other_blocks = bucket_blocks.select(
        "bucket", F.col("block").alias("other"), F.col("home").alias("other_home")
    )
    block, other = F.col("block"), F.col("other")
    has_pair = (
        F.isnotnull("other.core")
        | (other > block)
        | ((other == block) & (F.col("nodes") > 1))
    )
    either_is_home = F.col("other_home") | F.col("home")
    pair_dfs = [
        other_blocks.join(non_core_blocks, "bucket").filter(has_pair & either_is_home)
    ]

    # Pair core blocks through each bucket's few distinct core ids, so that no core is ever joined with itself.
    core_blocks = bucket_blocks.filter(F.isnotnull("block.core"))
    if not core_blocks.isEmpty():
        bucket_cores = core_blocks.select(
            "bucket", F.col("block.core").alias("rival")
        ).distinct()
        block_core_pairs = core_blocks.join(bucket_cores, "bucket").filter(
            F.col("rival") > F.col("block.core")
        )
        pair_dfs.append(
            other_blocks.withColumn("rival", other.core)
            .join(block_core_pairs, ["bucket", "rival"])
            .filter(either_is_home)
        )
    return union_by_name(pair_dfs).select(
        F.greatest(block, other).alias("host"), F.least(block, other).alias("block")
    )


def _build_tiles(pairs: DataFrame, blocks: DataFrame, block_weight: int) -> DataFrame:
    """Return each ``tile``'s nodes and whether they are on its ``second`` side. A self-paired block has only one side."""
    pairs = pairs.select("host", "block").repartition("host").distinct()
    is_self_pair = F.col("host") == F.col("block")
    split_id = _assign_split(
        "block",
        F.sum("block.weight").over(Window.partitionBy("host", is_self_pair)),
        block_weight,
    )
    exploded_sides = F.posexplode(F.array_distinct(F.array("host", "block"))).alias(
        "side", "block"
    )
    sides = pairs.withColumn("tile", F.xxhash64("host", is_self_pair, split_id)).select(
        "tile", exploded_sides
    )
    return (
        sides.distinct()
        .join(blocks, "block")
        .select("tile", (F.col("side") == 1).alias("second"), "node", "copies")
    )


def _link_tiles(
    compare: Comparison, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each linked node in a tile, emit the smallest node reachable within it and the number of linked members."""
    for tile in groups(batches, "tile"):
        split_index = tile["second"].false_count
        if split_index == len(tile):
            src, dst = np.nonzero(np.triu(compare(tile, tile), 1))
        else:
            src, dst = np.nonzero(
                compare(tile.slice(0, split_index), tile.slice(split_index))
            )
            dst = dst + split_index
        if len(src):
            src, dst = np.concatenate([src, dst]), np.concatenate([dst, src])
            nodes = tile["node"].to_numpy()
            link_counts = np.bincount(
                src, tile["copies"].to_numpy()[dst], len(tile)
            ).astype(np.int64)
            columns = {
                "node": nodes,
                "root": _propagate_min_labels(nodes, src, dst),
                "links": link_counts,
            }
            yield pa.record_batch(
                {name: column[link_counts > 0] for name, column in columns.items()}
            )


def _propagate_min_labels(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    while True:
        new_labels = labels.copy()
        np.minimum.at(new_labels, src, labels[dst])
        if (new_labels == labels).all():
            return labels
        labels = new_labels
