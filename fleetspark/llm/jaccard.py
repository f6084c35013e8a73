"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

Prefix filtering relies on similar sets sharing a token in their prefixes under any global token ordering. Following
Rong et al., "Efficient and Scalable Processing of String Similarity Join" (2013), the first ordering, rarest
shingle first, generates the candidate pairs. Candidates must also share a prefix token under each additional,
random ordering before their overlap is verified.

A shingle unique to one set cannot contribute to any overlap. Such shingles sort first in every ordering and are
stored only as a count, so a set whose prefix contains nothing else, as is true of most documents, is pruned early.
Identical sets are deduplicated before the join. Shingles and sets are compared by 64-bit hashes.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm import frames
from fleetspark.llm.arrays import (
    rechunk_batches,
    mark_first_seen,
    to_list_array,
    splitmix64,
    sizes_to_segment_ids,
    concat_ranges,
    records,
    count_by_segment,
)
from fleetspark.llm.exchange import (
    SHUFFLE_BLOCK_SCHEMA,
    ShuffleBlockCodec,
    repartition_by_shard,
    compute_num_shards,
)
from fleetspark.llm.frames import broadcast_cached, store, stores_result, wrap_rows
from fleetspark.llm.linking import filter_candidate_postings, assign_components
from fleetspark.llm.words import PhraseHasher, Words
from fleetspark.operators.keyed import first_per_key, lookup, union_by_name

_SET_CODEC = ShuffleBlockCodec(
    np.dtype([("node", "<i8"), ("size", "<i4")]), np.dtype("<i8")
)
_SAMPLE_INTERVAL = 512
_MIN_SAMPLES = 4
_HOT_SHINGLES_PER_SHARD = 16
_HOT_FREQUENCY_RANK = 31
_TOKENS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class JoinSettings:
    """Configuration for the Jaccard similarity join.

    ``words`` is the shingle length, ``percent`` the minimum similarity for linking two sets, and ``orders`` the
    number of token orderings used for prefix filtering.

    Each task counts about ``shard_shingles`` shingles. Each of the ``passes`` over the texts handles a subset of the
    shards, which reduces peak disk usage; large corpora get more passes. A candidate block holds at most about
    ``block_sets`` sets, and fewer if they are large. Disabling ``count_links`` makes very large groups of
    near-duplicates much cheaper to process.
    """

    words: int = 5
    percent: int = 80
    orders: int = 3
    shard_shingles: int = 2_000_000
    passes: int = 2
    block_sets: int = 512
    count_links: bool = True

    def __post_init__(self):
        if not (self.words >= 1 and 0 < self.percent <= 100 and 1 <= self.orders <= 7):
            raise ValueError(
                "expected at least one word, 1 to 100 percent and 1 to 7 orders"
            )

    def for_corpus(self, num_sets: int, num_shingles: int) -> "JoinSettings":
        """Scale ``passes`` by up to 3x to offset the shuffle overhead of many shards. Results are unaffected."""
        overhead = _SET_CODEC.bulk(
            num_shingles / max(num_sets, 1),
            math.ceil(num_shingles / self.shard_shingles),
        )
        return replace(self, passes=int(self.passes * overhead))

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles a set of each size must share with another set to match it."""
        return -(-sizes.astype(np.int64) * self.percent // 100)


@stores_result
def similar_documents(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``n_links``, ``class_key`` and ``row_key`` for each row.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle length yields one
    shingle; a null or blank text yields none and matches nothing. ``n_links`` counts the other rows that meet the
    similarity threshold, including duplicates, and ``component_id`` is the smallest ID in the connected component.
    Rows with a null ID are linked like any other; a component with only null IDs has a null ``component_id``.
    """
    spark = docs.sparkSession
    docs = docs.select(frames.doc_id().alias("id"), frames.row_key(), frames.text())
    schema = "id long, row_key long, node long, n_shingles long, sample array<long>"
    members = store(docs.mapInArrow(partial(_summarize_sets, settings), schema))
    num_sets, total = members.agg(
        F.count("node"), F.zeroifnull(F.sum("n_shingles"))
    ).first()
    settings = settings.for_corpus(num_sets, total)
    shards = compute_num_shards(spark, total, settings.shard_shingles)

    # Hot shingles would skew a shard, so they sort last without an exact count. Their choice does not affect results.
    counts = (
        members.select(F.explode("sample").alias("shingle")).groupBy("shingle").count()
    )
    hot = counts.where(
        F.col("count")
        >= max(
            _MIN_SAMPLES, total / shards / _HOT_SHINGLES_PER_SHARD / _SAMPLE_INTERVAL
        )
    )
    hot = hot.toArrow().sort_by([("count", "ascending"), ("shingle", "ascending")])
    hot = broadcast_cached(spark, pd.Index, hot["shingle"].to_numpy())

    def find_shared_tokens(turn: int) -> DataFrame:
        shingles = docs.select("text").mapInArrow(
            partial(_partition_shingles, settings, shards, turn, hot),
            SHUFFLE_BLOCK_SCHEMA,
        )
        partitioned = repartition_by_shard(
            shingles, math.ceil(shards / settings.passes)
        )
        return store(
            partitioned.mapInArrow(
                partial(_rank_shared_shingles, shards, hot), SHUFFLE_BLOCK_SCHEMA
            )
        )

    tokens = union_by_name(map(find_shared_tokens, range(settings.passes)))
    schema = "node long, size int, tokens array<long>, prefixes array<array<long>>"
    sets = store(
        repartition_by_shard(tokens, shards).mapInArrow(
            partial(_extract_prefixes, settings), schema
        )
    )

    postings = sets.select(
        "node",
        F.explode(F.col("prefixes")[0]).alias("bucket"),
        F.lit(True).alias("home"),
    )
    postings = store(filter_candidate_postings(postings))
    weighted = sets.withColumn("weight", F.size("tokens") + settings.block_sets)
    compare = partial(_similar, settings)
    block_weight = settings.block_sets**2
    labeled = assign_components(
        members.drop("sample"),
        weighted,
        postings,
        compare,
        block_weight,
        settings.count_links,
    )
    return labeled.select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        "component_id",
        "n_links",
        "class_key",
        "row_key",
    )


def deduplicate_by_class(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Keep only the document with the lowest ID in each component from ``similar_documents``, with all its columns.

    If several linked rows share that ID, or a component has only null IDs, exactly one row is kept.
    """
    linked = (
        components.dropna(subset=["class_key"])
        .groupBy("row_key", "doc_id", "class_key")
        .count()
    )
    canonical_key = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_key"))["row_key"]
    dupes = lookup(
        linked,
        linked.groupBy("class_key").agg(canonical_key.alias("leader")),
        ["class_key"],
    )
    dupes = dupes.select(
        "row_key",
        F.when(F.col("row_key") == F.col("leader"), F.col("count"))
        .otherwise(0)
        .alias("n"),
    )
    dupes = store(dupes.where(F.col("n") != 1))

    rows = wrap_rows(docs, frames.row_key())
    deduped = lookup(rows, dupes, ["row_key"], "left_anti")
    tied_keys = dupes.where(F.col("n") > 1)
    if not tied_keys.isEmpty():
        tied_rows = lookup(rows, tied_keys, ["row_key"], "left_semi")
        deduped = deduped.unionByName(
            first_per_key(tied_rows, ["row_key"], [F.xxhash64(F.to_json("row"))])
        )
    return deduped.select("row.*")


def _build_shingle_sets(
    texts: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a (``node``, ``size``) header per text, and the text index and hash of each distinct shingle."""
    words = Words.of(pc.ascii_lower(texts))
    lengths = words.sizes.clip(max=length)
    counts = (words.sizes - lengths + 1) * (lengths > 0)
    hashes = PhraseHasher(words.hashes()).hashes(
        concat_ranges(words.bounds[:-1], counts), lengths.repeat(counts)
    )
    set_ids, shingles, _ = count_by_segment(
        sizes_to_segment_ids(counts), hashes.view(np.int64)
    )
    nodes = np.zeros(len(counts), np.int64)
    np.add.at(nodes, set_ids, shingles)
    return (
        records(
            _SET_CODEC.head,
            node=nodes,
            size=np.bincount(set_ids, minlength=len(counts)),
        ),
        set_ids,
        shingles,
    )


def _summarize_sets(
    settings: JoinSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in rechunk_batches(batches, "text"):
        sets, set_ids, shingles = _build_shingle_sets(chunk["text"], settings.words)
        is_sampled = (
            splitmix64(shingles + sets["node"][set_ids]) % _SAMPLE_INTERVAL == 0
        )
        yield pa.record_batch(
            {
                "id": chunk["id"],
                "row_key": chunk["row_key"],
                "node": pa.array(sets["node"].copy(), mask=sets["size"] == 0),
                "n_shingles": sets["size"].astype(np.int64),
                "sample": to_list_array(
                    shingles[is_sampled],
                    np.bincount(set_ids[is_sampled], minlength=len(sets)),
                ),
            }
        )


def _partition_shingles(
    settings: JoinSettings,
    shards: int,
    turn: int,
    hot: Callable[[], pd.Index],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    seen = set()
    for chunk in rechunk_batches(batches, "text"):
        sets, set_ids, shingles = _build_shingle_sets(chunk["text"], settings.words)
        partition_keys = np.where(
            hot().get_indexer(shingles) < 0, shingles, sets["node"][set_ids]
        )
        partition_ids, pass_ids = np.divmod(
            (partition_keys % shards).astype(np.int32), settings.passes
        )
        selected = np.flatnonzero(
            mark_first_seen(sets["node"], seen)[set_ids] & (pass_ids == turn)
        )
        yield _SET_CODEC.deal(
            partition_ids[selected], set_ids[selected], sets, shingles[selected]
        )


def _rank_shared_shingles(
    shards: int, hot: Callable[[], pd.Index], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode shingles shared by multiple sets as tokens that sort rarest first, and partition them by set.

    A token packs the bit length of the shingle's count, its shard ID and its index within that shard.
    """
    sets, sizes, shingles = _SET_CODEC.unpack(batches)
    is_first = ~pd.Index(sets["node"].copy()).duplicated()
    sets = sets[is_first]
    shingles = shingles[is_first.repeat(sizes)]
    set_ids = sizes_to_segment_ids(sizes[is_first])
    values, counts = np.unique(shingles, return_counts=True)
    hot_idx = hot().get_indexer(values)
    is_shared = (counts > 1) | (hot_idx >= 0)
    values = values[is_shared]
    counts = counts[is_shared]
    hot_idx = hot_idx[is_shared]
    freq_rank = np.frexp(counts)[1].clip(max=_HOT_FREQUENCY_RANK - 1).astype(np.int64)
    tokens = np.where(
        hot_idx < 0,
        freq_rank << 58 | values % shards << 32 | np.arange(len(values)),
        _HOT_FREQUENCY_RANK << 58 | hot_idx,
    )
    token_idx = pd.Index(values).get_indexer(shingles)
    set_ids = set_ids[token_idx >= 0]
    token_idx = token_idx[token_idx >= 0]
    yield _SET_CODEC.deal(
        (sets["node"] % shards)[set_ids], set_ids, sets, tokens[token_idx]
    )


def _extract_prefixes(
    settings: JoinSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reassemble the sets with enough shared shingles to match, and extract their prefix under each ordering."""
    headers, sizes, tokens = _SET_CODEC.unpack(batches)
    _, first_idx, inverse = np.unique(
        headers["node"], return_index=True, return_inverse=True
    )
    sets = headers[first_idx]
    num_shared = np.bincount(inverse, sizes).astype(np.int64)
    prefix_lengths = num_shared - settings.least_overlap(sets["size"]) + 1
    is_candidate = prefix_lengths > 0
    mask = is_candidate[inverse]
    set_ids, tokens, _ = count_by_segment(
        inverse[mask].repeat(sizes[mask]), tokens[mask.repeat(sizes)]
    )
    sets = sets[is_candidate]
    num_shared = num_shared[is_candidate]
    prefix_lengths = prefix_lengths[is_candidate]

    orderings = [
        tokens,
        *(
            tokens[np.lexsort((splitmix64(tokens + salt), set_ids))]
            for salt in _order_salts(settings)
        ),
    ]
    starts = (np.cumsum(num_shared) - num_shared)[:, None] + len(tokens) * np.arange(
        settings.orders
    )
    prefix_lengths = prefix_lengths.repeat(settings.orders)
    prefixes = to_list_array(
        np.concatenate(orderings)[concat_ranges(starts.ravel(), prefix_lengths)],
        prefix_lengths,
    )
    yield pa.record_batch(
        {
            "node": sets["node"].copy(),
            "size": sets["size"].copy(),
            "tokens": to_list_array(tokens, num_shared),
            "prefixes": to_list_array(prefixes, np.full(len(sets), settings.orders)),
        }
    )


def _order_salts(settings: JoinSettings) -> np.ndarray:
    return splitmix64(np.arange(1, settings.orders)).view(np.int64)


def _similar(
    settings: JoinSettings, left: pa.RecordBatch, right: pa.RecordBatch
) -> np.ndarray:
    """Apply the size filter and each ordering's prefix filter, then verify the remaining candidate pairs."""
    left_sizes = left["size"].to_numpy().astype(np.int64)[:, None]
    right_sizes = right["size"].to_numpy()[None, :]
    candidates = np.minimum(left_sizes, right_sizes) >= settings.least_overlap(
        np.maximum(left_sizes, right_sizes)
    )
    for order in range(settings.orders):
        prefixes = (pc.list_element(side["prefixes"], order) for side in (left, right))
        candidates &= _count_overlaps(*prefixes, candidates) > 0
    overlaps = _count_overlaps(left["tokens"], right["tokens"], candidates)
    return candidates & (
        100 * overlaps >= settings.percent * (left_sizes + right_sizes - overlaps)
    )


def _count_overlaps(
    left: pa.ListArray, right: pa.ListArray, candidates: np.ndarray
) -> np.ndarray:
    """Count shared tokens per pair of sets by multiplying incidence matrices, skipping sets with no candidates."""
    overlaps = np.zeros(candidates.shape, np.int64)
    if not candidates.any():
        return overlaps
    sides = []
    for sets, has_candidate in (
        (left, candidates.any(axis=1)),
        (right, candidates.any(axis=0)),
    ):
        set_ids = sizes_to_segment_ids(sets.value_lengths().to_numpy())
        sides.append(
            (
                len(sets),
                set_ids[has_candidate[set_ids]],
                sets.flatten().to_numpy()[has_candidate[set_ids]],
            )
        )
    common = np.intersect1d(
        *(pd.unique(tokens) for _, _, tokens in sides), assume_unique=True
    )
    for start in range(0, len(common), _TOKENS_PER_PRODUCT):
        lhs, rhs = (
            _build_incidence_matrix(*side, common[start : start + _TOKENS_PER_PRODUCT])
            for side in sides
        )
        overlaps += (lhs @ rhs.T).astype(np.int64)
    return overlaps


def _build_incidence_matrix(
    num_sets: int, set_ids: np.ndarray, tokens: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    column_idx = np.searchsorted(columns, tokens).clip(max=len(columns) - 1)
    found = columns[column_idx] == tokens
    matrix = np.zeros((num_sets, len(columns)), np.float32)
    matrix[set_ids[found], column_idx[found]] = 1
    return matrix
