"""An interpolated modified Kneser-Ney language model with sharded n-gram counts.

Smoothing follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998). Each text is treated as one sentence. The vocabulary includes every training word, and
out-of-vocabulary words get only the uniform backoff probability left by unigram discounting.

An n-gram is a row of 64-bit word hashes, with the predicted word last. It is partitioned by its last context
word, which co-locates it with all the lower-order n-grams it is interpolated with, so scoring takes one join.
To limit skew, a frequent context word is salted across several shards by the preceding word, and its bigrams
are replicated to each of them. The most frequent words are broadcast and encoded as short IDs instead of
hashes, which saves disk space without changing any probability.

A shard holds unigram counts only for the words in its bigrams. That is enough to compute the ratio of an
n-gram's probability to the unigram probability of its last word, which cancels out for unseen bigrams. The
unigram probability itself is contributed by the next n-gram, where that word is the last context word.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm import frames
from fleetspark.llm.arrays import (
    rechunk_batches,
    splitmix64,
    sizes_to_segment_ids,
    concat_ranges,
    records,
)
from fleetspark.llm.exchange import (
    SHUFFLE_BLOCK_SCHEMA,
    Entries,
    ShuffleBlockCodec,
    repartition_by_shard,
)
from fleetspark.llm.frames import (
    broadcast_cached,
    scratch_steps,
    get_shuffle_partitions,
    store,
)
from fleetspark.llm.words import Words, commonest, count_words, distinct
from fleetspark.operators.keyed import union_by_name
from fleetspark.operators.parallel import estimated_bytes

# Token IDs used in place of word hashes. One boundary token marks both the start and the end of a text, so the
# first n-gram contributes the unigram probability of the end token. Lower-order n-grams are left-padded with zeros.
BOUNDARY, FIRST_WORD = 1, 2
# Exclusive upper bound for word IDs. In a shuffle block, this sentinel marks a word stored as a hash.
_HASHED_MARKER = 2**16 - 1

# Discounts for counts of 0, 1, 2 and 3+, used when there is too little text for a valid estimate.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

_SCORE_SUM_CODEC = ShuffleBlockCodec(
    np.dtype("<i8"),
    np.dtype([("tokens", "<u4"), ("repeats", "<u4"), ("surprise", "<f8")]),
)
_SUMMED_SCHEMA = f"{SHUFFLE_BLOCK_SCHEMA}, order int, tally array<long>"
# Stored bytes to score, per training word, that justify one model replica for extra parallelism.
_BYTES_PER_REPLICA = 64
# Limit peak memory: packing n-grams takes several times their size, and unpacking a shuffle block takes more
# than tokenizing the same amount of text.
_GRAMS_AT_ONCE = 1 << 17
_SHUFFLE_BLOCK_WEIGHT = 2


@dataclass(frozen=True)
class ModelSettings:
    """Training settings. ``shard_words`` is the target number of training words per shard."""

    order: int = 3
    shard_words: int = 1_000_000

    def __post_init__(self):
        if self.order < 2:
            raise ValueError("the order must be at least 2")


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model: materialized ``counts`` for all orders, and per-order counts of counts (1-4, 5+) in ``tallies``."""

    coder: Callable[[], "_Coder"]
    counts: DataFrame
    tallies: dict[int, list[int]]
    trained_words: int
    trained_texts: int
    shards: int
    layout: ShuffleBlockCodec
    gram_bytes: float

    @property
    def scoring_bulk(self) -> float:
        """The factor by which a typical training text's compressed n-grams grow when partitioned into shards."""
        return self.layout.bulk(
            self.trained_words / max(self.trained_texts, 1),
            self.shards,
            self.gram_bytes,
        )

    @property
    def unknown_perplexity(self) -> float:
        """The perplexity of an infinitely long text of out-of-vocabulary words."""
        return 1 / _uniform_backoff_prob(self.tallies)


def train(
    texts: DataFrame, settings: ModelSettings = ModelSettings()
) -> KneserNeyModel:
    """Train a model on the ``text`` column. Texts without words are skipped; an empty corpus gives a uniform model."""
    spark = texts.sparkSession
    with scratch_steps() as materialize:
        texts = store(texts.select(frames.text()))
        word_counts = store(count_words(texts, F.col("text")))
        total_words_df = word_counts.agg(F.zeroifnull(F.sum("count")))
        total_words, num_texts = total_words_df.select(
            "*", texts.agg(F.count("*")).scalar()
        ).first()
        shards = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(total_words / settings.shard_words),
        )
        top_words = commonest(word_counts, _HASHED_MARKER - FIRST_WORD)
        coder = broadcast_cached(
            spark, partial(_Coder, settings), top_words, total_words, shards
        )

        # Lower orders use continuation counts: the number of distinct words that precede each n-gram.
        tables, partial_counts = {}, texts.mapInArrow(
            partial(_count_ngrams, coder), SHUFFLE_BLOCK_SCHEMA
        )
        for order in range(settings.order, 0, -1):
            tables[order] = materialize(
                repartition_by_shard(partial_counts, shards).mapInArrow(
                    partial(_sum_counts, coder, order), _SUMMED_SCHEMA
                )
            )
            partial_counts = tables[order].mapInArrow(
                partial(_count_continuations, coder, order - 1), SHUFFLE_BLOCK_SCHEMA
            )

    counts = union_by_name(tables.values())
    agg_exprs = (
        F.sum(F.length("items")),
        *(F.sum(F.col("tally")[i]) for i in range(5)),
    )
    order_stats = dict.fromkeys(tables, [0] * len(agg_exprs))
    order_stats |= {
        order: row for order, *row in counts.groupBy("order").agg(*agg_exprs).collect()
    }
    tallies = {order: tally for order, (_, *tally) in order_stats.items()}
    codec = _Counts.of(settings.order)
    gram_bytes = order_stats[settings.order][0] / max(sum(tallies[settings.order]), 1)
    return KneserNeyModel(
        coder,
        counts.drop("order", "tally"),
        tallies,
        total_words,
        num_texts,
        shards,
        codec,
        gram_bytes,
    )


def compute_perplexities(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Return ``row_key``, ``perplexity`` and ``repetition`` for each distinct document that has words.

    The end of the text counts as a token, and ``repetition`` is the fraction of tokens equal to the previous one.
    Document n-gram counts are joined with the model by shard, and the partial sums are aggregated per document.
    """
    spark = docs.sparkSession
    shards = model.shards
    partitions = get_shuffle_partitions(docs.sparkSession)
    target_replicas = estimated_bytes(docs) // (
        _BYTES_PER_REPLICA * max(model.trained_words, 1)
    )
    replicas = max(1, min(target_replicas, partitions // shards))
    replica_shard = F.explode(
        F.sequence("shard", F.lit(shards * replicas - 1), F.lit(shards))
    )
    counts = model.counts.withColumn("shard", replica_shard).withColumn(
        "asks", F.lit(False)
    )
    queries = docs.select(frames.row_key(), frames.text()).mapInArrow(
        partial(_emit_ngram_queries, model.coder, replicas), SHUFFLE_BLOCK_SCHEMA
    )
    joined = repartition_by_shard(
        counts.unionByName(queries.withColumn("asks", F.lit(True))), shards * replicas
    )
    score_fn = partial(_score_shard, model.coder, model.tallies, partitions)
    partial_sums = joined.sortWithinPartitions("asks").mapInArrow(
        score_fn, SHUFFLE_BLOCK_SCHEMA
    )
    return repartition_by_shard(partial_sums, partitions).mapInArrow(
        _aggregate_scores, "row_key long, perplexity double, repetition double"
    )


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the number of n-grams with counts of 1 to 4."""
    if n1 and n2 and n3 and n4:
        base_discount = n1 / (n1 + 2 * n2)
        ratios = np.array([n2 / n1, n3 / n2, n4 / n3])
        discounts = np.array([1, 2, 3]) - np.array([2, 3, 4]) * base_discount * ratios
        if (discounts > 0).all():
            return np.array([0, *discounts])
    return np.array(FALLBACK_DISCOUNTS)


class _Counts(ShuffleBlockCodec):
    """Codec for n-gram counts, keyed by order in the model and by document key in scoring queries.

    Shuffle blocks are compressed. Word IDs and counts come first, split into byte planes, followed by
    the hashes of the words that have no ID.
    """

    @classmethod
    def of(cls, order: int) -> "_Counts":
        return cls(
            np.dtype("<i8"), np.dtype([("gram", "<u8", (order,)), ("count", "<u4")])
        )

    def pack(
        self,
        shards: np.ndarray,
        heads: np.ndarray,
        sizes: np.ndarray,
        items: np.ndarray,
    ) -> pa.RecordBatch:
        return self._recoded(super().pack(shards, heads, sizes, items), self._encode)

    def unpack(self, batches: Iterable[pa.RecordBatch]) -> Entries:
        return super().unpack(self._recoded(batch, self._decode) for batch in batches)

    def _encode(self, cell: bytes) -> bytes:
        items = np.frombuffer(cell, self.item)
        words = items["gram"].T.ravel()
        planes = (
            np.append(np.minimum(words, _HASHED_MARKER).astype("<u4"), items["count"])
            .view(np.uint8)
            .reshape(-1, 4)
            .T
        )
        parts = [
            zstandard.compress(part.tobytes(), 1)
            for part in (*planes, words[words >= _HASHED_MARKER])
        ]
        return len(items).to_bytes(4, "little") + b"".join(parts)

    def _decode(self, cell: bytes) -> bytes:
        shape = self.item["gram"].shape[0] + 1, int.from_bytes(cell[:4], "little")
        data = (
            zstandard.ZstdDecompressor()
            .stream_reader(cell[4:], read_across_frames=True)
            .read()
        )
        planes = np.frombuffer(data, np.uint8, 4 * math.prod(shape)).reshape(4, -1)
        columns = np.stack(planes, axis=1).view("<u4").reshape(shape)
        words = columns[:-1].astype(np.uint64)
        words[words == _HASHED_MARKER] = np.frombuffer(data[planes.nbytes :], "<u8")
        return records(self.item, gram=words.T, count=columns[-1]).tobytes()

    @staticmethod
    def _recoded(
        blocks: pa.RecordBatch, transform: Callable[[bytes], bytes]
    ) -> pa.RecordBatch:
        items = pa.array(
            [transform(cell.as_py()) for cell in blocks["items"]], pa.binary()
        )
        return blocks.set_column(blocks.schema.get_field_index("items"), "items", items)


class _Coder:
    """Encodes texts as n-grams and assigns each n-gram to a shard."""

    def __init__(
        self,
        settings: ModelSettings,
        top_words: dict[str, int],
        total: int,
        shards: int,
    ):
        self.settings = settings
        self.shards = shards
        self.layout = _Counts.of(settings.order)
        self._numbered = pd.Index(Words.of(pa.array([" ".join(top_words)])).hashes())
        counts = np.array([*[0] * FIRST_WORD, *top_words.values(), 0])
        # Salt frequent words so that no word accounts for more than about a quarter of a shard's n-grams.
        self._spreads = (
            np.ceil(4 * shards * counts / max(total, 1))
            .clip(1, shards)
            .astype(np.uint64)
        )

    def grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text indices and the n-grams ending at each word and at each end-of-text token."""
        words = Words.of(texts)
        hashes = words.hashes()
        sizes = words.sizes
        order = self.settings.order
        vocab_indices = self._numbered.get_indexer(hashes)
        token_ids = np.where(
            vocab_indices < 0, hashes, (vocab_indices + FIRST_WORD).astype(np.uint64)
        )

        offsets = words.bounds[:-1] + order * np.arange(len(sizes))
        padded = np.full(len(hashes) + order * len(sizes), BOUNDARY, np.uint64)
        padded[concat_ranges(offsets + order - 1, sizes)] = token_ids
        token_counts = sizes + (sizes > 0)
        return (
            sizes_to_segment_ids(token_counts),
            sliding_window_view(padded, order)[concat_ranges(offsets, token_counts)],
        )

    def spread(self, words: np.ndarray) -> np.ndarray:
        return self._spreads[np.minimum(words, len(self._spreads) - 1)]

    def shard_of(self, ngrams: np.ndarray) -> np.ndarray:
        context_words = ngrams[:, -2].copy()
        salts = ngrams[:, -3] % self.spread(context_words) if ngrams.shape[1] > 2 else 0
        return (splitmix64(context_words) + salts) % self.shards

    def items(self, ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        items = np.zeros(len(ngrams), self.layout.item)
        items["gram"][:, -ngrams.shape[1] :], items["count"] = ngrams, counts.clip(
            max=np.iinfo(np.uint32).max
        )
        return items

    def parcels(
        self, order: int, shards: np.ndarray, ngrams: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        return self.layout.deal(
            shards,
            np.zeros(len(ngrams), int),
            np.array([order]),
            self.items(ngrams, counts),
        )

    def copies_of_bigrams(
        self, ngrams: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Replicate bigram counts to every shard that their context word is salted across."""
        replicas = self.spread(ngrams[:, -2]).astype(np.int64)
        salts = concat_ranges(np.zeros(len(ngrams), np.int64), replicas).astype(
            np.uint64
        )
        shards = (splitmix64(ngrams[:, -2]).repeat(replicas) + salts) % self.shards
        return self.parcels(
            2, shards, ngrams.repeat(replicas, axis=0), counts.repeat(replicas)
        )


class _UnigramTable:
    """One shard's unigrams, interpolated with a uniform distribution over all words plus the end and unknown tokens."""

    def __init__(self, items: np.ndarray, tallies: dict[int, list[int]]):
        counts = items["count"]
        total = max(sum(tallies[2]), 1)
        discounts = estimate_discounts(*tallies[1][:4])
        discounted_probs = np.append(
            (counts - discounts.take(counts, mode="clip")) / total, 0.0
        )
        self._words = pd.Index(items["gram"][:, -1].copy())
        self._probabilities = discounted_probs + _uniform_backoff_prob(tallies)

    def probabilities(self, words: np.ndarray) -> np.ndarray:
        return self._probabilities[self._words.get_indexer(words)]


class _NgramTable:
    """Discounted n-gram probabilities and per-context backoff weights for one order of one shard."""

    def __init__(self, order: int, items: np.ndarray, discounts: np.ndarray):
        ngrams = items["gram"][:, -order:]
        counts = items["count"]
        codes, contexts = pd.factorize(_keys(ngrams[:, :-1]))
        totals = np.bincount(codes, counts)
        ngram_discounts = discounts.take(counts, mode="clip")
        self._order = order
        self._grams = pd.Index(_keys(ngrams))
        self._contexts = pd.Index(contexts)
        # The appended values are defaults for unseen n-grams and contexts, whose lookup index is -1.
        self._shares = np.append((counts - ngram_discounts) / totals[codes], 0.0)
        self._leftovers = np.append(np.bincount(codes, ngram_discounts) / totals, 1.0)

    def interpolate(self, ngrams: np.ndarray, below: np.ndarray) -> np.ndarray:
        ngrams = ngrams[:, -self._order :]
        backoff_weights = self._leftovers[
            self._contexts.get_indexer(_keys(ngrams[:, :-1]))
        ]
        return (
            self._shares[self._grams.get_indexer(_keys(ngrams))]
            + backoff_weights * below
        )


def _uniform_backoff_prob(tallies: dict[int, list[int]]) -> float:
    """Return each token's share of the discounted unigram mass. Unigram counts sum to the number of distinct bigrams."""
    total_discount = (
        estimate_discounts(*tallies[1][:4]).take(range(1, 6), mode="clip") @ tallies[1]
    )
    return (
        float(total_discount / sum(tallies[2]) / (sum(tallies[1]) + 1))
        if total_discount
        else 1 / 2
    )


def _keys(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each n-gram."""
    keys = ngrams[:, 0].copy()
    for words in ngrams.T[1:]:
        keys = splitmix64(keys) + words
    return keys


def _aggregate_ngrams(
    ngrams: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams with their summed ``counts``, or their frequencies if ``counts`` is omitted."""
    _, unique_indices, codes = distinct(_keys(ngrams))
    return ngrams[unique_indices], np.bincount(codes, counts).astype(np.int64)


def _count_ngrams(
    coder: Callable[[], _Coder], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in rechunk_batches(batches, "text"):
        ngrams, counts = _aggregate_ngrams(coder().grams(chunk["text"])[1])
        yield coder().parcels(
            coder().settings.order, coder().shard_of(ngrams), ngrams, counts
        )


def _count_continuations(
    coder: Callable[[], _Coder], order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the suffixes of the stored n-grams of the next higher order, without counting bigram replicas.

    Each unigram is prefixed with the ID of every shard that has it in a bigram, so its total can be routed back there.
    """
    for chunk in rechunk_batches(batches, "items", _SHUFFLE_BLOCK_WEIGHT):
        _, sizes, items = coder().layout.unpack([chunk])
        ngrams, shards = items["gram"], chunk["shard"].to_numpy().astype(
            np.uint64
        ).repeat(sizes)
        if order > 1:
            suffixes, counts = _aggregate_ngrams(ngrams[:, -order:])
            yield coder().parcels(order, coder().shard_of(suffixes), suffixes, counts)
        else:
            shard_word_pairs = np.concatenate(
                [
                    np.column_stack([shards, ngrams[:, position]])
                    for position in (-1, -2)
                ]
            )
            shard_word_pairs, counts = _aggregate_ngrams(
                shard_word_pairs,
                np.append(coder().shard_of(ngrams) == shards, np.zeros(len(ngrams))),
            )
            yield coder().parcels(
                order,
                shard_word_pairs[:, -1] % coder().shards,
                shard_word_pairs,
                counts,
            )


def _sum_counts(
    coder: Callable[[], _Coder], order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate a shard's counts for the scoring join. The first row holds the counts of counts (1-4, 5+)."""
    _, _, items = coder().layout.unpack(batches)
    if not len(items):
        return
    ngrams, counts = _aggregate_ngrams(items["gram"], items["count"])
    del items
    # Sort by context, since runs of equal contexts compress very well.
    sort_indices = np.lexsort(ngrams.T[:-1])
    ngrams = ngrams[sort_indices]
    counts = counts[sort_indices]
    totals = counts
    if order == 1:
        _, _, codes = distinct(ngrams[:, -1])
        totals = np.bincount(codes, counts).astype(np.int64)
        counts = totals[codes]
    tally = np.bincount(totals.clip(max=5), minlength=6)[1:].tolist()
    zero_tally = [0] * 5
    split_points = range(_GRAMS_AT_ONCE, len(ngrams), _GRAMS_AT_ONCE)
    for chunk_ngrams, chunk_counts in zip(
        np.split(ngrams, split_points), np.split(counts, split_points)
    ):
        if order == 1:
            blocks = coder().parcels(
                order, chunk_ngrams[:, -2], chunk_ngrams[:, -1:], chunk_counts
            )
        elif order == 2:
            blocks = coder().copies_of_bigrams(chunk_ngrams, chunk_counts)
        else:
            blocks = coder().parcels(
                order, coder().shard_of(chunk_ngrams), chunk_ngrams, chunk_counts
            )
        tallies = [tally] + [zero_tally] * (len(blocks) - 1)
        tally = zero_tally
        orders = pa.array([order] * len(blocks), pa.int32())
        yield blocks.append_column("order", orders).append_column(
            "tally", pa.array(tallies)
        )


def _emit_ngram_queries(
    coder: Callable[[], _Coder], copies: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in rechunk_batches(batches, "text"):
        keys = chunk["row_key"].to_numpy()
        doc_indices, ngrams = coder().grams(chunk["text"])
        _, unique_indices, codes = distinct(
            splitmix64(_keys(ngrams)) + doc_indices.astype(np.uint64)
        )
        doc_indices = doc_indices[unique_indices]
        ngrams = ngrams[unique_indices]
        shards = (
            coder().shard_of(ngrams)
            + (splitmix64(keys) % copies * coder().shards)[doc_indices]
        )
        yield coder().layout.deal(
            shards, doc_indices, keys, coder().items(ngrams, np.bincount(codes))
        )


def _score_shard(
    coder: Callable[[], _Coder],
    tallies: dict[int, list[int]],
    partitions: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Load the shard's model counts, which must come first, then stream and score the document n-grams."""
    model_batches, ngram_tables = [], []
    for chunk in rechunk_batches(batches, "items", _SHUFFLE_BLOCK_WEIGHT):
        num_model_rows = chunk["asks"].false_count
        if num_model_rows:
            model_batches.append(chunk.slice(0, num_model_rows))
        if num_model_rows == len(chunk):
            continue
        if not ngram_tables:
            orders, sizes, items = coder().layout.unpack(model_batches)
            model_batches.clear()
            unigrams = _UnigramTable(
                items.compress(np.repeat(orders == 1, sizes)), tallies
            )
            for order in range(2, coder().settings.order + 1):
                discounts = estimate_discounts(*tallies[order][:4])
                ngram_tables.append(
                    _NgramTable(
                        order,
                        items.compress(np.repeat(orders == order, sizes)),
                        discounts,
                    )
                )
        keys, sizes, items = coder().layout.unpack([chunk.slice(num_model_rows)])
        ngrams, counts, doc_indices = (
            np.asfortranarray(items["gram"]),
            items["count"],
            sizes_to_segment_ids(sizes),
        )
        probs = unigram_probs = unigrams.probabilities(ngrams[:, -1])
        for table in ngram_tables:
            probs = table.interpolate(ngrams, probs)
        surprisal = counts * -np.log(
            probs / unigram_probs * unigrams.probabilities(ngrams[:, -2])
        )
        metrics = {
            "tokens": counts,
            "repeats": counts * (ngrams[:, -1] == ngrams[:, -2]),
            "surprise": surprisal,
        }
        sums = records(
            _SCORE_SUM_CODEC.item,
            **{
                name: np.bincount(doc_indices, values)
                for name, values in metrics.items()
            },
        )
        yield _SCORE_SUM_CODEC.deal(keys % partitions, np.arange(len(keys)), keys, sums)


def _aggregate_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, sizes, sums = _SCORE_SUM_CODEC.unpack(batches)
    codes, doc_keys = pd.factorize(keys.repeat(sizes))
    tokens, repeats, surprisal = (
        np.bincount(codes, sums[name]) for name in _SCORE_SUM_CODEC.item.names
    )
    scores = {"perplexity": np.exp(surprisal / tokens), "repetition": repeats / tokens}
    yield pa.record_batch({"row_key": doc_keys} | scores)
