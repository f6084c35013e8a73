"""Queries that run each corpus operator with its production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding). Where an operator's output is large, the query
returns counts and digests instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm import (
    alignment,
    bit_codes,
    mixing,
    quality,
    secret_scan,
    url_filter,
)
from fleetspark.llm.frames import store
from fleetspark.llm.jaccard import JoinSettings, similar_documents
from fleetspark.llm.lattice import near_duplicate_vectors
from fleetspark.llm.packing import pack
from fleetspark.llm.suffix_arrays import remove_repeated_bytes
from fleetspark.llm.suffix_trees import remove_repeated_passages
from fleetspark.llm.token_pairs import TokenizerPair
from fleetspark.llm.tokens import Vocabulary, checksum, tokenize_and_split
from fleetspark.llm.url_filter import ALLOW, BLOCK
from fleetspark.llm.warc import Archive, resolve_revisits
from fleetspark.llm.words import normalize_whitespace
from fleetspark.session import create_scratch_dir

SEQUENCE_TOKENS = 4096
MAX_PADDING = 0.01
SOURCE_WEIGHTS = (1, 2, 3)
QUERY_ID_INTERVAL = 20
URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of the trusted documents, its language cutoff and keep flag."""
    trusted = quality.get_trusted_ids(read(spark, data_dir, "labels"))
    return quality.classify(read(spark, data_dir, "documents"), trusted).drop(
        "row_key", "trusted"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in an earlier document, returning word counts and a digest of the remaining text."""
    digest = F.sha2(normalize_whitespace(F.col("text")), 256).alias("kept_sha256")
    return remove_repeated_passages(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", digest
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the training sequences, with a checksum of its token ids."""
    vocabulary = Vocabulary.word_bpe()
    chunks = tokenize_and_split(
        read(spark, data_dir, "documents"), vocabulary, SEQUENCE_TOKENS
    )
    packed = pack(chunks, SEQUENCE_TOKENS, max_padding=MAX_PADDING)
    digest = checksum(F.col("ids"), vocabulary).alias("ids_crc32")
    return packed.select(
        "doc_id", "start", "length", digest, "doc_tokens", "sequence_id", "offset"
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links at a cosine similarity of 0.95 or more, its cluster, and whether it is kept."""
    return near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in a scratch directory, then read back and summarize each record."""
    archive = Archive(spark, create_scratch_dir(spark, "archive"))
    archive.write(read(spark, data_dir, "pages"))
    records = (
        archive.scan()
        .withColumn("payload_bytes", F.length("payload").cast("long"))
        .drop("payload", "url")
    )
    resolved = resolve_revisits(store(records), "payload_bytes", "payload_digest")
    refers_to = F.col("original_page_id").alias("refers_to")
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to allow each page's URL. The model learns which URLs lead to text with unwanted keywords."""
    pages = read(spark, data_dir, "pages")
    segmented = url_filter.segment_urls(
        pages, url_filter.learn_words(pages), url_filter.mentions_keywords()
    )
    classified = url_filter.judge(
        segmented, url_filter.train(segmented, F.col("unwanted")), URL_RULES
    )
    words = F.array_join("tokens", " ").alias("words")
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_odds", words
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per base pattern, a digest of those matches, and the spans of all findings."""
    docs = read(spark, data_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings,
                lambda finding: F.concat_ws(
                    ":", finding.kind, finding.start, finding.end
                ),
            ),
            ",",
        )

    return secret_scan.scan(docs, secret_scan.learn_dictionary(docs)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.BASE_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.BASE_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
        F.array_max("findings.bits").alias("max_guess_bits"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled from each document for a corpus-sized mix with at most three epochs per source."""
    docs = read(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS), exact=True
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def shingle_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at a Jaccard similarity threshold of 0.9 over 3-word shingles."""
    settings = JoinSettings(words=3, percent=90, count_links=False)
    return similar_documents(read(spark, data_dir, "documents"), settings).select(
        "doc_id", "n_shingles", "component_id"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 embeddings by inner product for every 20th vector id."""
    vectors = read(spark, data_dir, "embeddings")
    return bit_codes.search(
        bit_codes.build_index(vectors),
        vectors.filter(F.col("vec_id") % QUERY_ID_INTERVAL == 0),
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizers per document, returning token and link frequency statistics and a digest of the groups."""
    tokenizers = TokenizerPair.bytes_and_pieces()
    aligned = alignment.align(read(spark, data_dir, "documents"), tokenizers)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    summary = alignment.describe_alignments(
        aligned, alignment.count_token_links(aligned, tokenizers), tokenizers
    )
    return summary.withColumn("groups_sha256", digest).drop("groups")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in an earlier document, returning byte counts and a digest of the remainder."""
    num_spans = F.size("removed").cast("long").alias("n_spans")
    digest = F.sha2("kept", 256).alias("kept_sha256")
    return remove_repeated_bytes(read(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", num_spans, digest
    )
