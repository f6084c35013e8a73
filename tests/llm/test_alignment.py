"""Check alignments against a reference that encodes whole texts with each tokenizer and compares byte offsets."""

import hashlib
import random
import re
from collections import Counter
from dataclasses import replace
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetspark.llm import alignment, queries
from fleetspark.llm.token_pairs import PairEncoder, TokenizerPair
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_words
from tests.support import get_sample_folder

SENTENCEPIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x0c\x1c\x7f\0.,;:!?)\"'-1",
    "  ",
    "\n\n",
    "\r\n",
    "'s",
    "'ll",
    "a",
    "The",
    "2024",
    "();",
]
EDGE_CASE_FRAGMENTS += [
    "é",
    "à",
    "ш",
    "語",
    "😀",
    "\x85",
    "\xa0",
    "\N{EM SPACE}",
    "\N{PARAGRAPH SEPARATOR}",
    "ing",
]
EDGE_CASE_FRAGMENTS += [
    "<|endoftext|>",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "\N{REPLACEMENT CHARACTER}",
    " " * 17,
]


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair.bytes_and_pieces()


@pytest.fixture(scope="module")
def plain_tokens(pair):
    """Return a function that maps a text to its token IDs and end byte offsets for each tokenizer."""
    tokenizer_a = Tokenizer.from_file(pair.byte_level)
    tokenizer_b = SentencePieceProcessor(model_file=pair.sentence_piece)
    tokenizer_a.encode_special_tokens = True

    def piece_to_bytes(piece):
        byte_match = re.fullmatch("<0x(..)>", piece)
        return (
            bytes.fromhex(byte_match[1])
            if byte_match
            else piece.replace(SENTENCEPIECE_SPACE, " ").encode()
        )

    def tokenize(text):
        b_ids = tokenizer_b.encode(text or "")
        pieces = [
            piece_to_bytes(tokenizer_b.id_to_piece(token_id)) for token_id in b_ids
        ]
        if b"".join(pieces) != f" {text}".encode():
            return ([], []), ([], [])
        encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        return (encoded.ids, list(accumulate(map(len, encoded.tokens)))), (
            b_ids,
            list(accumulate(map(len, pieces))),
        )

    return tokenize


def reference_alignment(rows, plain_tokens):
    """Yield each row's ID, its token, group, link and best-link counts, summed link frequency and serialized groups."""
    doc_groups = []
    for _, text in rows:
        encodings = plain_tokens(text)
        shared_ends = set(encodings[0][1]) & set(encodings[1][1])
        boundaries = [
            [0, *(i for i, end in enumerate(ends, 1) if end in shared_ends)]
            for _, ends in encodings
        ]
        spans = [
            [ids[start:end] for start, end in pairwise(bounds)]
            for (ids, _), bounds in zip(encodings, boundaries)
        ]
        doc_groups.append(list(zip(*spans)))
    counts = Counter((a[-1], b[-1]) for groups in doc_groups for a, b in groups)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for (doc_id, _), groups in zip(rows, doc_groups):
        links = [(a[-1], b[-1]) for a, b in groups]
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        n_best = sum(counts[link] == max_counts[link[1]] for link in links)
        count_sum = sum(map(counts.get, links))
        serialized_groups = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        yield doc_id, *token_counts, len(groups), len(
            links
        ), n_best, count_sum, serialized_groups


def generate_edge_case_texts(count):
    rng = random.Random(count)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 12)))
        for _ in range(count)
    ]


def test_per_word_encoding_matches_whole_text_encoding(pair, plain_tokens):
    encoder = PairEncoder(
        pair,
        Path(pair.byte_level).read_text("utf-8"),
        Path(pair.sentence_piece).read_bytes(),
    )
    texts = generate_edge_case_texts(20_000)
    for actual, expected in zip(
        encoder.encode(pa.array(texts)), zip(*map(plain_tokens, texts))
    ):
        assert actual.sizes.tolist() == [len(ids) for ids, _ in expected]
        assert actual.ids.tolist() == [
            token_id for ids, _ in expected for token_id in ids
        ]


@pytest.mark.parametrize("options", [{}, {"by_word": False, "id_bytes": 4}])
def test_groups_and_link_counts_match_reference(session, pair, plain_tokens, options):
    rng = random.Random(0)
    pair = replace(pair, **options)
    texts = [
        *generate_edge_case_texts(200),
        *(" ".join(generate_words(rng, length)) for length in (5, 300, 30_000)),
    ]
    rows = [
        *enumerate(texts),
        (7, texts[7]),
        (8, f"not spelled{SENTENCEPIECE_SPACE}by B"),
        *EDGE_CASE_TEXTS,
    ]
    aligned_df = alignment.align(make_documents_df(session, rows), pair)
    result_df = alignment.describe_alignments(
        aligned_df, alignment.count_token_links(aligned_df, pair), pair
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        reference_alignment(rows, plain_tokens)
    )


def test_scores_links_against_another_corpus_and_explodes_groups(
    session, pair, plain_tokens
):
    aligned_df = alignment.align(
        make_documents_df(session, [(1, "the fleetspark"), (2, None)]), pair
    )
    counts = alignment.count_token_links(
        alignment.align(make_documents_df(session, [(3, "the the the")]), pair), pair
    )
    summary_df = alignment.describe_alignments(aligned_df, counts, pair)
    assert sorted(summary_df.select("doc_id", "n_best", "count_sum").collect()) == [
        (1, 1, 3),
        (2, 0, 0),
    ]
    groups = alignment.explode_groups(summary_df).orderBy("position").collect()
    for column, (ids, _) in zip(("a_ids", "b_ids"), plain_tokens("the fleetspark")):
        assert [token_id for group in groups for token_id in group[column]] == ids


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_tokens_returns_zero_counts(session, pair, rows):
    aligned_df = alignment.align(make_documents_df(session, rows), pair)
    result_df = alignment.describe_alignments(
        aligned_df, alignment.count_token_links(aligned_df, pair), pair
    )
    assert sorted(result_df.collect()) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows
    ]


def test_alignment_query_returns_sha256_of_groups(spark, plain_tokens):
    folder = str(get_sample_folder("sf0.001"))
    rows = queries.read(spark, folder, "documents").select("doc_id", "text").collect()
    expected = [
        (*fields, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *fields, groups in reference_alignment(rows, plain_tokens)
    ]
    assert sorted(
        map(tuple, queries.tokenizer_alignment(spark, folder).collect())
    ) == sorted(expected)
