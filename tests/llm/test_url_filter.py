"""Test optimal URL segmentation, rule precedence and classification of held-out hosts."""

import math
import random
import re
from collections import Counter
from functools import cache
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql import functions as F

from fleetspark.llm import queries, url_filter
from fleetspark.llm.url_filter import Segmenter
from tests.llm.corpora import make_pages_df

SPAM_WORDS = "casino pills cheap win free bonus lucky".split()
BENIGN_WORDS = "garden library science city news school recipe".split()
NEUTRAL_WORDS = "best online my the world".split()
WORD_COUNTS = dict.fromkeys(
    [*SPAM_WORDS, *BENIGN_WORDS, *NEUTRAL_WORDS, "example", "com", "www"], 50
)


def test_viterbi_finds_most_likely_segmentation():
    rng = random.Random(1)
    counts = {
        "".join(rng.choices("abc", k=rng.randint(1, 4))): rng.randint(1, 99)
        for _ in range(25)
    }
    segmenter = Segmenter(counts)
    for letters in ("".join(rng.choices("abcd", k=9)) for _ in range(30)):
        candidate_splits = (
            boundaries
            for count in range(9)
            for boundaries in combinations(range(1, 9), count)
        )
        min_cost = min(
            sum(segmenter.cost(letters[a:b]) for a, b in pairwise((0, *boundaries, 9)))
            for boundaries in candidate_splits
        )
        words = segmenter.split(letters)
        assert "".join(words) == letters and sum(
            map(segmenter.cost, words)
        ) == pytest.approx(min_cost)
    assert (
        Segmenter(WORD_COUNTS).tokens("mycheappills24.com", "/Free%20xqz")
        == "my cheap pills com free xqz".split()
    )


def test_classifies_held_out_hosts_by_tokens(session):
    hosts = [
        (vocabulary is SPAM_WORDS, "".join(parts))
        for vocabulary in (SPAM_WORDS, BENIGN_WORDS)
        for parts in product(NEUTRAL_WORDS, vocabulary, vocabulary)
    ]
    random.Random(2).shuffle(hosts)
    rows = [
        (2 * i + is_spam, f"https://www.{name}.example.com/{i}")
        for i, (is_spam, name) in enumerate(hosts)
    ]
    segmented_df = url_filter.segment_urls(make_pages_df(session, rows), WORD_COUNTS)
    model = url_filter.train(
        segmented_df.filter("page_id < 300"), F.col("page_id") % 2 == 1
    )
    predictions = url_filter.judge(
        segmented_df.filter("page_id >= 300"), model, {}
    ).collect()
    assert len(predictions) == 340 and all(
        (row.verdict == "block") == row.page_id % 2 for row in predictions
    )


def test_applies_longest_matching_rule_and_falls_back_to_model(session, tmp_path):
    expected = {
        "https://WWW.Example.COM/en/a?x=/y#z": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://casino.example.com/de/": (
            "casino.example.com",
            "/de/",
            "com/",
            "allow",
        ),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "x://a.example.net/fr/b://c/\n": (
            "a.example.net",
            "/fr/b://c/\n",
            "net/fr/",
            "block",
        ),
        "http://É.example.net:80/fr/": ("É.example.net:80", "/fr/", None, "allow"),
        "http://luckycasino.example.org/": (
            "luckycasino.example.org",
            "/",
            None,
            "block",
        ),
        "http://example.org/"
        + "garden" * 5000: ("example.org", "/" + "garden" * 5000, None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    html = f"<p class=casino>{' '.join(WORD_COUNTS.keys() - {'casino', 'pills'})}</p>"
    rows = [
        (page_id, url, "Casino" if page_id == 8 else html if page_id % 2 else None)
        for page_id, url in enumerate(expected)
    ]
    make_pages_df(session, [*rows, rows[0], (None, None, html)]).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    actual = queries.url_verdicts(session, str(tmp_path)).orderBy("page_id").collect()
    verdicts = list(expected.values())
    assert [tuple(row)[1:5] for row in actual] == [verdicts[-1], verdicts[0], *verdicts]


def reference_verdicts(rows):
    """Yield expected verdicts using in-memory parsing, rules, Viterbi and naive Bayes. Pages must have no markup."""
    corpus_counts = Counter(word for *_, text in rows for word in (text or "").split())
    counts = dict.fromkeys(url_filter.UNWANTED_WORDS, 1) | {
        word: count for word, count in corpus_counts.items() if count > 1
    }
    total = sum(counts.values()) + 10

    def likelihood(words):
        return math.prod(counts.get(word, 0.1 ** len(word)) / total for word in words)

    @cache
    def split(letters):
        candidates = (
            (letters[:size], *split(letters[size:]))
            for size in range(1, len(letters) + 1)
        )
        return max(candidates, key=likelihood, default=())

    url_parts = [re.search(r"://([^/?#]*)([^?#]*)", url).groups() for _, url, _ in rows]
    letter_runs = [
        re.findall("[a-z]+", f"{host}/{path}".lower()) for host, path in url_parts
    ]
    tokens = [
        tuple(dict.fromkeys(word for run in url_runs for word in split(run)))
        for url_runs in letter_runs
    ]
    labels = [
        text and not set(text.split()).isdisjoint(url_filter.UNWANTED_WORDS)
        for *_, text in rows
    ]
    examples = {example for example in zip(tokens, labels) if example[1] is not None}
    spam_counts, benign_counts = (
        Counter(
            word
            for url_tokens, label in examples
            if label == is_spam
            for word in url_tokens
        )
        for is_spam in (True, False)
    )
    vocabulary = spam_counts + benign_counts
    class_sizes = Counter(label for _, label in examples)
    for (page_id, *_), (host, path), url_tokens in zip(rows, url_parts, tokens):
        known_tokens = [word for word in url_tokens if word in vocabulary]
        token_probs = [
            [
                (token_counts[word] + 0.1)
                / (token_counts.total() + 0.1 * len(vocabulary))
                for word in known_tokens
            ]
            for token_counts in (spam_counts, benign_counts)
        ]
        log_odds = math.log(
            class_sizes[True]
            * math.prod(token_probs[0])
            / (class_sizes[False] * math.prod(token_probs[1]))
        )
        rules = (rule.partition("/") for rule in queries.URL_RULES)
        matching_rules = [
            f"{domain}/{prefix}"
            for domain, _, prefix in rules
            if f".{host.lower()}".endswith(f".{domain}")
            and path.startswith(f"/{prefix}")
        ]
        rule = max(matching_rules, key=len, default=None)
        verdict = queries.URL_RULES.get(rule, "block" if log_odds > 0 else "allow")
        yield page_id, host.lower(), path, rule, verdict, pytest.approx(log_odds)


def test_query_matches_reference_and_blocks_unseen_hosts_without_blocklisted_words(
    session, tmp_path
):
    rng, rows = random.Random(3), []
    hosts = [
        (vocabulary, "".join(parts))
        for vocabulary in (SPAM_WORDS, BENIGN_WORDS)
        for parts in product(NEUTRAL_WORDS, vocabulary, vocabulary)
    ]
    rng.shuffle(hosts)
    for page_id, (vocabulary, name) in enumerate(hosts):
        domain = rng.choice(["org", "ORG", "net", "com", "example.com"])
        url = f"http://{rng.choice(['', 'www.'])}{name}.{domain}{rng.choice(['', '/', '/en/', '/fr/x?y', '#/es/'])}"
        rows.append(
            (
                page_id,
                url,
                (
                    " ".join(rng.choices(vocabulary + NEUTRAL_WORDS, k=60))
                    if page_id < 300
                    else None
                ),
            )
        )
    make_pages_df(session, rows).write.parquet(str(tmp_path / "pages.parquet"))
    actual = (
        queries.url_verdicts(session, str(tmp_path))
        .drop("words")
        .orderBy("page_id")
        .collect()
    )
    assert actual == list(reference_verdicts(rows))

    held_out = [
        (vocabulary is SPAM_WORDS, row.log_odds > 0, name)
        for (vocabulary, name), row in zip(hosts[300:], actual[300:])
    ]
    assert all(is_spam == is_blocked for is_spam, is_blocked, _ in held_out)
    assert (
        sum(
            is_blocked and not re.search("casino|pills", name)
            for _, is_blocked, name in held_out
        )
        > 40
    )


def test_finds_long_word_at_end_of_long_random_url(session):
    noise = "".join(random.Random(4).choices("bcdfghjklm", k=100_000))
    word = "donaudampfschifffahrtsgesellschaft"
    segmented_df = url_filter.segment_urls(
        make_pages_df(session, [(1, f"x://{noise}{word}")]), {word: 2}
    )
    assert segmented_df.first().tokens == [noise, word]


def test_segments_host_using_rare_words_from_large_vocabulary(session):
    common_text = " ".join(map("".join, product("bcdfghjklmnpqrstvw", repeat=4)))
    pages_df = make_pages_df(
        session,
        [
            (
                1,
                "http://quokkaoasis.example/",
                f"{common_text} " * 3 + "quokka oasis example " * 2,
            )
        ],
    )
    segmented_df = url_filter.segment_urls(pages_df, url_filter.learn_words(pages_df))
    assert segmented_df.first().tokens == ["quokka", "oasis", "example"]


def test_large_vocabulary_retains_rarest_token_weight(session):
    common_tokens = F.transform(
        F.sequence(F.col("id") * 1000, F.col("id") * 1000 + 999),
        lambda x: x.cast("string"),
    )
    is_spam = F.col("id") >= 501
    tokens = (
        F.when(F.col("id") == 501, F.lit(["rarest"]))
        .otherwise(common_tokens)
        .alias("tokens")
    )
    segmented_df = session.range(1002).select(
        "id", F.lit("").alias("host"), F.lit("").alias("path"), tokens
    )
    prediction = url_filter.judge(
        segmented_df.filter("id = 501"), url_filter.train(segmented_df, is_spam), {}
    ).first()
    assert prediction.verdict == "block" and prediction.log_odds == pytest.approx(
        math.log(11 * 601_100.1 / 600_101.1)
    )


def test_query_returns_no_rows_for_empty_input(session, tmp_path):
    make_pages_df(session, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.url_verdicts(session, str(tmp_path)).isEmpty()
