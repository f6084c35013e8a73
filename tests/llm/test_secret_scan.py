"""Test minimum guess costs, secret detection and redaction. All credentials in this file are fake."""

import hashlib
import random
import re
import string
from collections import Counter
from functools import cache
from itertools import product

import pytest
from pyspark.sql import functions as F

from fleetspark.llm import queries
from fleetspark.llm.guesses import GuessModel, character_bits
from fleetspark.llm.secret_scan import find_secrets, learn_dictionary, redact, scan
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df

MODEL = GuessModel(["the", "horse", "battery"])


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("P@ssw0rd1987", ["word", "date"]),
        ("horse31.12.1999", ["word", "date"]),
        ("xk7xk7xk7xk7", ["repeat"]),
        ("qwertyhnBattery", ["keyboard walk", "word"]),
        ("jx9Qzlmnopq", ["brute force", "sequence"]),
        ("", []),
    ],
)
def test_detects_each_pattern_kind(value, kinds):
    assert [segment.kind for segment in MODEL.segment(value)] == kinds


def test_segmentation_minimizes_guess_cost():
    rng = random.Random(1)
    parts = [
        "horse",
        "Admin",
        "2001",
        "asdf",
        "aaaa",
        "x",
        "7",
        "#",
        "abc",
        "é",
        "1/2/99",
        "the",
    ]
    for value in ("".join(rng.choices(parts, k=5)) for _ in range(60)):
        patterns = list(MODEL.patterns(value))

        @cache
        def compute_min_cost(start):
            brute_force_steps = [
                (end, sum(map(character_bits, value[start:end])))
                for end in range(start + 1, len(value) + 1)
            ]
            steps = brute_force_steps + [
                (match.end, match.bits) for match in patterns if match.start == start
            ]
            return min(
                (bits + 2 + compute_min_cost(end) for end, bits in steps), default=0
            )

        assert MODEL.bits(value) == pytest.approx(compute_min_cost(0) - 2)


def test_finds_repeats_of_any_period():
    rng = random.Random(4)
    for value in (
        "".join(rng.choices(["a", "b", "ab", "aab" * 3], k=rng.randint(1, 14)))
        for _ in range(300)
    ):
        expected = set()
        for period in range(1, len(value) // 2 + 1):
            for run in re.finditer(
                f"1{{{period},}}",
                "".join(str(int(a == b)) for a, b in zip(value, value[period:])),
            ):
                if (unit := value[run.start() :][:period]) not in (unit + unit)[1:-1]:
                    expected.add(
                        (
                            run.start(),
                            run.start() + (len(run[0]) // period + 1) * period,
                        )
                    )
        assert {
            (start, end)
            for kind, start, end, _ in MODEL.patterns(value)
            if kind == "repeat"
        } == expected


@pytest.mark.parametrize("length", [24, 25, 400])
def test_long_repeats_words_and_keyboard_walks_are_single_segments(length):
    unit = "".join(random.Random(length).choices(string.ascii_lowercase, k=length))
    keyboard_walk = "1234567890poiuytrewqasdfghjkl"
    assert MODEL.bits(unit * 4) == pytest.approx(MODEL.bits(unit) + 2)
    assert GuessModel([unit]).bits(unit) < 6 and [
        segment.kind for segment in MODEL.segment(keyboard_walk)
    ] == ["keyboard walk"]


EXTENDED_RULE_CASES = {
    "pwd: Zq8!vK3#pLm2 next": ["Zq8!vK3#pLm2"],
    "pwd: Zq8!;vK3#pLm2x, and pwd: {Zq8!vK3#pLm2}": [
        "Zq8!;vK3#pLm2x",
        "{Zq8!vK3#pLm2}",
    ],
    "Server=db;Pwd=Zq8!vK3#pLm2;Timeout=30": ["Zq8!vK3#pLm2"],
    'PASSWORD = "kq7Zp2x!9 #Vb"': ["kq7Zp2x!9 #Vb"],
    "my passphrase is vT9mq2Xz7Lk, thanks": ["vT9mq2Xz7Lk"],
    "postgres://app:h7Gq!x92LpZ@db.example.com/main": ["h7Gq!x92LpZ"],
    "Authorization: Bearer eyJr7Qm2Xv9.Lp4Zt": ["eyJr7Qm2Xv9.Lp4Zt"],
    "pwd=P@ssw0rd! pwd=qwerty123 pwd: ************ pwd=${DATABASE_PWD} pwd = read_line() pwd=<kxq vzj wqp>": [],
    "the password is unbreakable, says the Bearer extraordinaire": [],
}


def test_extended_rules_flag_only_hard_to_guess_values(session):
    texts = list(EXTENDED_RULE_CASES)
    for doc_id, findings in scan(
        make_documents_df(session, enumerate(texts))
    ).collect():
        assert [
            texts[doc_id][start:end]
            for kind, start, end, _ in findings
            if kind == "credential"
        ] == EXTENDED_RULE_CASES[texts[doc_id]]


def test_rare_word_cost_uses_global_frequency_rank(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    common_words = list(map("".join, product("bcdfghjklmnpqrst", repeat=4)))
    text = "pwd: quizzically and token=Qu1zzic4lly-mnpq-admin"
    docs = make_documents_df(
        session, enumerate([text, "quizzically admin", *[" ".join(common_words)] * 3])
    )
    findings = scan(docs, learn_dictionary(docs)).filter("doc_id = 0").first().findings
    assert [finding.kind for finding in findings] == ["assign"]
    reference_model = GuessModel(["mnpq", *common_words, "quizzically"])
    assert [finding.asDict() for finding in findings] == find_secrets(
        text, reference_model
    )


def test_scores_long_value_without_truncation():
    value = "z" * 30_000 + "".join(
        random.Random(2).choices(string.ascii_letters + "!#", k=20_000)
    )
    (finding,) = find_secrets(f"pwd={value}", MODEL)
    assert finding["end"] == 50_004 and 80_000 < finding["bits"] < 100_000


def test_query_matches_in_memory_model_for_long_values_and_words(session, tmp_path):
    rng = random.Random(5)
    word, noise = (
        "".join(rng.choices(string.ascii_lowercase, k=length))
        for length in (3000, 60_000)
    )
    texts = [
        f"pwd={noise}{word}{noise[:99]}",
        f"pwd=[{']' * 100_000}a",
        f"{word} {word}",
    ]
    make_documents_df(session, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = queries.secret_findings(session, str(tmp_path)).orderBy("doc_id").collect()
    expected = [find_secrets(text, GuessModel(sorted(["pwd", word]))) for text in texts]
    assert [row.max_guess_bits for row in actual] == [
        findings[0]["bits"] if findings else None for findings in expected
    ]
    assert actual[0].max_guess_bits < 4.71 * 60_099 + 20


def test_query_returns_no_rows_for_empty_input(session, tmp_path):
    make_documents_df(session, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.secret_findings(session, str(tmp_path)).isEmpty()


def find_baseline_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


def test_query_preserves_all_baseline_spans(session, tmp_path):
    rng = random.Random(3)
    parts = [
        "token",
        "API_KEY",
        "to\u212aen",
        *'=:" 😀',
        "AKIA",
        "Q7" * 4,
        "0a1b2c3d4e5f",
        "abc",
        "\n",
        "!",
    ]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=60))) for doc_id in range(300)
    ] + EDGE_CASE_TEXTS
    make_documents_df(session, rows + rows[:1]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = queries.secret_findings(session, str(tmp_path)).collect()
    texts = dict(rows)
    assert len(actual) == len(rows) + 1 and all(
        sum(row[column] for row in actual) > 5 for column in (1, 2, 3)
    )
    for row in actual:
        baseline_spans = find_baseline_spans(texts[row.doc_id])
        counts = Counter(span.split(":")[0] for span in baseline_spans)
        assert (row.n_assign, row.n_access, row.n_hex) == (
            counts["assign"],
            counts["access"],
            counts["hex"],
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(baseline_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("credential")
        ] == baseline_spans


def test_assignment_span_includes_name_but_score_uses_only_value():
    value = "0a1b2c3d4e5f" * 2
    findings = find_secrets(f'😀 Token = "{value}", secret=short', MODEL)
    assert [
        (finding["kind"], finding["start"], finding["end"]) for finding in findings
    ] == [("assign", 2, 35), ("hex", 11, 35)]
    assert [finding["bits"] for finding in findings] == [MODEL.bits(value)] * 2


def test_redaction_changes_only_secrets(session):
    def make_docs_with_lengths(rows):
        return make_documents_df(session, rows + EDGE_CASE_TEXTS).withColumn(
            "n_chars", F.length("text").cast("long")
        )

    docs = make_docs_with_lengths(
        [(1, '😀 token = "0a1b2c3d4e5f0a1b2c3d4e5f77" and\npwd: Zq8!vK3#pLm2')]
    )
    expected_df = make_docs_with_lengths(
        [(1, '😀 token = "[REDACTED]" and\npwd: [REDACTED]')]
    )
    assert Counter(redact(docs).collect()) == Counter(expected_df.collect())
    assert not any(row.findings for row in scan(expected_df).collect())
    assert redact(make_documents_df(session, [])).isEmpty()
