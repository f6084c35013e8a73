"""Detect and redact secrets in text.

Matches of the three base patterns are always reported. Any other value in a credential context is reported only
if its estimated entropy is high enough, which separates real passwords from placeholders and ordinary words.

The few candidate secrets are extracted from the texts, scored through a join with the dictionary, and joined back.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetspark.llm import frames
from fleetspark.llm.arrays import rows_to_batches, batches_to_rows
from fleetspark.llm.frames import store, stores_result, wrap_rows
from fleetspark.llm.guesses import COMMON_WORDS, GuessModel, plain_spelling
from fleetspark.llm.lexicon import map_with_dictionary
from fleetspark.llm.words import count_words, is_letter
from fleetspark.operators.keyed import lookup
from fleetspark.operators.ordered import KeyedOrder, row_number

CREDENTIAL = "credential"
REDACTED = "[REDACTED]"
MIN_ENTROPY_BITS = 30.0

_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
# Maps kind to (pattern, minimum secret length). The full match is the finding, and the last group is the secret.
BASE_PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT_PATTERN), 6),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}

# Credential contexts: an assignment to a credential-like name, a statement in prose, an HTTP header, or a URL.
_CREDENTIAL_NAME_PATTERN = r"(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|secret|private|auth)[_ -]?key)"
# An unquoted value continues past a comma or semicolon, unless that ends the phrase or another setting follows.
_UNQUOTED_VALUE_PATTERN = r"""((?:[^\s"',;]++|[,;]++(?![\s"']|\Z|\w++[:=]))++)"""
_CONTEXT_PATTERNS = [
    re.compile(
        rf"""(?ai){_CREDENTIAL_NAME_PATTERN}["']?[ \t]*(?:=>|:=|[:=])[ \t]*(?:"([^"\n]+)"|'([^'\n]+)'|{_UNQUOTED_VALUE_PATTERN})"""
    ),
    re.compile(
        rf"""(?ai){_CREDENTIAL_NAME_PATTERN} is ["']?(?=[^\s"']*\d){_UNQUOTED_VALUE_PATTERN}"""
    ),
    re.compile(r"(?a)(?:Bearer|Authorization: Basic) (?=\S*[\d=])([\w.~+/=-]+)"),
    re.compile(r"://[^\s:/@]*:([^\s/@]+)@"),
]
# Matches variables, templates and calls in source code, as well as the REDACTED marker.
_NON_LITERAL_PATTERN = re.compile(
    r"\$\{[\w.:-]++\}|\$[A-Z_]++|[{<\[]++[A-Za-z_. -]++[}>\]]++\W*+|[A-Za-z_.]++[(\[](?:[\w.]*+[)\]])?"
)
# Every text with a finding matches this prefilter, which Arrow evaluates much faster than Python could.
_PREFILTER_PATTERN = rf"(?i:{_CREDENTIAL_NAME_PATTERN})|Bearer|Authorization|://[^\s:/@]*:[^\s/@]+@|AKIA|[0-9a-f]{{24}}"

_FINDING_KINDS = [*BASE_PATTERNS, CREDENTIAL]
_CANDIDATE_SCHEMA = pa.schema(
    {
        "text_key": pa.int64(),
        "start": pa.int32(),
        "kind": pa.int32(),
        "end": pa.int32(),
        "value": pa.string(),
    }
)


@stores_result
def learn_dictionary(docs: DataFrame) -> DataFrame:
    """Return every recurring ``word`` with its ``rank`` in an attacker's guess order, most frequent first.

    Strings that occur only once are excluded; otherwise every alphabetic secret would become a dictionary word.
    Ties are broken lexicographically, duplicate rows are each counted, and null texts are ignored.
    """
    counts = count_words(docs, frames.text(), is_letter, lower=True)
    word = F.col("word")
    recurring = counts.where(
        (F.col("count") > 1) & (F.length(word) > 1) & ~word.isin(COMMON_WORDS)
    )
    words = store(recurring.select(word, (-F.col("count")).alias("rarity")))
    ranked = KeyedOrder(words, [], ["rarity"], ["word"]).scan(words, rank=row_number())
    return ranked.select(word, (F.col("rank") + len(COMMON_WORDS)).alias("rank"))


def scan(
    docs: DataFrame,
    dictionary: DataFrame | None = None,
    min_bits: float = MIN_ENTROPY_BITS,
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``findings`` in its full text, sorted by start and then by kind.

    A finding has a ``kind``, a ``start`` and exclusive ``end`` in code points, and its entropy in ``bits``,
    estimated with the ``dictionary`` from ``learn_dictionary``. The span of an assignment starts at its name, but
    only the value is scored. Findings may overlap. Null and empty texts have no findings, ids do not affect the
    result, and empty input returns no rows. Values are scored in full regardless of length, which needs roughly
    100 times the value's size in task memory.
    """
    with_findings = lookup(
        docs.select(frames.doc_id(), _text_key()),
        _compute_findings(docs, dictionary, min_bits),
        ["text_key"],
    )
    return with_findings.select(
        "doc_id", F.ifnull("findings", F.array()).alias("findings")
    )


def redact(
    docs: DataFrame,
    dictionary: DataFrame | None = None,
    min_bits: float = MIN_ENTROPY_BITS,
) -> DataFrame:
    """Replace the secrets that ``scan`` finds with ``REDACTED``, preserving all rows and columns.

    Null text stays null, and an assignment keeps its name. If an ``n_chars`` column exists, it is updated for
    modified texts. Texts that do not match the prefilter are not shuffled.
    """
    is_candidate = F.arrow_udf(_matches_prefilter, "boolean")(frames.text())
    # Materialize so that no task runs two Python operators, each of which would hold its own worker process.
    candidate_docs = store(wrap_rows(docs.where(is_candidate), _text_key()))
    with_findings = lookup(
        candidate_docs,
        _compute_findings(candidate_docs.select("row.text"), dictionary, min_bits),
        ["text_key"],
    )
    redacted_text = F.arrow_udf(_redact_findings, "string")(
        F.col("row.text"), "findings"
    )
    row = F.col("row").withField("text", F.coalesce(redacted_text, "row.text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.coalesce(F.length(redacted_text), "row.n_chars")
        )
    return (
        with_findings.select(row.alias("row"))
        .select("row.*")
        .union(docs.where(~is_candidate))
    )


def find_secrets(
    text: str, model: GuessModel, min_bits: float = MIN_ENTROPY_BITS
) -> list[dict]:
    """Return the same findings as ``scan`` for a single text, using a model that holds the full dictionary."""
    candidates = (
        (start, _FINDING_KINDS[kind], end, model.bits(value))
        for start, kind, end, value in sorted(_find_candidates(text))
    )
    return [
        {"kind": kind, "start": start, "end": end, "bits": bits}
        for start, kind, end, bits in candidates
        if kind != CREDENTIAL or bits >= min_bits
    ]


def _find_candidates(text: str) -> set[tuple[int, int, int, str]]:
    """Return (start, kind, end, value) for base pattern matches and for credential values they do not fully cover."""
    spans = {
        (match.start(), kind, match.end(), match[match.lastindex])
        for kind, (pattern, min_length) in enumerate(BASE_PATTERNS.values())
        for match in pattern.finditer(text)
        if len(match[match.lastindex]) >= min_length
    }
    covered = bytearray(len(text))
    for _, _, end, value in spans:
        covered[end - len(value) : end] = b"\1" * len(value)
    for start, end in (
        match.span(match.lastindex)
        for pattern in _CONTEXT_PATTERNS
        for match in pattern.finditer(text)
    ):
        if 0 in covered[start:end] and not _NON_LITERAL_PATTERN.fullmatch(
            text, start, end
        ):
            spans.add((start, _FINDING_KINDS.index(CREDENTIAL), end, text[start:end]))
    return spans


@stores_result
def _compute_findings(
    docs: DataFrame, dictionary: DataFrame | None, min_bits: float
) -> DataFrame:
    """Return ``text_key`` and ``findings`` for each distinct text with at least one finding."""

    def extract_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for row in batches_to_rows(
            batch.filter(_matches_prefilter(batch["text"])) for batch in batches
        ):
            for candidate in _find_candidates(row["text"]):
                yield row["text_key"], *candidate

    texts = docs.select(_text_key(), frames.text())
    candidates = texts.mapInArrow(
        lambda batches: rows_to_batches(extract_candidates(batches), _CANDIDATE_SCHEMA),
        from_arrow_schema(_CANDIDATE_SCHEMA),
    )
    candidates = store(candidates)
    words = (
        docs.sparkSession.createDataFrame([], "word string, rank long")
        if dictionary is None
        else dictionary
    )
    entropies = map_with_dictionary(
        words,
        candidates.select("value"),
        GuessModel().bits,
        pa.float64(),
        plain_spelling,
    )
    scored = lookup(
        candidates.withColumn("key", F.xxhash64("value")).drop("value"),
        entropies,
        ["key"],
    )
    accepted = scored.where(
        (F.col("kind") < len(BASE_PATTERNS)) | (F.col("result") >= min_bits)
    )

    def to_finding(candidate: Column) -> Column:
        kind = F.get(F.lit(_FINDING_KINDS), candidate.kind).alias("kind")
        return F.struct(
            kind,
            candidate.start.alias("start"),
            candidate.end.alias("end"),
            candidate.result.alias("bits"),
        )

    sorted_candidates = F.sort_array(
        F.collect_set(F.struct("start", "kind", "end", "result"))
    )
    return accepted.groupBy("text_key").agg(
        F.transform(sorted_candidates, to_finding).alias("findings")
    )


def _text_key() -> Column:
    return F.xxhash64(frames.text()).alias("text_key")


def _matches_prefilter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(False)


def _secret_span(text: str, finding: dict) -> tuple[int, int]:
    if finding["kind"] == CREDENTIAL:
        return finding["start"], finding["end"]
    match = BASE_PATTERNS[finding["kind"]][0].match(text, finding["start"])
    return match.span(match.lastindex)


def _redact_findings(texts: pa.Array, findings: pa.Array) -> pa.Array:
    """Replace each run of overlapping secrets with a single marker. Return null for texts without findings."""

    def redact_text(text: str, text_findings: list[dict]) -> str:
        parts, cursor = [], 0
        for start, end in sorted(
            _secret_span(text, finding) for finding in text_findings
        ):
            if start >= cursor:
                parts += [text[cursor:start], REDACTED]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    pairs = zip(texts, findings.to_pylist())
    return pa.array(
        [
            redact_text(text.as_py(), text_findings) if text_findings else None
            for text, text_findings in pairs
        ],
        pa.string(),
    )
