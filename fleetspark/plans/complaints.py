"""Split free-text complaints into fragments and fuzzy-match each fragment to a standard problem."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.config import DEFAULT_SETTINGS, Settings
from fleetspark.functions.text import (
    ColumnOrName,
    capitalize,
    clean_columns,
    list_items,
    translate,
    words,
)
from fleetspark.functions.times import truncate_to_date
from fleetspark.operators.keyed import first_per_key, lookup, union_by_name
from fleetspark.operators.lineage import materialize, materialize_all
from fleetspark.operators.parallel import repartition_values
from fleetspark.operators.similarity import (
    to_exact_fraction,
    similar_parts,
    similar_texts,
)

# Format strings that build a problem name from its component and fault, keyed by section.
NAME_FORMATS = {
    "neutral": "%s %s",
    "front": "%s Depan %s",
    "rear": "%s Belakang %s",
    "rear/front": "Semua %s %s",
    "left/right": "Semua %s %s",
    "all": "Semua %s %s",
}
FAULT_SPELLINGS = {"Aus(twi)": "Aus/TWI"}

# Token-sorted and partial (substring) matches are weighted lower than direct matches.
REORDERED_PERCENT = 95
PARTIAL_PERCENT = 90
PARTIAL_LENGTH_RATIO = 1.5


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase the text and remove everything except ASCII letters, digits, commas and whitespace."""
    return F.regexp_replace(F.lower(text), r"(?U)[^a-z0-9,\s]+", "")


def fragments(text: ColumnOrName, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Split a text into individual complaints on commas, newlines and the word ``dan`` ("and")."""
    if settings.matching.split_sentences:
        text = F.translate(text, ".&", ",,")
    return list_items(
        F.regexp_replace(normalize_text(text), r"(?U)\n|dan(?<=\sdan)(?=\s)", ",")
    )


def explode_fragments(
    visits: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per ``fragment`` of the cleaned ``customer_problems``, with its 1-based ``position``."""
    exploded = visits.select(
        "*",
        F.posexplode(fragments("customer_problems", settings)).alias(
            "position", "fragment"
        ),
    )
    return exploded.withColumn("position", F.col("position") + 1).drop(
        "customer_problems"
    )


def count_fragments(
    visits: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the ``occurrences`` of each distinct ``fragment``."""
    return (
        explode_fragments(visits, settings)
        .groupBy("fragment")
        .agg(F.count("*").alias("occurrences"))
    )


def build_dictionary(phrases: DataFrame) -> DataFrame:
    """Return one row per standard problem, with its display name and all its known phrases."""
    valid_phrases = phrases.select(
        "row_id", *clean_columns("phrase", "component", "fault", "label", "section")
    ).dropna()
    problems = valid_phrases.groupBy("label", "section").agg(
        F.min_by("component", "row_id").alias("component"),
        F.min_by("fault", "row_id").alias("fault"),
        F.sort_array(F.collect_set(F.lower("phrase"))).alias("phrases"),
    )
    fault = capitalize(F.col("fault"))
    formatted_name = F.printf(
        translate(F.lower("section"), NAME_FORMATS),
        capitalize(F.col("component")),
        translate(fault, FAULT_SPELLINGS, fault),
    )
    fallback_name = F.array_join(F.transform(F.split("label", "_"), capitalize), " ")
    name = F.coalesce(formatted_name, fallback_name).alias("problem_name")
    return problems.select("label", "section", "component", "fault", name, "phrases")


def match_fragments(
    visits: DataFrame, phrases: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the best ``problem`` and ``score`` for every known phrase and each ``fragment`` that fuzzy-matches one.

    A fragment's score is the highest of its direct match, its token-sorted match and, where one
    string is much longer than the other, its best substring match.
    """
    known_phrases = (
        build_dictionary(phrases)
        .withColumn("phrase", F.explode("phrases"))
        .drop("phrases")
    )
    known_phrases, distinct_fragments = materialize_all(
        first_per_key(known_phrases, ["phrase"], ["label", "section"]),
        repartition_values(
            count_fragments(visits, settings).select(F.col("fragment").alias("text"))
        ),
    )
    entries = known_phrases.select(F.col("phrase").alias("entry"))
    unmatched = lookup(
        distinct_fragments, entries, {"entry": F.col("text")}, "left_anti"
    )
    threshold = to_exact_fraction(settings.matching.complaint)
    scored = [
        entries.select(
            F.col("entry").alias("text"), "entry", F.lit(1.0).alias("score")
        ),
        _score_pairs(
            _match_full_strings(unmatched, entries, threshold),
            F.col("percent"),
            threshold,
        ),
    ]
    if threshold * 100 < PARTIAL_PERCENT:
        pairs = similar_parts(
            unmatched, entries, threshold * 100 / PARTIAL_PERCENT, PARTIAL_LENGTH_RATIO
        )
        scored.append(_score_pairs(pairs, F.lit(PARTIAL_PERCENT), threshold))

    problems = known_phrases.select(
        F.col("phrase").alias("entry"), F.struct("*").alias("problem")
    )
    candidates = lookup(union_by_name(scored), problems, ["entry"], "inner")
    best_matches = first_per_key(
        candidates,
        ["text"],
        [-F.col("score"), "problem.label", "problem.section", "entry"],
    )
    return materialize(
        best_matches.select(F.col("text").alias("fragment"), "problem", "score")
    )


def explain_matches(
    visits: DataFrame, phrases: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every fragment with its matched phrase and ``score``, or nulls if it has no match."""
    matched = lookup(
        explode_fragments(visits, settings),
        match_fragments(visits, phrases, settings),
        ["fragment"],
    )
    detail_columns = [
        f"problem.{name}" for name in ("phrase", "label", "section", "problem_name")
    ]
    return matched.select("*", *detail_columns).drop("problem")


def problems_per_visit(
    visits: DataFrame, matches: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Collect the matched ``problems`` per ``row_id`` in their original order, omitting visits with no match."""
    matched = lookup(
        explode_fragments(visits, settings), matches, ["fragment"], "inner"
    )
    sorted_matches = F.sort_array(F.collect_list(F.struct("position", "problem")))
    return matched.groupBy("row_id").agg(sorted_matches.problem.alias("problems"))


def with_problem_names(
    visits: DataFrame, problems: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replace ``customer_problems`` with standard problem names and add the matched ``problems``.

    Visits with no match keep their original text, or get an empty string in strict mode.
    """
    fallback = (
        F.lit("") if settings.matching.strict_complaints else F.col("customer_problems")
    )
    names = F.array_join(F.col("problems").problem_name, ", ")
    return visits.join(problems, "row_id", "left").withColumn(
        "customer_problems", F.coalesce(names, fallback)
    )


def normalize(
    visits: DataFrame, phrases: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Standardise each visit's cleaned complaint and add its ``fragments`` and ``matched`` counts."""
    problems = problems_per_visit(
        visits, match_fragments(visits, phrases, settings), settings
    )
    fragment_count = F.ifnull(
        F.array_size(fragments("customer_problems", settings)), F.lit(0)
    )
    normalized = with_problem_names(
        visits.withColumn("fragments", fragment_count), problems, settings
    )
    return normalized.withColumn(
        "matched", F.ifnull(F.array_size("problems"), F.lit(0))
    )


def find_recurring_problems(
    visits: DataFrame,
    phrases: DataFrame,
    within_days: int = 30,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find vehicles that returned with the same standard problem within ``within_days`` days."""
    keys = ["vehicle_license_plate", "problem_name"]
    valid_visits = visits.dropna(subset=["vehicle_license_plate", "created_at"])
    problem_days = (
        lookup(
            explode_fragments(valid_visits, settings),
            match_fragments(valid_visits, phrases, settings),
            ["fragment"],
            "inner",
        )
        .select(
            "vehicle_license_plate",
            "problem.problem_name",
            truncate_to_date("created_at").alias("day"),
        )
        .distinct()
    )
    # Deduplicating to one row per day bounds each window partition, however many visits a vehicle has.
    gaps = problem_days.withColumn(
        "gap",
        F.datediff("day", F.lag("day").over(Window.partitionBy(*keys).orderBy("day"))),
    )
    is_recurrence = F.col("gap") <= within_days
    return (
        gaps.groupBy(*keys)
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if(is_recurrence).alias("recurrences"),
            F.min("gap").alias("shortest_days"),
            F.max(F.when(is_recurrence, F.col("day"))).alias("last_recurrence"),
        )
        .filter(F.col("recurrences") > 0)
    )


def find_frequent_unknown_phrases(
    visits: DataFrame,
    phrases: DataFrame,
    min_share: float = 0.002,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find fragments missing from the dictionary that account for at least ``min_share`` of all unknown occurrences."""
    known = build_dictionary(phrases).select(F.explode("phrases").alias("fragment"))
    unknown = materialize(
        lookup(count_fragments(visits, settings), known, ["fragment"], "left_anti")
    )
    with_total = unknown.withColumn(
        "total_unknown", unknown.agg(F.sum("occurrences")).scalar()
    )
    return with_total.filter(F.col("occurrences") >= F.col("total_unknown") * min_share)


def _match_full_strings(
    texts: DataFrame, entries: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return pairs that are similar directly or after token sorting, with the score weight in ``percent``."""

    def explode_forms(df: DataFrame, name: str) -> DataFrame:
        forms = {
            100: F.col(name),
            REORDERED_PERCENT: F.array_join(F.sort_array(words(name)), " "),
        }
        structs = [
            F.struct(form.alias(name), F.lit(percent).alias(f"{name}_percent"))
            for percent, form in forms.items()
        ]
        return df.select(
            F.col(name).alias(f"written_{name}"), F.inline(F.array(*structs))
        )

    pairs = similar_texts(
        explode_forms(texts, "text"), explode_forms(entries, "entry"), threshold
    )
    same_form_pairs = pairs.filter(
        F.col("text_percent") == F.col("entry_percent")
    ).drop("text", "entry")
    return same_form_pairs.withColumnsRenamed(
        {"written_text": "text", "written_entry": "entry", "text_percent": "percent"}
    )


def _score_pairs(pairs: DataFrame, percent: Column, threshold: Fraction) -> DataFrame:
    """Score pairs and keep those above the threshold.

    Uses a single division of integers so that equal fractions produce identical floating-point scores.
    """
    score = (F.col("agreeing").cast("long") * percent) / (
        F.col("length").cast("long") * 100
    )
    return pairs.select("text", "entry", score.alias("score")).filter(
        F.col("score") > float(threshold)
    )
