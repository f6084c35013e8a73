"""Resolve a mechanic's free-text list of spare parts to catalog names.

Matching runs on distinct spellings, which are far fewer than the individual part mentions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.config import DEFAULT_SETTINGS, Settings
from fleetspark.functions.text import ColumnOrName, clean, list_items, words
from fleetspark.operators.keyed import first_per_key, lookup, union_by_name
from fleetspark.operators.lineage import materialize, materialize_all
from fleetspark.operators.parallel import repartition_values
from fleetspark.operators.patterns import pattern_join, search_regex
from fleetspark.operators.similarity import to_exact_fraction, similar_parts

# Part delimiters that are replaced with a comma, in this order.
SEPARATORS = ("\n", " dan ", " & ", " / ", "• ")

# Catalog wildcard values for rules that apply to any color or model.
ANY_COLOR = "neutral"
ANY_MODEL = "gen"

MATCH_METHODS = ("exact", "words", "near")
NO_MATCH = "No Fuzzy Match Found"
NOT_A_SPARE = "Marked as Ignore Part"

_MATCH_KEY = ["piece", "_color", "_model"]


def explode_pieces(visits: DataFrame) -> DataFrame:
    """Explode the cleaned ``item_name`` into one row per part mention (``piece``) with a 1-based ``position``."""
    text = F.col("item_name")
    for separator in SEPARATORS:
        text = F.replace(text, F.lit(separator), F.lit(","))
    mentions = visits.select(
        "*", F.posexplode(list_items(text)).alias("position", "piece")
    )
    return mentions.withColumn("position", F.col("position") + 1).drop("item_name")


def map_part_spellings(mentions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the mention count (``pieces``), ``mapped_name`` and ``rule_id`` per spelling, color and model.

    Among the matching rules that apply to the bike's color and model, the longest pattern takes precedence.
    """
    rules = _prepare_naming_rules(catalog).dropna(subset=["rule_name"])
    matches_color = F.isnull("only_colors") | F.array_contains(
        list_items("only_colors"), F.col("_color")
    )
    matches_model = F.isnull("only_model") | (F.col("only_model") == F.col("_model"))

    spellings = materialize(
        _with_bike_keys(mentions).groupBy(_MATCH_KEY).agg(F.count("*").alias("pieces"))
    )
    pattern_matches = pattern_join(
        repartition_values(spellings.select("piece").distinct()), "piece", rules
    )
    applicable_matches = spellings.join(pattern_matches, "piece").filter(
        matches_color & matches_model
    )
    candidates = applicable_matches.select(
        *_MATCH_KEY, "rule_id", "rule_name", "pattern"
    )
    best_matches = first_per_key(
        candidates, _MATCH_KEY, [-F.length("pattern"), "rule_id"]
    )
    return lookup(spellings, best_matches, _MATCH_KEY, nulls_match=True).select(
        *_MATCH_KEY,
        "pieces",
        F.coalesce("rule_name", "piece").alias("mapped_name"),
        "rule_id",
    )


def summarize_rule_usage(mentions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each catalog rule's mapped mention count (``pieces``), distinct ``spellings`` count and ``state``."""
    usage_counts = (
        map_part_spellings(mentions, catalog)
        .groupBy("rule_id")
        .agg(
            F.sum("pieces").alias("pieces"),
            F.count_distinct("piece").alias("spellings"),
        )
    )
    state = (
        F.when(F.isnull("pattern") | F.isnull("rule_name"), "incomplete")
        .when(F.isnull("regex"), "invalid")
        .when(F.col("pieces") == 0, "unused")
        .otherwise("in use")
    )
    rules = lookup(_prepare_naming_rules(catalog), usage_counts, ["rule_id"]).fillna(
        0, ["pieces", "spellings"]
    )
    return rules.select(
        "rule_id",
        "pattern",
        F.col("rule_name").alias("part_name"),
        "pieces",
        "spellings",
        state.alias("state"),
    )


def match_canonical_names(
    spellings: DataFrame, catalog: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the mention count (``pieces``), canonical ``part_name`` and match ``method`` per ``mapped_name``.

    Exact matches take precedence, followed by word-subset matches and then fuzzy matches.
    """
    catalog_names = catalog.select(
        "row_id", clean("part_name").alias("part_name")
    ).dropna()
    mapped_names, catalog_names = materialize_all(
        spellings.groupBy("mapped_name").agg(F.sum("pieces").alias("pieces")),
        first_per_key(
            catalog_names.withColumn("entry", F.lower("part_name")),
            ["entry"],
            ["row_id"],
        ),
    )
    entries = catalog_names.select("entry")
    texts = mapped_names.select(F.lower("mapped_name").alias("text")).distinct()

    unmatched_texts = lookup(texts, entries, {"entry": F.col("text")}, "left_anti")
    fuzzy_matches = similar_parts(
        unmatched_texts, entries, to_exact_fraction(settings.matching.part)
    )
    tiers = [
        entries.select(
            F.col("entry").alias("text"), "entry", F.lit(1.0).alias("score")
        ),
        _find_word_subset_pairs(
            unmatched_texts, entries, settings.matching.closest_words
        ),
        fuzzy_matches.select(
            "text", "entry", (F.col("agreeing") / F.col("length")).alias("score")
        ),
    ]
    candidates = lookup(
        union_by_name(
            pairs.withColumn("tier", F.lit(tier)) for tier, pairs in enumerate(tiers)
        ),
        catalog_names,
        ["entry"],
    )
    best_matches = first_per_key(
        candidates, ["text"], ["tier", -F.col("score"), "row_id"]
    )
    method = F.ifnull(F.get(F.lit(list(MATCH_METHODS)), "tier"), F.lit("none"))
    return lookup(mapped_names, best_matches, {"text": F.lower("mapped_name")}).select(
        "mapped_name", "pieces", "part_name", method.alias("method")
    )


def map_part_mentions(mentions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``mapped_name`` and ``rule_id`` to part mentions, which must have ``color`` and ``bike_type`` columns."""
    return _join_spelling_mappings(mentions, map_part_spellings(mentions, catalog))


def resolve_part_names(
    mentions: DataFrame, catalog: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the ``map_part_mentions`` columns, plus ``part_name`` and an ``ignore_reason`` for ignored mentions."""
    spellings = materialize(map_part_spellings(mentions, catalog))
    names = match_canonical_names(spellings, catalog, settings).select(
        "mapped_name", "part_name"
    )
    reason = F.when(F.isnull("part_name"), NO_MATCH).when(
        F.lower("part_name") == settings.spares.ignore_marker.lower(), NOT_A_SPARE
    )
    return _join_spelling_mappings(
        mentions,
        lookup(spellings, names, ["mapped_name"]).withColumn("ignore_reason", reason),
    )


def get_ignored_mentions(resolved_mentions: DataFrame) -> DataFrame:
    """Return the ignored part mentions, for use in improving the catalog rules."""
    return resolved_mentions.dropna(subset=["ignore_reason"]).select(
        "row_id",
        "position",
        "order_id",
        "vehicle_license_plate",
        "created_at",
        "piece",
        "mapped_name",
        "part_name",
        "ignore_reason",
    )


def _prepare_naming_rules(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        F.col("row_id").alias("rule_id"),
        clean("part_name").alias("rule_name"),
        clean("pattern").alias("pattern"),
        search_regex(clean("pattern")).alias("regex"),
        F.nullif(F.lower(clean("colors")), F.lit(ANY_COLOR)).alias("only_colors"),
        F.nullif(F.lower(clean("bike_type")), F.lit(ANY_MODEL)).alias("only_model"),
    )


def _with_bike_keys(mentions: DataFrame) -> DataFrame:
    return mentions.withColumns(
        {"_color": F.lower("color"), "_model": F.lower("bike_type")}
    )


def _join_spelling_mappings(mentions: DataFrame, spellings: DataFrame) -> DataFrame:
    mappings = materialize(spellings.drop("pieces"))
    return lookup(
        _with_bike_keys(mentions), mappings, _MATCH_KEY, nulls_match=True
    ).drop("_color", "_model")


def _find_word_subset_pairs(
    texts: DataFrame, entries: DataFrame, prefer_closest: bool
) -> DataFrame:
    """Find pairs where one side's words are a subset of the other's by counting shared words."""

    def explode_words(df: DataFrame, column: str) -> DataFrame:
        tokenized = df.withColumn("words", _distinct_words(column))
        return tokenized.select(
            column,
            F.size("words").alias(f"{column}_words"),
            F.explode("words").alias("word"),
        )

    size_columns = ["text_words", "entry_words"]
    overlaps = (
        explode_words(texts, "text")
        .join(explode_words(entries, "entry"), "word")
        .groupBy("text", "entry", *size_columns)
        .count()
    )
    min_size = F.least(*size_columns)
    max_size = F.greatest(*size_columns)
    score = min_size / max_size if prefer_closest else max_size / min_size
    return overlaps.filter(F.col("count") == min_size).select(
        "text", "entry", score.alias("score")
    )


def _distinct_words(text: ColumnOrName) -> Column:
    return F.array_distinct(
        words(F.regexp_replace(text, r"(?U)[^\p{L}\p{N}_\s-]+", ""))
    )
