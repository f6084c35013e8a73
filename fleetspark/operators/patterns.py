"""Join text columns to a table of manually maintained regular expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.text import ColumnOrName, as_column
from fleetspark.operators.keyed import union_by_name
from fleetspark.operators.lineage import materialize

PATTERNS_PER_PASS = 256


def search_regex(pattern: ColumnOrName, edge: str = "") -> Column:
    """Build a case-insensitive regex with the ``edge`` anchor on both sides, or null if the pattern is invalid."""
    pattern = as_column(pattern)
    regex = F.concat(F.lit(f"(?iU){edge}"), pattern, F.lit(edge))
    return F.when(_is_valid_regex(pattern) & _is_valid_regex(regex), regex)


def contains_pattern(pattern: str, text: ColumnOrName) -> Column:
    """Return whether ``pattern`` matches anywhere in ``text``, ignoring case."""
    return F.rlike(text, F.lit(f"(?iU){pattern}"))


def pattern_join(rows: DataFrame, text: str, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose ``regex`` matches the row's ``text`` column.

    Spark recompiles a column-valued pattern for every row but compiles a literal only once. The patterns
    are therefore collected in bounded batches and inlined as literals, and only the matches are joined
    back to the rules. Deduplicate the texts first, since each is tested against every pattern.
    """
    remaining_df = rules.select("regex").dropna()
    text_col, batch_results = F.col(text), []
    while True:
        batch = [
            row.regex
            for row in remaining_df.orderBy("regex").limit(PATTERNS_PER_PASS).collect()
        ]
        matched_patterns = F.array(
            *(
                F.when(F.rlike(text_col, regex), regex)
                for regex in map(F.lit, dict.fromkeys(batch))
            )
        )
        matches_df = rows.withColumn(
            "regex", F.explode(F.array_compact(matched_patterns.cast("array<string>")))
        )
        if len(batch) < PATTERNS_PER_PASS:
            return (
                union_by_name([*batch_results, matches_df])
                .join(rules, "regex")
                .drop("regex")
            )
        batch_results.append(materialize(matches_df))
        remaining_df = remaining_df.filter(F.col("regex") > batch[-1])


def _is_valid_regex(regex: Column) -> Column:
    return F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), regex
    ).isNotNull()
