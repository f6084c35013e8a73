"""String column helpers. Whitespace always means Unicode whitespace, including non-breaking spaces."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Placeholders that spreadsheet exports use for missing values.
NULL_STRINGS = ("nan", "none", "nat")

_TRIM_PATTERN = r"(?sU)^\s*+(.*\S)"
_NULL_PATTERN = rf"(?i:{'|'.join(NULL_STRINGS)})?\s*+\z"
_ALREADY_CLEAN_PATTERN = rf"(?s)^(?!(?i:{'|'.join(NULL_STRINGS)})\z)[!-~].*+(?<=[!-~])"
_NON_BLANK_PATTERN = rf"(?U)^\s*+(?!{_NULL_PATTERN})"
_WHITE_SPACE = " \t\n\v\f\r\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)
_LIST_ITEM_PATTERN = r"(?U)[^,\s](?:[^,]*[^,\s])?"


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def find_all(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Return all matches of ``pattern``, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def extract_group(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match. Return null if the group is empty or nothing matches."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def trim(text: ColumnOrName) -> Column:
    return F.regexp_extract(text, _TRIM_PATTERN, 1)


def clean(text: ColumnOrName) -> Column:
    """Trim the text, returning null if it is blank or one of ``NULL_STRINGS``.

    Values that need no trimming are returned unchanged, which is much cheaper than copying a substring.
    """
    col = as_column(text)
    return F.when(col.rlike(_ALREADY_CLEAN_PATTERN), col.cast("string")).when(
        col.rlike(_NON_BLANK_PATTERN), F.btrim(col, F.lit(_WHITE_SPACE))
    )


def clean_single_eval(text: Column) -> Column:
    """Like ``clean``, but for expressions too large to duplicate in the generated code."""
    return clean_if_matches(text, r".*\S")


def clean_if_matches(text: ColumnOrName, pattern: str) -> Column:
    """Return the cleaned text if it fully matches ``pattern``, otherwise null."""
    return extract_group(text, rf"(?sU)^\s*+(?!{_NULL_PATTERN})({pattern})\s*+\z")


def is_blank(text: ColumnOrName) -> Column:
    """Check whether ``clean`` would return null. Cheaper than calling ``clean``."""
    return F.ifnull(F.rlike(text, F.lit(rf"(?U)^\s*+{_NULL_PATTERN}")), F.lit(True))


def clean_columns(*names: str) -> list[Column]:
    """Apply ``clean`` to each named column, preserving its name."""
    return [clean(name).alias(name) for name in names]


def clean_string_columns(df: DataFrame, *names: str) -> DataFrame:
    """Select the named columns (all by default), applying ``clean`` to the string columns."""
    dtypes = dict(df.dtypes)
    return df.select(
        [
            clean(name).alias(name) if dtypes[name] == "string" else name
            for name in names or dtypes
        ]
    )


def list_items(text: ColumnOrName) -> Column:
    """Split a comma-separated list into trimmed, non-empty items."""
    return find_all(text, _LIST_ITEM_PATTERN)


def words(text: ColumnOrName) -> Column:
    return find_all(text, r"(?U)\S+")


def capitalize(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))


def slug(text: ColumnOrName) -> Column:
    """A machine-readable code: ``Walk-In Maintenance`` gives ``walk_in_maintenance``."""
    space_separated = F.translate(F.lower(text), ",/-", "   ")
    return F.array_join(
        words(F.regexp_replace(space_separated, r"(?U)[^a-z0-9\s]", "")), "_"
    )


def normalize_key(text: ColumnOrName) -> Column:
    """Normalize text into a trimmed, lowercase key. Missing values become the empty string."""
    return F.coalesce(F.lower(clean(text)), F.lit(""))


def distinct_ignoring_case(items: Column) -> Column:
    """Deduplicate an array case-insensitively, keeping first occurrences in their original order."""
    indexed_items = F.transform(
        items,
        lambda item, index: F.struct(
            F.lower(item).alias("key"), index.alias("place"), item.alias("item")
        ),
    )

    def deduplicate_sorted(sorted_items: Column) -> Column:
        first_occurrences = F.filter(
            sorted_items,
            lambda x, i: ~F.equal_null(x.key, F.get(sorted_items, i - 1).key),
        )
        return F.sort_array(
            F.transform(first_occurrences, lambda x: F.struct(x.place, x.item))
        ).item

    # Wrap the sorted array in a single-element array so it is evaluated once instead of re-sorted per item.
    return F.when(
        F.size(items) > 1,
        F.get(F.transform(F.array(F.sort_array(indexed_items)), deduplicate_sorted), 0),
    ).otherwise(items)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def case_when(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs. The first true condition is used."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def translate(value: Column, mapping: Mapping, otherwise: object = None) -> Column:
    """Look up ``value`` in a small mapping from the settings."""
    return case_when(
        ((value == key, result) for key, result in mapping.items()), otherwise
    )


def label_by_keyword(
    text: ColumnOrName, labels: Mapping[str, str], otherwise: object = None
) -> Column:
    """Return the label of the first keyword, in mapping order, found in the text (case-insensitive)."""
    lower_text = F.lower(text)
    return case_when(
        (
            (lower_text.contains(keyword.lower()), label)
            for keyword, label in labels.items()
        ),
        otherwise,
    )
