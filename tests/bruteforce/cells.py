"""Cell parsing utilities and helpers for working with lists of rows."""

import re
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal, InvalidOperation
from fractions import Fraction
from functools import cache

DAY = timedelta(days=1)
ZERO = Decimal("0.00")


def clean(text):
    text = None if text is None else text.strip()
    return None if text is None or text.lower() in ("", "nan", "none", "nat") else text


def upper(text):
    return text and text.upper()


def lower(text):
    return text and text.lower()


def first(*values):
    return next((value for value in values if value is not None), None)


def sheet(rows):
    """Return a sheet's rows sorted by ``row_id``, with string cells cleaned."""
    ordered = sorted(rows, key=lambda row: row["row_id"])
    return [
        {
            name: clean(cell) if isinstance(cell, str) else cell
            for name, cell in row.items()
        }
        for row in ordered
    ]


def read_time(text, month_first=False):
    text = (clean(text) or "").removesuffix("+07:00")
    time_pattern = r"(?:[ T](\d{1,2}):(\d\d)(?::(\d\d)(?:\.(\d{1,6}))?)?)?"
    if match := re.fullmatch(r"(\d{4})-(\d\d)-(\d\d)" + time_pattern, text, re.ASCII):
        year, month, day, *time_parts = match.groups()
    elif match := re.fullmatch(
        r"(\d{1,2})([/-])(\d{1,2})\2(\d{4})" + time_pattern, text, re.ASCII
    ):
        day, _, month, year, *time_parts = match.groups()
        if month_first:
            day, month = month, day
    else:
        return None
    *hms, fraction = time_parts
    try:
        return datetime(
            int(year),
            int(month),
            int(day),
            *(int(part or 0) for part in hms),
            int((fraction or "").ljust(6, "0")),
        )
    except ValueError:
        return None


def to_date(timestamp):
    return timestamp and timestamp.date()


def parse_date(text):
    return to_date(read_time(text))


def to_datetime(value):
    return (
        datetime(value.year, value.month, value.day) if type(value) is date else value
    )


def whole_days_between(start, end):
    return (to_datetime(end) - to_datetime(start)) // DAY


def exact_days_between(start, end):
    return Fraction(
        (to_datetime(end) - to_datetime(start)) // timedelta(microseconds=1),
        86_400_000_000,
    )


def to_money(value):
    rounded = Decimal(value).quantize(ZERO, ROUND_HALF_UP, Context(prec=10_000))
    return rounded if abs(rounded) < 10**13 else ZERO


def number(text):
    try:
        return to_money(re.sub(r"[^0-9.\-]", "", text or ""))
    except InvalidOperation:
        return ZERO


def total(rows, column):
    return sum((row[column] or 0 for row in rows), ZERO)


def mean(values):
    non_null = [value for value in values if value is not None]
    return float(sum(non_null)) / len(non_null) if non_null else None


def distinct(rows, column):
    return len({row[column] for row in rows} - {None})


def quantile(values, probability):
    ordered = sorted(values)
    position = Fraction(probability) * (len(values) - 1)
    low = int(position)
    high = min(low + 1, len(values) - 1)
    return Fraction(ordered[low]) + (
        Fraction(ordered[high]) - Fraction(ordered[low])
    ) * (position - low)


def plate_key(text):
    return clean(text) and clean(text).upper().replace(" ", "")


def standard_plate(text):
    match = re.fullmatch(
        r"([A-Z])([0-9]{1,4})([A-Z]{0,3})",
        re.sub("[^A-Za-z0-9]", "", text or "").upper()[:8],
    )
    return match and " ".join(filter(None, match.groups()))


@cache
def compiled(pattern, edge=""):
    try:
        return (
            pattern
            and re.compile(pattern)
            and re.compile(edge + pattern + edge, re.IGNORECASE)
        )
    except re.error:
        return None


def matches_pattern(pattern, text, edge=""):
    return bool(compiled(pattern, edge) and compiled(pattern, edge).search(text))


def split_commas(text):
    return [token.strip() for token in (text or "").split(",") if token.strip()]


def edit_distance(one, other, max_distance=None):
    """Return the Levenshtein distance. A result above ``max_distance`` may be inexact due to early exit."""
    if (
        max_distance is not None
        and max(abs(len(one) - len(other)), len(set(one) - set(other))) > max_distance
    ):
        return max_distance + 1
    row = list(range(len(other) + 1))
    for i, char in enumerate(one, 1):
        prev_row, row = row, [i]
        for j, other_char in enumerate(other, 1):
            row.append(
                min(
                    prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char != other_char)
                )
            )
        if max_distance is not None and min(row) > max_distance:
            return max_distance + 1
    return row[-1]


def likeness(one, other):
    """Return the normalized Levenshtein similarity (1 - distance / longer length), exact for scores >= 0.75."""
    length = max(len(one), len(other))
    return 1 - Fraction(edit_distance(one, other, length // 4), length)


def best_window(one, other):
    short, long = sorted((one, other), key=len)
    return max(
        likeness(short, long[start : start + len(short)])
        for start in range(len(long) - len(short) + 1)
    )


def lcs_length(one, other):
    row = [0] * (len(other) + 1)
    for char in one:
        prev_row, row = row, [0]
        for j, other_char in enumerate(other, 1):
            row.append(
                prev_row[j - 1] + 1 if char == other_char else max(prev_row[j], row[-1])
            )
    return row[-1]


def sort_rows(rows, *columns):
    """Return the rows sorted by the given columns, nulls last."""
    return sorted(
        rows, key=lambda row: [(row[name] is None, row[name]) for name in columns]
    )


def groups(rows, key):
    """Group rows by a column, multiple columns or a key function, preserving row order."""
    grouped = defaultdict(list)
    for row in rows:
        value = (
            key(row)
            if callable(key)
            else row[key] if isinstance(key, str) else tuple(map(row.get, key))
        )
        grouped[value].append(row)
    return grouped


def group_by_non_null_key(rows, key):
    return [group for value, group in groups(rows, key).items() if value is not None]


def fill(rows, column):
    """Forward-fill nulls in ``column`` in place, backfilling any leading nulls."""
    fill_value = first(*(row[column] for row in rows))
    for row in rows:
        fill_value = row[column] = first(row[column], fill_value)


class Missing(dict):
    """A dict that returns None for missing keys, used for lookups and their rows."""

    def __missing__(self, key):
        return None


def build_first_row_lookup(rows, key):
    first_rows = {
        value: group[0]
        for value, group in groups(sheet(rows), key).items()
        if value is not None
    }
    return lambda value: Missing(first_rows.get(value, {}))


def build_asset_lookup(tables):
    lookup = build_first_row_lookup(
        tables["assets"], lambda row: plate_key(row["plate"])
    )
    return lambda plate: lookup(plate_key(plate))


def build_catalog_lookup(tables):
    lookup = build_first_row_lookup(tables["part_catalog"], "sku")
    return lambda sku: lookup(clean(sku))
