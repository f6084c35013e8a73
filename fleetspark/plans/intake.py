"""Normalize workshop forms with different layouts to a common schema."""

from collections.abc import Collection, Mapping
from datetime import datetime
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetspark.config import DEFAULT_SETTINGS, FormConfig, Settings
from fleetspark.functions.numbers import digits, shorthand_price
from fleetspark.functions.plates import standard_plate
from fleetspark.functions.text import (
    all_of,
    clean,
    clean_single_eval,
    distinct_ignoring_case,
    case_when,
    list_items,
)
from fleetspark.functions.times import parse_time, timestamp_literal
from fleetspark.operators.keyed import union_by_name

TIME_FIELDS = ("created_at", "completed_at")
TEXT_FIELDS = (
    "customer_name",
    "driver_category",
    "service_location_name",
    "service_type",
    "completed_by",
    "customer_problems",
    "action_description",
)

# Month-first parsing is considered once more than this percentage of a field's values fail day-first parsing.
UNREADABLE_PERCENT = 30

# Maps each timestamp field to the sources that use a month-first date format.
MonthFirst = Mapping[str, Collection[str]]
# Maps each form to its row count, followed by the day-first and month-first parse failure counts per timestamp field.
DateVotes = dict[str, list[int]]


def union_forms(
    sheets: Mapping[str, DataFrame], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Union the form sheets, each with its own ``row_id`` and columns, into one intake table.

    Row IDs are interleaved by the order of the forms in the settings, so they stay stable as sheets grow.
    """
    sources = list(settings.forms)
    return union_by_name(
        sheet_df.select(
            (F.col("row_id") * len(sources) + sources.index(source)).alias("row_id"),
            F.lit(source).alias("source"),
            F.struct(*sheet_df.drop("row_id").columns).alias(source.lower()),
        )
        for source, sheet_df in sheets.items()
    )


def harmonize(
    intake_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    passthrough_columns: Collection[str] = (),
) -> DataFrame:
    """Return the submissions that pass their form's filter, in the common schema plus any ``passthrough_columns``.

    All forms share one scan and one projection. Timestamps remain strings, to be parsed by ``parse_times``.
    """
    selector = _FormCellSelector(intake_df.schema, settings.forms)
    submissions_df = intake_df.filter(selector.passes_filter()).select(
        "row_id",
        F.col("source").alias("data_source"),
        *(
            selector.field(name).alias(name)
            for name in ("vehicle_license_plate", "odometer", "total_price")
        ),
        list_items(F.array_join(F.transform(selector.spares(), clean), ",")).alias(
            "item_name"
        ),
        *(selector.field(name).alias(name) for name in (*TEXT_FIELDS, *TIME_FIELDS)),
        *passthrough_columns,
    )
    return submissions_df.withColumns(
        {
            "vehicle_license_plate": standard_plate("vehicle_license_plate"),
            "odometer": digits("odometer"),
            "total_price": shorthand_price(F.col("total_price")),
            "item_name": F.nullif(
                F.array_join(distinct_ignoring_case(F.col("item_name")), ", "),
                F.lit(""),
            ),
        }
    )


def get_excluded_submissions(
    intake_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the raw submissions that ``harmonize`` filters out, such as requests that were never carried out."""
    return intake_df.filter(
        ~_FormCellSelector(intake_df.schema, settings.forms).passes_filter()
    )


def get_submitted_plates(
    intake_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the normalized ``plate`` of every submission, including excluded ones."""
    submitted_plate = _FormCellSelector(intake_df.schema, settings.forms).field(
        "vehicle_license_plate"
    )
    return intake_df.select(standard_plate(submitted_plate).alias("plate"))


def count_date_votes(
    submissions_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    previous_votes: DateVotes | None = None,
    weight: int = 1,
) -> DateVotes:
    """Count the harmonized submissions and their timestamp parse failures per form, added to ``previous_votes``.

    Use a ``weight`` of -1 to retract submissions that were already counted.
    """
    failure_counts = [
        F.count_if(parse_time(name, month_first).isNull())
        for name in TIME_FIELDS
        for month_first in (False, True)
    ]
    configured_df = submissions_df.filter(F.col("data_source").isin(*settings.forms))
    votes = dict(previous_votes or {})
    for source, *counts in (
        configured_df.groupBy("data_source")
        .agg(F.count("*"), *failure_counts)
        .collect()
    ):
        votes[source] = [
            old + weight * new
            for old, new in zip_longest(votes.get(source, ()), counts, fillvalue=0)
        ]
    return votes


def month_first_from_votes(votes: DateVotes) -> MonthFirst:
    """Return the forms that use month-first dates for each timestamp field, based on parse failure counts."""
    sources_by_field = {name: [] for name in TIME_FIELDS}
    for source, (row_count, *failure_counts) in sorted(votes.items()):
        for name, day_first_failures, month_first_failures in zip(
            TIME_FIELDS, failure_counts[::2], failure_counts[1::2]
        ):
            if (
                day_first_failures * 100 > row_count * UNREADABLE_PERCENT
                and month_first_failures < day_first_failures
            ):
                sources_by_field[name].append(source)
    return sources_by_field


def detect_month_first(
    submissions_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> MonthFirst:
    """Infer from the data which forms and fields use month-first dates."""
    return month_first_from_votes(count_date_votes(submissions_df, settings))


def declared_month_first(settings: Settings = DEFAULT_SETTINGS) -> MonthFirst:
    """Return the forms configured as month-first, for streaming jobs, which never see a form's full data."""
    return dict.fromkeys(
        TIME_FIELDS,
        [source for source, form in settings.forms.items() if form.month_first],
    )


def parse_times(submissions_df: DataFrame, month_first: MonthFirst) -> DataFrame:
    """Parse the timestamp fields, recording the format in ``created_month_first`` and ``completed_month_first``."""
    columns = {}
    for name in TIME_FIELDS:
        is_month_first = F.col("data_source").isin(list(month_first[name]))
        columns[name] = F.when(
            is_month_first, parse_time(name, month_first=True)
        ).otherwise(parse_time(name))
        columns[name.replace("_at", "_month_first")] = is_month_first
    return submissions_df.withColumns(columns)


def with_timestamps(
    harmonized_df: DataFrame,
    month_first: MonthFirst,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Parse the timestamps and add ``processing_at``, which loads use to select submissions."""
    completion_sources = [
        source for source, form in settings.forms.items() if form.due_on_completion
    ]
    completion_time = F.when(
        F.col("data_source").isin(completion_sources), F.col("completed_at")
    )
    parsed_df = parse_times(harmonized_df, month_first)
    return parsed_df.withColumn(
        "processing_at", F.coalesce(completion_time, "created_at", "completed_at")
    )


def read_submissions(
    intake_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Harmonize the submissions and parse their timestamps using the date format inferred for each form."""
    harmonized_df = harmonize(intake_df, settings)
    return with_timestamps(
        harmonized_df, detect_month_first(harmonized_df, settings), settings
    )


def due_between(
    submissions_df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Filter to submissions with ``processing_at`` between ``start`` and ``end``, both inclusive and optional."""
    processing_at = F.col("processing_at")
    lower_bound = (
        processing_at.isNotNull()
        if start is None
        else processing_at >= timestamp_literal(start)
    )
    return submissions_df.filter(
        lower_bound
        if end is None
        else lower_bound & (processing_at <= timestamp_literal(end))
    )


class _FormCellSelector:
    """Selects each row's values from the struct column of its source form. Missing fields resolve to null."""

    def __init__(self, schema: StructType, forms: Mapping[str, FormConfig]):
        self._present = {
            f"{form_field.name}.{cell_name}"
            for form_field in schema
            if isinstance(form_field.dataType, StructType)
            for cell_name in form_field.dataType.names
        }
        self._null = F.lit(None).cast("string")
        source = F.col("source")
        self._forms = [
            (source == name, name.lower(), form) for name, form in forms.items()
        ]

    def field(self, name: str) -> Column:
        """Return the cleaned field. Selecting the raw value first and cleaning it once keeps generated code small."""
        candidates = [
            (is_form, self._choices(struct_name, form, name))
            for is_form, struct_name, form in self._forms
        ]
        values_by_priority = [
            clean_single_eval(
                case_when(
                    (is_form, cells[priority])
                    for is_form, cells in candidates
                    if priority < len(cells)
                )
            )
            for priority in range(max(len(cells) for _, cells in candidates))
        ]
        return F.coalesce(*values_by_priority, self._null)

    def spares(self) -> Column:
        return case_when(
            (
                is_form,
                F.array(
                    self._null, *(self._cell(struct_name, name) for name in form.spares)
                ),
            )
            for is_form, struct_name, form in self._forms
        )

    def passes_filter(self) -> Column:
        cases = []
        for is_form, struct_name, form in self._forms:
            predicates = [
                F.lower(self._cell(struct_name, name)).contains(keyword.lower())
                for name, keyword in form.must_contain.items()
            ]
            for name in form.required:
                predicates.append(
                    F.coalesce(
                        *map(clean, self._choices(struct_name, form, name)), self._null
                    ).isNotNull()
                )
            if predicates:
                cases.append((is_form, all_of(predicates).eqNullSafe(True)))
        return case_when(cases, True)

    def _choices(self, struct_name: str, form: FormConfig, field: str) -> list[Column]:
        if field in form.constants:
            return [F.lit(form.constants[field])]
        return [self._cell(struct_name, name) for name in form.cells.get(field, ())]

    def _cell(self, struct_name: str, name: str) -> Column:
        return (
            F.col(f"{struct_name}.`{name}`")
            if f"{struct_name}.{name}" in self._present
            else self._null
        )
