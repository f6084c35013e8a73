"""Impute a visit's four timestamps: arrival, start of work, end of work and billing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.draws import seeded_randint
from fleetspark.functions.text import case_when
from fleetspark.functions.times import TIMESTAMP_TYPE, truncate_to_midnight

VISIT_TIME_COLUMNS = ("created_at", "updated_at", "completed_at", "prize_finalized_at")

# Timestamps that can anchor the imputation, in priority order.
ANCHOR_COLUMNS = ("completed_at", "created_at", "updated_at")

# Ranges of minutes after the preceding timestamp, for filling missing values and correcting out-of-order ones.
DEFAULT_GAP_MINUTES = {
    "updated_at": (5, 20),
    "completed_at": (30, 90),
    "prize_finalized_at": (5, 15),
}
CORRECTION_GAP_MINUTES = {
    "updated_at": (5, 30),
    "completed_at": (15, 90),
    "prize_finalized_at": (5, 60),
}

# Hour-of-day ranges, end exclusive.
OPENING_HOURS = (7, 24)
OFFICE_HOURS = (8, 17)


def impute_timeline(visits: DataFrame, seed: int = 0) -> DataFrame:
    """Impute missing timestamps from the most reliable one, named in ``anchor``, and enforce chronological order.

    Random gaps are seeded by ``row_id``, so results are deterministic across runs. ``times_imputed``
    flags rows where any timestamp was filled or adjusted. Rows without an anchor are left unchanged.
    """
    missing_columns = {
        name: F.lit(None).cast(TIMESTAMP_TYPE)
        for name in VISIT_TIME_COLUMNS
        if name not in visits.columns
    }
    created, updated, completed, billed = VISIT_TIME_COLUMNS
    has_anchor = F.isnotnull("anchor")

    def random_int(salt: str, low: int, high: int) -> Column:
        return seeded_randint(low, high, f"{salt} {seed}", "row_id")

    def move_into_hours(hours: tuple[int, int], name: str, condition: Column) -> Column:
        seconds = random_int(f"clock {hours}", hours[0] * 3600, hours[1] * 3600 - 1)
        return F.when(
            condition, F.timestamp_add("SECOND", seconds, truncate_to_midnight(name))
        ).otherwise(F.col(name))

    def add_minutes(name: str, minutes: Column) -> Column:
        return F.timestamp_add("MINUTE", minutes, name)

    is_early_anchor = {
        name: (F.col("anchor") == name) & (F.hour(name) < OPENING_HOURS[0])
        for name in ANCHOR_COLUMNS
    }
    gaps = {
        name: random_int(f"before {name}", *minutes)
        for name, minutes in DEFAULT_GAP_MINUTES.items()
    }
    work_start = F.coalesce(
        updated,
        add_minutes(completed, -gaps[completed]),
        add_minutes(created, gaps[updated]),
    )
    timeline = (
        visits.withColumns(missing_columns)
        .withColumns(
            {
                "anchor": case_when(
                    (F.isnotnull(name), name) for name in ANCHOR_COLUMNS
                ),
                "_given": F.array(*VISIT_TIME_COLUMNS),
            }
        )
        .withColumns(
            {
                name: move_into_hours(OPENING_HOURS, name, is_early_anchor[name])
                for name in ANCHOR_COLUMNS
            }
        )
        .withColumn(
            created,
            move_into_hours(
                OFFICE_HOURS, created, F.col(created) == truncate_to_midnight(created)
            ),
        )
        .withColumn(updated, work_start)
        .withColumns(
            {
                created: F.coalesce(created, add_minutes(updated, -gaps[updated])),
                completed: F.coalesce(completed, add_minutes(updated, gaps[completed])),
            }
        )
        .withColumn(billed, F.coalesce(billed, add_minutes(completed, gaps[billed])))
    )
    for previous_name, name in zip(VISIT_TIME_COLUMNS, VISIT_TIME_COLUMNS[1:]):
        corrected_time = add_minutes(
            previous_name, random_int(f"late {name}", *CORRECTION_GAP_MINUTES[name])
        )
        out_of_order = has_anchor & (F.col(name) < F.col(previous_name))
        timeline = timeline.withColumn(
            name, F.when(out_of_order, corrected_time).otherwise(F.col(name))
        )
    return timeline.withColumn(
        "times_imputed", ~F.equal_null("_given", F.array(*VISIT_TIME_COLUMNS))
    ).drop("_given")
