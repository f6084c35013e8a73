"""Tests for parsing manually entered values. All malformed inputs are synthetic."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetspark.functions import numbers, plates, text, times
from fleetspark.functions.draws import seeded_randint
from fleetspark.plans.complaints import fragments
from tests.bruteforce import cells

CASES = {
    plates.standard_plate: {
        "b1234abc": "B 1234 ABC",
        " B 1234 ABC ": "B 1234 ABC",
        "D5678EFG": "D 5678 EFG",
        "B1111": "B 1111",
        "B1234ABCD": "B 1234 ABC",
        "AB 1234 CD": None,
        "12345": None,
        "": None,
        None: None,
    },
    plates.plate_key: {" b 12 x\n": "B12X", "NaN": None},
    text.clean: {
        "\u00a0a b\t": "a b",
        " None ": None,
        "nant": "nant",
        "a\nnan": "a\nnan",
        "\u3000": None,
    },
    text.slug: {
        "Walk-In Maintenance": "walk_in_maintenance",
        " A/B, c_d ": "a_b_cd",
        "★": "",
    },
    text.list_items: {" a b ,, c\n,": ["a b", "c"], " ": []},
    numbers.digits: {"12.345 km": 12345, "-5": 5, "abc": 0, "1" * 16: 0, None: 0},
    numbers.shorthand_price: {
        "100K": 100000,
        "100": 100000,
        "5000": 50000,
        "5k": 50000,
        "Rp 25.000": 25000,
        None: 0,
    },
    numbers.currency: {"Rp 15.000": 15000, "1,357,100": 1357100, "ask": 0, None: 0},
    numbers.number: {
        "Rp 15.000": 15,
        "1,500": 1500,
        "-1.005": Decimal("-1.01"),
        "1.2.3": 0,
        "9" * 14: 0,
    },
    fragments: {
        "Rem blong dan ban bocor. Lampu mati": ["rem blong", "ban bocor lampu mati"],
        "dan sedan dan\tdana": ["dan sedan", "dana"],
    },
    times.parse_time: {
        "3/4/2025": datetime(2025, 4, 3),
        "3-4-2025 9:05": datetime(2025, 4, 3, 9, 5),
        "2025-04-03T09:05:07.25+07:00": datetime(2025, 4, 3, 9, 5, 7, 250000),
        "31/4/2025": None,
        "2025-4-3": None,
        "2025-04-03 09:05:07Z": None,
    },
}


def evaluate(spark, function, schema, rows):
    df = spark.createDataFrame(rows, schema)
    return [row[0] for row in df.select(function(*map(F.col, df.columns))).collect()]


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_parses_known_inputs(spark, function):
    cases = CASES[function]
    assert evaluate(
        spark, function, "cell string", [(value,) for value in cases]
    ) == list(cases.values())


@pytest.mark.parametrize(
    ("function", "rule", "models"),
    [
        (
            times.parse_time,
            cells.read_time,
            ["2024-02-29T23:59:59.123456+07:00", "1/12/2025 7:30", "30-1-2025"],
        ),
        (
            lambda column: times.parse_time(column, True),
            lambda value: cells.read_time(value, True),
            ["12/31/2025 7:30:00"],
        ),
        (numbers.number, cells.number, ["-1,234.565", "Rp 45.000", "9999999999999.99"]),
        (plates.standard_plate, cells.standard_plate, ["B 1234 ABC", "d-5"]),
        (text.clean, cells.clean, [" nan", "None ", "a"]),
    ],
)
def test_matches_reference_on_fuzzed_inputs(spark, function, rule, models):
    rng, fuzzed = random.Random(0), []
    for _ in range(1500):
        value = rng.choice(models)
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(value) + 1)
            value = (
                value[:index]
                + rng.choice(["", *"01239-/:. Tn\u00a0\n٣"])
                + value[index + rng.randrange(2) :]
            )
        fuzzed.append(value)
    assert evaluate(
        spark, function, "cell string", [(value,) for value in fuzzed]
    ) == list(map(rule, fuzzed))


def test_clean_single_eval_matches_clean_on_leading_and_trailing_characters(spark):
    characters = [
        (chr(code_point),) for code_point in (*range(0x3100), 0xFEFF, 0x1F6F5)
    ]
    templates = F.lit(
        ["%1$s", "%1$sa", "a%1$s", "%1$s a%1$sb %1$s", "%1$sNaN", "nONE%1$s", "n%1$st"]
    )
    cases_df = spark.createDataFrame(characters, "edge string").select(
        "edge", F.explode(templates).alias("shape")
    )
    input_df = cases_df.select(F.printf("shape", "edge").alias("cell"))
    assert (
        input_df.filter(
            ~F.equal_null(text.clean("cell"), text.clean_single_eval(F.col("cell")))
        ).collect()
        == []
    )


def test_integer_parsing_matches_reference_up_to_max_precision(spark):
    inputs = [
        "0",
        "007",
        "12\n",
        "-12",
        "-",
        ".",
        "",
        None,
        "9" * 13,
        "9" * 14,
        "0" * 20 + "1",
        "9" * 20,
    ]
    assert evaluate(
        spark, numbers.number, "cell string", [(value,) for value in inputs]
    ) == list(map(cells.number, inputs))


def test_case_insensitive_deduplication_keeps_first_occurrence(spark):
    rows = [(["Ban", "Rem", "rem", "Oli", "BAN"],), ([],)]
    assert evaluate(
        spark, text.distinct_ignoring_case, "items array<string>", rows
    ) == [["Ban", "Rem", "Oli"], []]


def test_calendar_month_completes_on_same_day_of_month(spark):
    date_ranges = [
        (date(2025, 3, 11), date(2026, 3, 11)),
        (date(2025, 3, 11), date(2026, 3, 10)),
        (date(2025, 1, 31), date(2025, 2, 28)),
    ]
    assert evaluate(
        spark, times.calendar_months, "start date, end date", date_ranges
    ) == [12, 11, 0]


def test_wall_clock_times_ignore_daylight_saving(strained):
    before_dst, in_dst_gap = (
        F.lit(ts).cast(times.TIMESTAMP_TYPE)
        for ts in ("2024-09-07 23:00", "2024-09-08 00:30:00.0509")
    )
    row = strained.range(1).select(
        times.micros_between(before_dst, in_dst_gap),
        times.elapsed_days(before_dst, in_dst_gap),
        times.elapsed_days(in_dst_gap, before_dst),
        times.format_iso_timestamp(in_dst_gap),
        times.format_sheet_timestamp(times.truncate_to_midnight(in_dst_gap)),
    )
    assert tuple(row.first()) == (
        5_400_050_900,
        0,
        -1,
        "2024-09-08T00:30:00.050+07:00",
        "2024-09-08",
    )


def test_seeded_randint_covers_range_and_is_independent_of_partitioning(spark):
    def generate_values(num_partitions):
        return dict(
            spark.range(500)
            .repartition(num_partitions)
            .select("id", seeded_randint(5, 20, "gap", "id"))
            .collect()
        )

    assert generate_values(1) == generate_values(7)
    assert set(generate_values(1).values()) == set(range(5, 21))
