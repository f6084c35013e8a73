"""Validate approximate aggregations against exact results and models against holdout data."""

from collections import defaultdict
from datetime import datetime
from itertools import pairwise, product
from statistics import fmean, median

import pytest

from fleetspark.models.complaint_labels import LabelModel
from fleetspark.models.tire_life import TireLifeModel
from fleetspark.queries.complaints import complaint_classifier
from fleetspark.queries.wear import (
    approx_part_life_quantiles,
    approx_vehicles_affected,
    tire_life_model,
)
from tests.bruteforce.cells import edit_distance, groups, sheet
from tests.bruteforce.ledger import get_sorted_part_logs
from tests.bruteforce.orders import count_fragments
from tests.bruteforce.reports import month_of, tire_lifetime
from tests.support import Dataset, assert_same_rows, get_sample_folder


@pytest.fixture(scope="module")
def larger(odd):
    dataset = Dataset(odd.spark, get_sample_folder("sf0.01"), odd.pool)
    dataset.start(
        [
            approx_vehicles_affected,
            approx_part_life_quantiles,
            tire_life_model,
            complaint_classifier,
        ]
    )
    return dataset


@pytest.fixture(params=["larger", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


def get_units_with_required_fields(dataset):
    return [
        unit
        for unit in get_sorted_part_logs(dataset.tables)
        if None not in map(unit.get, ("vehicle_plate", "sku", "created_at"))
    ]


def test_vehicle_counts_are_within_five_percent(data):
    plates_by_group = defaultdict(list)
    for unit in get_units_with_required_fields(data):
        for group_key in product((month_of(unit), None), (unit["sku"], None)):
            plates_by_group[group_key].append(unit["vehicle_plate"])
    rows = data.answer(approx_vehicles_affected)
    assert len(rows) == len(plates_by_group)
    for row in rows:
        plates = plates_by_group[row["month"], row["sku"]]
        assert row["units"] == len(plates)
        assert row["vehicles"] == pytest.approx(len(set(plates)), rel=0.05)


def test_lifetime_quantile_rank_error_is_within_one_percent(data):
    lifetimes_by_sku = defaultdict(list)
    units_with_odometer = [
        unit
        for unit in get_units_with_required_fields(data)
        if (unit["odometer"] or 0) > 0
    ]
    for (_, sku), replacements in groups(
        units_with_odometer, ("vehicle_plate", "sku")
    ).items():
        for previous, unit in pairwise(replacements):
            if unit["odometer"] > previous["odometer"]:
                lifetimes_by_sku[sku].append(unit["odometer"] - previous["odometer"])
    rows = data.answer(approx_part_life_quantiles)
    assert {row["sku"]: row["lives"] for row in rows} == {
        sku: len(values) for sku, values in lifetimes_by_sku.items()
    }
    for row, percentile in product(rows, (10, 50, 90)):
        count = row["lives"]
        ranked = enumerate(sorted(lifetimes_by_sku[row["sku"]]), 1)
        assert row[f"p{percentile}_km"] in {
            km
            for rank, km in ranked
            if abs(rank - count * percentile / 100) <= count / 100 + 1
        }


def test_tire_model_holdout_error_is_comparable_to_group_median_baseline(larger):
    valid_lifetimes = [
        lifetime
        for lifetime in tire_lifetime(larger.tables)
        if lifetime["replacement_no"] > 1
        and lifetime["created_at"]
        and 1000 <= lifetime["life_km"] <= 60000
    ]
    split = groups(
        valid_lifetimes, lambda lifetime: lifetime["created_at"] < datetime(2025, 10, 1)
    )
    training_groups = groups(split[True], ("sku", "cohort"))
    rows = larger.answer(tire_life_model)
    assert_same_rows(rows, split[False], ignore=["predicted_km"])

    def predict_baseline(row):
        return median(
            lifetime["life_km"]
            for lifetime in training_groups.get(
                (row["sku"], row["cohort"]), split[True]
            )
        )

    model_mae = fmean(abs(row["predicted_km"] - row["life_km"]) for row in rows)
    assert model_mae <= 1.1 * fmean(
        abs(predict_baseline(row) - row["life_km"]) for row in rows
    )


def test_unseen_combination_falls_back_to_sku_and_cohort_effects(spark):
    lifetimes = (
        [("soft", "hard riders", 5000)] * 9
        + [("soft", "gentle", 15000)] * 9
        + [("tough", "gentle", 40000)] * 9
    )
    model = TireLifeModel.fit(
        spark.createDataFrame(lifetimes, "sku string, cohort string, life_km long")
    )
    tires_df = spark.createDataFrame(
        [("tough", "hard riders"), ("unheard of", "others")],
        "sku string, cohort string",
    )
    assert dict(model.predict(tires_df).select("sku", "predicted_km").collect()) == {
        "tough": 20000,
        "unheard of": 15000,
    }


def test_classifier_assigns_training_label_to_every_fragment(data):
    rows = data.answer(complaint_classifier)
    training_labels = {
        row["label"]
        for row in sheet(data.tables["complaint_phrases"])
        if row["row_id"] % 5
    } - {None}
    assert {row["fragment"]: row["occurrences"] for row in rows} == count_fragments(
        data.tables
    )
    assert all(
        row["label"] in training_labels and 0 < row["confidence"] <= 1 for row in rows
    )


def test_classifier_holdout_accuracy_meets_edit_distance_baseline(larger):
    predictions = {
        row["fragment"]: row["label"] for row in larger.answer(complaint_classifier)
    }
    examples = [
        row
        for row in sheet(larger.tables["complaint_phrases"])
        if row["phrase"] and row["label"]
    ]
    training = [
        (row["phrase"].lower(), row["label"]) for row in examples if row["row_id"] % 5
    ]
    holdout = [
        (row["phrase"].lower(), row["label"])
        for row in examples
        if not row["row_id"] % 5
    ]
    holdout = [(phrase, label) for phrase, label in holdout if phrase in predictions]

    def predict_nearest_label(phrase):
        return min(
            (edit_distance(phrase, training_phrase), label)
            for training_phrase, label in training
        )[1]

    accuracy = fmean(predictions[phrase] == label for phrase, label in holdout)
    assert len(holdout) >= 30
    assert accuracy >= max(
        0.9, fmean(predict_nearest_label(phrase) == label for phrase, label in holdout)
    )


def test_empty_training_set_yields_null_predictions(spark):
    model = LabelModel.fit(
        spark.createDataFrame([], "row_id long, text string, label string")
    )
    assert tuple(
        model.predict(spark.createDataFrame([("rem",)], "text string")).first()
    ) == ("rem", None, None)


@pytest.mark.parametrize("model", [tire_life_model, complaint_classifier])
def test_predictions_are_independent_of_partitioning(datasets, model):
    odd_rows, strained_rows = (
        sorted(datasets[name].answer(model), key=repr) for name in ("odd", "strained")
    )
    assert odd_rows == strained_rows
