"""Brute-force reference for the ledger, fleet, tracking and roadside call reports."""

from collections import Counter
from datetime import date, datetime
from fractions import Fraction
from itertools import pairwise

from tests.bruteforce.cells import (
    DAY,
    clean,
    distinct,
    fill,
    groups,
    group_by_non_null_key,
    mean,
    sort_rows,
    plate_key,
    quantile,
    parse_date,
    sheet,
    total,
    upper,
    whole_days_between,
)
from tests.bruteforce.ledger import is_partner, get_sorted_part_logs, warranty_coverage

LINE_KEY = ("order_number", "sku", "vehicle_plate")


def category(unit):
    name = (unit["service_location_name"] or "").lower()
    is_internal = any(
        site in name for site in ("talvira", "kembora", "dorvana", "belisun", "kemuvan")
    )
    return (
        "B2B Repair"
        if "armada" in name
        else "Internal Repair" if is_internal else "Official Partner"
    )


def month_of(unit):
    return unit["created_at"].date().replace(day=1)


def warranty_cost_breakdown(tables):
    for group in groups(
        warranty_coverage(tables), ("warranty_coverage", "customer_category")
    ).values():
        yield group[0] | {
            "units": len(group),
            "percent": 100 * len(group) / len(tables["part_logs"]),
            "charged": total(group, "final_price"),
            "landed_cost": total(group, "old_price"),
            "vehicles": distinct(group, "vehicle_plate"),
        }


def warranty_claim_audit(tables):
    def normalize(label):
        return "WARRANT" if label == "WARRANTY" else label

    claims = [
        row
        | {
            "claimed": normalize(clean(row["warranty_status"]).upper()),
            "decided": normalize(row["warranty_coverage"]),
        }
        for row in warranty_coverage(tables)
        if clean(row["warranty_status"])
    ]
    for shop_claims in groups(claims, "service_location_name").values():
        for (claimed, decided), group in groups(
            shop_claims, ("claimed", "decided")
        ).items():
            if claimed != decided:
                yield group[0] | dict(
                    units=len(group),
                    charged=total(group, "final_price"),
                    share=len(group) / len(shop_claims),
                )


def tracking_status_upsert(tables):
    for edits in groups(
        sort_rows(tables["tracking_edits"], "edited_at", "edit_id"), LINE_KEY
    ).values():
        is_primed, changes = False, []
        for edit in edits:
            if bool(edit["is_primed"]) != is_primed:
                is_primed = not is_primed
                changes.append(edit)
        if changes:
            primed_at = changes[-1]["edited_at"] if is_primed else None
            yield changes[-1] | dict(
                is_primed=is_primed,
                primed_at=primed_at,
                created_at=changes[0]["edited_at"],
                changes=len(changes),
            )


def tracking_stats(tables):
    flags = [line["is_primed"] for line in tracking_status_upsert(tables)]
    return [
        {
            "tracked": len(flags),
            "primed": flags.count(True),
            "pending": flags.count(False),
        }
    ]


def with_row_numbers(rows, name="position"):
    return [row | {name: row_number} for row_number, row in enumerate(rows, 1)]


def list_primed_lines(tables):
    primed_lines = sort_rows(
        (line for line in tracking_status_upsert(tables) if line["is_primed"]),
        *LINE_KEY,
    )
    return with_row_numbers(
        sorted(primed_lines, key=lambda line: line["primed_at"], reverse=True)
    )


def tracked_lines(tables):
    lines = sort_rows(tracking_status_upsert(tables), *LINE_KEY)
    sorted_lines = sorted(
        lines, key=lambda line: line["primed_at"] or datetime.min, reverse=True
    )
    (counts,) = tracking_stats(tables)
    return [line | counts for line in with_row_numbers(sorted_lines)]


list_tracked_lines = tracked_lines


def manual_entry_queue(tables):
    primed_by_key = groups(list_primed_lines(tables), LINE_KEY)
    for unit in warranty_coverage(tables):
        is_eligible = (
            unit["customer_type"],
            unit["warranty_coverage"],
            category(unit),
        ) == ("GEL", "NOT_COVERED", "Internal Repair")
        if is_eligible and unit["sku"] not in ("GEN-006", "GEN-007", "GEN-035"):
            yield unit | {"is_primed": tuple(map(unit.get, LINE_KEY)) in primed_by_key}


def history_search(tables):
    return [
        unit
        for unit in get_sorted_part_logs(tables)
        if (unit["customer_type"], unit["warranty_status"], category(unit))
        == ("GEL", "NOT_COVERED", "Internal Repair")
        and (unit["order_number"] or "").lower().startswith("wo-")
        and unit["created_at"]
        and date(2025, 1, 1) <= unit["created_at"].date() <= date(2025, 6, 30)
        and unit["sku"] not in ("GEN-006", "GEN-007")
    ]


def history_page(tables):
    units = sort_rows(
        (
            unit
            for unit in get_sorted_part_logs(tables)
            if unit["customer_type"] == "GEL"
        ),
        "log_id",
    )
    ranked = with_row_numbers(
        sorted(units, key=lambda unit: unit["created_at"] or datetime.min, reverse=True)
    )
    return [
        unit | {"total_count": len(units), "location_category": category(unit)}
        for unit in ranked[50:100]
    ]


def coverage_history_page(tables):
    labeled_units = sort_rows(warranty_coverage(tables), "log_id")
    units = [
        unit for unit in labeled_units if unit["warranty_coverage"] == "PACKAGE_SERVICE"
    ]
    ranked = with_row_numbers(
        sorted(units, key=lambda unit: unit["created_at"] or datetime.min, reverse=True)
    )
    return [unit | {"total_count": len(units)} for unit in ranked[:50]]


def coverage_facets(tables):
    labels = sorted({unit["warranty_coverage"] for unit in warranty_coverage(tables)})
    return with_row_numbers(
        {"facet": "warranty_coverage", "value": label} for label in labels
    )


def filter_facets(tables):
    for facet in (
        "vehicle_plate",
        "item_name",
        "customer_type",
        "warranty_status",
        "sku",
        "service_location_name",
    ):
        values = sorted({unit[facet] for unit in tables["part_logs"]} - {None})
        yield from with_row_numbers(
            {"facet": facet, "value": value} for value in values
        )


def cohort_timeline(tables):
    for unit in warranty_coverage(tables):
        if (
            unit["vehicle_plate"] is not None
            and unit["created_at"]
            and unit["created_at"].year == 2025
        ):
            yield unit | {"month": month_of(unit)}


def most_active_vehicle(tables):
    top_vehicle_units = min(
        group_by_non_null_key(get_sorted_part_logs(tables), "vehicle_plate"),
        key=lambda units: (-len(units), units[0]["vehicle_plate"]),
        default=[],
    )
    return [unit | {"units": len(top_vehicle_units)} for unit in top_vehicle_units]


def replacement_matrix(tables):
    for key, group in groups(
        warranty_coverage(tables), ("vehicle_plate", "item_name")
    ).items():
        for unit in with_row_numbers(group, "column_no") if None not in key else ():
            is_package = unit["warranty_coverage"] == "PACKAGE_SERVICE"
            is_reset = unit["total_no"] > 1 == unit["yearly_no"]
            cell = "-" if unit["odometer"] is None else f"{unit['odometer']:,}"
            yield unit | {
                "cell": cell,
                "is_package": is_package,
                "is_reset": is_reset,
                "highlighted": is_package or is_reset,
            }


def cost_per_km(tables):
    units_with_odometer = [
        unit for unit in get_sorted_part_logs(tables) if (unit["odometer"] or 0) > 0
    ]
    for key, group in groups(
        units_with_odometer, ("vehicle_plate", "bike_type")
    ).items():
        min_km, max_km = (agg(unit["odometer"] for unit in group) for agg in (min, max))
        if None not in key and max_km > min_km:
            cost = total(group, "final_price")
            yield group[0] | {
                "total_cost": cost,
                "min_odometer": min_km,
                "max_odometer": max_km,
                "km_traveled": max_km - min_km,
                "service_count": len(group),
                "cost_per_km": float(cost) / (max_km - min_km),
            }


def top_cost_vehicles(tables):
    ranked = sorted(
        cost_per_km(tables),
        key=lambda row: (-row["cost_per_km"], row["vehicle_plate"], row["bike_type"]),
    )
    return [
        row | {"charted": row["position"] <= 20}
        for row in with_row_numbers(ranked[:100])
    ]


def get_costs_by_scope(tables):
    values = sorted(row["cost_per_km"] for row in cost_per_km(tables))
    return {"all": values, "top100": values[-100:]}.items()


def cost_per_km_summary(tables):
    for scope, values in get_costs_by_scope(tables):
        median = float(quantile(values, 0.5)) if values else None
        yield dict(
            scope=scope,
            vehicles=len(values),
            mean_cost=mean(values),
            median_cost=median,
            max_cost=max(values, default=None),
        )


def cost_per_km_histogram(tables):
    for scope, values in get_costs_by_scope(tables):
        edges = [
            float(quantile([values[0], values[-1]], Fraction(step, 30)))
            for step in range(31)
            if values
        ]
        for bin_number, (low, high) in enumerate(pairwise(edges), 1):
            bin_count = sum(
                low <= value and (value < high or bin_number == 30) for value in values
            )
            yield {
                "scope": scope,
                "bin": bin_number,
                "lower_edge": low,
                "upper_edge": high,
                "vehicles": bin_count,
            }


def tire_lifetime(tables):
    tires = [
        unit
        | {
            "customer_type": clean(unit["customer_type"]),
            "odometer": unit["odometer"] or 0,
        }
        for unit in get_sorted_part_logs(tables)
        if None not in (unit["vehicle_plate"], unit["sku"], unit["item_name"])
        and any(keyword in unit["item_name"].lower() for keyword in ("tire", "ban"))
    ]
    for history in group_by_non_null_key(tires, "vehicle_plate"):
        fill(history[::-1], "delivery_date")
        fill(history[::-1], "customer_type")
    for replacements in groups(tires, ("vehicle_plate", "sku")).values():
        start = replacements[0]["delivery_date"]
        baseline_km = 0
        for unit in with_row_numbers(replacements, "replacement_no"):
            days = (
                max(whole_days_between(start, unit["created_at"]), 0)
                if start and unit["created_at"]
                else 0
            )
            yield unit | {
                "cohort": "GEL" if is_partner(unit) else "NON-GEL",
                "baseline_km": baseline_km,
                "life_km": max(unit["odometer"] - baseline_km, 0),
                "life_months": round(days / 30.44, 1),
                "sequence": (
                    str(unit["replacement_no"]) if unit["replacement_no"] <= 5 else "6+"
                ),
            }
            start = unit["created_at"]
            baseline_km = unit["odometer"]


def summarize_lifetimes(lifetimes):
    columns = {
        "mean_months": "life_months",
        "mean_km": "life_km",
        "mean_price": "final_price",
    }
    return {"replacements": len(lifetimes)} | {
        name: mean(row[column] for row in lifetimes) for name, column in columns.items()
    }


def tire_life_summary(tables):
    return [summarize_lifetimes(list(tire_lifetime(tables)))]


def tire_cohort_metrics(tables):
    return [
        group[0] | summarize_lifetimes(group)
        for group in groups(tire_lifetime(tables), ("sequence", "cohort")).values()
    ]


def tire_cohort_pivot(tables):
    for sequence, rows in groups(tire_cohort_metrics(tables), "sequence").items():
        by_cohort = {row["cohort"]: row for row in rows}
        yield {"sequence": sequence} | {
            f"{prefix}_{suffix}": by_cohort.get(cohort, {}).get(column)
            for prefix, cohort in (("gel", "GEL"), ("non_gel", "NON-GEL"))
            for suffix, column in (
                ("km", "mean_km"),
                ("months", "mean_months"),
                ("count", "replacements"),
            )
        }


def get_vehicle_costs(tables):
    logs_by_plate = groups(
        tables["part_logs"], lambda unit: plate_key(unit["vehicle_plate"])
    )
    assets = group_by_non_null_key(
        sheet(tables["assets"]), lambda row: plate_key(row["plate"])
    )
    return [
        rows[0]
        | {"cost": total(logs_by_plate[plate_key(rows[0]["plate"])], "final_price")}
        for rows in assets
    ]


def fleet_kpis(tables):
    vehicles = get_vehicle_costs(tables)
    for status, group in (
        groups(vehicles, lambda row: row["status"] or "Unknown") | {None: vehicles}
    ).items():
        share = len(group) / len(vehicles) if vehicles else None
        yield dict(
            status=status,
            vehicles=len(group),
            share=share,
            mean_cost=mean(row["cost"] for row in group),
        )


def fleet_cost_distribution(tables):
    names = ("min_cost", "q1_cost", "median_cost", "q3_cost", "max_cost")
    for model, group in groups(
        get_vehicle_costs(tables), lambda row: upper(row["bike_type"]) or "UNKNOWN"
    ).items():
        costs = [row["cost"] for row in group]
        metrics = {
            name: float(quantile(costs, quartile / 4))
            for quartile, name in enumerate(names)
        }
        yield {"bike_type": model, "vehicles": len(costs)} | metrics


def defect_pareto(tables):
    sku_groups = sorted(
        group_by_non_null_key(get_sorted_part_logs(tables), "sku"),
        key=lambda units: (-len(units), units[0]["sku"]),
    )
    vehicle_count = distinct(tables["part_logs"], "vehicle_plate")
    for position, units in enumerate(sku_groups, 1):
        yield {
            "sku": units[0]["sku"],
            "replacements": len(units),
            "vehicles": distinct(units, "vehicle_plate"),
            "rate_per_vehicle": len(units) / vehicle_count if vehicle_count else None,
            "position": position,
            "cumulative_share": sum(map(len, sku_groups[:position]))
            / sum(map(len, sku_groups)),
        }


def defect_signals(tables):
    months = [date(year, month, 1) for year in (2024, 2025) for month in range(1, 13)]
    at_risk = {}
    for key, (asset, *_) in groups(
        sheet(tables["assets"]), lambda row: plate_key(row["plate"])
    ).items():
        if key is not None and (delivered_on := parse_date(asset["delivery_date"])):
            quarter = date(delivered_on.year, (delivered_on.month - 1) // 3 * 3 + 1, 1)
            cohort = (asset["bike_type"] or "UNKNOWN").upper(), quarter
            ages = {
                month: (month.year - delivered_on.year) * 12
                + month.month
                - delivered_on.month
                for month in months
            }
            at_risk |= {
                (key, month): (*cohort, age) for month, age in ages.items() if age >= 0
            }
    dated_units = (unit for unit in tables["part_logs"] if unit["created_at"])
    events = {
        (plate_key(unit["vehicle_plate"]), month_of(unit), unit["sku"])
        for unit in dated_units
    }
    cases = [
        (*at_risk[key, month], sku)
        for key, month, sku in events
        if (key, month) in at_risk and sku is not None
    ]
    exposure = Counter((model, age) for model, _, age in at_risk.values())
    baseline_counts = Counter((model, age, sku) for model, _, age, sku in cases)
    for (model, quarter, sku), count in Counter(
        (model, quarter, sku) for model, quarter, _, sku in cases
    ).items():
        ages = [age for *cohort, age in at_risk.values() if cohort == [model, quarter]]
        expected = sum(
            baseline_counts[model, age, sku] / exposure[model, age] for age in ages
        )
        is_flagged = count >= 3 and round((count - expected) / expected**0.5, 6) > 3
        metrics = dict(
            vehicle_months=len(ages),
            cases=count,
            expected=expected,
            ratio=count / expected,
        )
        yield dict(
            bike_type=model, delivery_quarter=quarter, sku=sku, flagged=is_flagged
        ) | metrics


def ledger_key_lookup(tables):
    units = sort_rows(warranty_coverage(tables), "log_id")
    units.sort(
        key=lambda unit: (unit["created_at"] is not None, unit["created_at"]),
        reverse=True,
    )
    for edit in sort_rows(tables["tracking_edits"], "edited_at", "edit_id")[-1:]:
        for column in ("vehicle_plate", "order_number", "sku"):
            matches = [unit for unit in units if unit[column] == edit[column]]
            yield from with_row_numbers(
                [unit | dict(lookup_by=column, hits=len(matches)) for unit in matches]
            )


def workshop_monthly_cost(tables):
    for month, units in groups(
        (unit for unit in get_sorted_part_logs(tables) if unit["created_at"]), month_of
    ).items():
        monthly_total = total(units, "final_price")
        for location_category, group in groups(units, category).items():
            charged = total(group, "final_price")
            yield {
                "month": month,
                "location_category": location_category,
                "units": len(group),
                "orders": distinct(group, "order_number"),
                "vehicles": distinct(group, "vehicle_plate"),
                "charged": charged,
                "share": float(charged / monthly_total) if monthly_total else None,
            }


def vehicle_identity_groups(tables):
    unvisited = [
        dict(
            row_id=row["row_id"],
            plate=plate_key(row["plate"]),
            vin=upper(row["vin"]),
            engine=upper(row["engine_no"]),
        )
        for row in sheet(tables["assets"])
    ]
    while unvisited:
        component = [unvisited.pop(0)]
        for node in component:
            neighbors = [
                row
                for row in unvisited
                if any(
                    node[key] and node[key] == row[key]
                    for key in ("plate", "vin", "engine")
                )
            ]
            component += neighbors
            unvisited = [row for row in unvisited if row not in neighbors]
        plate_count = distinct(component, "plate")
        vin_count = distinct(component, "vin")
        for node in component:
            yield node | dict(
                group_id=component[0]["row_id"],
                group_rows=len(component),
                plates=plate_count,
                vins=vin_count,
                needs_review=max(plate_count, vin_count) > 1,
            )


def calls(tables):
    return [
        {
            "day": call["called_at"].date(),
            "minutes": (
                call["response_minutes"]
                if (call["response_minutes"] or 0) >= 0
                else None
            ),
            "rating": (
                call["customer_rating"]
                if call["customer_rating"] in range(1, 6)
                else None
            ),
        }
        for call in {
            call["call_id"]: call for call in tables["roadside_calls"]
        }.values()
        if call["called_at"]
    ]


def roadside_kpis(tables):
    def summarize(day, incidents, rows, response_col, rating_col):
        minutes = mean(row[response_col] for row in rows)
        rating = mean(row[rating_col] for row in rows)
        return dict(
            call_day=day,
            incidents=incidents,
            mean_response=minutes,
            mean_rating=rating,
            over_target=(minutes or 0) > 30,
        )

    daily_kpis = [
        summarize(day, len(rows), rows, "minutes", "rating")
        for day, rows in groups(calls(tables), "day").items()
    ]
    return [
        *daily_kpis,
        summarize(None, len(calls(tables)), daily_kpis, "mean_response", "mean_rating"),
    ]


def stream_roadside_sla(tables):
    windowed_calls = [
        call | {"end": call["day"] + offset * DAY}
        for call in calls(tables)
        for offset in range(30)
    ]
    for end, group in groups(windowed_calls, "end").items():
        minutes = [call["minutes"] for call in group]
        breach_count = sum((value or 0) > 30 for value in minutes)
        yield {
            "window_end": end,
            "incidents": len(group),
            "over_target": breach_count,
            "mean_response": mean(minutes),
        }
