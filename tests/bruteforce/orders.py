"""Brute-force reference for work order cleaning: services, drivers, mechanics, locations, complaints, IDs, odometers."""

import json
import re
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction
from functools import cache
from itertools import pairwise

from tests.bruteforce import forms
from tests.bruteforce.cells import (
    DAY,
    build_asset_lookup,
    best_window,
    split_commas,
    exact_days_between,
    fill,
    first,
    matches_pattern,
    groups,
    group_by_non_null_key,
    likeness,
    mean,
    sort_rows,
    quantile,
    parse_date,
    sheet,
    upper,
    whole_days_between,
)

SERVICE_CLASSES = {
    "Regular": ("Interval Service", "Regular Service", "Warranty Claim"),
    "Urgent": ("Pause Unit", "Driver Coming (Trouble)"),
    "Storing": ("Mechanic Visit (CS)", "Campaign (Big Issue)"),
    "Walk-In Maintenance": ("Walk In", "Broken Unit"),
    "Repo Maintenance": ("Repo", "Reppo", None),
}
PLATE = "vehicle_license_plate"


def visits(tables):
    """Return cleaned work orders sorted by creation time."""
    return sort_rows(sheet(tables["work_orders"]), "created_at", "row_id")


def service_type_codes(tables):
    for row in visits(tables):
        raw_type = row["service_type"]
        service_class = next(
            (name for name, aliases in SERVICE_CLASSES.items() if raw_type in aliases),
            raw_type,
        )
        code = re.sub(
            r"\s+",
            "_",
            re.sub(r"[^a-z0-9\s]", "", re.sub("[,/-]", " ", service_class.lower())),
        ).strip("_")
        yield row | {"service_class": service_class, "service_code": code}


def fill_driver_details(tables):
    rows = visits(tables)
    for history in group_by_non_null_key(rows, PLATE):
        fill(history, "customer_name")
        fill(history, "driver_category")
    for row in rows:
        channel, category = upper(row["customer_type"]) or "", row["driver_category"]
        fallback = (
            "Driver GEL"
            if "GEL" in channel
            else "Driver Partner" if "DAX" in channel else "Direct Customer"
        )
        matches = [
            name
            for name in ("B2C", "Ojexa", "Kurivo", "Antrio")
            if name.lower() in (category or "").lower()
        ]
        yield row | {
            "customer_name": row["customer_name"] or fallback,
            "driver_category": first(*matches, category),
        }


def normalize_text(text):
    return re.sub(r"[^a-z0-9,\s]", "", (text or "").lower())


def work_orders_json_export(tables):
    for row in visits(tables):
        channel = upper(row["customer_type"])
        user_type = "DIRECT_USER" if channel == "EKB" else "PARTNER_USER"
        partner = {"EKB": None, "GEL": "ARMADA"}.get(channel, row["customer_type"])
        payloads = {
            "asset_metadata": dict(
                partner_id=None,
                partner_name=partner,
                vehicle_owner_id=None,
                vehicle_owner_name=None,
            ),
            "asset_telemetry": {
                "batteries": [],
                "vehicle": {"odometer": row["odometer"] or 0},
            },
            "customer_metadata": dict(
                customer_type=None,
                partner_id=None,
                partner_name=partner,
                user_type=user_type,
            ),
            "customer_problems_parsed": split_commas(
                normalize_text(row["customer_problems"])
            ),
        }
        serialized = {
            name: json.dumps(value, separators=(",", ":"), ensure_ascii=False)
            for name, value in payloads.items()
        }
        created_iso = (
            row["created_at"]
            and row["created_at"].isoformat(timespec="milliseconds") + "+07:00"
        )
        yield row | serialized | {
            "customer_class": user_type,
            "partner_name": partner,
            "created_text": created_iso,
        }


def match_mechanics(tables):
    mechanics = sheet(tables["mechanics"])
    for row in visits(tables):
        raw_name = row["completed_by"] or ""
        matches = [
            (mechanic["name"], mechanic["mechanic_id"])
            for mechanic in mechanics
            if len(raw_name) >= 3
            and matches_pattern(mechanic["pattern"], raw_name, r"\b")
        ]
        if row["service_type"] == "Official Partner Service":
            matches = [("Mechanic Workshop Partner", "FALLBACK")]
        yield row | dict(
            zip(
                ("mechanic_name", "operator_id"),
                first(*matches, ("service advisor", "FALLBACK")),
            )
        )


def work_orders_remap_locations(tables):
    shops = [
        shop
        for shop in sheet(tables["workshops"])
        if shop["location_id"] and shop["name"]
    ]
    for row in visits(tables):
        raw_name, shop = row["service_location_name"], None
        if raw_name is None:
            status = "EMPTY_FROM_SOURCE"
        elif exact_matches := [
            shop for shop in shops if shop["name"].lower() == raw_name.lower()
        ]:
            status, shop = "EXACT_MATCH", exact_matches[-1]
        elif pattern_matches := [
            shop for shop in shops if matches_pattern(shop["pattern"], raw_name)
        ]:
            status, shop = "PATTERN_MATCH", pattern_matches[0]
        else:
            status = "NOT_IN_MASTER:" + raw_name
        yield row | {
            "service_location_name": shop["name"] if shop else raw_name,
            "service_location_id": shop and shop["location_id"],
            "unresolved": not shop,
            "status": status,
        }


def location_status_breakdown(tables):
    counts = Counter(
        (row["status"], row["unresolved"])
        for row in work_orders_remap_locations(tables)
    )
    top_unresolved = sorted(
        (key for key in counts if key[1]), key=lambda key: (-counts[key], key)
    )[:20]
    for key, orders in counts.items():
        rank = top_unresolved.index(key) + 1 if key in top_unresolved else None
        yield dict(
            status=key[0],
            unresolved=key[1],
            orders=orders,
            percent=100 * orders / counts.total(),
            review_rank=rank,
        )


def assign_order_ids(tables):
    rows = sort_rows(sheet(tables["work_orders"]), "vehicle_vin", "row_id")
    used_ids = {row["order_id"] for row in rows}
    for row in rows:
        if row["order_id"] is None and row["created_at"]:
            base = (
                max(
                    (row["created_at"] - datetime(2024, 1, 1))
                    // timedelta(milliseconds=1),
                    0,
                )
                * 4194304
                + 135168
            )
            sequence = next(
                candidate
                for candidate in range(4096)
                if f"WO-{base + candidate}" not in used_ids
            )
            used_ids.add(f"WO-{base + sequence}")
            yield row | {"sequence": sequence, "order_id": f"WO-{base + sequence}"}


def capitalized(text):
    return text[:1].upper() + text[1:].lower()


def complaint_dictionary(tables):
    complete_rows = [
        row for row in sheet(tables["complaint_phrases"]) if None not in row.values()
    ]
    for (label, section), group in sorted(
        groups(complete_rows, ("label", "section")).items()
    ):
        part = capitalized(group[0]["component"])
        fault = capitalized(group[0]["fault"])
        fault = "Aus/TWI" if fault == "Aus(twi)" else fault
        names = {
            "neutral": f"{part} {fault}",
            "front": f"{part} Depan {fault}",
            "rear": f"{part} Belakang {fault}",
        }
        names |= dict.fromkeys(
            ("rear/front", "left/right", "all"), f"Semua {part} {fault}"
        )
        name = names.get(section.lower(), " ".join(map(capitalized, label.split("_"))))
        yield group[0] | {
            "problem_name": name,
            "phrases": sorted({row["phrase"].lower() for row in group}),
        }


def fragments(text):
    return [
        part.strip()
        for part in re.split(r",|\n|(?<=\s)dan(?=\s)", normalize_text(text))
        if part.strip()
    ]


@cache
def complaint_score(fragment, phrase):
    token_sorted = (" ".join(sorted(text.split())) for text in (fragment, phrase))
    scores = [likeness(fragment, phrase), Fraction(95, 100) * likeness(*token_sorted)]
    if max(len(fragment), len(phrase)) >= 1.5 * min(len(fragment), len(phrase)):
        scores.append(Fraction(9, 10) * best_window(fragment, phrase))
    return max(scores)


def complaint_matches(tables):
    candidates = [
        row | {"phrase": phrase}
        for row in complaint_dictionary(tables)
        for phrase in row["phrases"]
    ]

    @cache
    def find_best_match(fragment):
        best = max(
            candidates,
            key=lambda candidate: complaint_score(fragment, candidate["phrase"]),
            default=None,
        )
        if best and (score := complaint_score(fragment, best["phrase"])) > Fraction(
            85, 100
        ):
            return best | {"score": float(score)}
        return dict.fromkeys(("phrase", "label", "section", "problem_name", "score"))

    for row in visits(tables):
        for position, fragment in enumerate(fragments(row["customer_problems"]), 1):
            yield find_best_match(fragment) | {
                "row_id": row["row_id"],
                "position": position,
                "fragment": fragment,
            }


def normalize_complaints(tables):
    matches_by_row_id = groups(complaint_matches(tables), "row_id")
    for row in visits(tables):
        matches = matches_by_row_id[row["row_id"]]
        names = [match["problem_name"] for match in matches if match["score"]]
        text = ", ".join(names) if names else row["customer_problems"]
        yield row | {
            "customer_problems": text,
            "fragments": len(matches),
            "matched": len(names),
            "names": names,
        }


def recurring_issues(tables):
    valid_rows = [
        row for row in normalize_complaints(tables) if row[PLATE] and row["created_at"]
    ]
    occurrences = sorted(
        {
            (row[PLATE], name, row["created_at"].date())
            for row in valid_rows
            for name in row["names"]
        }
    )
    for (plate, name), group in groups(
        occurrences, lambda occurrence: occurrence[:2]
    ).items():
        recurrences = [
            ((curr[2] - prev[2]).days, curr[2])
            for prev, curr in pairwise(group)
            if (curr[2] - prev[2]).days <= 30
        ]
        if recurrences:
            yield {
                PLATE: plate,
                "problem_name": name,
                "occurrences": len(group),
                "recurrences": len(recurrences),
                "shortest_days": min(recurrences)[0],
                "last_recurrence": recurrences[-1][1],
            }


def count_fragments(tables):
    return Counter(
        fragment
        for row in visits(tables)
        for fragment in fragments(row["customer_problems"])
    )


def approx_unknown_complaints(tables):
    known = {
        phrase for row in complaint_dictionary(tables) for phrase in row["phrases"]
    }
    unknown = Counter(
        {
            fragment: count
            for fragment, count in count_fragments(tables).items()
            if fragment not in known
        }
    )
    for fragment, count in unknown.items():
        if count * 500 >= unknown.total():
            yield {
                "fragment": fragment,
                "occurrences": count,
                "total_unknown": unknown.total(),
            }


def estimate_zero_odometer(tables):
    last_valid_by_plate = {}
    for row in visits(tables):
        reading = row["odometer"] or 0
        last_valid = last_valid_by_plate.get(row[PLATE])
        if reading > 0 and row[PLATE]:
            last_valid_by_plate[row[PLATE]] = row
        is_estimated = bool(reading == 0 and last_valid and row["created_at"])
        if is_estimated:
            reading = last_valid["odometer"] + 100 * whole_days_between(
                last_valid["created_at"], row["created_at"]
            )
        yield row | {"odometer": reading, "estimated": is_estimated}


def flag_odometer_anomalies(tables):
    latest_by_vin = {}
    for row in visits(tables):
        reading = row["reading"] = (
            row["odometer"] if (row["odometer"] or 0) >= 0 else None
        )
        prev = latest_by_vin.get(row["vehicle_vin"])
        if row["vehicle_vin"]:
            latest_by_vin[row["vehicle_vin"]] = row
        days = (
            exact_days_between(prev["created_at"], row["created_at"])
            if prev and row["created_at"]
            else None
        )
        km = (
            reading - prev["reading"]
            if prev and None not in (reading, prev["reading"])
            else None
        )
        is_anomaly = km is not None and (
            km < 0 or (days is not None and km > 600 * days)
        )
        yield row | {
            "delta_days": None if days is None else float(days),
            "delta_km": km,
            "km_per_day": float(km / days) if days and km is not None else None,
            "is_anomaly": is_anomaly,
            "needs_impute": is_anomaly
            or reading is None
            or (reading == 0 and prev is not None),
        }


def flag_odometer_outliers(tables):
    readings = [
        row
        for row in visits(tables)
        if row["odometer"] is not None and row["odometer"] >= 0
    ]
    for history in group_by_non_null_key(readings, "vehicle_vin"):
        q1, q3 = (
            quantile([row["odometer"] for row in history], probability)
            for probability in (0.25, 0.75)
        )
        for row in history if len(history) >= 4 and q3 > q1 else ():
            if max(q1 - row["odometer"], row["odometer"] - q3) > 3 * (q3 - q1):
                yield row | {
                    "q1": float(q1),
                    "q3": float(q3),
                    "side": "low" if row["odometer"] < q1 else "high",
                }


def repair_odometer(tables):
    delivery_by_vin = {}
    for asset in sheet(tables["assets"]):
        delivery_by_vin[asset["vin"]] = first(
            delivery_by_vin.get(asset["vin"]), parse_date(asset["delivery_date"])
        )
    latest_by_vin = {}
    for row in flag_odometer_anomalies(tables):
        vin = row["vehicle_vin"]
        created_at = row["created_at"]
        clean_reading = reading = row["reading"]
        if vin and created_at:
            age_days = (
                exact_days_between(delivery_by_vin[vin], created_at)
                if delivery_by_vin.get(vin)
                else 0
            )
            prev_reading, prev_created_at = latest_by_vin.get(vin, (None, None))
            if vin not in latest_by_vin and not reading and age_days > 0:
                clean_reading = round(150 * age_days)
            elif prev_reading is not None:
                days = exact_days_between(prev_created_at, created_at) or Fraction(
                    1, 100
                )
                is_jump = reading is not None and (
                    reading < prev_reading or reading - prev_reading > 600 * days
                )
                is_plausible = is_jump and age_days > 0 and reading > 10 * age_days
                accept_jump = is_plausible and abs(reading - 150 * age_days) < abs(
                    prev_reading - 150 * age_days
                )
                if not accept_jump and (is_jump or not reading or row["is_anomaly"]):
                    clean_reading = round(prev_reading + 150 * days)
            latest_by_vin[vin] = clean_reading, created_at
        yield row | {"odometer_clean": clean_reading}


def rescale_odometer_by_age(tables):
    get_asset = build_asset_lookup(tables)
    for row in visits(tables):
        raw_age = get_asset(row[PLATE])["vehicle_age"] or ""
        age = int(raw_age) if re.fullmatch("[0-9]{1,4}", raw_age) else None
        max_digits = (
            None if age is None else 5 if age <= 12 else 6 if age == 24 else None
        )
        reading = row["odometer"]
        digits = str(row["odometer"])
        if max_digits and (reading or 0) > 0 and len(digits) > max_digits:
            reading = int(digits[:max_digits]) + (digits[max_digits] >= "5")
        yield row | {
            "vehicle_age": age,
            "odometer": reading,
            "rescaled": reading != row["odometer"],
        }


def filter_valid_readings(rows):
    return [
        row
        for row in rows
        if row["vehicle_vin"] and row["created_at"] and (row["odometer"] or 0) > 0
    ]


def daily_km_model(tables):
    pairs = []
    for history in group_by_non_null_key(
        filter_valid_readings(visits(tables)), "vehicle_vin"
    ):
        for prev, row in pairwise(history):
            days, km = (
                exact_days_between(prev["created_at"], row["created_at"]),
                row["odometer"] - prev["odometer"],
            )
            if days >= 1 and 10 * days <= km <= 600 * days:
                pairs.append(
                    (
                        upper(row["customer_type"]) or "UNKNOWN",
                        upper(row["bike_type"]) or "UNKNOWN",
                        days,
                        km,
                    )
                )
    for (channel, bike_type), group in groups(pairs, lambda pair: pair[:2]).items():
        slope = sum(km * days for *_, days, km in group) / sum(
            days * days for *_, days, _ in group
        )
        mae, default_mae = (
            round(mean(abs(km - rate * days) for *_, days, km in group), 3)
            for rate in (slope, 150)
        )
        yield dict(
            customer_type=channel,
            bike_type=bike_type,
            pairs=len(group),
            km_per_day=float(slope),
            mae_km=mae,
            default_mae_km=default_mae,
        )


def stream_odometer_alerts(tables):
    for events in group_by_non_null_key(
        filter_valid_readings(sheet(tables["work_orders"])), "vehicle_vin"
    ):
        for index, row in enumerate(events[1:], 1):
            latest = sort_rows(events[:index], "created_at", "row_id")[-1]
            days = exact_days_between(latest["created_at"], row["created_at"])
            km = row["odometer"] - latest["odometer"]
            if alert := (
                "late"
                if days < 0
                else "backwards" if km < 0 else "too_fast" if km > 600 * days else None
            ):
                yield row | {
                    "reference_row_id": latest["row_id"],
                    "delta_km": km,
                    "alert": alert,
                }


def mean_time_between_failures(tables):
    for history in group_by_non_null_key(
        [row for row in visits(tables) if row["created_at"]], PLATE
    ):
        visit_dates = sorted({row["created_at"].date() for row in history})
        if gaps := [(later - earlier).days for earlier, later in pairwise(visit_dates)]:
            yield history[0] | dict(
                visits=len(visit_dates),
                first_day=visit_dates[0],
                last_day=visit_dates[-1],
                mean_days=mean(gaps),
                shortest_days=min(gaps),
                longest_days=max(gaps),
            )


def get_accepted_submissions(tables, start, end):
    """Yield accepted submissions with a processing time in [start, end], with locations resolved.

    Submissions outside the window do not affect acceptance.
    """
    window_rows = []
    for row in forms.intake_parse_dates(tables):
        timestamps = (row["created_at"], row["completed_at"])
        row["processing_at"] = first(
            *(timestamps[::-1] if row["source"] == "S4" else timestamps)
        )
        if row["processing_at"] and start <= row["processing_at"] <= end:
            window_rows.append(row)
    accepted = {
        row["row_id"]: row
        for row in forms.resolve_submissions(window_rows, tables)
        if row["accepted"]
    }
    for row in work_orders_remap_locations(tables | {"work_orders": accepted.values()}):
        yield row | {"item_name": accepted[row["row_id"]]["item_name"]}


def work_orders_incremental(tables):
    loaded_rows = {}
    for run_at in (datetime(2026, 6, 29), datetime(2026, 6, 30), datetime(2026, 7, 1)):
        for row in get_accepted_submissions(tables, run_at - 2 * DAY, run_at):
            loaded_rows.setdefault(row["row_id"], row | {"run_date": run_at.date()})
    return loaded_rows.values()


def work_orders_backfill(tables):
    return get_accepted_submissions(
        tables, datetime(2025, 3, 1), datetime(2025, 5, 31, 23, 59, 59, 999999)
    )


def build_cleaned_orders(tables, timestamps_by_row_id):
    """Run a full refresh using the given timestamps for each accepted submission."""
    accepted = [
        row for row in forms.resolve_vehicle_identity(tables) if row["accepted"]
    ]
    rows = {
        row["row_id"]: row | timestamps_by_row_id[row["row_id"]] | {"order_id": None}
        for row in accepted
    }
    steps = [
        (match_mechanics, {"completed_by": "mechanic_name"}),
        (service_type_codes, {"service_type": "service_code"}),
        (
            work_orders_remap_locations,
            {name: name for name in ("service_location_name", "service_location_id")},
        ),
        (normalize_complaints, {"customer_problems": "customer_problems"}),
        (fill_driver_details, {"customer_name": "customer_name"}),
        (estimate_zero_odometer, {"odometer": "odometer"}),
        (repair_odometer, {"odometer": "odometer_clean"}),
        (assign_order_ids, {"order_id": "order_id"}),
    ]
    for step, column_mapping in steps:
        for result in list(step(tables | {"work_orders": rows.values()})):
            rows[result["row_id"]] |= {
                target: result[source] for target, source in column_mapping.items()
            }
    return rows.values()
