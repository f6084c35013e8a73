"""Brute-force reference implementations for intake form processing and vehicle identity resolution."""

import re
from collections import Counter
from fractions import Fraction

from tests.bruteforce.cells import (
    Missing,
    clean,
    split_commas,
    lcs_length,
    fill,
    first,
    groups,
    group_by_non_null_key,
    read_time,
    sheet,
    standard_plate,
)

# Source columns in forms S1 to S8 for each field; "a|b" coalesces a and b, "=x" is a literal and "-" is unmapped.
FIELD_MAPPINGS = {
    "created_at": "timestamp,timestamp,timestamp,tanggal_laporan,tanggal,timestamp,date,timestamp",
    "completed_at": "tanggal_service,tanggal,tanggal_service,tanggal_service_di_bengkel,-,date_bike_repair,-,tanggal",
    "vehicle_license_plate": "plate_number_1|plate_number,plat_nomor,plate_number,plat_nomor,plat_kendaraan_vin,"
    "plate_number,plat_number,plat_kendaraan_vin",
    "customer_name": "nama_driver_1|nama_driver,-,nama_driver,nama_driver,-,-,nama_driver,-",
    "driver_category": "driver_category,-,driver_category,-,-,-,driver_category,-",
    "odometer": "odo_km,odo_kilometer,odo_km,odo_kilometer,-,-,odo_km,-",
    "service_location_name": "lokasi_pool,lokasi_service,lokasi_pool,bengkel_tujuan,"
    "=Talvira,=Kembora,=Dorvana,=Belisun",
    "service_type": "mechanic_action_category,status_unit,mechanic_action_category,=Official Partner Service,"
    "=Repo Maintenance,=Repo Maintenance,=Walk-In Maintenance,=Walk-In Maintenance",
    "completed_by": "mechanic_name,nama_mekanik,mechanic_name,-,nama_mekanik,checker_repair,mechanic_name,nama_mekani",
    "customer_problems": "keluhan_driver,kendala_unit,keluhan_driver,kendala_unit,-,problem,keluhan_dari_driver,"
    "perbaikan_rpc",
    "action_description": "tindakan_dari_mekanik,-,tindakan_dari_mekanik,-,-,repair_action,tindakan_perbaikan,-",
    "total_price": "total_biaya_perbaikan,-,-,-,-,-,-,-",
}
_OTHER_PART_COLUMNS = [f"part_lain_{number}" for number in range(1, 6)]
SPARE_COLUMNS = {
    "S1": ["nama_part", *_OTHER_PART_COLUMNS],
    "S2": ["consummable_part", "sparepart_lain", *_OTHER_PART_COLUMNS[1:], "sparepart"],
    "S3": [
        f"{turnover}_moving_{model}"
        for model in ("h5", "h3", "h1")
        for turnover in ("fast", "medium", "slow")
    ],
    "S4": ["nama_sparepart"],
    "S5": ["sparepart_h3", "sparepart_h5", "sparepart_h1"],
    "S6": ["sparepart_changes", "sparepart_name"],
    "S7": ["consumable_h3", "consumable_h5", "consumable_all", *_OTHER_PART_COLUMNS],
    "S8": ["sparepart_h3", "sparepart_h5", "all_sparepart", "bahan_baku"],
}
ACCEPTED_OUTCOMES = ("exact", "fuzzy", "customer", "b2c")


def get_source_columns(source, field):
    return FIELD_MAPPINGS[field].split(",")[int(source[1]) - 1].split("|")


def parse_digits(text):
    digits = re.sub("[^0-9]", "", text or "")
    return int(digits) if 0 < len(digits) <= 15 else 0


def harmonize_all_submissions(tables):
    for raw in tables["intake_forms"]:
        source = raw["source"]
        cells = Missing(raw[source.lower()] or {})
        row = {"row_id": raw["row_id"], "source": source, "data_source": source}
        for field in FIELD_MAPPINGS:
            row[field] = first(
                *(
                    name[1:] if name[0] == "=" else clean(cells[name])
                    for name in get_source_columns(source, field)
                )
            )

        price = parse_digits(row["total_price"]) * (
            1000 if set("kK") & set(row["total_price"] or "") else 1
        )
        parts = {}
        for name in SPARE_COLUMNS[source]:
            for part in split_commas(clean(cells[name])):
                parts.setdefault(part.lower(), part)
        is_completed = (
            "completed" in (cells["status"] or "").lower()
            and row["service_location_name"] is not None
        )
        yield row | {
            "vehicle_license_plate": standard_plate(row["vehicle_license_plate"]),
            "odometer": parse_digits(row["odometer"]),
            "total_price": price
            * (1000 if price < 1000 else 10 if price < 10000 else 1),
            "item_name": ", ".join(parts.values()) or None,
            "counts": source != "S4" or is_completed,
        }


def intake_harmonize(tables):
    return [row for row in harmonize_all_submissions(tables) if row["counts"]]


def intake_parse_dates(tables):
    rows = intake_harmonize(tables)
    for group in groups(rows, "source").values():
        for field in ("created", "completed"):
            dmy, mdy = (
                [read_time(row[f"{field}_at"], month_first) for row in group]
                for month_first in (False, True)
            )
            month_first = dmy.count(None) * 10 > 3 * len(group) and mdy.count(
                None
            ) < dmy.count(None)
            for row, timestamp in zip(group, mdy if month_first else dmy):
                row |= {f"{field}_at": timestamp, f"{field}_month_first": month_first}
    return rows


def get_known_plates(tables):
    """Map each plate to its last asset record with a VIN, keeping plates in first-seen order."""
    registrations = [
        (standard_plate(row["plate"]), row)
        for row in sheet(tables["assets"])
        if row["vin"]
    ]
    return {plate: row for plate, row in registrations if plate}


def find_nearest_plate(plate, known_plates):
    if plate is None or len(plate) < 4:
        return None, None
    scores = {
        candidate: Fraction(
            2 * lcs_length(plate, candidate), len(plate) + len(candidate)
        )
        for candidate in known_plates
        if abs(len(plate) - len(candidate)) <= 1
    }
    best = max(scores, key=scores.get, default=None)
    return (
        (best, float(scores[best]))
        if best and scores[best] >= Fraction(85, 100)
        else (None, None)
    )


def fuzzy_match_plates(tables):
    known_plates = get_known_plates(tables)
    for plate, count in Counter(
        row["vehicle_license_plate"] for row in harmonize_all_submissions(tables)
    ).items():
        if plate and len(plate) >= 4 and plate not in known_plates:
            match, similarity = find_nearest_plate(plate, known_plates)
            vin = match and known_plates[match]["vin"]
            yield dict(
                plate=plate,
                submissions=count,
                matched_plate=match,
                vehicle_vin=vin,
                similarity=similarity,
            )


def resolve_submissions(submissions, tables):
    known_plates = get_known_plates(tables)
    rows = [
        row | {"time": first(row["created_at"], row["completed_at"])}
        for row in submissions
    ]
    dated_rows = sorted(
        (row for row in rows if row["time"]),
        key=lambda row: (row["time"], row["row_id"]),
    )
    for row in dated_rows:
        plate = row["vehicle_license_plate"]
        row["match"] = (
            plate
            if plate in known_plates
            else find_nearest_plate(plate, known_plates)[0]
        )
        row["category"] = row["driver_category"]
    for history in group_by_non_null_key(dated_rows, "vehicle_license_plate"):
        fill(history, "category")
    matches_by_customer = groups(
        (row for row in dated_rows if row["match"] and row["customer_name"]),
        "customer_name",
    )

    for row in rows:
        plate = row.get("match")
        if not row["time"]:
            outcome = "Missing Timestamp"
        elif plate:
            outcome = "exact" if plate == row["vehicle_license_plate"] else "fuzzy"
        elif row["customer_name"] in matches_by_customer:
            plate_counts = Counter(
                matched_row["match"]
                for matched_row in matches_by_customer[row["customer_name"]]
            )
            outcome = "customer"
            plate = min(
                plate_counts,
                key=lambda candidate: (-plate_counts[candidate], candidate),
            )
        else:
            outcome = (
                "b2c"
                if "b2c" in (row["category"] or "").lower()
                else "Invalid/Unknown License Plate"
            )
        asset = Missing(known_plates.get(plate, {}))
        yield row | {
            "outcome": outcome,
            "accepted": outcome in ACCEPTED_OUTCOMES,
            "vehicle_license_plate": plate or row["vehicle_license_plate"],
            "vehicle_vin": asset["vin"],
            "bike_type": asset["bike_type"],
            "customer_type": asset["customer_type"],
        }


def resolve_vehicle_identity(tables):
    return resolve_submissions(intake_parse_dates(tables), tables)


def intake_quality_scorecard(tables):
    resolved = {row["row_id"]: row for row in resolve_vehicle_identity(tables)}
    filtered_overrides = {"outcome": "filtered", "odometer": 1, "item_name": ""}
    rows = [
        row | resolved.get(row["row_id"], filtered_overrides)
        for row in harmonize_all_submissions(tables)
    ]
    source_counts = Counter(row["source"] for row in rows)
    for (source, outcome), group in groups(rows, ("source", "outcome")).items():
        yield {
            "source": source,
            "outcome": outcome,
            "submissions": len(group),
            "share": len(group) / source_counts[source],
            "without_odometer": sum(row["odometer"] == 0 for row in group),
            "without_spares": sum(row["item_name"] is None for row in group),
        }


def stream_intake_quarantine(tables):
    known_plates = get_known_plates(tables)
    for row in intake_harmonize(tables):
        month_first = row["source"] in ("S2", "S6")
        event_at = first(
            read_time(row["created_at"], month_first),
            read_time(row["completed_at"], month_first),
        )
        vin = known_plates.get(row["vehicle_license_plate"], {}).get("vin")
        is_unresolved = not vin and "b2c" not in (row["driver_category"] or "").lower()
        reason = (
            "Missing Timestamp"
            if not event_at
            else "Invalid/Unknown License Plate" if is_unresolved else None
        )
        yield row | {"event_at": event_at, "vehicle_vin": vin, "reject_reason": reason}
