"""Brute-force reference implementations for line items, units, counters, coverage and ledger/sheet maintenance jobs."""

import re
from collections import Counter
from datetime import date, datetime

from tests.bruteforce.cells import (
    Missing,
    build_asset_lookup,
    build_catalog_lookup,
    clean,
    split_commas,
    to_date,
    fill,
    first,
    groups,
    group_by_non_null_key,
    lower,
    to_money,
    number,
    sort_rows,
    parse_date,
    read_time,
    sheet,
    upper,
    whole_days_between,
)

SOURCE_SHEETS = ("service_items", "part_usage")
DETAIL_COLUMNS = ("customer_type", "bike_type", "delivery_date")
LINE_SORT_COLUMNS = ("created_at", "source_system", "row_id")
MAX_COLUMN_LENGTHS = {
    "vehicle_plate": 50,
    "item_name": 255,
    "order_number": 100,
    "sku": 100,
    "service_location_name": 100,
}
PLATE = "vehicle_license_plate"


def details(row):
    return {
        name: parse_date(row[name]) if name == "delivery_date" else row[name]
        for name in DETAIL_COLUMNS
    }


def standardize_ledger_lines(tables):
    lookup_part = build_catalog_lookup(tables)
    lines = []
    for source in SOURCE_SHEETS:
        for row in sheet(tables[source]):
            line = row | {
                name: number(row.get(name))
                for name in ("final_price", "subtotal_price", "old_price")
            }
            line |= {
                "source_system": source,
                "created_at": read_time(row["created_at"]),
                "vehicle_plate": upper(row[PLATE]),
                "sku": upper(row["sku"]),
                "quantity": number(
                    first(
                        row.get("qty"), row.get("final_quantity"), row.get("quantity")
                    )
                ),
                "unit_price": number(row["base_price"]),
                "odometer": int(number(row["odometer"])),
            }
            if source == "service_items":
                line["order_number"] = (
                    row["order_number"] and "BF-" + row["order_number"]
                )
            elif (
                line["subtotal_price"] == 0
                and line["quantity"] > 0
                and line["final_price"] > 0
            ):
                line["subtotal_price"] = to_money(
                    line["quantity"] * line["final_price"]
                )
            line |= {
                name: line[name] and line[name][:max_length]
                for name, max_length in MAX_COLUMN_LENGTHS.items()
            }
            lines.append(
                line
                | {
                    "old_price": line["old_price"]
                    or number(lookup_part(line["sku"])["landed_price"])
                }
            )
    return sort_rows(lines, *LINE_SORT_COLUMNS)


def with_vehicle_details(lines, tables, get_fallback):
    lookup_asset = build_asset_lookup(tables)
    rows = []
    for line in lines:
        if line["vehicle_plate"] not in ("B 0000 TST", "XX 0001 QA"):
            asset_details = details(lookup_asset(line["vehicle_plate"]))
            source_cols = (
                ("bike_type", "customer_type")
                if line["source_system"] == "service_items"
                else ("bike_type",)
            )
            rows.append(
                line
                | asset_details
                | {name: first(line[name], asset_details[name]) for name in source_cols}
            )
    for history in group_by_non_null_key(rows, "vehicle_plate"):
        for name in DETAIL_COLUMNS:
            fill(history, name)
    for row in rows:
        row |= {
            name: first(row[name], get_fallback(row).get(name))
            for name in DETAIL_COLUMNS
        }
        if (row["vehicle_plate"] or "").startswith("L ") and upper(
            row["bike_type"]
        ) == "H1":
            row["customer_type"] = "GEL"
    return rows


def fill_vehicle_attributes(tables):
    lookup_asset = build_asset_lookup(tables)

    def get_legacy_details(line):
        return {
            name: lookup_asset(line["vehicle_plate"])[f"alt_{name}"] or "UNKNOWN"
            for name in DETAIL_COLUMNS[:2]
        }

    return with_vehicle_details(
        standardize_ledger_lines(tables), tables, get_legacy_details
    )


def get_latest_vehicle_details(tables):
    candidates = [
        row
        for row in tables["part_logs"]
        if clean(row["customer_type"]) and row["vehicle_plate"] is not None
    ]
    return {
        row["vehicle_plate"]: row
        | {name: clean(row[name]) for name in DETAIL_COLUMNS[:2]}
        for row in sorted(
            candidates,
            key=lambda row: (row["created_at"] or datetime.min, row["log_id"]),
        )
    }


def backfill_from_ledger(tables):
    latest_by_plate = get_latest_vehicle_details(tables)
    for row in sheet(tables["part_usage"]):
        original, ledger_row = details(row), Missing(
            latest_by_plate.get(upper(row[PLATE]), {})
        )
        filled = {
            name: first(original[name], ledger_row[name]) for name in DETAIL_COLUMNS
        }
        donor_log_id = ledger_row["log_id"] if filled != original else None
        yield row | filled | {
            "vehicle_plate": upper(row[PLATE]),
            "donor_log_id": donor_log_id,
        }


def flag_duplicates(lines):
    def get_dedup_key(line):
        return (
            line["vehicle_plate"],
            line["sku"],
            to_date(line["created_at"]),
            upper(line["service_location_name"]),
        )

    for group in groups(lines, get_dedup_key).values():
        canonical = min(
            group,
            key=lambda line: not (line["order_number"] or "").upper().startswith("WO-"),
        )
        for line in group:
            yield line | dict(
                kept=line is canonical,
                kept_source=canonical["source_system"],
                kept_row_id=canonical["row_id"],
                group_size=len(group),
            )


def dedup_cross_source(tables):
    return flag_duplicates(standardize_ledger_lines(tables))


def explode_units(lines):
    deduplicated = sort_rows(
        (line for line in flag_duplicates(lines) if line["kept"]), *LINE_SORT_COLUMNS
    )
    return [
        line | {"unit_no": index + 1}
        for line in deduplicated
        for index in range(max(int(line["quantity"]), 1))
    ]


def with_counters(units, tables, counters):
    lookup_asset = build_asset_lookup(tables)
    for unit in units:
        delivered = first(
            unit["delivery_date"],
            parse_date(lookup_asset(unit["vehicle_plate"])["delivery_date"]),
        )
        ts, age_months = unit["created_at"], 0
        if delivered and ts:
            age_months = max(
                (ts.year - delivered.year) * 12
                + ts.month
                - delivered.month
                - (ts.day < delivered.day),
                0,
            )
        counter_key = (unit["vehicle_plate"], unit["sku"])
        counters.update([counter_key, (counter_key, age_months // 12)])
        yield unit | {
            "delivery_date": delivered,
            "age_known": bool(delivered and ts),
            "age_months": age_months,
            "year_cycle": age_months // 12,
            "total_no": 1 if None in counter_key else counters[counter_key],
            "yearly_no": (
                1 if None in counter_key else counters[counter_key, age_months // 12]
            ),
        }


def get_sorted_part_logs(tables):
    return [dict(row) for row in sort_rows(tables["part_logs"], "created_at", "log_id")]


def replacement_counters(tables):
    return with_counters(get_sorted_part_logs(tables), tables, Counter())


def is_partner(unit):
    return (unit["customer_type"] or "").strip().upper() == "GEL"


def with_coverage(units, tables):
    lookup_part = build_catalog_lookup(tables)
    for unit in units:
        terms, category = lookup_part(unit["sku"]), (
            "PARTNER_USER" if is_partner(unit) else "DIRECT_USER"
        )
        quota, months, km = (
            int(number(terms[name]))
            for name in ("limit_per_year", "warranty_months", "warranty_km")
        )
        in_warranty = (months <= 0 or unit["age_months"] <= months) and (
            km <= 0 or (unit["odometer"] or 0) <= km
        )
        eligible_categories = set(split_commas(upper(terms["covered_for"])))
        label = upper(terms["warranty_type"])
        if not unit["age_known"]:
            label = "INVALID_WARRANTY (NO_DELIVERY_DATE)"
        elif eligible_categories and not eligible_categories & {"BOTH", category}:
            label = None
        elif label == "PACKAGE_SERVICE":
            label = (
                label
                if in_warranty and (quota <= 0 or unit["yearly_no"] <= quota)
                else None
            )
        elif label == "WARRANT":
            label = label if in_warranty else None
        elif label in ("INSURANCE, WARRANT", "INSURANCE,WARRANT"):
            label = "WARRANT" if in_warranty else "INSURANCE"
        yield unit | {
            "customer_category": category,
            "warranty_coverage": label or "NOT_COVERED",
            "warranty_type": terms["warranty_type"],
            "covered_for": terms["covered_for"],
            "limit_per_year": quota,
            "warranty_months": months,
            "warranty_km": km,
        }


def warranty_coverage(tables):
    return list(with_coverage(replacement_counters(tables), tables))


def ledger_recalculate(tables):
    return warranty_coverage(tables)


def warranty_from_rule_table(tables):
    insured = (
        "body cover",
        "front fender",
        "rear fender",
        "side cover",
        "rear mirror",
        "plate number cover",
        "frame",
    )
    for unit in warranty_coverage(tables):
        name = (unit["item_name"] or "").strip().lower()
        is_pad = name.startswith(("front brake pad", "rear brake pad"))
        is_tire = name.startswith(("front tire", "rear tire"))
        if is_partner(unit):
            in_package = (is_pad and unit["yearly_no"] <= 6) or (
                is_tire and unit["yearly_no"] <= 2
            )
        else:
            in_package = is_pad and unit["total_no"] <= 6
        in_warranty = unit["age_known"] and unit["age_months"] < unit["warranty_months"]
        rule_matches = {
            "PACKAGE_SERVICE": in_package,
            "WARRANT": in_warranty,
            "INSURANCE": name.startswith(insured),
            "NOT_COVERED": True,
        }
        yield unit | {
            "warranty": next(label for label in rule_matches if rule_matches[label])
        }


def normalize_odometers(units):
    rows = [unit | {"odometer": max(unit["odometer"] or 0, 0)} for unit in units]

    def apply_max_odometer_per_order():
        for order_rows in group_by_non_null_key(rows, "order_number"):
            max_odometer = max(row["odometer"] for row in order_rows)
            for row in order_rows:
                row["odometer"] = max_odometer

    apply_max_odometer_per_order()
    for history in group_by_non_null_key(rows, "vehicle_plate"):
        has_baseline = history[0]["delivery_date"] is not None
        for prev, row in zip([None, *history], history):
            if row["odometer"]:
                has_baseline = True
            elif row["created_at"] is None:
                row["odometer"] = prev["odometer"] if prev else 0
            elif has_baseline and prev:
                row["odometer"] = prev["odometer"] + 100 * whole_days_between(
                    prev["created_at"], row["created_at"]
                )
            elif has_baseline:
                row["odometer"] = max(
                    100 * whole_days_between(row["delivery_date"], row["created_at"]), 0
                )
    apply_max_odometer_per_order()
    return rows


def normalize_ledger_odometer(tables):
    return normalize_odometers(get_sorted_part_logs(tables))


def ledger_full_rebuild(tables):
    return normalize_odometers(
        with_coverage(
            with_counters(
                explode_units(fill_vehicle_attributes(tables)), tables, Counter()
            ),
            tables,
        )
    )


def stream_ledger_sync(tables):
    return ledger_full_rebuild(tables)


def build_incremental_units(lines, tables):
    counters = Counter()
    list(with_counters(get_sorted_part_logs(tables), tables, counters))
    return with_coverage(with_counters(explode_units(lines), tables, counters), tables)


def order_key(row):
    return None if row["order_number"] is None else row["order_number"].strip().upper()


def stored_orders(tables):
    return set(map(order_key, tables["part_logs"])) - {None}


def ledger_incremental_sync(tables):
    watermarks = {
        row["source_system"]: row["created_at"]
        for row in get_sorted_part_logs(tables)
        if row["customer_type"] and row["created_at"]
    }
    latest = get_latest_vehicle_details(tables)
    existing_orders = stored_orders(tables)
    lines = with_vehicle_details(
        standardize_ledger_lines(tables),
        tables,
        lambda line: latest.get(line["vehicle_plate"], {}),
    )
    new_lines = [
        line
        for line in lines
        if line["source_system"] not in watermarks
        or (
            line["created_at"]
            and line["created_at"] > watermarks[line["source_system"]]
        )
    ]
    return normalize_odometers(
        unit
        for unit in build_incremental_units(new_lines, tables)
        if order_key(unit) not in existing_orders
    )


def ledger_reconcile_missing(tables):
    excluded_keys = stored_orders(tables) | {None}
    missing = [
        line
        for line in standardize_ledger_lines(tables)
        if order_key(line) not in excluded_keys
    ]
    return normalize_odometers(
        build_incremental_units(
            with_vehicle_details(missing, tables, lambda line: {}), tables
        )
    )


def build_partner_extract(units):
    for unit in filter(is_partner, units):
        delivered = first(unit["delivery_date"], to_date(unit["created_at"]))
        yield unit | {"delivery_date": delivered and delivered.isoformat()}


def partner_extract(tables):
    return build_partner_extract(warranty_coverage(tables))


def part_usage_backfill(tables):
    lookup_asset = build_asset_lookup(tables)
    for name in DETAIL_COLUMNS:
        cells = []
        for row in sheet(tables["part_usage"]):
            day, original, asset_value = (
                parse_date(row["created_at"]),
                details(row)[name],
                details(lookup_asset(row[PLATE]))[name],
            )
            if name == "delivery_date":
                original, fallback = None if original == day else original, day
            else:
                original, asset_value = (
                    None if lower(value) == "unknown" else value
                    for value in (original, asset_value)
                )
                fallback = "UNKNOWN"
            cells.append(
                row
                | {
                    "own": original,
                    "listed": asset_value,
                    "value": first(original, asset_value),
                    "stand_in": fallback,
                }
            )
        for history in group_by_non_null_key(cells, PLATE):
            fill(history, "value")
        for cell in cells:
            if cell["own"] is None and (
                value := first(cell["value"], cell["stand_in"])
            ):
                origin = (
                    "asset"
                    if cell["listed"]
                    else "history" if cell["value"] else "fallback"
                )
                yield {
                    "row_id": cell["row_id"],
                    "column_name": name,
                    "new_value": str(value),
                    "origin": origin,
                }


def apply_usage_backfill(tables):
    rows = {row["row_id"]: dict(row) for row in tables["part_usage"]}
    for patch in part_usage_backfill(tables):
        rows[patch["row_id"]][patch["column_name"]] = patch["new_value"]
    return list(rows.values())


def ledger_refresh_chain(tables):
    return build_partner_extract(
        ledger_full_rebuild(tables | {"part_usage": apply_usage_backfill(tables)})
    )


def get_keyed_usage(tables):
    return [
        row
        | {
            "order_key": lower(row["order_number"]) or "",
            "sku_key": lower(row["sku"]) or "",
            "created_at": read_time(row["created_at"]),
            "final_price": number(row["final_price"]),
        }
        for row in sheet(tables["part_usage"])
    ]


def stream_usage_dedup(tables):
    return [
        group[0]
        for group in groups(get_keyed_usage(tables), ("order_key", "sku_key")).values()
    ]


def part_usage_load(tables):
    lookup_asset = build_asset_lookup(tables)
    loaded_by_key = {}
    batches = groups(
        sort_rows(get_keyed_usage(tables), "created_at", "row_id"),
        lambda row: row["export_date"] >= date(2026, 1, 1),
    )
    for _, batch in sorted(batches.items()):
        for row in batch:
            original, asset_details = details(row), details(lookup_asset(row[PLATE]))
            row |= {
                name: first(original[name], asset_details[name])
                for name in DETAIL_COLUMNS
            }
        for history in group_by_non_null_key(batch, PLATE):
            for name in DETAIL_COLUMNS:
                fill(history, name)
        for row in batch:
            fallbacks = zip(
                DETAIL_COLUMNS, ("UNKNOWN", "UNKNOWN", to_date(row["created_at"]))
            )
            loaded_by_key.setdefault(
                (row["order_key"], row["sku_key"]),
                row | {name: first(row[name], value) for name, value in fallbacks},
            )
    return loaded_by_key.values()


def stored_sheets_reenrich(tables):
    lookup_asset = build_asset_lookup(tables)
    for source in SOURCE_SHEETS:
        rows = sheet(tables[source])
        for name in DETAIL_COLUMNS:
            fill_values = [
                details(lookup_asset(row[PLATE]))[name]
                for row in rows
                if row[name] is None
            ]
            yield dict(
                sheet=source,
                column_name=name,
                total_rows=len(rows),
                missing_before=len(fill_values),
                missing_after=fill_values.count(None),
            )


def ledger_append_with_rejects(tables):
    checks = {
        "created_at": read_time,
        "order_number": lambda text: len(text) <= 100,
        PLATE: lambda text: len(text) <= 50,
        "sku": lambda text: len(text) <= 100,
        "item_name": lambda text: len(text) <= 255,
        "quantity": lambda text: re.fullmatch(r"-?[0-9]{1,8}(\.[0-9]+)?", text),
        "final_price": lambda text: re.fullmatch(r"-?[0-9]{1,13}(\.[0-9]+)?", text),
        "odometer": lambda text: re.fullmatch("-?[0-9]+", text)
        and -(2**31) <= int(text) < 2**31,
    }
    for row in sheet(tables["part_usage"]):
        reject_col = first(
            *(
                name
                for name, check in checks.items()
                if row[name] and not check(row[name])
            )
        )
        price = (
            None
            if reject_col or not row["final_price"]
            else to_money(row["final_price"])
        )
        yield {
            "row_id": row["row_id"],
            "loaded": not reject_col,
            "reject_column": reject_col,
            "final_price": price,
        }


def ledger_upsert_corrections(tables):
    corrections = {
        ("part_usage", row["order_number"], row["sku"].upper()): {
            "final_price": number(row["final_price"]),
            "status": row["status"],
            "warranty_status": row["warranty"],
            "ingested_at": datetime(2026, 7, 7),
        }
        for row in sheet(tables["part_usage"])
        if row["order_number"] and row["sku"]
    }
    key_columns = ("source_system", "order_number", "sku")
    existing_by_key = groups(tables["part_logs"], key_columns)
    for key, group in existing_by_key.items():
        for row in group:
            yield row | corrections.get(key, {}) | {
                "action": "updated" if key in corrections else "kept"
            }
    for key in corrections.keys() - existing_by_key.keys():
        yield dict(zip(key_columns, key)) | corrections[key] | {
            "log_id": None,
            "action": "inserted",
        }


def stream_quota_usage(tables):
    units = [
        unit
        for unit in warranty_coverage(tables)
        if unit["vehicle_plate"] is not None
        and upper(unit["warranty_type"]) == "PACKAGE_SERVICE"
        and unit["limit_per_year"] > 0
    ]
    for lifetime_units in groups(units, ("vehicle_plate", "sku")).values():
        for yearly_units in groups(lifetime_units, "year_cycle").values():
            yield yearly_units[0] | {
                "yearly_units": len(yearly_units),
                "total_units": len(lifetime_units),
                "remaining": yearly_units[0]["limit_per_year"] - len(yearly_units),
                "last_fitted_at": max(
                    filter(None, (unit["created_at"] for unit in yearly_units)),
                    default=None,
                ),
            }
