"""Brute-force reference for building service items from free-text spare part lists."""

import re
from collections import Counter
from fractions import Fraction
from functools import cache

from tests.bruteforce.cells import (
    ZERO,
    build_asset_lookup,
    best_window,
    build_catalog_lookup,
    split_commas,
    first,
    build_first_row_lookup,
    matches_pattern,
    groups,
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
from tests.bruteforce.orders import PLATE, visits


def explode_item_list(tables):
    for row in visits(tables):
        text = row["item_name"] or ""
        for separator in ("\n", " dan ", " & ", " / ", "• "):
            text = text.replace(separator, ",")
        for position, item_text in enumerate(split_commas(text), 1):
            yield row | {"position": position, "piece": item_text}


def map_parts_by_regex(tables):
    rules = [rule for rule in sheet(tables["part_catalog"]) if rule["part_name"]]

    @cache
    def find_best_rule(item_text, color, bike_type):
        matching_rules = [
            rule
            for rule in rules
            if matches_pattern(rule["pattern"], item_text)
            and (
                lower(rule["colors"]) in (None, "neutral")
                or color in split_commas(rule["colors"].lower())
            )
            and lower(rule["bike_type"]) in (None, "gen", bike_type)
        ]
        return max(matching_rules, key=lambda rule: len(rule["pattern"]), default=None)

    for row in explode_item_list(tables):
        rule = find_best_rule(
            row["piece"], lower(row["color"]), lower(row["bike_type"])
        )
        yield row | {
            "mapped_name": rule["part_name"] if rule else row["piece"],
            "rule_id": rule and rule["row_id"],
        }


def to_word_set(text):
    return set(re.sub(r"[^\w\s-]", "", text.lower()).split())


def match_canonical_name(text, names):
    if exact_matches := [name for name in names if name.lower() == text.lower()]:
        return exact_matches[0], "exact"
    text_words, ratios = to_word_set(text), {}
    for name in names:
        name_words = to_word_set(name)
        if (
            text_words
            and name_words
            and (text_words <= name_words or name_words <= text_words)
        ):
            ratios[name] = Fraction(
                len(text_words | name_words), len(text_words & name_words)
            )
    if ratios:
        return max(ratios, key=ratios.get), "words"
    scores = {name: best_window(text.lower(), name.lower()) for name in names}
    best = max(scores, key=scores.get, default=None)
    return (best, "near") if best and scores[best] >= Fraction(4, 5) else (None, "none")


def fuzzy_match_parts(tables):
    names = list(
        dict.fromkeys(
            row["part_name"]
            for row in sheet(tables["part_catalog"])
            if row["part_name"]
        )
    )
    for text, count in Counter(
        row["mapped_name"] for row in map_parts_by_regex(tables)
    ).items():
        name, method = match_canonical_name(text, names)
        yield {
            "mapped_name": text,
            "pieces": count,
            "part_name": name,
            "method": method,
        }


def resolve_part_names(tables):
    canonical_names = {
        row["mapped_name"]: row["part_name"] for row in fuzzy_match_parts(tables)
    }
    for row in map_parts_by_regex(tables):
        name = canonical_names[row["mapped_name"]]
        reason = {
            None: "No Fuzzy Match Found",
            "ignore part": "Marked as Ignore Part",
        }.get(lower(name))
        yield row | {"part_name": name, "ignore_reason": reason}


def ignored_parts_report(tables):
    return [row for row in resolve_part_names(tables) if row["ignore_reason"]]


def with_warranty_labels(items, tables):
    """Add the vehicle age, replacement number, warranty label and payer to each item.

    Items must already be sorted and include their catalog row under ``terms``.
    """
    get_asset = build_asset_lookup(tables)
    replacement_counts = Counter()
    for row in items:
        delivered_on = parse_date(get_asset(row[PLATE])["delivery_date"])
        terms = row["terms"]
        has_dates = delivered_on and row["created_at"]
        age = (
            max(
                int(
                    whole_days_between(delivered_on, row["created_at"])
                    / Fraction("30.44")
                ),
                0,
            )
            if has_dates
            else 6
        )
        key = (row[PLATE], first(row["sku"], row["item_name"]), age // 12)
        replacement_counts[key] += 1

        user_type = (
            "DIRECT_USER" if upper(row["customer_type"]) == "EKB" else "PARTNER_USER"
        )
        limit = int(number(terms["limit_per_year"]))
        warranty_type = upper(terms["warranty_type"])
        if user_type in (upper(terms["covered_for"]) or "") and (
            limit == 0 or limit >= replacement_counts[key]
        ):
            warranty, payer = "PACKAGE_SERVICE", "Operator"
        elif warranty_type in ("WARRANT", "WARRANTY") and age < int(
            number(terms["warranty_months"])
        ):
            warranty, payer = "WARRANTY", "Operator"
        else:
            warranty = "INSURANCE" if warranty_type == "INSURANCE" else "NOT_COVERED"
            payer = "Partner"
        yield row | {
            "age_months": age,
            "replacement_no": replacement_counts[key],
            "warranty": warranty,
            "payer": payer,
        }


def service_item_warranty(tables):
    get_terms = build_catalog_lookup(tables)
    items = [
        row
        | {"created_at": read_time(row["created_at"]), "terms": get_terms(row["sku"])}
        for row in sheet(tables["service_items"])
    ]
    return with_warranty_labels(sort_rows(items, "created_at", "row_id"), tables)


def service_items_build(tables):
    get_product = build_first_row_lookup(tables["part_catalog"], "part_name")
    items = []
    valid_rows = [
        row
        for row in resolve_part_names(tables)
        if row["order_id"] and not row["ignore_reason"]
    ]
    for (_, _, name), part_rows in groups(
        valid_rows, (PLATE, "order_id", "part_name")
    ).items():
        product = get_product(name)
        price = re.sub(r"Rp|[ .,]", "", product["base_price"] or "")
        items.append(
            part_rows[0]
            | {
                "terms": product,
                "sku": product["sku"],
                "item_name": product["product_name"],
                "base_price": (
                    to_money(price) if re.fullmatch("[+-]?[0-9]+", price) else ZERO
                ),
                "qty": 2 if name == "Bearing 6201" else 1,
            }
        )
    for group in groups(
        with_warranty_labels(items, tables), ("order_id", "sku", "warranty")
    ).values():
        yield {name: first(*(row[name] for row in group)) for name in group[0]} | {
            "qty": sum(row["qty"] for row in group),
            "subtotal_price": sum(row["qty"] * row["base_price"] for row in group),
            "replacement_nos": ",".join(str(row["replacement_no"]) for row in group),
        }
