"""Generate a small fleet dataset of schema-valid edge cases.

All names, plates and notes are synthetic, and much of the text is deliberately malformed.
Values are sampled from short lists to produce frequent ties on keys, timestamps and scores. The data is
skewed: the pool bike accounts for about a third of the rows.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.bruteforce.forms import FIELD_MAPPINGS, SPARE_COLUMNS, get_source_columns

POOL_PLATE = "B 1000 POL"
PLATES = [
    "B 1234 ABC",
    "B 1234 ABD",
    "B 1243 ABC",
    "D 56 EF",
    "L 9001 KX",
    "L 9002 KX",
    "F 7",
    "B 1111",
    "B 77 Q",
]
UNKNOWN_PLATES = [
    "Z 999 ZZ",
    "B 0000 TST",
    "XX 0001 QA",
    "AB 1234 CD",
    "L 5 NEW",
    "K 8",
    "B 1234 ABC " + "catatan " * 12,
]
BLANKS = [None, None, "", " ", "nan", "None", "NaT", "\u00a0", " NONE\n"]
PADDING = [" ", "\t", "\n", "\u00a0", "\u2003", "\r\n"]
CHANNELS = [
    "GEL",
    "GEL",
    "GEL",
    "Gel",
    "EKB",
    "ekb",
    "DAX",
    'Mitra "Dax"\\é',
    "UNKNOWN",
    "unknown",
]
MODELS = ["H1", "h1", "H3", "H5", "UNKNOWN"]
COLORS = ["Black", "white", "Matte Black", "Lime"]
RIDER_NAMES = ["Ana Tovi", "ana tovi", "Budo Rela", "Čika Mö", "Dewo"]
CATEGORIES = ["b2c", "Pegawai / OJEXA", "kurivo B2C", "Antrio", "lainnya"]
LOCATION_NAMES = [
    "Talvira",
    "TALVIRA",
    "pool kembora",
    "Armada Hub Dorvana",
    "Bengkel Séso",
    "bengkel SÉSO",
    "Kios 7",
    "Kios 8",
]
SERVICE_TYPES = [
    "Interval Service",
    "Repo",
    "repo",
    "Walk In",
    "Official Partner Service",
    "A/B, c-d_e ",
    "★",
    "Pause Unit",
]
STAFF_NAMES = [
    "Pak Lisu",
    "lisufe",
    "LEJA & lisu",
    "le",
    "xlisu",
    "lejamo jilefu",
    "José",
    "tim 2",
    "ab",
]
SPARE_PART_TEXTS = [
    *[
        "ban depan",
        "BAN dpn",
        "kampas rem",
        "bodi utama",
        "laher roda",
        "cek angin",
        "Rear Brake Pad",
        "brake",
    ],
    *[
        "Front Tyre H1",
        "bearing 6210",
        "Oli/Filter",
        "nan",
        "e",
        "???",
        "side covr",
        "pad rear brake new",
        "frame 🛵",
    ],
]
COMPLAINTS = [
    *[
        "rem depan blong",
        "REM DEPAN BLONG!!",
        "blong rem depan",
        "rem depn blong",
        "ban aus",
        "ban auss",
        "depan",
    ],
    *[
        "sejak kemarin lampu belakang terasa padm sekali",
        "lampu belakang terasa padam",
        "dan",
        "jok 🛵 sobek",
        "x",
    ],
    *[
        "bunyi aneh",
        "lampu  belakang\tpadam terasa",
        "ban belakang bocor halus",
        "belakang ban bocor halus ya",
    ],
]
ITEM_NAMES = [
    "Front Tire H1",
    " rear tire H3",
    "Front Brake Pad",
    "REAR BRAKE PAD",
    "Strap Band",
    "Frame",
    'Set "A",\r\nb\\',
    "é" * 260,
]
SKUS = [
    "T-1",
    "T-1",
    "t-1",
    "P-1",
    "P-1",
    "W-1",
    "I-1",
    "I-2",
    "G-1",
    "GEN-006",
    "B-1",
    "??",
    "S" * 120,
]
NUMERIC_STRINGS = [
    "1",
    "1",
    "2",
    "3",
    "2.9",
    "0",
    "-1",
    "1,5",
    ".5",
    "1.",
    "1.2.3",
    "-",
    "gratis",
    "1.005",
]
PRICES = [
    "42000",
    "42000.50",
    "Rp 45.000",
    "1,500",
    "0",
    "-12.345",
    "#N/A",
    "9" * 14,
    "9" * 13,
    "1e3",
    "٣",
]
CLAIM_TYPES = [
    "WARRANT",
    "warranty",
    "NOT_COVERED",
    "NOT_COVERED",
    "PACKAGE_SERVICE",
    "INSURANCE",
]
MALFORMED_TIMESTAMPS = [
    "kemarin",
    "31/02/2025",
    "2025-13-01",
    "2025-1-5",
    "5/1/25",
    "2025-03-01 24:00",
    "1/2-2025",
    "0000-01-01",
]
BOUNDARY_DATES = [
    date(2023, 12, 30),
    date(2024, 1, 31),
    date(2024, 2, 29),
    date(2025, 3, 1),
    date(2025, 5, 31),
    date(2025, 6, 30),
]
BOUNDARY_DATES += [
    date(2025, 12, 31),
    date(2026, 6, 27),
    date(2026, 6, 29),
    date(2026, 6, 30),
]
TIME_OF_DAY_SECONDS = [
    0,
    0,
    3 * 3600,
    7 * 3600,
    9 * 3600 + 288,
    9 * 3600 + 864,
    43200.25,
    86399.999999,
]

# pattern, colors, bike_type, part_name, sku, warranty_type, covered_for, limit_per_year, warranty_months, warranty_km
CATALOG = [
    (
        r"ban\s*(depan|dpn)",
        "neutral",
        "H1",
        "Front Tire H1",
        "T-1",
        "Package_Service",
        "PARTNER_USER",
        "2",
        "",
        "0",
    ),
    (r"ban\s*(depan|dpn)", "", "Gen", "Front Tire", "T-1", "WARRANT", "", "0", "6", ""),
    (
        "kampas",
        None,
        None,
        "Brake Pad",
        "P-1",
        "PACKAGE_SERVICE",
        "direct_user , PARTNER_USER",
        "3.9",
        "24",
        "90000",
    ),
    (
        r"kampas\s*rem",
        "Neutral",
        "H3",
        "Rear Brake Pad",
        "P-1",
        "INSURANCE",
        "BOTH",
        "",
        "",
        "",
    ),
    (
        "bodi",
        "black, Matte Black",
        "GEN",
        "Body Cover Black",
        "I-1",
        "INSURANCE, WARRANT",
        "both",
        "n/a",
        "12",
        "30000",
    ),
    (
        "bodi",
        "White",
        None,
        "Side Cover",
        "I-2",
        "insurance,warrant",
        " , ",
        "-1",
        "18",
        None,
    ),
    ("laher", None, None, "Bearing 6201", "B-1", "WARRANTY", None, None, "20", None),
    (r"^cek\b", None, None, "Ignore Part", None, None, None, None, None, None),
    (
        "(broken",
        None,
        None,
        "Frame",
        " W-1\n",
        "WARRANT",
        "DIRECT_USER",
        "0",
        "12",
        "15000",
    ),
    ("[broken", None, None, "frame", "G-1", "Goodwill", "", "", "", ""),
    ("oli", None, None, "Oil", None, "INSURANCE", "PARTNER_USER", "-2", "", ""),
    ("roda", None, None, None, "X-1", "", "", "", "", ""),
]
MECHANICS = [
    ("M1", "lisufe", "lisu|lisufe"),
    ("M2", "lejamo", r"leja(mo\s+jilefu)?"),
    ("M3", "tim", "(tim"),
    (None, None, "josé"),
    ("M5", "ab", "ab"),
    ("M6", "nobody", "nan"),
]
WORKSHOPS = [
    ("L1", "Talvira", "talvira"),
    ("L2", "talvira", None),
    (None, "Kios 7", "kios"),
    ("L4", "Kembora", "kembora|dorvana"),
    ("L5", "Armada", r"armada\W*hub"),
    ("L6", "Séso", "séso"),
    ("L7", "Broken", "(pos"),
]
COMPLAINT_PHRASES = [
    ("rem depan blong", "rem", "blong", "rem_blong", "front"),
    ("Rem Depan Blong", "REM", "los", "rem_los", "Front"),
    ("ban aus", "ban", "aus(twi)", "ban_aus", "all"),
    ("ban gundul", "karet", "gundul", "ban_aus", "all"),
    ("lampu belakang terasa padam", "lampu", "mati", "lampu_mati", "rear"),
    ("jok sobek ", "jok", "100% sobek", "jok_sobek", "neutral"),
    ("ban belakang bocor halus", "ban", "bocor", "ban__BOCOR_", "others"),
    ("bunyi aneh", None, "bunyi", "bunyi", "neutral"),
]


class EdgeCaseFleetGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self, num_rows: int = 300) -> dict[str, list[dict]]:
        assets = [
            self.asset(plate)
            for plate in [POOL_PLATE, *PLATES, *PLATES[::2], *PLATES[::3], None, "??"]
        ]
        edits = [self.edit(index) for index in range(num_rows)]
        calls = [self.call(call_id) for call_id in range(num_rows // 2)]
        return {
            "assets": self.sheet(assets),
            "part_catalog": self.sheet(map(self.catalog_row, CATALOG)),
            "mechanics": self.sheet(
                dict(zip(("mechanic_id", "name", "pattern"), row)) for row in MECHANICS
            ),
            "workshops": self.sheet(
                dict(zip(("location_id", "name", "pattern"), row)) for row in WORKSHOPS
            ),
            "complaint_phrases": self.sheet(
                dict(zip(("phrase", "component", "fault", "label", "section"), row))
                for row in COMPLAINT_PHRASES
            ),
            "intake_forms": self.sheet(self.submission() for _ in range(num_rows)),
            "work_orders": self.sheet(self.work_order() for _ in range(num_rows)),
            "part_usage": self.sheet(self.usage_line() for _ in range(num_rows)),
            "service_items": self.sheet(
                self.service_item() for _ in range(num_rows // 2)
            ),
            "part_logs": self.sheet(
                (self.log() for _ in range(2 * num_rows)), key="log_id"
            ),
            "tracking_edits": edits + edits[::7],
            "roadside_calls": calls + calls[::5],
        }

    def sheet(self, rows, key="row_id") -> list[dict]:
        rows_with_ids = [
            row | {key: 3 * index + self.pick([0, 1])} for index, row in enumerate(rows)
        ]
        return self.random.sample(rows_with_ids, len(rows_with_ids))

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def maybe(self, value):
        return None if self.chance(0.08) else value

    def cell(self, choices, blank: float = 0.15):
        if self.chance(blank):
            return self.pick(BLANKS)
        text = self.pick(choices)
        return (
            f"{self.pick(PADDING)}{text}{self.pick(PADDING)}"
            if text and self.chance(0.08)
            else text
        )

    def plate(self):
        if self.chance(0.35):
            return POOL_PLATE
        plate = self.pick(PLATES)
        typo_index = self.random.randrange(len(plate))
        mistyped = (
            plate[:typo_index] + self.pick(["", "8", "Z"]) + plate[typo_index + 1 :]
        )
        variants = [plate.lower(), plate.replace(" ", ""), mistyped]
        return self.cell(
            variants + UNKNOWN_PLATES if self.chance(0.35) else [plate], 0.08
        )

    def time(self) -> datetime:
        day = self.pick(BOUNDARY_DATES) + timedelta(
            days=self.pick([0, 0, 0, 1, -1, self.random.randrange(-200, 5)])
        )
        return datetime(day.year, day.month, day.day) + timedelta(
            seconds=self.pick(TIME_OF_DAY_SECONDS)
        )

    def time_text(self, month_first: bool = False, blank: float = 0.08):
        ts = self.time()
        first_part, second_part = (
            (ts.month, ts.day) if month_first else (ts.day, ts.month)
        )
        year_first = [
            ts.isoformat(),
            f"{ts.isoformat(' ', 'milliseconds')}+07:00",
            f"{ts.date()}",
        ]
        year_last = [
            f"{first_part}/{second_part}/{ts.year}",
            f"{first_part:02}-{second_part}-{ts.year} {ts.hour}:{ts:%M}",
            f"{first_part}/{second_part}/{ts:%YT%H:%M:%S}",
        ]
        return self.cell(
            MALFORMED_TIMESTAMPS if self.chance(0.06) else year_first + 2 * year_last,
            blank,
        )

    def reading(self, ts: datetime | None):
        typical_km = 150 * (
            (ts or self.time()) - datetime(2023, 6, 1)
        ).days + self.pick([0, 0, 6, 7, 600, -900])
        return self.pick(
            [typical_km] * 8
            + [0, 0, None, -5, typical_km * 10, typical_km // 10, 10**12 + 5]
        )

    def listing(self, choices, separators):
        items = self.random.choices(choices, k=self.pick([1, 1, 2, 4]))
        return self.cell(
            ["".join(item + self.pick(separators) for item in items[1:]) + items[0]]
        )

    def order_number(self):
        number = self.random.randrange(120)
        return self.cell(
            [
                f"WO-{number}",
                f"WO-{number}",
                f"wo-{number}",
                f"SO-{number}",
                "WO-" + "7" * 110,
            ],
            0.08,
        )

    def asset(self, plate):
        return {
            "plate": plate
            and self.cell([plate, plate, plate.lower(), plate.replace(" ", "-")], 0),
            "vin": self.cell([f"VIN{number}" for number in range(12)] + ["vin1"]),
            "engine_no": self.cell([f"EN{number}" for number in range(60)] + ["VIN2"]),
            "bike_type": self.cell(MODELS, 0.3),
            "color": self.cell(COLORS),
            "customer_type": self.cell(CHANNELS, 0.3),
            "delivery_date": self.cell(
                ["2023-06-01", "31/1/2024", "2025-03-02 10:00", "29-2-2024", "kemarin"]
            ),
            "alt_customer_type": self.cell(CHANNELS, 0.4),
            "alt_bike_type": self.cell(MODELS, 0.4),
            "vehicle_age": self.cell(["12", "0", "24", "024", "18", "12.0", "-1"]),
            "status": self.cell(["Active", "active", "Idle", "Unknown"]),
        }

    def catalog_row(self, values):
        columns = [
            "pattern",
            "colors",
            "bike_type",
            "part_name",
            "sku",
            "warranty_type",
            "covered_for",
        ]
        row = dict(
            zip([*columns, "limit_per_year", "warranty_months", "warranty_km"], values)
        )
        return row | {
            "product_name": self.cell([row["part_name"]]),
            "base_price": self.cell(PRICES),
            "landed_price": self.cell(PRICES),
        }

    def submission(self):
        source = self.pick(list(SPARE_COLUMNS))
        month_first = source in ("S2", "S6")
        generators = {
            "created_at": lambda: self.time_text(month_first),
            "completed_at": lambda: self.time_text(month_first, 0.5),
            "vehicle_license_plate": self.plate,
            "customer_name": lambda: self.cell(RIDER_NAMES, 0.6),
            "driver_category": lambda: self.cell(CATEGORIES, 0.5),
            "odometer": lambda: self.cell(
                [str(self.reading(None)), "12.345 km", "-5", "abc", "1" * 16]
            ),
            "service_location_name": lambda: self.cell(LOCATION_NAMES),
            "service_type": lambda: self.cell(SERVICE_TYPES),
            "completed_by": lambda: self.cell(STAFF_NAMES),
            "customer_problems": lambda: self.listing(
                COMPLAINTS, [", ", " dan ", "\n", ". "]
            ),
            "action_description": lambda: self.cell(["ganti", "setel " * 500]),
            "total_price": lambda: self.cell(
                ["75k", "75", "5K", "7500", "Rp 25.000", "gratis", "9" * 15 + "k"]
            ),
        }
        form_values = {
            name: generators[field]()
            for field in FIELD_MAPPINGS
            for name in get_source_columns(source, field)
        }
        form_values |= {
            name: (
                self.listing(SPARE_PART_TEXTS, [",", " , ,"])
                if self.chance(0.3)
                else self.pick(BLANKS)
            )
            for name in SPARE_COLUMNS[source]
        }
        form_values["status"] = self.cell(["Completed", "not COMPLETED yet", "open"])
        return {
            "s1": {"timestamp": "2025-01-01", "plate_number": POOL_PLATE},
            "source": source,
            source.lower(): None if self.chance(0.02) else form_values,
        }

    def work_order(self):
        created_at = self.maybe(self.time())
        base_id = (
            max((self.time() - datetime(2024, 1, 1)) // timedelta(milliseconds=1), 0)
            * 4194304
            + 135168
        )
        lifecycle_timestamps = {
            name: self.pick(
                [None, self.time(), created_at and created_at + timedelta(minutes=45)]
            )
            for name in ("updated_at", "completed_at", "prize_finalized_at")
        }
        return lifecycle_timestamps | {
            "order_id": self.cell(
                [
                    f"WO-{base_id}",
                    f"WO-{base_id + 2}",
                    f"WO-0{base_id + 1}",
                    "WO-1",
                    "WO-" + "9" * 50,
                ],
                0.4,
            ),
            "created_at": created_at,
            "vehicle_license_plate": self.plate(),
            "vehicle_vin": self.cell(
                ["VIN0"] * 5
                + ["VIN-UNLISTED"] * 3
                + [f"VIN{number}" for number in range(1, 8)],
                0.08,
            ),
            "color": self.cell(COLORS),
            "bike_type": self.cell(MODELS),
            "customer_type": self.cell(CHANNELS),
            "customer_name": self.cell(RIDER_NAMES, 0.9),
            "driver_category": self.cell(CATEGORIES, 0.7),
            "odometer": self.reading(created_at),
            "service_type": self.cell(SERVICE_TYPES),
            "service_location_name": self.cell(LOCATION_NAMES),
            "completed_by": self.cell(STAFF_NAMES),
            "customer_problems": self.listing(
                COMPLAINTS, [", ", " dan ", "\n", " & ", "\u00a0dan\t"]
            ),
            "item_name": self.listing(
                SPARE_PART_TEXTS,
                [",", " dan ", " DAN ", " & ", " / ", "\n• ", " dan & "],
            ),
        }

    def order_line(self):
        return {
            "order_number": self.order_number(),
            "vehicle_license_plate": self.plate(),
            "sku": self.cell(SKUS, 0.06),
            "item_name": self.cell(ITEM_NAMES),
            "service_location_name": self.cell(LOCATION_NAMES[:3]),
            "warranty": self.cell(CLAIM_TYPES),
            "status": self.cell(["APPLIED", "#VOID"]),
            **{
                name: self.cell(PRICES)
                for name in ("base_price", "final_price", "subtotal_price")
            },
            "odometer": self.cell(
                [str(self.reading(None)), "0", "1234.9", "2147483648", "-2147483648"]
            ),
            "bike_type": self.cell(MODELS, 0.7),
            "customer_type": self.cell(CHANNELS, 0.7),
            "delivery_date": self.time_text(blank=0.6),
            "created_at": self.time_text(),
        }

    def usage_line(self):
        return self.order_line() | {
            "export_date": self.time().date(),
            "quantity": self.cell(NUMERIC_STRINGS),
            "final_quantity": self.cell(NUMERIC_STRINGS, 0.4),
        }

    def service_item(self):
        return self.order_line() | {
            "qty": self.cell(NUMERIC_STRINGS),
            "old_price": self.cell(PRICES),
        }

    def log(self):
        source = self.pick(["part_usage", "service_items"])
        created_at = self.maybe(self.time())
        order_number = self.order_number()
        populate_customer_type = created_at is None or created_at < datetime(
            2025, 12, 1
        )
        return {
            "source_system": source,
            "created_at": created_at,
            "order_number": order_number
            and ("BF-" + order_number if source == "service_items" else order_number),
            "vehicle_plate": self.plate(),
            "sku": self.cell(SKUS, 0.06),
            "item_name": self.cell(ITEM_NAMES),
            "service_location_name": self.cell(LOCATION_NAMES),
            "customer_type": (
                self.cell(CHANNELS) if populate_customer_type else self.pick([None, ""])
            ),
            **{
                name: self.maybe(
                    Decimal(self.pick(["42000.00", "0.00", "-10.25", "199.99"]))
                )
                for name in ("final_price", "old_price")
            },
            "warranty_status": self.cell(CLAIM_TYPES),
            "odometer": self.reading(created_at) if self.chance(0.6) else 0,
            "bike_type": self.cell(MODELS),
            "delivery_date": self.pick([None, None, *BOUNDARY_DATES[:4]]),
        }

    def edit(self, index):
        return {
            "edit_id": index * 7919 % 100_003,
            "edited_at": self.time(),
            "order_number": (
                "WO-1"
                if self.chance(0.4)
                else self.pick(["wo-1", "WO-1 ", f"WO-{self.random.randrange(120)}"])
            ),
            "sku": self.pick(["T-1", "T-1", "T-1", "??"]),
            "vehicle_plate": POOL_PLATE,
            "is_primed": self.pick([True, True, False, None]),
            "primed_by": self.maybe(self.pick(RIDER_NAMES)),
            "notes": self.pick([None, "", "nan", "sudah"]),
        }

    def call(self, call_id):
        return {
            "call_id": call_id,
            "called_at": self.maybe(self.time()),
            "response_minutes": self.pick([None, -3, 0, 30, 31, 1440]),
            "customer_rating": self.pick([None, 0, 1, 4, 5, 6]),
        }
