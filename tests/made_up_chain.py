"""Synthetic test data for a small grocery chain, covering edge cases and data quality issues."""

from __future__ import annotations

import random
from pathlib import Path

from shelfcast.schemas import RAW_SCHEMAS
from tests.support import date, make_ledger_row, make_timestamp, make_sale, write_raw

# The date range crosses a year boundary and ends on a Saturday.
N_DAYS = 90
LAST_DAY = N_DAYS - 1
INT_MAX = 2**31 - 1
NO_BREAK_SPACE = chr(0xA0)
WIDE_SPACE = chr(0x3000)

STORES = [
    ("S1", "Aldby", "Hypermarket", 9000, 2000, "North"),
    (" S2", " Brûle\t", "Express ", 900, None, None),
    ("S2", "Lostwick", "Loses the clash", 1, 1, "Nowhere"),
    ("S3", None, "express", None, 300, "South"),
    ("s1", "Dry", None, 4000, 800, "South"),
    ("S5", "Unreported", "Supermarket", 5000, 900, "West"),
]
PRODUCTS = [
    ("P1", " dAIRY\t", "Milk", "Alpha", 20.0, 12.0, 7, "V1"),
    ("P2", "Dairy.", 'Cheese, "aged"', "Beta ", 55.5, 60.0, 60, " V2"),
    (" P3", "personal_care", "Soap", "alpha", 31.0, 0.0, None, None),
    ("P3", "Loses the clash", None, None, 1.0, 1.0, 1, "V0"),
    (
        "P4",
        f"{NO_BREAK_SPACE}café & BAKERY",
        "Line\nbreak",
        "Émile",
        None,
        3.0,
        2,
        "V3",
    ),
    ("P5", None, None, None, 0.0, None, 30, "V3"),
    ("P6", "", "", "", 12.0, -1.0, 300, ""),
    ("NEW", "DAIRY", "Milk", "Unseen", 9.0, 4.0, 7, "V1"),
    ("NEWER", "ready-TO-eat", "Soup", "Alpha", 14.0, 9.0, 4, "V1"),
    ("EMPTY", "Frozen", "Peas", "Beta", 8.0, 5.0, 400, "V2"),
    ("IDLE", "Snacks", "Nuts", "Beta", 6.0, 2.0, 200, "V2"),
]
SCENARIOS = [
    (1, "as is", None, None, None, None),
    (20, "deep promotion", 30.0, 1, 0, None),
    (-3, None, None, None, 2, None),
    (4, "festival strike", None, 0, 9, 1),
]
# A mix of valid and deliberately malformed CSV lines.
EXPORT_LINES = [
    "L1,2024-10-09,S1,P1,2,9.50,0,0,,Card,9",
    '"L2","2024-10-09"," S1 ","P1","1","9","5.0","1","C1","Gift ""card"", split","10"',
    "L3,2025-02-01,S9,P9,,,,,,,",
    "L4,2024-10-10,S1,P1,-1,9.50,0,0,,Card,9",
    "L4,2024-10-10,S1,P1,1,9.50,0,0,,Card,9",
    "T0,2024-10-10,S1,P1,50,9.50,0,0,,Card,9",
    "FAULTY,2024-10-10,S1,P1,50,9.50,0,0,,Card,9",
    ",2024-10-10,S1,P1,1,9.50,0,0,,Card,9",
    "L5,2024-02-30,S1,P1,two,9.50,0,0,,Card,9",
    "L6,2024-10-10,S1,P1,1,1e3,0,0,,Card,9",
    'L7,2024-10-10,S1,P1,1,9.50,0,0,,5" disc,9',
    "L8,2024-10-10,S1,P1,1,9,50,0,0,,Card,9",
    " \t",
]


def _to_records(source_name: str, rows: list[tuple]) -> list[dict]:
    return [dict(zip(RAW_SCHEMAS[source_name].names, row, strict=True)) for row in rows]


def _series_date_ranges() -> list[tuple[str, str, range]]:
    full_range = range(N_DAYS)
    stores = ["S1", "S2", "S3", "s1", "S5", "UNLISTED"]
    products = ["P1", "P2", "P3", "P4", "P5"]
    base_series = [
        (store, product, full_range)
        for i, store in enumerate(stores)
        for j, product in enumerate([*products, "P6", "UNKNOWN"])
        if store == "S1" or (i + j) % 3 == 0
    ]
    return base_series + [
        ("S2", "P1", range(40)),
        ("S3", "P1", range(LAST_DAY, N_DAYS)),
        ("S2", "P5", range(LAST_DAY, N_DAYS)),
        ("S1", "NEW", range(N_DAYS - 9, N_DAYS)),
        ("S2", "NEWER", range(N_DAYS - 2, N_DAYS)),
        ("S1", "EMPTY", full_range),
    ]


def _generate_fact_records(
    rng: random.Random,
) -> tuple[list[dict], list[dict], list[dict]]:
    """Generate inventory ledger, POS transaction and purchase order records."""

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.03 else value

    def maybe_pad(text: str) -> str:
        return rng.choice(
            [text] * 12 + [f" {text}", f"{text}\t", f"{WIDE_SPACE}{text}"]
        )

    ledger, sales, orders = [], [], []
    for store, product, days in _series_date_ranges():
        demand_scale = rng.randint(1, 4)
        stock = 0 if product == "EMPTY" else rng.choice([0, 10 * demand_scale])
        for day in days:
            received = (
                14 * demand_scale
                if stock < 4 * demand_scale and rng.random() < 0.6
                else 0
            )
            received *= product != "EMPTY"
            opening, stock = stock, stock + received
            promotion = int(rng.random() < 0.25)
            for _ in range(rng.randint(0, 2) + promotion if stock else 0):
                quantity = min(rng.randint(0, 3 * demand_scale), stock)
                stock -= quantity
                sale_fields = {
                    "store_id": maybe_null(maybe_pad(store)),
                    "product_id": maybe_pad(product),
                    "quantity": maybe_null(quantity),
                    "selling_price": maybe_null(
                        rng.choice([19.99, 20.0, 14.35, 33.1, 0.0])
                    ),
                    "discount_pct": maybe_null(
                        rng.choice([0.0] * 20 + [12.5, 250.0, -5.0])
                    ),
                    "promotion_flag": maybe_null(promotion),
                    "customer_id": maybe_null(f"C{rng.randrange(200)}"),
                    "logged_at": make_timestamp(day + rng.choice([0] * 15 + [2, 25])),
                }
                sales.append(make_sale(f"T{len(sales)}", day, **sale_fields))
            measures = {
                "opening": opening,
                "received": received,
                "sold": opening + received - stock,
                "closing": stock + rng.choice([0] * 25 + [-3, 5]),
                "reorder_lvl": rng.choice([4 * demand_scale] * 20 + [0, -1]),
                "lead_days": rng.choice([0, 1, 2, 4, 4, 9, 9, -1]),
            }
            if day == LAST_DAY or rng.random() > 0.04:
                reported_measures = {
                    name: maybe_null(value) for name, value in measures.items()
                }
                ids = {"store": maybe_pad(store), "product": maybe_pad(product)}
                ledger.append(make_ledger_row(day, **ids, **reported_measures))
        for _ in range(6):
            order_day = LAST_DAY + rng.randint(-6, 1)
            due_date = rng.choice(
                [None, *[date(order_day + lead_days) for lead_days in range(1, 10)]]
            )
            arrival_date = rng.choice([None, None, date(LAST_DAY), date(LAST_DAY + 1)])
            order_qty = rng.choice([None, 0, -2, 3, 3, 8, 8])
            orders.append(
                (
                    len(orders),
                    maybe_pad(store),
                    product,
                    date(order_day),
                    due_date,
                    order_qty,
                    arrival_date,
                )
            )
    return ledger, sales, _to_records("purchase_orders", orders)


def _generate_weather(rng: random.Random) -> list[dict]:
    rows = []
    for city in ("Aldby", "Brûle", "Dry"):
        for day in range(N_DAYS):
            in_gap = city == "Dry" or day < 2 or N_DAYS - 10 <= day < N_DAYS - 5
            temp_spike = 12 * (day == LAST_DAY and city == "Aldby")
            temp = (
                None
                if in_gap or rng.random() < 0.1
                else round(rng.uniform(-2, 15), 1) + temp_spike
            )
            flags = [rng.choice([0] * 8 + [1, None]) for _ in range(3)]
            holiday, festival, event = [1, 1, 0] if temp_spike else flags
            weekend = int(date(day).weekday() >= 5)
            if day == LAST_DAY or rng.random() > 0.05:
                rows.append(
                    (
                        date(day),
                        city,
                        temp,
                        day % 3 / 2,
                        holiday,
                        festival,
                        weekend,
                        event,
                    )
                )
    rows += [*rows[:3], (date(20), " Aldby", 40.0, None, 0, 0, None, 0)]
    return _to_records("external_factors", rows)


def generate_chain_records() -> dict[str, list[dict]]:
    """Generate unordered records for every raw source, keyed by source name."""
    rng = random.Random(7)
    ledger, sales, orders = _generate_fact_records(rng)
    ledger += rng.sample(ledger, 20)
    # Keys that collide after trimming: deduplication keeps the first batch and drops the second.
    ledger += [
        {**row, "store": "\t\t" + row["store"].strip(), "closing": 7}
        for row in ledger[:9]
    ]
    ledger += [
        {**row, "store": row["store"] + "  ", "closing": 0} for row in ledger[9:14]
    ]
    ledger.append(
        make_ledger_row(
            3, product="IDLE", opening=INT_MAX, received=INT_MAX, sold=-INT_MAX
        )
    )
    sales += rng.sample(sales, 30)
    sales += [
        {**row, "quantity": 99, "logged_at": make_timestamp(N_DAYS + 30)}
        for row in sales[:25]
    ]
    sales += [
        make_sale("FAULTY", 4, quantity=-2, store_id=None),
        make_sale("FAULTY", 4, logged_at=make_timestamp(LAST_DAY)),
        make_sale("UNDATED", 5, date=None),
        make_sale(" T1", 6, product_id="NEVER STOCKED"),
        make_sale("REFUND", 1, selling_price=-900.0),
    ]
    csv_lines = [
        (file_name, line_number, line)
        for file_name, content in (
            ("b.csv", EXPORT_LINES),
            ("a.csv", ["L1,2024-10-11,S1,P1,7,1,,,,,"]),
        )
        for line_number, line in enumerate([chr(0xFEFF) + "header", *content], start=1)
    ]
    holidays = [(date(-5), "Early", 1, 1, 0), (date(30), None, 1, None, 0)]
    holidays += [
        (date(LAST_DAY + 7), " Feast ", 0, 1, 1),
        (date(LAST_DAY + 8), "Late", 1, 0, 1),
    ]
    normals = [
        ("Aldby", 10, 9.0),
        ("Aldby", 12, 2.0),
        ("Aldby", 1, None),
        ("Dry", 5, 25.0),
    ]
    normals += [("Dry", 7, 30.0), (" Brûle", 11, 5.0)]
    rng.shuffle(ledger)
    rng.shuffle(sales)
    return {
        "pos_transactions": sales,
        "inventory": ledger,
        "products": _to_records("products", PRODUCTS),
        "stores": _to_records("stores", STORES),
        "external_factors": _generate_weather(rng),
        "purchase_orders": orders,
        "pos_csv_lines": _to_records("pos_csv_lines", csv_lines),
        "holiday_calendar": _to_records("holiday_calendar", holidays),
        "climate_normals": _to_records(
            "climate_normals", [(*row, 0.0, 0) for row in normals]
        ),
        "whatif_scenarios": _to_records("whatif_scenarios", SCENARIOS),
    }


def write_chain(raw_dir: Path, **overrides: list[dict]) -> str:
    """Write every raw source as Parquet, replacing the records of those named in ``overrides``."""
    for source_name, records in {**generate_chain_records(), **overrides}.items():
        write_raw(raw_dir / f"{source_name}.parquet", source_name, records)
    return str(raw_dir)
