"""Generate small edge-case input tables with many ties, nulls, duplicates and invalid values.

All data is synthetic, and many strings are deliberately malformed.
"""

import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from quaymark.sources import schemas
from tests.support import csv_record, write_table

IDS = [
    *map(str, range(1, 9)),
    "007",
    "9223372036854775807",
    "9223372036854775808",
    "-1",
    "",
    None,
]
AMOUNTS = [
    "10",
    "10.00",
    "19.995",
    "-0.005",
    "-0",
    "0.004",
    "2.5",
    "1e3",
    "5\n",
    " 5",
    "",
    None,
]
COUNTS = ["0", "00", "1", "2", "3", "4", "-1", "2.0", "2147483648", "²", None]
VALID_DATES = [
    "9/1/2015 9:05",
    "12/1/2015",
    "02/29/2016 23:59:10",
    "3/5/2017 10:00",
    "3/5/2017 9:59",
]
EDGE_CASE_DATES = [
    "3/5/2017 24:00",
    "3/5/2017  11:00",
    "12/31/20145",
    "1/1/2019 0:00 (manual)",
]
INVALID_DATES = [
    "2/29/2017 1:00",
    "13/13/2018",
    "1/1/0000",
    "2017-03-05",
    " 3/5/2017",
    "",
    None,
]
LABELS = [
    "north",
    " NORTH ",
    "North",
    "d'ÉL-mur",
    "3D_fit",
    'a\t"b",\\c\xa0d\n',
    "x  y",
    "",
    None,
]
MODES = [
    "Standard Class",
    "Second Class",
    "First Class",
    "Same Day",
    "second class ",
    None,
]
STATUSES = [
    "COMPLETE",
    "PENDING",
    "pending",
    " canceled ",
    "SUSPECTED_FRAUD",
    "CANCELED\t",
    None,
]
NAMES = ["Alba", "alba", "Alba ", "Émile", "Zed", None]


def generate_raw_row(choice):
    dates = VALID_DATES * 5 + EDGE_CASE_DATES + INVALID_DATES
    row = {name: choice(LABELS) for name in schemas.RAW_SCHEMA}
    row |= {name: choice(IDS) for name in schemas.RAW_SCHEMA if name.endswith("_id")}
    row |= {
        name: choice(AMOUNTS)
        for name in schemas.RAW_SCHEMA
        if name.endswith(("price", "discount"))
    }
    row |= {
        name: choice(COUNTS)
        for name in schemas.RAW_SCHEMA
        if name.startswith(("days_", "late_"))
    }
    return row | {
        "order_item_id": choice(IDS + [str(n) for n in range(60)]),
        "order_date": choice(dates),
        "shipping_date": choice(dates),
        "sales": choice(AMOUNTS),
        "order_item_total": choice(AMOUNTS),
        "order_profit_per_order": choice(
            [*AMOUNTS, "9999999999.994", "9999999999.995"]
        ),
        "order_item_quantity": choice(COUNTS),
        "order_item_discount_rate": choice(
            ["0", "0.1", "0.12345", "9.99995", "10%", None]
        ),
        "delivery_status": choice(
            ["Late delivery", " LATE DELIVERY", "Late  delivery", "ok", None]
        ),
        "shipping_mode": choice(MODES),
        "order_status": choice(STATUSES),
    }


def generate_fact_row(choice, line_id):
    years, months = (2015, 2017, 2018), (1, 2, 4, 12)
    date_keys = [year * 10000 + month * 100 + 1 for year in years for month in months]
    date_keys += [
        20170315,
        20170331,
        20180402,
        20180630,
        20180701,
        20180928,
        20180929,
    ] * 2
    date_keys += [
        20141231,
        20190101,
        20170229,
        20180431,
        20171301,
        20170300,
        0,
        -20170301,
    ]
    amounts = [Decimal(text) for text in ("10", "10", "-10", "0", "0.01", "33.33")] + [
        None
    ]
    return {
        "order_item_id": line_id,
        "order_id": choice([*range(70), *[1] * 20, None, None]),
        "customer_key": choice([*range(1, 8), 1, 1, 1, 99, None]),
        "product_key": choice([*range(1, 13), 99, None]),
        "geography_key": choice([*range(1, 7), 1, 1, 99, None]),
        "shipping_mode_key": choice([*range(1, 8), 99, None]),
        "order_date_key": choice(date_keys),
        "shipping_date_key": choice(date_keys),
        **{
            name: choice(amounts)
            for name, dtype in schemas.FACT_SCHEMA.items()
            if dtype == schemas.MONEY
        },
        "order_quantity": choice([1, 1, 2, 7, 0, -1, None]),
        "discount_rate": choice(
            [Decimal("0.15"), Decimal("0.15"), Decimal("0.0001"), None]
        ),
        "days_shipping_actual": choice([0, 1, 6, None]),
        "days_shipping_scheduled": choice([1, 4, None]),
        "shipping_delay_days": choice([-2, -1, 0, 0, 0, 1, 3, 4, None]),
        "is_late_delivery": choice([True, False]),
        "is_return_or_cancellation": choice([True, False, False, False, False]),
        "delivery_status": choice(["Late Delivery", "Advance Shipping", None]),
        "order_status": choice(["COMPLETE", "CANCELED", "SUSPECTED_FRAUD", None]),
    }


def generate_dimensions(choice):
    categories = [*NAMES, "Nets", "Oars", "Rope"]
    customers = [
        dict.fromkeys(schemas.DIM_CUSTOMER_SCHEMA, choice(NAMES))
        | {"customer_key": key, "customer_id": choice([1, 2, 3, 3, 50, None])}
        | {"customer_segment": "Corporate" if key < 3 else choice(NAMES)}
        for key in range(1, 10)
    ]
    products = [
        {
            "product_key": key,
            "product_id": choice([key, 1, None]),
            "category_id": choice([1, 2, None]),
        }
        | {"category_name": categories[key % 9], "department_name": choice(NAMES[3:])}
        for key in range(1, 15)
    ]
    geographies = [
        {"geography_key": key, "market": "Veldmark" if key < 3 else choice(NAMES)}
        | {
            "order_region": choice(NAMES) if key < 8 else "Idle",
            "order_country": choice(NAMES),
        }
        for key in range(1, 9)
    ]
    modes = [
        {"shipping_mode_key": key, "shipping_mode": mode}
        for key, mode in enumerate([*MODES, "Second Class"], 1)
    ]
    return {
        "customer": customers,
        "product": products,
        "geography": geographies,
        "shipping_mode": modes,
    }


def generate_archive_records(choice):
    records_by_file = {"only a header.csv": ["a,b"]}
    for name in ("first.csv", "zweite Lieferung 100%+ä=1*.csv", "third.csv"):
        valid = [
            csv_record(generate_raw_row(choice), quote_all=choice([True, False, False]))
            for _ in range(40)
        ]
        edge_cases = [
            "",
            "too,few",
            valid[0] + ",",
            valid[0],
            csv_record({}),
            ",".join(schemas.RAW_SCHEMA),
        ]
        records_by_file[name] = [
            choice(["", '"a\nheader"', valid[1]]),
            *valid[:20],
            *edge_cases,
            *valid[20:],
            "",
        ]
    return [
        {
            "file_name": name,
            "record_no": record_no,
            "record_bytes": record.encode("latin-1"),
        }
        for name, records in records_by_file.items()
        for record_no, record in enumerate(records, 1)
    ]


def write_tables(output_dir, seed=0, num_fact_rows=300):
    """Write all eight input tables with their rows in random order, and return the directory."""
    rng = random.Random(seed)
    choice = rng.choice
    raw_rows = [generate_raw_row(choice) for _ in range(200)]
    start = datetime(2018, 12, 30, 22, tzinfo=UTC)
    feed_rows = [
        {
            **generate_raw_row(choice),
            "feed_id": n,
            "sent_at": start + timedelta(hours=choice(range(60))),
        }
        for n in range(200)
    ]
    tables = {
        "orders_raw": [*raw_rows, *raw_rows[:20], *[raw_rows[0]] * 100, {}, {}],
        "order_feed": [*feed_rows, *feed_rows[::10], *[feed_rows[3]] * 100],
        "export_records": [
            row | {"record_id": n}
            for n, row in enumerate(generate_archive_records(choice))
        ],
        "fact_order_items": [
            generate_fact_row(choice, line_id)
            for line_id in range(30, 30 + num_fact_rows)
        ],
        **{
            f"dim_{entity}": rows
            for entity, rows in generate_dimensions(choice).items()
        },
    }
    for name, rows in tables.items():
        write_table(output_dir, name, rng.sample(rows, len(rows)))
    return str(output_dir)
