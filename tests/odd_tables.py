"""Small edge-case input tables with nulls, duplicates, ties, near-duplicates and extreme values.

All names, phone numbers and corrupted values are synthetic. Only the input contract is guaranteed:
IDs are unique, and feed rows at the same position are identical.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.xml_samples import EDGE_CASE_FOLDER

_PRODUCTS = [
    (-3, "Quorvexanil", Decimal("0.335000"), "USD"),
    (2, "quorvexanil", Decimal("0.004999"), "usd"),
    (5, "Quorvexanil Forte", Decimal("-1.005000"), "EURO"),
    (9, "", Decimal("0"), None),
    (10, "Café", None, "USD"),
    (11, "Cafe\u0301", Decimal("44.395000"), "USD"),
    (12, "P" * 256, Decimal("7.123456"), ""),
    (40, "Never sold", Decimal("1"), "BRL"),
]
_CUSTOMERS = [
    "Acme",
    "acme ",
    "Acmes",
    "",
    "x",
    "薬局 😀",
    "薬局 😁",
    "O'Hara",
    "\uffee",
    "L" * 300,
]
_COUNTRIES = ["Brazil"] * 4 + [
    "brazil",
    "Brazil ",
    "",
    "😀" * 255,
    "c" * 256,
    "\uffee",
    None,
]
_REPS = [
    (1, "Okoro", "Ana", "555-0100", date(2019, 2, 3), 0.07, "North", True),
    (2, "Okoro", "Ana", None, None, 1.345, "North", False),
    (3, None, "Cy", "", date(2030, 1, 1), float("nan"), None, None),
    (-4, "", "", "555-0101", None, 1e15, "north", True),
    (5, "Idle", "Di", None, None, None, "North", True),
    (6, "Idle", "Ed", None, None, float("inf"), "North", True),
    (2**62, "Far", "Fay", None, None, -0.123456789, None, True),
]
_DAYS = [
    *(date(2022, month, 1) for month in (1, 3, 4, 12)),
    *(date(2023, month, 28) for month in (1, 2, 10)),
    date(2019, 12, 31),
    date(2020, 2, 29),
    date(2021, 6, 15),
    None,
]
_TXN_IDS = ["7", "007", " +8 ", "-9", *map(str, range(2**20 - 30, 2**20 + 30))]
_BAD_PRICES = ["5.", ".5", "$2.50", "1" * 13, None]
_BAD_NUMBERS = [None, "", "T-17", "12.7", "1,200", "1e3", "\t5", "5\n", "٣", "9" * 20]


def build(seed=7):
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    product_names = [row[1] for row in _PRODUCTS[:-1]] + ["Quorvexanil"] * 3
    product_names += ["New", " CAFÉ", None]
    customer_names = [*_CUSTOMERS, "Unknown", None]

    def sample_value(common_values, edge_cases):
        return rng.choice(common_values if rng.random() < 0.96 else edge_cases)

    def make_feed_position(index):
        # Arrival timestamps contain ties and are out of order relative to the file names.
        received_at = datetime(2024, 1, 31, 23, 59, 59, 999_999) - timedelta(
            days=index % 3 * 45
        )
        return f"{'fFé😀'[index % 4]}-{index % 7}.xml", index // 28 + 1, received_at

    sales = [
        (
            rng.choice([None, *range(150)]),
            rng.choice([1, 1, 2, 3, -4, 2**62, 77, None]),
            rng.choice(customer_names),
            rng.choice(product_names),
            rng.choice(_COUNTRIES),
            rng.choice(_DAYS),
            sample_value(
                [1, 1, 2, 3, 5, 0, -1, 90], [None, 2**31 - 1, -(2**31), 70_000]
            ),
        )
        for _ in range(600)
    ]
    outlier_dates = [date.min, date(2018, 5, 5), date.max]
    sales += sales[:40] + [
        (1, None, "Acme", "Quorvexanil", "Chile", day, 3) for day in outlier_dates
    ]
    rng.shuffle(sales)
    sale_ids = [-(2**63), *range(2**63 - 1, 2**63 - 3 * len(sales) + 2, -3)]
    txn_records = [
        (
            *make_feed_position(index),
            sample_value(_TXN_IDS, _BAD_NUMBERS),
            sample_value(["1", "2", "3", "-4", "8", "77"], ["r1", *_BAD_NUMBERS]),
            rng.choice(customer_names),
            rng.choice(product_names),
            rng.choice(_COUNTRIES),
            sample_value(
                [
                    "1/31/2024",
                    " 01/05/2022 ",
                    "12/17/2023",
                    "12/16/2023",
                    "2/29/2024",
                    "3/1/2022",
                ],
                [
                    None,
                    "2/30/2023",
                    "2023-06-14",
                    "1/5/24",
                    "1/5/2024 10:00",
                    "1/1/0000",
                ],
            ),
            sample_value(
                ["1", "2", " 3", "-4", "0", str(2**31 - 1)], [str(2**31), *_BAD_NUMBERS]
            ),
            sample_value(["2.5", "2.50", "0.0000005", "-1", " 3 "], _BAD_PRICES),
            rng.choice(["USD", "USD", "usd", None]),
        )
        for index in range(300)
    ]
    txn_records += [
        (*make_feed_position(300 + n), *row[3:])
        for n, row in enumerate(txn_records[:20])
    ]
    txn_records += txn_records[:20] + [txn_records[1]] * 150
    rng.shuffle(txn_records)
    rep_records = [
        (
            *make_feed_position(index),
            rng.choice(
                ["r1", "1", "r001", " r2 ", "r8", "1r0", "r-4", "R1", "rr1", None]
            ),
            sample_value(["Okoro", " Lind "], [None]),
            sample_value(["Ana", ""], [None]),
            sample_value(["555-0102"], [None]),
            sample_value(
                ["Feb 03 2019", "fEB 3 2019 ", "Feb 30 2019", "March 12 2016"], [None]
            ),
            sample_value(["7%", "7.0 %", "115", "tbd", "7%%"], [None]),
            sample_value(["North", "North", "South", ""], [None]),
            rng.choice(["", "false", None]),
        )
        for index in range(150)
    ]
    return {
        "xml_files": [
            (path, datetime(2023, 1, 1 + len(path) % 2), text)
            for path, text in EDGE_CASE_FOLDER.items()
        ],
        "txn_records": txn_records,
        "rep_records": rep_records + rep_records[:30],
        "stored_sales": [
            (sale_id, *sale) for sale_id, sale in zip(sale_ids, sales, strict=True)
        ],
        "stored_products": _PRODUCTS,
        "stored_customers": [
            (20 - index * 2, name, rng.choice(_COUNTRIES))
            for index, name in enumerate([*_CUSTOMERS, "No sales", "No sales either"])
        ],
        "stored_reps": _REPS,
    }
