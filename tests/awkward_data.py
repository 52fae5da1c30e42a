"""Small tables covering edge cases: nulls, ties, skewed keys, duplicates and malformed text.

All data is synthetic, including the corrupted dates and CSV lines.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

SKEWED_ID = 2**53 + 1
IDS = [SKEWED_ID] * 20 + [0, -1, 2**63 - 1, *range(1, 38)]

NAMES = [
    "Ann",
    "ann",
    " Bo ",
    " ",
    "NA",
    'Cy "C", Jr',
    "a\\",
    "two\r\nlines",
    "é",
    "e\u0301",
    "สุ",
]
VALID_EMAILS = [
    "a@b.test",
    " A@B.TEST ",
    "a b@c.test",
    "a@b.test@d",
    "É@b.test",
    "é@b.test",
]
INVALID_EMAILS = [None, "", " ", "a@b", "a@.test", "x@y@b.test"]
CATEGORIES = [
    None,
    "",
    " ",
    "Toys",
    "toys",
    "Toys ",
    "Unknown Category",
    "Ａ",
    "\U0001f381",
]

QUANTITIES = [None, 0, 1, 1, 2, 3, -2]
PRICES = [
    None,
    *map(Decimal, ["0.00", "0.01", "5.00", "5.00", "99.99", "1250.50", "-12.50"]),
]

DATE_STRINGS = [
    None,
    "",
    "2024-01-15",
    "2567/1/15",
    "2567/02/29 23:59:59",
    "2568-02-29",
    "2024-3-10 2:30:0",
    "2500-01-01",
    "2501-01-01",
    "0001-01-01",
    "0000-01-01",
    "1582-10-10",
    "9999-12-31 23:59:59",
    "2024-01-15 24:00:00",
    "2024-01-15 10:30:60",
    "2024-01-15\n",
    "2024-01/15",
    "15/01/2024",
    "๒๕๖๗-01-15",
    'see "paper", roll',
]

# Timestamps at year, month and reporting-day boundaries, and during DST transitions.
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1970, 1, 1),
    datetime(2023, 12, 31, 23, 59, 59, 999_999),
    datetime(2024, 1, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 7, 1),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 12, 31, 1, 0, 0, 1),
    datetime(2024, 12, 31, 23),
    datetime(2025, 1, 1),
    datetime(2025, 1, 1, 1, 0, 0, 1),
]

HEADERS = {
    "customers": [
        "customer_id,name,email",
        '\ufeff"customer_id",name,email',
        "email,name",
    ],
    "products": [
        "product_id,product_name,category",
        "\ufeffcategory,product_id,product_name,category",
        "product_id,product_name,Category",
    ],
    "transactions": [
        "customer_id,product_id,quantity,price,date",
        "transaction_date,price,quantity,product_id,customer_id,note",
        "customer_id,product_id,quantity,price,transaction_date,date",
        "customer_id;product_id",
    ],
    "returns": ["anything,else"],
}
TEXT_CELLS = [
    "Ann",
    '"a ""b"", c"',
    " x ",
    "NA",
    '"NULL"',
    "",
    '""',
    "a@b.test",
    "2567/2/29",
]
EDGE_CASE_NUMBERS = [
    "",
    "NaN",
    "7.0",
    '"7"',
    "-0",
    "1.5",
    "1.005",
    " 7",
    "1e3",
    "9" * 18,
    "9" * 19,
]
MALFORMED_LINES = ['1,a"b,c', '1,"a"b,c', '1,"open,c', " ", ",,,,,,,,,", "\ufeff"]


def generate_edge_case_tables(seed=7):
    """Generate rows for every table in a data directory, keyed by table name."""
    rng = random.Random(seed)

    def generate_customer(error_rate):
        name = rng.choice([None, ""] if rng.random() < error_rate else NAMES)
        email = rng.choice(
            INVALID_EMAILS if rng.random() < error_rate else VALID_EMAILS
        )
        return name, (
            f"chain{rng.randrange(150)}@b.test" if rng.random() < 0.3 else email
        )

    def generate_product(_error_rate):
        return rng.choice([None, "", *NAMES]), rng.choice(CATEGORIES)

    def generate_transaction(_error_rate):
        return tuple(map(rng.choice, ([None, *IDS], QUANTITIES, PRICES, DATE_STRINGS)))

    days = [_random_timestamp(rng) for _ in range(300)]
    return {
        "customer_feed": _generate_feed_rows(rng, generate_customer),
        "product_feed": _generate_feed_rows(rng, generate_product),
        "transaction_feed": _generate_feed_rows(rng, generate_transaction),
        "landing_lines": _generate_landing_lines(rng),
        "dim_customers": _generate_dimension_rows(rng, generate_customer),
        "dim_products": _generate_dimension_rows(rng, generate_product),
        "dim_dates": [(rng.randrange(1, 9), day, None, 1, 1) for day in days],
        "fact_transactions": _generate_fact_rows(rng),
    }


def _random_timestamp(rng):
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_TIMESTAMPS)
    return datetime(2023, 9, 1) + timedelta(
        days=rng.randrange(480), hours=rng.choice([0, 13])
    )


def _generate_feed_rows(rng, generate_fields):
    records = []
    for file_id in rng.sample(range(100), 40):
        error_rate = rng.choice([0, 0, 0.2])
        for _ in range(rng.choice([1, 2, 3, 5, 12])):
            arrival_time = rng.choice(
                EDGE_CASE_TIMESTAMPS[3:] + [datetime(2025, 1, d) for d in (15, 16, 31)]
            )
            records.append(
                (
                    file_id,
                    arrival_time,
                    rng.choice([None, 77, *IDS]),
                    *generate_fields(error_rate),
                )
            )
    rng.shuffle(records)
    return _add_row_ids_and_shuffle(rng, records)


def _generate_dimension_rows(rng, generate_fields):
    records = []
    for file_id in range(50):
        arrival_time = (
            rng.choice(EDGE_CASE_TIMESTAMPS[1:])
            if file_id % 2
            else _random_timestamp(rng)
        )
        for key in sorted({rng.choice([88, *IDS[:-5]]) for _ in range(4)}):
            record = (
                key,
                *generate_fields(0.2),
                file_id,
                arrival_time or datetime(2024, 6, 1),
            )
            records += [record] * rng.choice([1, 1, 2])
    return records


def _generate_fact_rows(rng):
    rows_by_file = {}
    for file_id in range(25):
        rows_by_file[file_id] = [
            (
                *map(rng.choice, ([None, *IDS], [None, *IDS], QUANTITIES, PRICES)),
                _random_timestamp(rng),
            )
            for _ in range(rng.randrange(1, 40))
        ]
    rows_by_file[30] = rows_by_file[31] = rows_by_file[1][::-1]
    rows_by_file[32] = rows_by_file[2] + rows_by_file[2][:1]
    rows_by_file[33] = [(None, 5, 1, None, None), (90, 91, None, None, None)]
    rows_by_file[34] = [(5, None, 1, None, None), (90, 91, None, None, None)]
    rows_by_file[35] = [
        (92, 1, 10**12, Decimal("9999999999.99"), datetime(2024, 2, 29))
    ] * 2
    arrival_times = [datetime(2024, month, 1) for month in (1, 3, 11, 12)]
    return [
        (*sale, file, rng.choice(arrival_times))
        for file, sales in rows_by_file.items()
        for sale in sales
    ]


def _generate_landing_lines(rng):
    records = [("inbox/0/customers.csv", ""), ("products.csv", "product_id")]
    for file_number in range(1, 120):
        feed = rng.choice(list(HEADERS))
        header = rng.choice(MALFORMED_LINES if rng.random() < 0.1 else HEADERS[feed])
        error_rate = rng.choice([0, 0, 0.15])
        lines = [""] * rng.randrange(2) + [header]
        for _ in range(rng.randrange(6)):
            cells = (
                _random_cell(rng, column, error_rate) for column in header.split(",")
            )
            is_malformed = rng.random() < error_rate
            lines.append(
                rng.choice(["", header, *MALFORMED_LINES])
                if is_malformed
                else ",".join(cells)
            )
        records += [(f"inbox/{file_number}/{feed}.csv", line) for line in lines]
    return _add_row_ids_and_shuffle(rng, records)


def _random_cell(rng, column, error_rate):
    if "_id" not in column and column not in ("quantity", "price"):
        return rng.choice(TEXT_CELLS)
    return (
        rng.choice(EDGE_CASE_NUMBERS)
        if rng.random() < 0.1 + error_rate
        else str(rng.randrange(30))
    )


def _add_row_ids_and_shuffle(rng, records):
    """Add increasing, non-consecutive row ids and return the rows in random order."""
    records_with_ids = [
        (3 * index - 10, *record) for index, record in enumerate(records)
    ]
    rng.shuffle(records_with_ids)
    return records_with_ids
