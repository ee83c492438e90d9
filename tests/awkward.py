"""Generate small random tables with a high rate of edge cases.

Values are drawn from short lists, so scores tie and fall exactly on thresholds. All names,
addresses, phone numbers and malformed lines are synthetic test data.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

ANALYSIS_TIME = datetime(2022, 8, 15, 12)

# Includes IDs at the int64 limits and beyond the exact integer range of a double.
CUSTOMER_IDS = [-(2**63), 2**63 - 1, 2**53 + 1, *range(57)]
STORE_IDS = [-(2**63), 1, 2]
GROUP_NAMES = ["Tea", "Tea", "tea", "Tea ", "", "\\N", "Ёж\t🦔", "\uffff"]
EDGE_CASE_NAMES = [
    '"q", r',
    "a\\tb\\",
    "two\nlines\r",
    " pad ",
    "\\134",
    "🧃;|",
    "\x00\x0b",
    "",
]
PRICES = [
    (10, 100),
    (50, 100),
    (60, 100),
    (80, 100),
    (1, 3),
    (120, 100),
    (5, 0),
    (-2, -10),
]
DISCOUNTS = ["0"] * 14 + ["0.4", "0.5", "5", "5.4", "5.5", "10", "20", "25", "55", "-3"]

# Campaign start and end dates, month starts, a DST gap, and lookback window boundaries.
BOUNDARY_TIMES = [
    ANALYSIS_TIME,
    ANALYSIS_TIME - timedelta(days=90),
    ANALYSIS_TIME - timedelta(days=180),
    ANALYSIS_TIME - timedelta(days=365),
    datetime(2021, 1, 1),
    datetime(2021, 3, 1),
    datetime(2021, 8, 15),
    datetime(2022, 1, 1),
    datetime(2022, 3, 13, 2, 30),
    datetime(2022, 8, 1),
    datetime(2022, 8, 16),
    datetime(2022, 8, 23),
    datetime(2022, 9, 1),
]
TIME_OFFSETS = [timedelta(0)] * 6 + [
    timedelta(microseconds=1),
    timedelta(microseconds=-1),
    timedelta(minutes=30),
    timedelta(minutes=60),
    timedelta(hours=11),
    timedelta(hours=23),
]

RARE_TABLES = ["groups_sku", "groups_sku", "date_of_analysis_formation", "Checks"]
BAD_FIELDS = [
    "",
    "x",
    "1e3",
    "+1",
    " 1",
    "1.",
    ".5",
    "١",
    "9" * 19,
    "31.02.2022 1:00:00",
    "\\N",
]


def _random_time(rng: Random) -> datetime:
    if rng.random() < 0.25:
        return rng.choice(BOUNDARY_TIMES) + rng.choice(TIME_OFFSETS)
    weeks = rng.randrange(-1, rng.choice([10, 70]))
    return ANALYSIS_TIME - timedelta(weeks=weeks) + rng.choice(TIME_OFFSETS)


def _random_customer(rng: Random, customer_id: int) -> tuple:
    mailbox = rng.choice(["box", "BOX"]) + str(rng.randrange(150))
    phone = 0 if rng.random() < 0.25 else rng.randrange(1, 90)
    return (
        customer_id,
        "Anna-Maria",
        "Д'Артаньян",
        f"{mailbox}@shop.test",
        f"+7{phone:010d}",
    )


def _random_receipt_line(rng: Random, receipt_id: int) -> tuple:
    sign = -1 if rng.random() < 0.04 else 1
    amount = sign * rng.choice([100] * 20 + [300, 0])
    discount = Decimal(rng.choice(DISCOUNTS))
    product_id = min(rng.randrange(26), rng.randrange(26))
    quantity = sign * Decimal(rng.choice(["1", "1", "2", "0.3333"]))
    return receipt_id, product_id, quantity, amount, amount - discount, discount


def _random_receipt(rng: Random, receipt_id: int) -> tuple:
    card_id = 0 if rng.random() < 0.25 else min(rng.randrange(72), rng.randrange(90))
    total = rng.choice([100, 100, 130, 200, 260, 0, -100])
    return (
        receipt_id,
        card_id,
        total,
        _random_time(rng),
        rng.choice(STORE_IDS * 9 + [99]),
    )


def _random_trial_offer(rng: Random, offer_id: int) -> tuple:
    dates = sorted([_random_time(rng), _random_time(rng)])
    return offer_id, offer_id.bit_length(), 1, 1, rng.choice([0, 5, 20]), *dates


def _random_record(rng: Random, table: str) -> tuple:
    """Generate a row to import whose primary and foreign keys may or may not already exist."""
    if table == "personal_data":
        row = list(_random_customer(rng, rng.randrange(55, 85)))
        if rng.random() < 0.15:
            invalid_value = rng.choice(["anna", "McLee", "É" + "é" * 255, "1A", ""])
            row[rng.randrange(1, 5)] = invalid_value
        return tuple(row)
    if table == "card_transactions":
        late_time = datetime(2022, 9, 29) + rng.choice(TIME_OFFSETS)
        row = _random_receipt(rng, rng.randrange(895, 960))
        return row if rng.random() < 0.5 else (*row[:3], late_time, row[4])
    return {
        "cards": (rng.randrange(68, 100), rng.randrange(40, 75)),
        "groups_sku": (
            rng.randrange(7, 30),
            rng.choice(["New", "🧃" * 255, "🧃" * 256]),
        ),
        "sku": (rng.randrange(23, 50), "a\\tb", rng.choice([None, *range(14)])),
        "stores": (
            rng.choice([None, *STORE_IDS * 3]),
            rng.randrange(28),
            *rng.choice(PRICES),
        ),
        "checks": _random_receipt_line(rng, rng.randrange(850, 960)),
        "date_of_analysis_formation": (rng.choice([None, _random_time(rng)]),),
        "Checks": (1, 2),
    }[table]


def _format_field(rng: Random, value: object) -> str:
    if isinstance(value, datetime) and rng.random() < 0.5:
        return f"{value.day}.{value.month}.{value.year} {value.hour}:{value:%M:%S.%f}"
    if isinstance(value, Decimal) and rng.random() < 0.2:
        return f"{value:.4f}" + rng.choice(["5", "4999999999"])
    if isinstance(value, int) and value >= 0 and rng.random() < 0.1:
        return f"00{value}"
    return "\\N" if value is None else str(value)


def _random_inbox(rng: Random) -> list[tuple]:
    tables = [
        "personal_data",
        "cards",
        "sku",
        "stores",
        "checks",
        "card_transactions",
    ] * 5
    lines = []
    for file_id in rng.sample(range(-20, 900), 220):
        table = rng.choice(tables + RARE_TABLES)
        separator = rng.choice(["\t", ";", ",", "|", "^"])
        for _ in range(rng.randint(1, 4)):
            fields = [_format_field(rng, value) for value in _random_record(rng, table)]
            if rng.random() < 0.08:
                fields[rng.randrange(len(fields))] = rng.choice(BAD_FIELDS)
            text = separator.join(fields) + rng.choice([""] * 60 + ["\r", separator])
            lines.append((file_id, table, separator, datetime(2022, 10, 1), text))
    rng.shuffle(lines)
    return [(line_id, *line) for line_id, line in enumerate(lines, -5)]


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for the eight core tables, the inbox and the discount trials."""
    rng = Random(seed)
    receipts = [_random_receipt(rng, receipt_id) for receipt_id in range(900)]
    checks = [
        _random_receipt_line(rng, receipt_id)
        for receipt_id in range(920)
        for _ in range(rng.randrange(5))
    ]
    checks += rng.sample(checks, 60)

    # Add duplicate receipts under new IDs, with either identical line items or one missing.
    for duplicate_id, original in enumerate(rng.choices(receipts[:12], k=20), 1000):
        receipts.append((duplicate_id, *original[1:]))
        lines = [
            (duplicate_id, *line[1:])
            for line in reversed(checks)
            if line[0] == original[0]
        ]
        checks += lines[rng.choice([0, 0, 1]) :]

    return {
        "personal_data": [
            _random_customer(rng, customer_id) for customer_id in CUSTOMER_IDS
        ],
        "cards": [
            (card_id, [*CUSTOMER_IDS, 999][card_id % 61]) for card_id in range(70)
        ],
        "groups_sku": list(enumerate(GROUP_NAMES)),
        "sku": [
            (n, EDGE_CASE_NAMES[n % 8], {22: None, 23: 77}.get(n, n % 8))
            for n in range(24)
        ],
        "stores": [
            (store_id, product_id, *rng.choice(PRICES[:3] * 2 + PRICES))
            for store_id in [*STORE_IDS, None]
            for product_id in [*range(25), None]
            for _ in range(rng.choice([0, 2] + [1] * 10))
        ],
        "card_transactions": receipts,
        "checks": checks,
        "date_of_analysis_formation": [
            (None,),
            (ANALYSIS_TIME,),
            (datetime(2020, 1, 1),),
        ],
        "import_lines": _random_inbox(rng),
        "past_offers": [_random_trial_offer(rng, offer_id) for offer_id in range(200)],
        "offer_sales": [
            (
                rng.choice([None, *range(210)]),
                _random_time(rng),
                *_random_receipt_line(rng, 0)[2:5],
            )
            for _ in range(600)
        ],
    }


def with_extreme_values(tables: dict[str, list[tuple]]) -> dict[str, list[tuple]]:
    """Return the tables with some prices, totals and timestamps replaced by extreme values."""
    rng = Random(0)
    max_amount = Decimal("99999999999999.9999")
    amounts = [
        max_amount,
        -max_amount,
        Decimal("987654321.1234"),
        Decimal("0.0001"),
        Decimal("-0.0001"),
    ]
    times = [
        datetime(1500, 3, 1),
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(2300, 1, 1),
    ]
    extremes = {
        "card_transactions": {2: amounts, 3: times},
        "checks": {3: amounts, 4: amounts, 5: amounts},
        "stores": {2: amounts, 3: amounts},
    }

    def inject_extremes(row: tuple, replacements: dict[int, list]) -> tuple:
        return tuple(
            (
                rng.choice(replacements[i])
                if i in replacements and rng.random() < 0.04
                else value
            )
            for i, value in enumerate(row)
        )

    return tables | {
        n: [inject_extremes(row, extremes[n]) for row in tables[n]] for n in extremes
    }
