"""A small shop dataset covering edge cases and data quality issues.

All names, email addresses and malformed values are synthetic.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, nan

OTHER_STATUSES = [
    "COMPLETED",
    "Cancelled",
    "cancelled",
    "pending",
    "Pending",
    " completed",
    "annulée",
    "",
]
STATUSES = ["completed"] * 6 + OTHER_STATUSES
AMOUNTS = [
    "0",
    "-15.50",
    "0.01",
    "19.99",
    "19.99",
    "50",
    "100",
    "199.99",
    "200",
    "8070207965.70",
    "900719925474.09",
]
NAMES = [
    "Ida Irmak",
    " ida  irmak ",
    "IDA IRMAK",
    "Bo Öst",
    "Мира Ли",
    "",
    "  ",
    "O'Neil\nJr",
    "x" * 3000,
]
ADDRESSES = [
    "",
    " ",
    "none@shop.invalid",
    "NONE@shop.invalid",
    "Iñigo@mail.example",
    "a",
    "ab",
    "😀@mail.example",
]
SIGNUP_TEXTS = [
    "2025-03-01",
    " 2025-03-01 ",
    "2025-03-01T23:59:59.999999",
    "2026-03-08 02:30:00.5",
    "0001-01-01",
    "1582-10-10",
    "2024-02-29",
    "2025-02-29",
    "0000-01-01",
    "2025-03-01 24:00:00",
    "2025-03-01 10:00:60",
    "2025-03-01 10:00",
    "2025-03-01 10:00:00.",
    "2025-03-01 10:00:00.1234567",
    "2025-03-01 10:00:00Z",
    "2025-03-01\n",
    "\t2025-03-01",
    "2025-3-1",
    "01/03/2025",
    "２０２５-03-01",
    "today",
    "",
    "   ",
    None,
]
FLOAT_IDS = [
    7.0,
    -7.0,
    0.0,
    -0.0,
    7.5,
    2.0**53 - 1,
    2.0**53,
    -(2.0**53),
    1e300,
    inf,
    nan,
    None,
]
FLOAT_AMOUNTS = [
    0.1 + 0.2,
    1.005,
    -1.005,
    2.675,
    0.004999,
    1e-9,
    9999999999999998.0,
    1e16,
    -inf,
    nan,
    None,
]
NANOSECONDS = [0, -1, 999, -1001, 1772937000000001999, 1725148799999999999, None]

# Rows cluster around these timestamps: DST transitions, a year boundary, cutoffs and the end of the run date.
HOT_TIMESTAMPS = [
    datetime(2026, 3, 8, 2, 0),
    datetime(2025, 11, 2, 1, 30),
    datetime(2026, 1, 1),
    datetime(2026, 5, 1),
    datetime(2026, 7, 31),
    datetime(2026, 8, 4),
    datetime(2026, 8, 6),
]
TIME_OFFSETS = [
    timedelta(microseconds=1),
    timedelta(seconds=60),
    timedelta(minutes=30),
    timedelta(hours=24),
    timedelta(0),
]

USER_SNAPSHOT_DATES = [
    "2025-03-31",
    "2025-12-31",
    "2026-07-31",
    "2026-08-03",
    "2026-08-05",
]
ORDER_SNAPSHOT_DATES = [
    "2025-03-31",
    "2025-09-30",
    "2025-12-31",
    "2026-07-31",
    "2026-08-03",
]
USER_LOAD_DATES = ["2026-07-22", "2026-07-25", "2026-08-03", "2026-08-05"]
ORDER_LOAD_DATES = [
    "2026-07-21",
    "2026-07-23",
    "2026-07-27",
    "2026-08-02",
    "2026-08-05",
]


def generate_edge_case_tables(seed=7):
    """Generate rows for every export table, skewed toward one user ID, one order ID and one duplicated row."""
    rng = random.Random(seed)

    def inject_nulls(row):
        return tuple(None if rng.random() < 0.07 else value for value in row)

    def generate_timestamp():
        if rng.random() < 0.4:
            return datetime(2025, 1, 1) + timedelta(seconds=rng.randrange(580 * 86400))
        return (
            rng.choice(HOT_TIMESTAMPS)
            + rng.choice(TIME_OFFSETS) * rng.randint(-2, 2)
            + TIME_OFFSETS[0] * rng.randint(0, 1)
        )

    def generate_order():
        order_id = 2**40 if rng.random() < 0.15 else rng.randrange(-3, 250)
        user_id = 1 if rng.random() < 0.33 else rng.randrange(-2, 70)
        amount = (
            rng.choice(AMOUNTS)
            if rng.random() < 0.7
            else f"{rng.randrange(9000) / 100:.2f}"
        )
        return inject_nulls(
            (
                order_id,
                user_id,
                rng.choice(STATUSES),
                Decimal(amount),
                generate_timestamp(),
            )
        )

    def generate_user():
        user_id = 3 if rng.random() < 0.15 else rng.randrange(-1, 60)
        email = (
            rng.choice(ADDRESSES)
            if rng.random() < 0.7
            else f"Ida{rng.randrange(900)}@mail.example"
        )
        return inject_nulls((user_id, rng.choice(NAMES), email, generate_timestamp()))

    def generate_loads(rows, row_factory, load_dates, sample_fraction):
        return [
            (
                *(row_factory() if rng.random() < 0.1 else row),
                date.fromisoformat(load_date),
            )
            for load_date in load_dates
            for row in rows
            if rng.random() < sample_fraction
        ]

    def drop_far_future_rows(rows):
        return [
            row
            for row in rows
            if row[-2] is None or row[-2].date() <= row[-1] + timedelta(days=3)
        ]

    burst = [
        (1000 + n, 1, "completed", Decimal("19.99"), HOT_TIMESTAMPS[0])
        for n in range(30)
    ]
    orders = [generate_order() for _ in range(500)] + burst + burst[:1] * 40
    users = [generate_user() for _ in range(90)]
    users += users[:5]
    return {
        "shop_users": users,
        "shop_orders": orders,
        "user_snapshots": generate_loads(
            users, generate_user, USER_SNAPSHOT_DATES, 0.8
        ),
        "order_snapshots": generate_loads(
            orders, generate_order, ORDER_SNAPSHOT_DATES, 0.8
        ),
        "user_increments": generate_loads(users, generate_user, USER_LOAD_DATES, 0.3),
        "order_increments": drop_far_future_rows(
            generate_loads(orders, generate_order, ORDER_LOAD_DATES, 0.3)
        ),
        "legacy_users": [(*generate_user()[:3], text) for text in SIGNUP_TEXTS],
        "legacy_orders": [
            (
                rng.randrange(50),
                user_id,
                rng.choice(STATUSES),
                amount,
                rng.choice(NANOSECONDS),
                "note",
            )
            for user_id in FLOAT_IDS
            for amount in FLOAT_AMOUNTS
        ],
    }
