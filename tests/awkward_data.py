"""A small retail dataset with ties, nulls, skewed keys and boundary values.

All names, addresses and malformed records are synthetic.
"""

import random
from datetime import date, datetime, timedelta

from tests.support import make_message

# Timestamps at or near cutoffs, a DST transition, and invalid timestamp strings.
EDGE_TIMES = [
    "2025-04-28T23:59:59.999999",
    "2025-04-29T00:00:00",
    "2025-04-30T18:00:00",
    "2025-04-02T00:00:00",
    "2025-03-09T02:30:00",
    "2025-02-10T00:00:00.5",
    "2025-02-16T23:00:00",
    "2025-03-20T00:00:00",
    "2025-04-01T23:59:59",
]
BAD_TIMES = [
    None,
    "",
    "2025-02-30T10:00:00",
    "2025-04-03 08:00:00",
    "2025-04-03T08:00:00Z",
    "2025",
]
NAMES = [
    "Lamp",
    "lamp",
    "Lamp ",
    "Écran",
    "灯",
    "😀",
    "",
    None,
    'a, "b" \\',
    "two\nlines",
    "Z",
    "a",
]
TOWNS = ["Aston", "aston", "Brill", "", None]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"\xff\xfe",
    b'{"order": {"payment_type": "\xff"}}',
    b"null",
    b"[1, 2]",
    b'[{"order": {"order_id": 1}}]',
    b'{"order": {"order_id": 1',
    b'{"order": {"order_id": 1}} and more',
    b"{}",
    b'{"Order": {"order_id": 1}, "deep": [[{"er": [null, true]}]]}',
    b'{"order": 5, "order_items": {"product_id": 1}, "delivery": {"courier_id": 2}}',
    b'{"order": {"order_id": "7", "user_id": 2.0, "total_amount": "1.5", "payment_type": "Cash"}}',
    b'{"order": {"order_id": 8, "total_amount": 3, "payment_type": 5}, "delivery": {"status": []}}',
    b'{"order": {"order_id": 9}, "order_items": [7, {"product_id": 2, "quantity": 3000000000}]}',
    b'{"order_items": [{"product_id": " 3 "}, {"product_id": -3.9}, {"product_id": "SKU-3"}]}',
    b'{"order_items": [{"product_id": 1e1}, {"product_id": 1e30}, {"product_id": "+2.50"}]}',
]
ORDER_CSV = [
    "order,order_items,delivery",
    '"{""order_id"": 1, ""payment_type"": ""a,\\""b""}","[{""quantity"": 2}, null, 4]",{}',
    '"{""order_id"": ""2"", ""total_amount"": 5}",,',
    "{},[],",
    "{},[],",
    '{},"",""',
    "",
    None,
    ",,",
    "{},[]",
    "{},[],{},",
    "{},{},{}",
    "{},null,",
    "[],[],{}",
    "{} x,,",
    '"{""order_id"": 3',
    '{},"[],""items"": [{}]",',
    '{},"[{""quantity"": 1, ""tags"": [""]""]}] ",',
]
DIMENSION_CSV = {
    "products": [
        "product_id,name,category,price,cost,warehouse_id",
        "1,First,Home,1.5,1,1",
        '1," Hose, 12"" S\\M ",,,,',
        "1,Too,few",
        "99,New,Home,-2,.5,7",
        "3,Spaced,Home, 1.5,1,1",
        "4,Fraction,Home,1,1,1.0",
        "5,Special,Home,NaN,1,1",
        ",No id,Home,1,1,1",
        "",
        None,
    ],
    "users": [
        "1,A,a@x.test,Aston,30,2025-01-01",
        "2,,,,3000000000,",
        "3,,,,,2025-1-1",
        "4,,,,,",
    ],
    "inventory": [
        "1,1,5,2025-05-02 00:24:00.298858",
        "2,1,5,2025-05-02",
        "3,,,2025-05-02 01:00:00",
    ],
    "couriers": ["1,Ann,Coast,4.5,extra"],
    "suppliers": ["1,Unknown kind"],
}


def generate_edge_case_tables(seed=7):
    """Generate edge-case rows, keyed by table name."""
    rng = random.Random(seed)
    live = [
        _generate_stored_order(rng, f"live{n:03d}", datetime(2025, 4, 26))
        for n in range(150)
    ]
    for row in live:
        row["archived"] = rng.choice([None, False, True])
    live += [{**live[0], "doc_id": f"resent{n:02d}"} for n in range(40)] + [
        {"doc_id": "blank"}
    ]
    archive = [
        _generate_stored_order(rng, f"old{n:03d}", datetime(2025, 2, 13))
        for n in range(150)
    ]
    archive += [
        _generate_stored_order(rng, row["doc_id"], datetime(2025, 3, 19))
        for row in live[:25]
    ]
    archive += [archive[0]] * 60 + archive[140:160] + [{"doc_id": "old-blank"}]
    return {
        "live_orders": live,
        "archived_orders": archive,
        "order_messages": _generate_messages(rng),
        "archive_summaries": [
            {"summary_id": "a", "total_orders": 2, "archive_date": date(2025, 4, 30)},
            {
                "summary_id": "b",
                "total_orders": 3,
                "total_value": -7.0,
                "archive_date": date.min,
            },
        ],
        "order_csv_lines": _make_line_records("orders.csv", ORDER_CSV),
        "dimension_csv_lines": [
            {**row, "dim_name": name}
            for name, lines in DIMENSION_CSV.items()
            for row in _make_line_records(f"{name}.csv", lines)
        ],
        **_generate_dimension_tables(rng),
    }


def _make_line_records(file_name, lines):
    return [
        {"file_name": file_name, "line_no": n, "line_text": t}
        for n, t in enumerate(lines, 1)
    ]


def _id(rng, max_id):
    """Return a skewed random ID: 1 a third of the time, occasionally null or an unknown ID."""
    return rng.choices([1, rng.randint(2, max_id), None, 2**40], [33, 57, 5, 5])[0]


def _random_timestamp(rng, start_time, quarter_hours=400):
    regular_time = (
        start_time + timedelta(minutes=15 * rng.randint(0, quarter_hours))
    ).isoformat()
    return rng.choices(
        [regular_time, rng.choice(EDGE_TIMES), rng.choice(BAD_TIMES)], [80, 12, 8]
    )[0]


def _generate_stored_order(rng, doc_id, start_time, quarter_hours=400):
    order_id = _id(rng, 40)
    items = [
        {
            "order_item_id": n,
            "order_id": rng.choices([order_id, 0], [30, 1])[0],
            "product_id": _id(rng, 45),
            "quantity": rng.choice([1, 1, 2, 3, 5, 0, -1, None]),
            "price": rng.choice([2.5, 2.5, 4.0, 9.75, -1.0, None]),
        }
        for n in range(rng.choices([0, 1, 2, 4, 80], [5, 30, 30, 30, 5])[0])
    ]
    order_time = _random_timestamp(rng, start_time, quarter_hours)
    return {
        "doc_id": doc_id,
        "order_info": {
            "order_id": order_id,
            "user_id": _id(rng, 25),
            "order_time": order_time,
            "total_amount": rng.choice([2.5, 5.0, 1234.5, 0.0, -7.25, None]),
            "discount": rng.choice([0.0, 0.0, 0.5, 1.0, 1.5, -0.25, None]),
            "quantity": rng.choice([len(items), len(items), 9, None]),
            "payment_type": rng.choice(
                ["Cash", "Wallet", "Credit Card", "cash", "", None]
            ),
        },
        "order_items": rng.choices([items, [*items, None], None], [90, 5, 5])[0],
        "delivery": {
            "order_id": order_id,
            "status": rng.choice(
                ["Delivered", "Delivered", "Pending", "Shipped", "pending", None]
            ),
            "expected_time": _random_timestamp(rng, start_time + timedelta(1)),
            "actual_time": _random_timestamp(rng, start_time + timedelta(1)),
            "courier_id": _id(rng, 5),
        },
        "order_date": (
            None if order_time in BAD_TIMES else date.fromisoformat(order_time[:10])
        ),
    }


def _generate_messages(rng):
    messages = []
    for day in (1, 2, 4, 5):
        for _ in range(45):
            arrival = datetime(2025, 5, day) + timedelta(
                minutes=30 * rng.randint(0, 10)
            )
            order = _generate_stored_order(
                rng, "", arrival - timedelta(hours=4), quarter_hours=20
            )
            messages.append(
                make_message(len(messages), order, arrival, rng.randint(0, 2))
            )
    for payload in [messages[3]["value"]] * 60 + MALFORMED_PAYLOADS:
        arrival = datetime(2025, 5, rng.choice([1, 4, 5]), rng.choice([0, 6]))
        messages.append(
            make_message(len(messages), payload, arrival, rng.randint(0, 2))
        )
    return messages


def _generate_dimension_tables(rng):
    def generate_rows(key_column, count, **choices):
        records = (
            {name: rng.choice(options) for name, options in choices.items()}
            for _ in range(count)
        )
        return [{key_column: n, **row} for n, row in enumerate(records, 1)]

    emails = [
        "a@x.test",
        " A@X.test",
        "é@x.test",
        "É@x.test",
        "b@x.test",
        "none",
        "",
        None,
    ]
    signup_dates = [date(2024, 12, 31), date(2025, 2, 28), date(2025, 4, 1), None]
    warehouse_ids = [1, 1, 2, 3, 4, 5, 99, None]
    restock_times = [datetime(2025, 4, 27), datetime(2025, 4, 1, 0, 0, 0, 1), None]
    return {
        "users": generate_rows(
            "user_id",
            30,
            name=["Ann", "Ann", "", None],
            email=emails,
            location=TOWNS[:1] * 4 + TOWNS,
            age=[30, 30, 39, 0, -1, None],
            signup_date=signup_dates,
        ),
        "products": generate_rows(
            "product_id",
            42,
            name=NAMES,
            category=["Home", "home", "Toys", None],
            price=[2.5, 2.504, 4.0, None],
            cost=[1.0, 3.25, None],
            warehouse_id=warehouse_ids,
        ),
        "inventory": generate_rows(
            "product_id",
            39,
            warehouse_id=warehouse_ids,
            stock_quantity=[-2, 0, 6, 40, None],
            last_restock_time=restock_times,
        )
        + [{"product_id": 44}],
        "couriers": generate_rows(
            "courier_id", 4, name=NAMES, region=TOWNS, rating=[4.5, None]
        ),
        "warehouses": [
            {"warehouse_id": n, "location": town, "capacity": capacity}
            for n, (town, capacity) in enumerate(
                zip(["Brill", *TOWNS], [9, 0, None, -1, 5, 5]), 1
            )
        ],
    }
