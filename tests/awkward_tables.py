"""Small input tables covering edge cases. All names, addresses and malformed lines are synthetic.

One hot key accounts for a third of every log, `seq` starts below zero, timestamps are out of order,
and every nullable column contains some nulls.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from ledgerloom.sources.tables import SCHEMAS
from tests.support import make_arrow_table

_NAMES = [
    None,
    "",
    " ",
    "Ana",
    "ana",
    "Zoë ",
    "Ångström",
    "😀 Lee",
    "ｚ",
    "x" * 50,
    "é" * 51,
]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> Path:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return output_dir


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp():
        return datetime(2022, 11, 1) + timedelta(hours=rng.randrange(0, 12000, 173))

    def skewed_id(max_id=12):
        return (
            1 if rng.random() < 1 / 3 else choice([None, -5, 99, *range(1, max_id + 1)])
        )

    def generate_log(size, make_request):
        requests = [
            (7 * i - 100, random_timestamp(), *make_request()) for i in range(size)
        ]
        return rng.sample(requests, size)

    def generate_feed(name, size, make_record):
        lines = []
        for line_no in range(1, size + 1):
            text = json.dumps(make_record(), ensure_ascii=choice([True, False]))
            malformed = [
                "",
                " \t",
                text[:-3],
                text + " x",
                "[1]",
                "7",
                '{"a":1,"a":2}',
                "{}",
            ]
            period = rng.randrange(8)
            landed_at = datetime(2022, 10, 1) + timedelta(days=72 * period)
            text = choice(malformed) if rng.random() < 0.1 else text
            lines += [(f"{name} {period}%+é.json", line_no, landed_at, text)] * choice(
                [1, 1, 1, 2]
            )
        return lines

    def random_actor():
        return choice(["clerk", "Clerk", "batch"])

    def random_role():
        return f"R{rng.randrange(14)}"

    def random_statement():
        kind, parent = choice(
            [("DATABASE", "X"), ("SCHEMA", "D"), ("TABLE", "S"), ("TABLE", "S")]
        )
        name = f"{kind[0]}{rng.randrange(4)}"
        container = f"{parent}{rng.randrange(3)}"
        scope = choice(["OBJECT", "OBJECT", "ALL", "FUTURE", None, "all"])
        privilege = choice(["USAGE", "SELECT", "INSERT", "ALL PRIVILEGES", None])
        target = name if scope == "OBJECT" else container
        grantee = choice(
            [
                ("USER", f"U{rng.randrange(6)}"),
                ("ROLE", random_role()),
                ("USER", random_role()),
            ]
        )
        grantee = choice([grantee] * 4 + [("ROLE", None), (None, "U1")])
        return choice(
            [
                (
                    choice(["CREATE", "create"]),
                    kind,
                    name,
                    choice([container, container, None]),
                ),
                ("GRANT_ROLE", "ROLE", random_role(), None, None, None, *grantee),
                (
                    "GRANT_PRIVILEGE",
                    kind,
                    target,
                    None,
                    scope,
                    privilege,
                    "ROLE",
                    random_role(),
                ),
            ]
        )

    salaries = [None, 0, -10, 30000, 50000, "50000.01", "99999999.99"]
    marks = [None, -0.5, 0, 0.5, 19.99, 20, 39.99, 40, 45, 72.5, 89.99, 100, 100.01]
    prices = [None, 0, 0.5, -0.5, -4500, 1234567.8, 12345678]
    dates = [
        "2022-12-31",
        "2023-01-01T23:30:00-08:00",
        "2023-06-15 01:02:03.5",
        "2024-02-29",
    ]
    return {
        "raw_customers": generate_feed(
            "customers",
            40,
            lambda: {
                "customer_id": skewed_id(20),
                "name": choice([*_NAMES, 7, True]),
                "email": choice(
                    [None, "", "none@mail.invalid", f" U{rng.randrange(9)}@x.example"]
                ),
                "country": choice([None, "North", "north", "South"]),
                "created_at": choice([None, "soon", *dates, *dates]),
            },
        ),
        "raw_products": generate_feed(
            "products",
            25,
            lambda: {
                "product_id": skewed_id(),
                "product_name": choice(_NAMES),
                "category": choice([None, "Tools", "tools"]),
                "unit_price": choice([None, 1.005, "20", 300, 1e9]),
                "supplier_id": choice([None, 1, "2"]),
            },
        ),
        "raw_transactions": generate_feed(
            "transactions",
            400,
            lambda: {
                "transaction_id": skewed_id(30),
                "customer_id": skewed_id(20),
                "product_id": skewed_id(),
                "quantity": choice([None, -2.5, 0, 1, "2", 2.5, 7, "3 pcs"]),
                "unit_price": choice([None, 1.005, "19.99", 20, 450, {"amount": 5}]),
                "transaction_date": choice([None, "2023-02-29", *dates, *dates]),
            },
        ),
        "code_lists": [
            *((n, "DEPARTMENT", f"Unit {n}") for n in (1, 4, 7)),
            *((n, "CATEGORY", f"Aisle {n}") for n in (2, 5, 20)),
            (3, "SUBJECT", "algebra", 100),
            (6, "SUBJECT", "Zoology " * 7, 50),
            (8, "SUBJECT", "Attendance", 0),
            (9, "SUBJECT", "Essay", None),
            (10, "SUBJECT", "Écologie", 100),
            (21, "SUBJECT", "Never sat", 100),
        ],
        "employees": [
            (
                n,
                choice(_NAMES),
                choice(_NAMES),
                skewed_id(5),
                choice([None, random_timestamp()]),
                choice(salaries),
            )
            for n in range(1, 14)
        ],
        "stock_products": [
            (
                n,
                choice(_NAMES),
                choice([None, 1, 2, 2, 5]),
                None,
                opening_quantity,
                choice(prices),
            )
            for n, opening_quantity in enumerate(
                [10, None, -4, 0, 20, 21, 10**16, *[500] * 7], 1
            )
        ],
        "students": [(n, choice(_NAMES), choice(_NAMES), None) for n in range(1, 14)],
        "payroll_requests": generate_log(
            300,
            lambda: (
                choice(["PAY"] * 8 + ["SET_SALARY", "pay"]),
                skewed_id(),
                choice([None, -5, 0, 10, "16.6667", "999.9999"]),
                choice([None, -50000, 0, "0.49", 2500]),
                choice(salaries),
                random_actor(),
            ),
        ),
        "stock_moves": generate_log(
            400,
            lambda: (
                skewed_id(),
                choice(["IN", "OUT"] * 30 + [None, "in", "OUT "]),
                None if rng.random() < 0.005 else choice([-3, 0, 1, 4, 9, 15, 30]),
                random_actor(),
            ),
        ),
        "exam_requests": generate_log(
            500,
            lambda: (
                choice(["RECORD"] * 5 + ["CORRECT"] * 3 + ["record"]),
                skewed_id(),
                choice([None, 1, 3, 3, 3, 6, 8, 9, 10]),
                choice(marks),
                choice(
                    [None, 7 * rng.randrange(4) - 100, 7 * rng.randrange(500) - 100]
                ),
                random_actor(),
            ),
        ),
        "roster_requests": generate_log(
            60,
            lambda: (
                skewed_id(30),
                choice(_NAMES),
                choice(_NAMES),
                choice(marks),
                random_timestamp(),
            ),
        ),
        "access_statements": generate_log(260, random_statement),
        "documents": [
            (n, name, choice([None, "memo", "n" * 101]))
            for n, name in enumerate(_NAMES)
        ],
    }
