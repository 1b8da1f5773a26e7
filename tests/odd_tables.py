"""Small edge-case input tables with ties, hot keys, boundary values and corrupted text.

All data is synthetic, and the corruption is deliberate.
"""

import random
import uuid
from collections.abc import Iterator
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from paystrata.schemas import CURRENCIES, SENDER_FIELDS, STATUSES
from paystrata.sources.inputs import INPUT_TABLES
from tests.builders import (
    HEADER,
    make_arrow_table,
    at,
    delivery,
    status_change,
    payment,
)

MERCHANT_NAMES = [
    *["Hot Shop"] * 8,
    *(
        "hot shop",
        " Hot Shop ",
        "Hot Shop #12",
        "Hot Shp",
        "Hot Shop\t",
        "Café Été",
        "CAFÉ ÉTÉ",
    ),
    *(
        "森灯屋",
        "森灯屋🌿",
        "森灯屋～",
        'Books "No. 5", Ltd',
        "back\\slash\\",
        '\\"',
        "",
        None,
    ),
]
CATEGORIES = ["dining", "dining", "rides", " Dining", "", "épicerie", None]

EDGE_CASE_VALUES = {
    "transaction_id": [None, None, "", " ", "MISSING"],
    "user_id": [None, "", " u1"],
    "amount": [
        *(
            None,
            "",
            "0",
            "0.00004",
            "0.00005",
            "-1.005",
            "2.675",
            "49999.9999",
            "50000",
            "1e3",
        ),
        *(
            " +7. ",
            ".5\t",
            "NaN",
            "Infinity",
            "$4.5",
            "4,5",
            "$4,50",
            "1,000.5",
            "1_0",
            "0x10",
        ),
        *(
            "99999999999999.9999",
            "100000000000000",
            "46296.29",
            "46296.30",
            "0.006",
            "$$1",
        ),
    ],
    "currency": [None, "usd", " EUR ", "JPY", ""],
    "card_type": [None, "CREDIT", " debit"],
    "country": [None, " us", "de\t", ""],
    "is_online": [None, "yes", " N ", "t\t", "0", "maybe", ""],
    "timestamp": [
        *(
            None,
            "",
            "2025-02-30 10:00:00",
            "2025-04-01 24:00:00",
            "2025-04-01 23:59:60",
        ),
        *(
            "2025-04-01T08:30:00Z",
            "2025-02-30T08:30:00Z",
            "2025-4-1 8:30:00",
            "2025-04-01",
        ),
        *(" 2025-04-01 08:30:00", "2025-04-01 08:30:00.250", "1969-12-31 23:59:59"),
    ],
    "status": [None, " Completed ", "FAILED", "refunded", "pending\t", ""],
}

DAYS = [
    "2024-12-30",
    "2025-01-31",
    "2025-02-07",
    "2025-03-01",
    "2025-03-24",
    "2025-03-31",
]
# Seconds after 23:30, chosen to fall on or near the jobs' time thresholds and to cross midnight.
OFFSETS = [
    0,
    0,
    0.5,
    120,
    120.000001,
    240,
    600,
    600.5,
    1799,
    1800,
    1860,
    3600,
    3600.25,
    5400.5,
]


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet, using an empty table for any not provided."""
    for name, columns in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(columns, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    silver_rows = [_generate_payment(rng, index) for index in range(700)]
    ids = [row["transaction_id"] for row in silver_rows]
    return {
        "landing_lines": list(_generate_landing_lines(rng)),
        "bronze_txns": _generate_bronze_rows(rng, ids[:60], 600),
        "silver_txns": silver_rows,
        "status_changes": _generate_status_changes(rng, silver_rows),
        "amount_reviews": [
            {
                "review_id": review_id,
                "transaction_id": rng.choice(ids[:80]),
                "is_inflated": rng.choice([True, False, None]),
                "reviewed_at": at("2025-04-01", rng.randrange(3)),
            }
            for review_id in range(120)
        ],
        "merchants": _generate_merchants(rng),
        "fx_rates": [
            {
                "currency": rng.choice(["EUR", "EUR", "GBP", "gbp", "USD"]),
                "rate_date": date.fromisoformat(rng.choice(DAYS[1:])),
                "usd_rate": rng.choice(
                    [None, *map(Decimal, ("0", "-1", "1.085", "1.234567"))]
                ),
                "published_at": at("2025-04-01", rng.randrange(2)),
            }
            for _ in range(50)
        ],
        "dq_rules": _generate_dq_rules(),
        "bronze_partner_txns": _generate_bronze_rows(rng, [], 40),
    }


def _generate_payment(rng: random.Random, index: int) -> dict:
    txn_time = at(f"{rng.choice(DAYS)} 23:30", rng.choice(OFFSETS))
    return payment(
        f"p{index}",
        usd=rng.choice(
            [*["10"] * 6, "0.0001", "0.005", "1.005", "150", "150.0001", "49999.9999"]
        ),
        user_id=rng.choice(
            ["pooled", "pooled", "", f"u{rng.randrange(25)}", f"U{index % 40}"]
        ),
        merchant_name=rng.choice(MERCHANT_NAMES),
        merchant_category=rng.choice(CATEGORIES),
        currency=rng.choice(["USD", "USD", "USD", *CURRENCIES]),
        card_type=rng.choice(["credit", "debit", None]),
        country=rng.choice(["US", "GB", None]),
        is_online=rng.choice([True, False, None]),
        status=rng.choice(
            ["completed", *STATUSES] if txn_time.day != 8 else STATUSES[1:]
        ),
        txn_timestamp=txn_time,
        _ingest_timestamp=txn_time
        + timedelta(seconds=rng.choice([-5.5, 60, 86400, 86400.7, 7e6])),
    )


def _generate_bronze_rows(
    rng: random.Random, known_ids: list[str], count: int
) -> list[dict]:
    ids = [
        *known_ids,
        *(str(uuid.UUID(int=rng.getrandbits(128))) for _ in range(count)),
    ]
    rows = []
    for _ in range(count):
        row = delivery(
            rng.choice(["MISSING", rng.choice(ids), rng.choice(ids), rng.choice(ids)]),
            user_id=f"u{rng.randrange(9)}",
            merchant_name=rng.choice(MERCHANT_NAMES),
            merchant_category=rng.choice(CATEGORIES),
            amount=rng.choice(["10", "12.345", "0.125"]),
            currency=rng.choice(CURRENCIES),
            timestamp=rng.choice(["2025-03-31 23:59:59", "2025-04-02 00:00:00"]),
            status=rng.choice(STATUSES),
            _ingest_timestamp=at(
                rng.choice(["2025-03-20", "2025-04-16", "2025-04-25 23:59:59"])
            ),
            _source_file=rng.choice(["a.csv", "b.csv", "é.csv"]),
        )
        for field in rng.sample(
            [*EDGE_CASE_VALUES, "amount", "timestamp"], rng.randrange(3)
        ):
            row[field] = rng.choice(EDGE_CASE_VALUES[field])
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _generate_status_changes(rng: random.Random, silver_rows: list[dict]) -> list[dict]:
    rows = []
    for change_id in rng.sample(range(1000), 400):
        txn = rng.choice(
            [
                silver_rows[0],
                rng.choice(silver_rows[:150]),
                rng.choice(silver_rows[:150]),
            ]
        )
        delay = timedelta(hours=rng.choice([-1, 0, 0.25, 0.5, 1, 2, 30, 72, 72.0001]))
        row = status_change(
            change_id,
            rng.choice([*[txn["transaction_id"]] * 8, "unknown", None]),
            rng.choice([*STATUSES, "voided", " Voided ", "PENDING", "lost", None]),
            txn["txn_timestamp"] + delay,
        )
        row["received_at"] += timedelta(days=rng.choice([-60, 0, 0, 60]))
        rows += [row] * rng.choice([1, 1, 2])
    return rows


def _generate_merchants(rng: random.Random) -> list[dict]:
    """Build a hierarchy with a 12-level chain, an orphan, a self-loop and a cycle with a child."""
    parent_ids = [None, *range(11), 999, 13, 15, 14, 15, None]
    names = [name for name in dict.fromkeys(MERCHANT_NAMES) if name is not None][:-2]
    names += [f"Holding {i}" for i in range(len(parent_ids) - len(names))]
    rng.shuffle(names)
    return [
        dict(
            zip(
                INPUT_TABLES["merchants"],
                (merchant_id, name, rng.choice(CATEGORIES), parent_id),
            )
        )
        for merchant_id, (name, parent_id) in enumerate(zip(names, parent_ids))
    ]


def _generate_dq_rules() -> list[dict]:
    rules = [
        ("has user", "user_id", "not_null", None, None, True),
        ("off", "user_id", "not_null", None, None, False),
        ("it's `odd`.", "currency", "one_of", None, ["USD", None, "it's"], True),
        ("nothing allowed", "currency", "one_of", 3, [], True),
        ("no list", "currency", "one_of", 3, None, True),
        ("short", "merchant_name", "max_length", 4, None, True),
        ("big", "amount", "greater_than", 0, None, True),
        ("small", "amount", "less_than", 2**62, None, True),
        ("numeric flag", "is_online", "less_than", 1, None, True),
        ("no limit", "amount", "less_than", None, ["1"], True),
        ("other case", "Amount", "not_null", None, None, True),
        ("lineage", "_source_file", "not_null", None, None, True),
        ("other kind", "amount", "NOT_NULL", None, None, True),
    ]
    return [dict(zip(INPUT_TABLES["dq_rules"], rule)) for rule in rules]


def _generate_landing_lines(rng: random.Random) -> Iterator[dict]:
    headers = {
        "b1/plain.csv": SENDER_FIELDS,
        "b1/late/deeper/sorted.csv": sorted(SENDER_FIELDS),
        "b 2/é [1]+%20{x}.csv": SENDER_FIELDS[::-1],
        "day=3/quoted.csv": [f'"{field}"' for field in SENDER_FIELDS],
        "top.csv": SENDER_FIELDS,
        "b1/wide.csv": ["note", *SENDER_FIELDS, "terminal_id", '"a,b"', ""],
        "b1/narrow.csv": SENDER_FIELDS[:5],
        "b1/twice.csv": ["amount", *SENDER_FIELDS[:-1]],
        "b1/shouting.csv": [field.upper() for field in SENDER_FIELDS],
        "b1/.half.csv": SENDER_FIELDS,
        "b1/_tmp=1/hidden.csv": SENDER_FIELDS,
        "b4/other.CSV": SENDER_FIELDS,
    }
    files = {
        "b4/_done": ["ok"],
        "b1/idle.csv": [HEADER, " "],
        "b1/gap.csv": ["", HEADER, "x"],
    }
    rows = _generate_bronze_rows(rng, [], 150)
    for path, header in headers.items():
        fields = [name.strip('"').lower() for name in header]
        sampled_rows = rng.choices(rows, k=40)
        records = [
            [_format_csv_field(rng, row.get(field, "T1")) for field in fields]
            for row in sampled_rows
        ]
        records += [
            records[0][:3],
            [*records[1], "x", ""],
            header,
            [""],
            ["  "],
            ["", ""],
            ["#"],
        ]
        records += [["\t"], ["\x01 "], ['"\uffff"', "u1"]]
        rng.shuffle(records)
        files[path] = [",".join(cells) for cells in (header, *records)]
    for path, lines in files.items():
        landed_at = at(
            rng.choice(["2025-05-02", "2025-05-05", "2025-05-08", "2025-05-09"])
        )
        for line_number, line in enumerate(lines, start=1):
            time_offset = timedelta(seconds=len(lines) - line_number)
            yield dict(
                zip(
                    INPUT_TABLES["landing_lines"],
                    (path, line_number, line, landed_at - time_offset),
                )
            )


def _format_csv_field(rng: random.Random, value: str | None) -> str:
    text = value or ""
    if "," in text or '"' in text or rng.random() < 0.1:
        return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
    return text
