"""Generate test extracts. All rows and data quality issues are synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import DEFAULT_SALE, make_arrow_table
from tillhouse.sources.extract import TABLES

_COMPOSED = "Caf\N{LATIN SMALL LETTER E WITH ACUTE}"
_DECOMPOSED = "Cafe\N{COMBINING ACUTE ACCENT}"
_PRODUCT_IDS = ["P1", "P2", "P3", "P4", "P5"]
_DAYS = [
    f"2024-{month:02}-{day:02}" for month, day in [(1, 8), (5, 6), (6, 17), (7, 8)]
]

# Maps each field to its typical values and its occasionally sampled edge cases.
_FIELDS = {
    "event_date": (
        _DAYS,
        [None, "", "2024-02-30", "2024-1-08", "08/01/2024", "1582-10-10", "9999-12-31"],
    ),
    "store_id": (["S1", "S2"], [None, "", "s1"]),
    "region": (["North", "South", "Central"], [None, "", "north", "North "]),
    "customer_id": (["C1", "C2", "C3", "C4"], [None, "", "   ", "\t", "c1"]),
    "product_id": (
        _PRODUCT_IDS,
        [None, "", "P1 ", "P\N{TEAPOT}", "P\N{REPLACEMENT CHARACTER}"],
    ),
    "product_name": (["Kettle"], [None, 'Pan, 12"', _DECOMPOSED]),
    "category": (["Toys", _COMPOSED], [None, "", _DECOMPOSED]),
    "quantity": ([1, 2, 3], [None, 0, -1, 2**31 - 1]),
    "unit_price": ([2.5, 10.0], [None, math.nan, 0.0]),
    "discount_pct": ([0, 10, 25], [None, -5, 101]),
    "discount_amount": ([0.0, 1.0], [None, -0.0, math.nan]),
    "total_amount": (
        [2.5, 9.0, 20.0],
        [None, 0.0, -4.0, math.nan, math.inf, -math.inf],
    ),
    "payment_method": (["Cash", "Credit Card"], [None, "cash", "Voucher"]),
}
_RUN_TIMESTAMPS = [
    datetime(2024, 1, 9, 2, tzinfo=timezone.utc),
    datetime(2024, 5, 31, 23, 59, 59, 999_999, tzinfo=timezone.utc),
    datetime(2024, 6, 1, tzinfo=timezone.utc),
    datetime(2024, 7, 9, 2, tzinfo=timezone.utc),
    datetime(2024, 7, 9, 14, tzinfo=timezone.utc),
]
_EDGE_CASE_NUMBERS = [
    "two",
    "2.5",
    "10%",
    '"12,50"',
    "9999999999999",
    "10f",
    "Inf",
    "1e3",
    "+7",
]
_MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "7",
    '{"transaction_id": "T1"',
    "{} {}",
    "{}",
]


def write_extract(folder: Path, **rows: list) -> str:
    """Write an extract with the given rows per table. Unspecified tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_awkward_extract(folder: Path) -> str:
    """Write an extract with low-cardinality keys, dirty data, frequent ties and key skew.

    A single transaction ID accounts for a third of the rows.
    """
    rng = random.Random(7)
    return write_extract(
        folder,
        bronze_transactions=[
            _random_bronze_row(rng, row_id) for row_id in rng.sample(range(900), 900)
        ],
        csv_lines=_random_csv_lines(rng),
        api_payloads=_random_posts(rng),
        staged_transactions=[
            {"stage_id": n, **_random_transaction(rng, False)} for n in range(60)
        ],
        extended_transactions=[
            {**_random_transaction(rng), "loyalty_points": n} for n in (1, None, 1)
        ],
        products=[_random_product(rng) for _ in range(14)],
        product_snapshots=[
            {
                "snapshot_date": date(2024, rng.randint(1, 7), 1),
                **_random_product(rng),
            }
            for _ in range(50)
        ],
        report_requests=[
            _random_report_request(rng, request_id) for request_id in range(80)
        ],
    )


def _random_transaction(rng: random.Random, allow_nulls: bool = True) -> dict:
    ids = ["PLACEHOLDER", f"T{rng.randrange(400)}", rng.choice([None, "", "t1", "T1 "])]
    row = {"transaction_id": rng.choices(ids, [33, 62, 5])[0]}
    for name, (typical_values, edge_cases) in _FIELDS.items():
        row[name] = rng.choice(edge_cases if rng.random() < 0.12 else typical_values)
    return {
        name: DEFAULT_SALE[name] if value is None and not allow_nulls else value
        for name, value in row.items()
    }


def _random_bronze_row(rng: random.Random, row_id: int) -> dict:
    ingested_at = rng.choice(_RUN_TIMESTAMPS)
    resent_sale = {
        **DEFAULT_SALE,
        "transaction_id": f"T{rng.randrange(20)}",
        "unit_price": math.nan,
    }
    return {
        "row_id": row_id,
        **(resent_sale if rng.random() < 0.08 else _random_transaction(rng)),
        "_ingested_at": ingested_at,
        "_source_file": rng.choice(["a.csv", "b.csv", "staging", None]),
        "ingestion_date": ingested_at.date(),
    }


def _random_csv_lines(rng: random.Random) -> list[tuple]:
    def format_field(value) -> str:
        text = "" if value is None else json.dumps(value, ensure_ascii=False)
        return (
            text if isinstance(value, float) or "," in text or not value else str(value)
        )

    def random_line() -> str:
        fields = [format_field(value) for value in _random_transaction(rng).values()]
        if rng.random() < 0.3:
            fields[rng.randint(8, 12)] = rng.choice(_EDGE_CASE_NUMBERS)
        variants = [
            fields,
            fields[:9],
            [*fields, ""],
            [*fields, "x", "y"],
            [""],
            ["  "],
            list(DEFAULT_SALE),
        ]
        return ",".join(rng.choices(variants, [20, 1, 1, 1, 1, 1, 1])[0])

    header = ",".join(DEFAULT_SALE)
    files = {
        "north 1+1.csv": [header, *(random_line() for _ in range(60))],
        "south.csv": [header.upper(), *(random_line() for _ in range(60))],
        "west.csv": [header],
    }
    return [
        (name, line_no, text)
        for name in files
        for line_no, text in enumerate(files[name], start=1)
    ]


def _random_posts(rng: random.Random) -> list[tuple]:
    def random_body() -> str | None:
        payload = {
            name: value
            for name, value in _random_transaction(rng).items()
            if not isinstance(value, float) or math.isfinite(value)
        }
        payload["quantity"] = rng.choices(
            [payload["quantity"], "3", 2.0, 2.5, True], [9, 1, 1, 1, 1]
        )[0]
        bodies = [
            json.dumps(payload),
            json.dumps(DEFAULT_SALE),
            rng.choice(_MALFORMED_BODIES),
        ]
        return rng.choices(bodies, [4, 2, 1])[0]

    start = datetime(2024, 8, 5, 20, tzinfo=timezone.utc)
    posts = [
        (n, start + timedelta(minutes=5 * rng.randrange(100)), random_body())
        for n in range(150)
    ]
    return posts + posts[::7]


def _random_product(rng: random.Random) -> dict:
    return {
        "product_id": rng.choice([*_PRODUCT_IDS[:-1], "", None]),
        "product_name": "Kettle",
        "category": rng.choice(["Toys", _COMPOSED, None]),
        "supplier": rng.choice(["Acme", "acme", None]),
        "cost_price": rng.choice([1.5, 1.5, 4.0, 0.0, None]),
        "launch_date": rng.choice([date(2020, 1, 1), date(2024, 6, 1), None]),
        "is_active": rng.choice([True, True, True, False, None]),
    }


def _random_report_request(rng: random.Random, request_id: int) -> tuple:
    endpoint = rng.choice(
        ["/sales/by-region", "/sales/by-category", "/sales/margin", "/sales"]
    )
    bounds = [*_DAYS, None, None, "0001-01-01", "9999-12-31", "2024-02-30", ""]
    return (
        request_id,
        rng.choice(_RUN_TIMESTAMPS),
        endpoint,
        rng.choice(bounds),
        rng.choice(bounds),
    )
