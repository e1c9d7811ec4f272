"""Generate edge-case tables with nulls, empty strings, ties, duplicate rows, skewed keys and malformed values.

All values are synthetic, and many are deliberately corrupted.
"""

import csv
import io
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from marketmill import schemas
from marketmill.plans import runs
from tests.support.rows import days_ago, encoded, hours_on, write_parquet_file

ValuePools = Mapping[str, Sequence]


def _make_skewed_ids(
    prefix: str, count: int, *extra_ids: str | None
) -> list[str | None]:
    """Return a skewed pool of IDs in which the first ID makes up about a third of the entries."""
    return (
        [f"{prefix}{i}" for i in range(count)]
        + [f"{prefix}0"] * (count // 2)
        + list(extra_ids)
    )


_EDGE_CASE_IDS = (
    None,
    "",
    " ",
    "é" * 19,
    "x" * 300,
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH TILDE}",
)
_LABELS = (
    "A",
    "A",
    "B",
    "b",
    "É",
    'with, "quotes"',
    "back\\slash",
    "",
    None,
    "L" * 101,
)
_DATES = (
    *map(days_ago, (0, 0, 1, 14, 15, 30, 31, 45, 46, 60, 90, 91, 136, 150, 166, 178)),
    date(2024, 2, 29),
    None,
)
_TIMESTAMPS = (
    *map(hours_on, (0, 0, 0.001, -30)),
    datetime(2024, 3, 10, 2, 30),
    datetime(1969, 12, 31, 23, 59),
    None,
)
_AMOUNTS = ("10", "10", "20", "0.01", "33.33", "0", "-10", "1234567.89")
_STAGES = (*schemas.FUNNEL_STAGES * 4, "purchase", " CHECKOUT", "", None)

_NUMERIC_STRINGS = (
    " 7 ",
    "+3",
    "1.005",
    "0.004",
    "4.995",
    "5.005",
    ".5",
    "2.",
    "1e2",
    "1E-2",
    "1e30",
    "1,5",
    "NaN",
    "3\t",
)
_DATE_STRINGS = (
    "2024-02-30",
    "2024-6-1",
    " 2024-06-15",
    "2024-06-15T00:00:00",
    "15/06/2024",
    "2024",
)
_TIMESTAMP_STRINGS = (
    "2024-06-15",
    "2024-06-15T10:00:00",
    "2024-06-15 10:00:00.5",
    "2024-06-15T10:20:00.123456789Z",
    "2024-06-15T23:30:00-07:00",
    "2024-06-15T01:30:00+07:00",
    "2024-06-14T22:00:00-00:30",
    "2024-06-13T12:00:00+23:59",
    "2024-06-10T08:00:00Z",
    "2024-03-10T02:30:00",
    "2024-06-15T24:00:00",
    "2024-06-15T10:00",
    "2024-02-30T10:00:00",
    " 2024-06-15T10:00:00 ",
    "yesterday",
    "",
    None,
)

_ORDER_POOLS: ValuePools = {
    "transaction_id": _make_skewed_ids("t", 200, "", "T1", "t" * 37),
    "order_date": _DATES,
    "seller_id": _make_skewed_ids("s", 70, *_EDGE_CASE_IDS),
    "buyer_id": _make_skewed_ids("b", 90, *_EDGE_CASE_IDS),
    "product_id": _make_skewed_ids("p", 10, None, ""),
    "category": _LABELS,
    "province": _LABELS,
    "quantity": (1, 2, 0, -1, None),
    "unit_price": (*_AMOUNTS, None),
    "total_amount": _AMOUNTS,
    "payment_method": ("CARD", "cash", "", None),
    "status": (*schemas.ORDER_STATUSES, *["COMPLETED"] * 5, "completed", "LOST"),
    "created_at": _TIMESTAMPS,
}
_SHIPMENT_POOLS: ValuePools = {
    "shipment_id": _make_skewed_ids("h", 150, "", "h" * 37),
    "transaction_id": _make_skewed_ids("t", 240, ""),
    "courier": ("POST", "bike", "", None),
    "origin_province": ("A", "", None),
    "dest_province": _LABELS,
    "weight_kg": ("1", "0.25", None),
    "shipping_cost": _AMOUNTS,
    "pickup_date": _DATES,
    "estimated_arrival": _DATES,
    "actual_arrival": _DATES,
    "status": (*schemas.SHIPMENT_STATUSES, "DELIVERED", "delivered"),
}
_SELLER_POOLS: ValuePools = {
    "seller_id": _make_skewed_ids("s", 80, *_EDGE_CASE_IDS),
    "seller_name": ("Corner Shop", 'Say "hi", then', "商店", "n" * 256, "n" * 257, ""),
    "tier": (*schemas.SELLER_TIERS, "gold", "TIN"),
    "province": _LABELS,
    "join_date": _DATES,
    "total_products": (0, 5, None),
    "rating": ("1", "3.5", "4", "5"),
    "is_official": (True, False),
}
_EVENT_POOLS: ValuePools = {
    "event_id": _make_skewed_ids("e", 200, " e1 ", *[None, ""] * 10),
    "user_id": _make_skewed_ids("b", 120, *_EDGE_CASE_IDS),
    "event_type": _STAGES,
    "event_timestamp": _TIMESTAMP_STRINGS,
    "platform": (*schemas.PLATFORMS, "web", schemas.ALL, "", None),
    "session_id": _make_skewed_ids("v", 25, None, ""),
    "product_id": _make_skewed_ids("p", 12, None, ""),
    "amount": (*_AMOUNTS, None),
}
_MALFORMED_PAYLOADS = (
    "",
    "not base64!",
    encoded("{}").rstrip("="),
    *map(
        encoded,
        (
            b"\xff\xfe",
            "null",
            "[{}]",
            "{}{}",
            "{},{}",
            '{"amount":',
            "{'amount': 1}",
            '{"amount": true}',
        ),
    ),
)


def _sample_rows(rng: random.Random, pools: ValuePools, count: int) -> list[dict]:
    return [
        {name: rng.choice(values) for name, values in pools.items()}
        for _ in range(count)
    ]


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(all_rows, len(all_rows))


def _generate_raw_rows(rng: random.Random, pools: ValuePools, count: int) -> list[dict]:
    """Generate rows for a raw string table, with about 10% of the fields corrupted."""

    def maybe_corrupt(name: str, value):
        if name == "created_at":
            return rng.choice(_TIMESTAMP_STRINGS)
        if rng.random() < 0.9:
            return value
        return rng.choice(
            (
                None,
                "",
                "  ",
                f" {value} ",
                f"{value}\t",
                "YES",
                *_NUMERIC_STRINGS,
                *_DATE_STRINGS,
            )
        )

    rows = [
        {name: maybe_corrupt(name, value) for name, value in row.items()}
        for row in _sample_rows(rng, pools, count)
    ]
    return _with_duplicates(rng, rows)


def _generate_stream_records(rng: random.Random) -> list[dict]:
    pools = {
        **_EVENT_POOLS,
        "amount": (*_AMOUNTS, 12, 1.005, -0.5, "1e1", " 1", 1e12, None),
        "product_id": ("p1", 7, True),
    }
    records = []
    for i, fields in enumerate(_sample_rows(rng, pools, 500)):
        present_fields = {
            name: value for name, value in fields.items() if rng.random() < 0.9
        }
        payload = encoded({**present_fields, "context": {"amount": "nested"}})
        records.append(
            {
                "sequence_no": i // 2,
                "shard": "ab"[i % 2],
                "arrived_at": hours_on(-60 + i // 125 * 48 + i // 25 % 2),
                "payload": (
                    rng.choice(_MALFORMED_PAYLOADS) if rng.random() < 0.1 else payload
                ),
            }
        )
    return _with_duplicates(rng, records)


def _generate_upload_files(rng: random.Random) -> list[dict]:
    files = [
        {"object_key": "transactions/empty.csv", "csv_text": ""},
        {"object_key": "loose", "csv_text": "a,a\n1,x"},
    ]
    for i in range(24):
        key_prefix, pools = rng.choice(
            [("transactions", _ORDER_POOLS)] * 3
            + [("sellers", _SELLER_POOLS), ("other", _SELLER_POOLS)]
        )
        columns = list(pools)
        header = rng.choice(
            (
                columns,
                columns,
                columns[::-1],
                columns[:-2],
                [*columns, "note"],
                [*columns, columns[1]],
            )
        )
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=rng.choice(("\n", "\r\n", "\n\n")))
        writer.writerow(header)
        for row in _sample_rows(rng, pools, rng.randrange(8)):
            fields = [row.get(name) for name in header]
            writer.writerow(
                rng.choice((fields, fields, fields, fields[:3], [*fields, "surplus"]))
            )
        bom = rng.choice(("", "\N{BYTE ORDER MARK}"))
        trailer = rng.choice(("", 't9,"never closed, 5'))
        files.append(
            {
                "object_key": f"{key_prefix}/{i}.csv",
                "csv_text": bom + buffer.getvalue() + trailer,
            }
        )
    return files


def _generate_requests(rng: random.Random, object_keys: list[str]) -> list[dict]:
    pools = {
        "received_at": [hours_on(0)],
        "bucket_name": ("shop-a", "shop-b", "shop-", "Shop-a", " ", "", None),
        "object_key": (
            *object_keys,
            "shipments/missing.csv",
            "user_events/1.csv",
            " ",
            "",
            None,
        ),
        "request_time": _TIMESTAMP_STRINGS,
    }
    return [
        row | {"request_id": request_id}
        for request_id, row in enumerate(_sample_rows(rng, pools, 80))
    ]


def run_events(rng: random.Random) -> list[dict]:
    """Generate run histories with events in arbitrary order."""
    pools = {
        "run_id": (*range(30), *[0] * 15),
        "event_time": [
            hours_on(0) + timedelta(seconds=1.5 * step) for step in range(20)
        ],
        "event_type": (
            *(runs.ENTERED_EVENT_TYPES + runs.EXITED_EVENT_TYPES) * 2,
            *runs.FAILED,
            *runs.TERMINAL_STATUS_BY_EVENT,
            "TaskStarted",
        ),
        "step_name": ("load", "score", "Score", "", None),
        "error_text": ("disk full", "", None),
    }
    return _with_duplicates(
        rng,
        [
            row | {"seq": seq}
            for seq, row in enumerate(_sample_rows(rng, pools, 300), -20)
        ],
    )


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    """Write an edge-case Parquet file for every table in ``schemas.TABLES`` and return the directory."""
    rng = random.Random(seed)
    seller_ids = [*(f"s{i}" for i in range(60)), "", "idle", "x" * 300]
    files = _generate_upload_files(rng)
    tables = {
        "transactions": _with_duplicates(rng, _sample_rows(rng, _ORDER_POOLS, 600)),
        "shipments": _with_duplicates(rng, _sample_rows(rng, _SHIPMENT_POOLS, 300)),
        "sellers": [
            row | {"seller_id": seller_id}
            for seller_id, row in zip(seller_ids, _sample_rows(rng, _SELLER_POOLS, 100))
        ],
        "user_events": _with_duplicates(rng, _sample_rows(rng, _EVENT_POOLS, 600)),
        "raw_transactions": _generate_raw_rows(
            rng,
            {**_ORDER_POOLS, "transaction_id": _make_skewed_ids("t", 400, "t" * 37)},
            400,
        ),
        "raw_shipments": _generate_raw_rows(
            rng, {**_SHIPMENT_POOLS, "shipment_id": _make_skewed_ids("h", 300)}, 200
        ),
        "raw_sellers": _generate_raw_rows(rng, _SELLER_POOLS, 150),
        "stream_records": _generate_stream_records(rng),
        "upload_files": files,
        "ingest_requests": _generate_requests(
            rng, [file["object_key"] for file in files]
        ),
        "run_events": run_events(rng),
    }
    for name, rows in tables.items():
        write_parquet_file(data_dir / f"{name}.parquet", schemas.TABLES[name], rows)
    return str(data_dir)
