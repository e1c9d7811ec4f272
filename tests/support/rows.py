"""Builders for small synthetic tables. Fields default to valid values unless a test overrides them."""

import base64
import csv
import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType, StringType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from marketmill import schemas

TODAY = date(2024, 6, 15)
NOON = datetime(2024, 6, 15, 12)


def days_ago(days: int) -> date:
    return TODAY - timedelta(days=days)


def hours_on(hours: float) -> datetime:
    return NOON + timedelta(hours=hours)


def order(transaction_id="t1", **values) -> dict:
    return {
        "transaction_id": transaction_id,
        "order_date": TODAY,
        "seller_id": "s1",
        "buyer_id": "b1",
        "product_id": "p1",
        "category": "BOOKS",
        "province": "NORTH",
        "quantity": 1,
        "unit_price": 10,
        "total_amount": 10,
        "payment_method": "CARD",
        "status": "COMPLETED",
        "created_at": NOON,
    } | values


def shipment(shipment_id="h1", **values) -> dict:
    return {
        "shipment_id": shipment_id,
        "transaction_id": "t1",
        "courier": "POST",
        "origin_province": "NORTH",
        "dest_province": "SOUTH",
        "weight_kg": 1,
        "shipping_cost": 2,
        "pickup_date": TODAY,
        "estimated_arrival": days_ago(-3),
        "actual_arrival": days_ago(-2),
        "status": "DELIVERED",
    } | values


def seller(seller_id="s1", **values) -> dict:
    return {
        "seller_id": seller_id,
        "seller_name": "Corner Shop",
        "tier": "GOLD",
        "province": "NORTH",
        "join_date": date(2023, 1, 1),
        "total_products": 5,
        "rating": 4,
        "is_official": False,
    } | values


def event(event_type="PAGE_VIEW", **values) -> dict:
    return {
        "event_id": "e1",
        "user_id": "b1",
        "event_type": event_type,
        "event_timestamp": "2024-06-15T12:00:00Z",
        "platform": "WEB",
        "session_id": "v1",
        "product_id": "p1",
        "amount": 0,
    } | values


def encoded(content: dict | str | bytes) -> str:
    """Encode an event dict, a string or raw bytes as a base64 stream payload."""
    serialized = json.dumps(content) if isinstance(content, dict) else content
    return base64.b64encode(
        serialized.encode() if isinstance(serialized, str) else serialized
    ).decode()


def record(content: dict | str | bytes, sequence_no=1, **values) -> dict:
    return {
        "sequence_no": sequence_no,
        "shard": "a",
        "arrived_at": NOON,
        "payload": encoded(content),
    } | values


def upload_request(request_id=1, **values) -> dict:
    return {
        "request_id": request_id,
        "received_at": NOON,
        "bucket_name": "shop-uploads",
        "object_key": "transactions/today.csv",
        "request_time": "2024-06-15T12:00:00Z",
    } | values


def _to_arrow_table(schema: StructType, rows: Iterable[dict], utc: bool) -> pa.Table:
    def cast_value(value, data_type: DataType):
        if value is None:
            return None
        if isinstance(data_type, DecimalType):
            return Decimal(str(value))
        return str(value) if isinstance(data_type, StringType) else value

    typed_rows = [
        {
            column.name: cast_value(row.get(column.name), column.dataType)
            for column in schema
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema, timestamp_utc=utc))


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame, treating timestamps as UTC and casting values in string columns to ``str``."""
    return spark.createDataFrame(_to_arrow_table(schema, rows, utc=True), schema)


def write_parquet_file(path: Path, schema: StructType, rows: Iterable[dict]) -> str:
    """Write the rows to Parquet with timezone-naive timestamps, as external systems do."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows, utc=False), path)
    return str(path)


def write_csv_file(path: Path, columns: list[str], rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)


def write_batch_upload(upload_dir: Path) -> str:
    """Write a sample CSV batch upload and return its directory.

    It contains five buyers' orders with amounts from 10 to 50 (the first has two shipments), an order of 60
    with a null date, a duplicate order, an order with an invalid status, and a seller with no orders.
    """
    orders = [
        order(f"t{i}", buyer_id=f"b{i}", total_amount=10 * i) for i in range(1, 6)
    ]
    rows_by_table = {
        "transactions": [
            *orders,
            orders[0],
            order("t6", order_date=None, total_amount=60),
            order("t7", status="?"),
        ],
        "shipments": [shipment("h1"), shipment("h2")],
        "sellers": [seller("s1"), seller("s2", rating=5)],
    }
    for name, rows in rows_by_table.items():
        write_csv_file(
            upload_dir / name / "upload.csv", schemas.UPLOAD_SCHEMAS[name].names, rows
        )
    return str(upload_dir)


def list_parquet_files(directory: Path | str) -> set[Path]:
    """Return the Parquet part files under a directory. Spark generates new file names on every write."""
    return set(Path(directory).rglob("part-*.parquet"))
