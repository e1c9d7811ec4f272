"""Static definitions of the warehouse tables."""

from pyspark.sql.types import StructType

from marketmill import schemas
from marketmill.operators.conform import TableDefinition

# Maximum length of each string column in the staging and feature tables, in UTF-8 bytes.
STAGING_MAX_BYTES = {
    "transaction_id": 36,
    "shipment_id": 36,
    "seller_id": 36,
    "buyer_id": 36,
    "product_id": 36,
    "status": 20,
    "tier": 20,
    "payment_method": 50,
    "courier": 50,
    "category": 100,
    "province": 100,
    "origin_province": 100,
    "dest_province": 100,
    "seller_name": 255,
}
FEATURE_MAX_BYTES = {
    "seller_id": 256,
    "user_id": 256,
    "seller_name": 256,
    "tier": 50,
    "segment_label": 50,
}


def _get_byte_limits(schema: StructType, max_bytes: dict[str, int]) -> dict[str, int]:
    return {
        field.name: max_bytes[field.name]
        for field in schema
        if field.dataType == schemas.TEXT
    }


def _define_staging_table(
    name: str, bucket_key: str, sort_key: str, required: tuple[str, ...]
) -> TableDefinition:
    schema = schemas.TABLES[name]
    return TableDefinition(
        "staging",
        name,
        schema,
        sort_key,
        required,
        _get_byte_limits(schema, STAGING_MAX_BYTES),
        bucket_key,
    )


def _features(
    name: str, schema: StructType, sort_key: str, required: tuple[str, ...]
) -> TableDefinition:
    return TableDefinition(
        "analytics",
        name,
        schema,
        sort_key,
        required,
        _get_byte_limits(schema, FEATURE_MAX_BYTES),
    )


TRANSACTIONS = _define_staging_table(
    "transactions",
    "transaction_id",
    "order_date",
    required=("transaction_id", "order_date"),
)
SHIPMENTS = _define_staging_table(
    "shipments", "transaction_id", "pickup_date", required=("shipment_id",)
)
SELLERS = _define_staging_table(
    "sellers", "seller_id", "join_date", required=("seller_id",)
)
STAGING_TABLES = (TRANSACTIONS, SHIPMENTS, SELLERS)

SELLER_SCORES = _features(
    "seller_scores",
    schemas.SELLER_SCORES,
    sort_key="composite_score",
    required=("seller_id",),
)
USER_SEGMENTS = _features(
    "user_segments",
    schemas.USER_SEGMENTS,
    sort_key="segment_label",
    required=("user_id",),
)
FEATURE_TABLES = (SELLER_SCORES, USER_SEGMENTS)

DAILY_SUMMARY = TableDefinition(
    "reporting", "daily_summary", schemas.DAILY_SUMMARY, sort_key="order_date"
)

ALL = (*STAGING_TABLES, DAILY_SUMMARY, *FEATURE_TABLES)
