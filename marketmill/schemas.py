"""Schemas and allowed values for the marketplace datasets.

Timestamps represent instants. Timestamps stored without a time zone are read as UTC.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(22, 2)

# Allowed values for categorical columns. Funnel stages and buyer segments are in rank order.
ORDER_STATUSES = ("COMPLETED", "CANCELLED", "PENDING", "REFUNDED")
SHIPMENT_STATUSES = ("PICKED_UP", "IN_TRANSIT", "DELIVERED", "RETURNED")
SELLER_TIERS = ("BRONZE", "SILVER", "GOLD", "PLATINUM")
FUNNEL_STAGES = ("PAGE_VIEW", "ADD_TO_CART", "CHECKOUT", "PURCHASE")
PLATFORMS = ("WEB", "ANDROID", "IOS")
BUYER_SEGMENTS = ("CHAMPION", "LOYAL", "AT_RISK", "DORMANT")

# Sentinel that disables a report's platform or segment filter.
ALL = "ALL"


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of the schema with the given columns appended."""
    return StructType([*schema, *schema_of(**columns)])


def to_string_schema(schema: StructType) -> StructType:
    """Return the schema with every column typed as a string, as in a raw CSV upload."""
    return schema_of(**dict.fromkeys(schema.names, TEXT))


TRANSACTIONS = schema_of(
    transaction_id=TEXT,
    order_date=DATE,
    seller_id=TEXT,
    buyer_id=TEXT,
    product_id=TEXT,
    category=TEXT,
    province=TEXT,
    quantity=INT,
    unit_price=MONEY,
    total_amount=MONEY,
    payment_method=TEXT,
    status=TEXT,
    created_at=TIMESTAMP,
)

SHIPMENTS = schema_of(
    shipment_id=TEXT,
    transaction_id=TEXT,
    courier=TEXT,
    origin_province=TEXT,
    dest_province=TEXT,
    weight_kg=DecimalType(6, 2),
    shipping_cost=DecimalType(10, 2),
    pickup_date=DATE,
    estimated_arrival=DATE,
    actual_arrival=DATE,
    status=TEXT,
)

SELLERS = schema_of(
    seller_id=TEXT,
    seller_name=TEXT,
    tier=TEXT,
    province=TEXT,
    join_date=DATE,
    total_products=INT,
    rating=DecimalType(3, 2),
    is_official=BooleanType(),
)

USER_EVENTS = schema_of(
    event_id=TEXT,
    user_id=TEXT,
    event_type=TEXT,
    event_timestamp=TEXT,
    platform=TEXT,
    session_id=TEXT,
    product_id=TEXT,
    amount=MONEY,
)

# Parsed user events: event_time is the instant and event_date is the date in the user's local time zone.
TYPED_EVENTS = schema_of(
    event_id=TEXT,
    user_id=TEXT,
    event_type=TEXT,
    event_time=TIMESTAMP,
    event_date=DATE,
    platform=TEXT,
    session_id=TEXT,
    product_id=TEXT,
    amount=MONEY,
)

STREAM_RECORDS = schema_of(
    sequence_no=BIGINT, shard=TEXT, arrived_at=TIMESTAMP, payload=TEXT
)

STREAM_EVENTS = schema_of(
    sequence_no=BIGINT,
    shard=TEXT,
    arrived_at=TIMESTAMP,
    event_id=TEXT,
    user_id=TEXT,
    event_type=TEXT,
    event_time=TIMESTAMP,
    event_date=DATE,
    event_hour=INT,
    platform=TEXT,
    session_id=TEXT,
    product_id=TEXT,
    amount=MONEY,
)

# Live counters have a composite key: pk ("METRIC#<date>#<hour>") and sk (the metric name).
LIVE_COUNTERS = schema_of(
    pk=TEXT,
    sk=TEXT,
    metric_value=MONEY_TOTAL,
    last_updated=TIMESTAMP,
    expires_at=TIMESTAMP,
    metric_date=DATE,
)

UPLOAD_FILES = schema_of(object_key=TEXT, csv_text=TEXT)

INGEST_REQUESTS = schema_of(
    request_id=BIGINT,
    received_at=TIMESTAMP,
    bucket_name=TEXT,
    object_key=TEXT,
    request_time=TEXT,
    processed_bucket=TEXT,
    curated_bucket=TEXT,
)

RUN_EVENTS = schema_of(
    run_id=BIGINT,
    seq=BIGINT,
    event_time=TIMESTAMP,
    event_type=TEXT,
    step_name=TEXT,
    error_text=TEXT,
)

DAILY_SUMMARY = schema_of(
    order_date=DATE,
    category=TEXT,
    buyer_province=TEXT,
    payment_method=TEXT,
    order_count=BIGINT,
    unique_buyers=BIGINT,
    gmv=MONEY_TOTAL,
    completed_gmv=MONEY_TOTAL,
    aov=DOUBLE,
    completion_rate_pct=DOUBLE,
    avg_delivery_days=DOUBLE,
    total_shipping_cost=MONEY_TOTAL,
    last_updated=TIMESTAMP,
)

SELLER_SCORES = schema_of(
    seller_id=TEXT,
    seller_name=TEXT,
    tier=TEXT,
    composite_score=DOUBLE,
    gmv_score=DOUBLE,
    completion_score=DOUBLE,
    rating_score=DOUBLE,
    growth_score=DOUBLE,
    segment_label=TEXT,
)

USER_SEGMENTS = schema_of(
    user_id=TEXT,
    recency_days=BIGINT,
    frequency=BIGINT,
    monetary=DOUBLE,
    cluster_id=BIGINT,
    segment_label=TEXT,
)

# Schemas of the datasets uploaded as CSV, keyed by landing directory name.
UPLOAD_SCHEMAS = {
    "transactions": TRANSACTIONS,
    "shipments": SHIPMENTS,
    "sellers": SELLERS,
    "user_events": USER_EVENTS,
}

# Schemas of the tables in a data directory, keyed by table name.
TABLES = {
    **UPLOAD_SCHEMAS,
    "raw_transactions": to_string_schema(TRANSACTIONS),
    "raw_shipments": to_string_schema(SHIPMENTS),
    "raw_sellers": to_string_schema(SELLERS),
    "stream_records": STREAM_RECORDS,
    "upload_files": UPLOAD_FILES,
    "ingest_requests": INGEST_REQUESTS,
    "run_events": RUN_EVENTS,
}
