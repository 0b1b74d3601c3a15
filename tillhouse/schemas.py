"""Explicit input schemas. No job relies on schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()

# Transaction columns, in the order they appear in till files.
SOURCE_TYPES = {
    "transaction_id": TEXT,
    "event_date": TEXT,
    "store_id": TEXT,
    "region": TEXT,
    "customer_id": TEXT,
    "product_id": TEXT,
    "product_name": TEXT,
    "category": TEXT,
    "quantity": INT,
    "unit_price": DOUBLE,
    "discount_pct": INT,
    "discount_amount": DOUBLE,
    "total_amount": DOUBLE,
    "payment_method": TEXT,
}
SOURCE_FIELDS = tuple(SOURCE_TYPES)

# Product file columns.
PRODUCT_TYPES = {
    "product_id": TEXT,
    "product_name": TEXT,
    "category": TEXT,
    "supplier": TEXT,
    "cost_price": DOUBLE,
    "launch_date": DATE,
    "is_active": BOOLEAN,
}

# Bronze lineage columns: each row's source file and ingestion time.
LINEAGE_TYPES = {
    "_ingested_at": TIMESTAMP,
    "_source_file": TEXT,
    "ingestion_date": DATE,
}
LINEAGE_FIELDS = tuple(LINEAGE_TYPES)


# Monetary amount columns in transaction tables and marts.
AMOUNT_COLUMNS = ("total_amount", "total_revenue")


def struct_of(**types: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SOURCE_SCHEMA = struct_of(**SOURCE_TYPES)
EXTENDED_SOURCE_SCHEMA = struct_of(
    **SOURCE_TYPES, sales_channel=TEXT, loyalty_points=INT
)
STAGED_SCHEMA = struct_of(stage_id=BIGINT, **SOURCE_TYPES)
STAGING_SCHEMA = struct_of(
    stage_id=BIGINT, request_id=BIGINT, staged_at=TIMESTAMP, **SOURCE_TYPES
)
BRONZE_SCHEMA = struct_of(row_id=BIGINT, **SOURCE_TYPES, **LINEAGE_TYPES)
PRODUCTS_SCHEMA = struct_of(**PRODUCT_TYPES)
PRODUCT_SNAPSHOTS_SCHEMA = struct_of(snapshot_date=DATE, **PRODUCT_TYPES)
CSV_LINES_SCHEMA = struct_of(file_name=TEXT, line_no=BIGINT, raw_line=TEXT)
POSTS_SCHEMA = struct_of(request_id=BIGINT, received_at=TIMESTAMP, body=TEXT)
SALE_REVIEWS_SCHEMA = struct_of(
    review_id=BIGINT, reviewed_at=TIMESTAMP, transaction_id=TEXT, verdict=TEXT
)
REPORT_REQUESTS_SCHEMA = struct_of(
    request_id=BIGINT,
    requested_at=TIMESTAMP,
    endpoint=TEXT,
    start_date=TEXT,
    end_date=TEXT,
)
