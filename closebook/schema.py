"""Column names, types and limits shared by every job."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE = DecimalType(12, 4)
TOTAL = DecimalType(20, 4)
SUM = DecimalType(38, 4)

MAX_CODE_LENGTH = 20
MAX_SOURCE_LENGTH = 100

KEY_COLUMNS = ["trade_date", "share_code"]

# Composite keys for a delivery (one landed version of an export file) and for a line within it.
DELIVERY_KEY = ["source_file", "landed_at"]
LINE_KEY = [*DELIVERY_KEY, "line_no"]

MEASURE_TYPES = {
    "year_high": PRICE,
    "year_low": PRICE,
    "prev_closing_vwap": PRICE,
    "opening_price": PRICE,
    "last_transaction_price": PRICE,
    "closing_vwap": PRICE,
    "price_change": PRICE,
    "closing_bid": PRICE,
    "closing_offer": PRICE,
    "total_shares_traded": TOTAL,
    "total_value_traded": TOTAL,
}
MEASURES = list(MEASURE_TYPES)

CLOSE = "closing_vwap"
CHANGE = "price_change"
VOLUME = "total_shares_traded"
VALUE = "total_value_traded"

# The measures in a live quote, and those the feed populates after estimating the traded value.
QUOTE_MEASURES = [CLOSE, CHANGE, VOLUME]
FEED_MEASURES = [*QUOTE_MEASURES, VALUE]

# Maps each column name to its header in the exchange's export files.
EXPORT_HEADERS = {
    "daily_date": "Daily Date",
    "share_code": "Share Code",
    "year_high": "Year High (GH¢)",
    "year_low": "Year Low (GH¢)",
    "prev_closing_vwap": "Previous Closing Price - VWAP (GH¢)",
    "opening_price": "Opening Price (GH¢)",
    "last_transaction_price": "Last Transaction Price (GH¢)",
    "closing_vwap": "Closing Price - VWAP (GH¢)",
    "price_change": "Price Change (GH¢)",
    "closing_bid": "Closing Bid Price (GH¢)",
    "closing_offer": "Closing Offer Price (GH¢)",
    "total_shares_traded": "Total Shares Traded",
    "total_value_traded": "Total Value Traded (GH¢)",
}
EXPORT_COLUMNS = list(EXPORT_HEADERS)
REQUIRED_EXPORT_COLUMNS = ["daily_date", "share_code"]


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns`."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Typed tables.
ARCHIVE_SCHEMA = build_schema(
    trade_date=DateType(),
    share_code=StringType(),
    **MEASURE_TYPES,
    source_file=StringType()
)
TRADING_SCHEMA = build_schema(
    build_schema(id=LongType()), ARCHIVE_SCHEMA, loaded_at=TimestampType()
)
MANIFEST_SCHEMA = build_schema(
    object_key=StringType(),
    etag=StringType(),
    row_count=LongType(),
    processed_at=StringType(),
)
KNOWN_CODES_SCHEMA = build_schema(share_code=StringType())

# Raw inputs.
_RAW_COLUMNS_SCHEMA = build_schema(**dict.fromkeys(EXPORT_COLUMNS, StringType()))
EXPORT_LINES_SCHEMA = build_schema(
    build_schema(
        source_file=StringType(), landed_at=TimestampType(), line_no=LongType()
    ),
    _RAW_COLUMNS_SCHEMA,
)
ARCHIVE_LINES_SCHEMA = build_schema(
    build_schema(line_no=LongType()), _RAW_COLUMNS_SCHEMA, source_file=StringType()
)
LISTING_SCHEMA = build_schema(
    object_key=StringType(),
    etag=StringType(),
    size_bytes=LongType(),
    modified_at=TimestampType(),
)
OBJECTS_SCHEMA = build_schema(LISTING_SCHEMA, file_bytes=BinaryType())
STAGING_LISTING_SCHEMA = build_schema(rel_path=StringType(), size_bytes=LongType())
PAYLOADS_SCHEMA = build_schema(
    payload_id=LongType(),
    captured_at=TimestampType(),
    requested_date=StringType(),
    provider=StringType(),
    payload=StringType(),
)
