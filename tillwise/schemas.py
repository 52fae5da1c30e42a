"""Names and declared schemas of the source feeds and the warehouse tables."""

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DIM_CUSTOMERS = "dim_customers"
DIM_PRODUCTS = "dim_products"
DIM_DATES = "dim_dates"
FACT_TRANSACTIONS = "fact_transactions"

# Error and quarantine tables, where loads record invalid input.
OFFENDING_CUSTOMERS = "offending_customers"
OFFENDING_PRODUCTS = "offending_products"
QUARANTINED_CUSTOMERS = "quarantined_customers"
UNREADABLE_DATES = "unreadable_dates"

# Tracking columns for row lineage: line order, source file and arrival time.
ROW_ID = StructField("row_id", LongType(), nullable=False)
FILE_ID = StructField("file_id", LongType(), nullable=False)
ARRIVED_AT = StructField("arrived_at", TimestampNTZType(), nullable=False)
TRACKING_SCHEMA = StructType([ROW_ID, FILE_ID, ARRIVED_AT])

CUSTOMERS_SCHEMA = StructType(
    [
        StructField("customer_id", LongType(), nullable=False),
        StructField("name", StringType()),
        StructField("email", StringType()),
    ]
)

PRODUCTS_SCHEMA = StructType(
    [
        StructField("product_id", LongType(), nullable=False),
        StructField("product_name", StringType()),
        StructField("category", StringType()),
    ]
)

_LINE_ITEM_FIELDS = [
    StructField("customer_id", LongType()),
    StructField("product_id", LongType()),
    StructField("quantity", LongType()),
    StructField("price", DecimalType(18, 2)),
]
RAW_TRANSACTIONS_SCHEMA = StructType(
    [*_LINE_ITEM_FIELDS, StructField("date", StringType())]
)
TRANSACTIONS_SCHEMA = StructType(
    [*_LINE_ITEM_FIELDS, StructField("transaction_date", TimestampNTZType())]
)

DATES_SCHEMA = StructType(
    [
        StructField("date_id", LongType(), nullable=False),
        StructField("date", TimestampNTZType()),
        StructField("day", LongType()),
        StructField("month", LongType()),
        StructField("year", LongType()),
    ]
)

LANDING_LINES_SCHEMA = StructType(
    [
        ROW_ID,
        StructField("file_path", StringType(), nullable=False),
        StructField("line", StringType(), nullable=False),
    ]
)

# Schemas of the Parquet tables in a data directory, by table name.
DATASET_SCHEMAS = {
    "customer_feed": StructType([*TRACKING_SCHEMA, *CUSTOMERS_SCHEMA]),
    "product_feed": StructType([*TRACKING_SCHEMA, *PRODUCTS_SCHEMA]),
    "transaction_feed": StructType([*TRACKING_SCHEMA, *RAW_TRANSACTIONS_SCHEMA]),
    "landing_lines": LANDING_LINES_SCHEMA,
    DIM_CUSTOMERS: StructType([*CUSTOMERS_SCHEMA, FILE_ID, ARRIVED_AT]),
    DIM_PRODUCTS: StructType([*PRODUCTS_SCHEMA, FILE_ID, ARRIVED_AT]),
    DIM_DATES: DATES_SCHEMA,
    FACT_TRANSACTIONS: StructType([*TRANSACTIONS_SCHEMA, FILE_ID, ARRIVED_AT]),
}


@dataclass(frozen=True, eq=False)
class Feed:
    """A source feed and its target warehouse table.

    ``aliases`` maps a source column to an accepted alternative header name.
    ``offences`` is the error table listing the rows that caused files to be rejected.
    """

    name: str
    delivered: StructType
    table: str
    offences: str | None = None
    aliases: dict[str, str] = field(default_factory=dict)

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def table_schema(self) -> StructType:
        return DATASET_SCHEMAS[self.table]


CUSTOMER_FEED = Feed("customers", CUSTOMERS_SCHEMA, DIM_CUSTOMERS, OFFENDING_CUSTOMERS)
PRODUCT_FEED = Feed("products", PRODUCTS_SCHEMA, DIM_PRODUCTS, OFFENDING_PRODUCTS)
TRANSACTION_FEED = Feed(
    "transactions",
    RAW_TRANSACTIONS_SCHEMA,
    FACT_TRANSACTIONS,
    aliases={"date": "transaction_date"},
)
FEEDS = (CUSTOMER_FEED, PRODUCT_FEED, TRANSACTION_FEED)

# Maps each target table to the feed whose load log commits writes to it.
FEED_BY_TABLE = {
    **{table: feed for feed in FEEDS for table in (feed.table, feed.offences) if table},
    QUARANTINED_CUSTOMERS: CUSTOMER_FEED,
    UNREADABLE_DATES: TRANSACTION_FEED,
}
