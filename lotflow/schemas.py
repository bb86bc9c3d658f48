"""Schemas and key columns for all tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
BINARY = BinaryType()
VARIANT = VariantType()

AUCTION_KEY = ("auction_date", "borough", "location_order")
PRICE_KEY = ("make", "model", "year")
OFFER_KEY = (*PRICE_KEY, "price", "mileage")
SCRAPE_KEY = ("scrape_id", *PRICE_KEY, "fetched_at")

# Maps each column of the decoded table to its source variable in the VIN decoder.
ATTRIBUTES = {
    "model_year": "Model Year",
    "make": "Make",
    "model": "Model",
    "trim_level": "Trim",
    "series": "Series",
    "body_class": "Body Class",
    "drive_type": "Drive Type",
    "cylinders": "Engine Number of Cylinders",
    "displacement": "Displacement (L)",
    "fuel_type": "Fuel Type - Primary",
    "engine_configuration": "Engine Configuration",
    "base_price": "Base Price ($)",
    "transmission": "Transmission Style",
}


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by `columns` as nullable fields."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark treats it literally, including any dots."""
    return "`{}`".format(name.replace("`", "``"))


LOT_SCHEMA = build_schema(
    lot_number=INT,
    model_year=INT,
    make=TEXT,
    license_plate=TEXT,
    state=TEXT,
    vin=TEXT,
    lienholder_name=TEXT,
)
AUCTION_FIELDS = build_schema(auction_date=DATE, borough=TEXT, location_order=INT)
PRICE_KEY_FIELDS = build_schema(make=TEXT, model=TEXT, year=TEXT)
SCRAPE_FIELDS = build_schema(
    build_schema(scrape_id=LONG), PRICE_KEY_FIELDS, fetched_at=TIMESTAMP
)
STATISTICS_SCHEMA = build_schema(
    max_price=LONG,
    min_price=LONG,
    median_price=DOUBLE,
    max_mileage=LONG,
    min_mileage=LONG,
    median_mileage=DOUBLE,
)
CATALOG_RECORD_SCHEMA = build_schema(
    lot_number=INT,
    state=TEXT,
    lienholder_name=TEXT,
    vin=TEXT,
    **dict.fromkeys(ATTRIBUTES, TEXT),
)
# A parsed document. Date and lot number formats vary by edition, so both are strings.
CATALOG_DOCUMENT_SCHEMA = build_schema(
    **{"global": build_schema(auction_date=TEXT, borough=TEXT, location_order=INT)},
    records=build_schema(**dict.fromkeys(CATALOG_RECORD_SCHEMA.names, ArrayType(TEXT))),
)

# Input feeds produced by the fetchers, the PDF readers and the VIN decoder.
FEED_SCHEMAS = {
    "index_pages": build_schema(
        page_id=LONG, url=TEXT, fetched_at=TIMESTAMP, html=TEXT
    ),
    "responses": build_schema(
        url=TEXT,
        fetched_at=TIMESTAMP,
        status_code=INT,
        content_type=TEXT,
        content_disposition=TEXT,
        content=BINARY,
    ),
    "doc_pages": build_schema(url=TEXT, page_no=INT, text=TEXT),
    "doc_rows": build_schema(url=TEXT, row_no=INT, cells=ArrayType(TEXT)),
    "vin_attributes": build_schema(vin=TEXT, ord=INT, variable=TEXT, value=TEXT),
    "listing_pages": build_schema(SCRAPE_FIELDS, html=TEXT),
    "listing_fields": build_schema(SCRAPE_FIELDS, field=TEXT, pos=INT, text=TEXT),
}

# State tables persisted between job runs.
STATE_SCHEMAS = {
    "ledger": build_schema(url=TEXT, status=TEXT, process_time=TIMESTAMP),
    "staging": build_schema(LOT_SCHEMA, AUCTION_FIELDS, url=TEXT),
    "replaced_lots": build_schema(
        LOT_SCHEMA, AUCTION_FIELDS, url=TEXT, replaced_at=TIMESTAMP
    ),
    "doc_pages": FEED_SCHEMAS["doc_pages"],
    "doc_rows": FEED_SCHEMAS["doc_rows"],
    "latest_readings": build_schema(
        url=TEXT, texts=ArrayType(TEXT), table=ArrayType(ArrayType(TEXT))
    ),
    "decoded": build_schema(vin=TEXT, **dict.fromkeys(ATTRIBUTES, TEXT)),
    "decoded_columns": build_schema(column_name=TEXT, variable=TEXT),
    "further_attributes": build_schema(vin=TEXT, variables=VARIANT),
    "dropped_attributes": build_schema(vin=TEXT, variable=TEXT, value=TEXT),
    "target_audit": build_schema(
        target=TEXT, vin=TEXT, name=TEXT, value=TEXT, reason=TEXT
    ),
    "price_aggregates": build_schema(
        PRICE_KEY_FIELDS, STATISTICS_SCHEMA, last_updated=TIMESTAMP
    ),
    "price_observations": build_schema(
        PRICE_KEY_FIELDS, price=LONG, mileage=LONG, last_updated=TIMESTAMP
    ),
    "rejected_documents": build_schema(file=TEXT, document=TEXT, reason=TEXT),
    "edition_rejects": build_schema(
        edition=TEXT, file=TEXT, document=TEXT, reason=TEXT
    ),
    "vehicle_sketches": build_schema(
        month=DATE, borough=TEXT, lots=LONG, sketch=BINARY
    ),
    "download_queue": build_schema(url=TEXT, page_id=LONG),
    "run_log": build_schema(
        run_time=TIMESTAMP, stage=TEXT, measure=TEXT, row_count=LONG
    ),
    "ledger_health": build_schema(
        window_start=DATE, attempts=LONG, failures=LONG, failure_rate=DOUBLE
    ),
    "relisting_episodes": build_schema(
        vin=TEXT, first_date=DATE, last_date=DATE, appearances=LONG
    ),
}

# Key columns used to match rows when upserting into each state table.
UPSERT_KEYS = {
    "staging": ("url",),
    "replaced_lots": ("url", "replaced_at"),
    "decoded": ("vin",),
    "further_attributes": ("vin",),
    "dropped_attributes": ("vin", "variable"),
    "target_audit": ("target", "vin", "name"),
    "price_aggregates": PRICE_KEY,
    "price_observations": OFFER_KEY,
    "ledger_health": ("window_start",),
    "relisting_episodes": ("vin",),
    "run_log": ("run_time", "stage"),
}

# Partition keys of the partitioned state tables, each a subset of the table's upsert key.
PARTITION_KEYS = {"price_aggregates": PRICE_KEY, "price_observations": PRICE_KEY}

# State tables that are used as streaming sources and therefore keep a changelog of corrections.
CHANGE_TRACKED_TABLES = ("staging", "decoded", "ledger")

TABLE_SCHEMAS = FEED_SCHEMAS | STATE_SCHEMAS
