"""Declared schemas of the four layers and of the captured API tables.

Every layer is read with its declared schema rather than an inferred one, so
an empty layer still loads and partition values such as ``'01'`` stay strings.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 16 fields of an API record, in their declared order. All are strings.
SOURCE_FIELDS = (
    "id",
    "name",
    "brewery_type",
    "address_1",
    "address_2",
    "address_3",
    "city",
    "state_province",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
    "state",
    "street",
)

LOAD_COLUMNS = ("ingestion_timestamp", "ingestion_date")
RAW_COLUMNS = SOURCE_FIELDS + LOAD_COLUMNS
DERIVED_COLUMNS = ("fl_valid_postal_code", "valid_longitude", "valid_latitude", "valid_address")
CLEAN_COLUMNS = RAW_COLUMNS + DERIVED_COLUMNS

SOURCE_SCHEMA = StructType([StructField(f, StringType(), True) for f in SOURCE_FIELDS])

RAW_SCHEMA = StructType(
    SOURCE_SCHEMA.fields
    + [
        StructField("ingestion_timestamp", TimestampType(), True),
        StructField("ingestion_date", DateType(), True),
    ]
)

CLEAN_SCHEMA = StructType(
    RAW_SCHEMA.fields
    + [
        StructField("fl_valid_postal_code", BooleanType(), True),
        StructField("valid_longitude", DoubleType(), True),
        StructField("valid_latitude", DoubleType(), True),
        StructField("valid_address", StringType(), True),
    ]
)

AGGREGATE_SCHEMA = StructType(
    [
        StructField("brewery_type", StringType(), True),
        StructField("country", StringType(), True),
        StructField("state", StringType(), True),
        StructField("city", StringType(), True),
        StructField("breweries_qty", LongType(), True),
        StructField("ingestion_date", DateType(), True),
    ]
)

REPORT_SCHEMA = StructType(
    [
        StructField("metric", StringType(), True),
        StructField("column_or_keys", StringType(), True),
        StructField("invalid_count", LongType(), True),
        StructField("total_count", LongType(), True),
        StructField("pct_invalid", DoubleType(), True),
    ]
)

QUALITY_SCHEMA = StructType(
    REPORT_SCHEMA.fields
    + [
        StructField("datalake_layer", StringType(), True),
        StructField("created_at", DateType(), True),
    ]
)

GROUP_KEYS = ("brewery_type", "country", "state", "city")
LOCATION_KEYS = ("country", "state")
