"""Schemas and readers for the raw tables, stored as ``<table>.parquet`` files or directories in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_PANEL_KEY_SCHEMA = (
    "iso_code string, continent string, location_name string, report_date timestamp_ntz"
)
_DEATHS_SCHEMA = (
    f"{_PANEL_KEY_SCHEMA}, population double, total_cases double, new_cases double, "
    "total_deaths string, new_deaths string"
)
_RESPONSE_METADATA_SCHEMA = "response_id bigint, fetched_at timestamp_ntz"

SCHEMAS = {
    "epidemic_deaths": _DEATHS_SCHEMA,
    "epidemic_vaccinations": f"{_PANEL_KEY_SCHEMA}, new_vaccinations string",
    "epidemic_revisions": f"revision_id bigint, released_at timestamp_ntz, {_DEATHS_SCHEMA}",
    "housing_sales": (
        "unique_id bigint, parcel_id string, property_address string, sale_date timestamp_ntz, "
        "sale_price double, legal_reference string, sold_as_vacant string, owner_address string, "
        "tax_district string"
    ),
    "movies": (
        "title string, rating string, genre string, listed_year int, released string, score double, "
        "votes double, director string, writer string, star string, country string, budget double, "
        "gross double, company string, runtime double"
    ),
    "order_lines": (
        "line_id bigint, source_file string, order_id string, product string, quantity_ordered string, "
        "price_each string, order_date string, purchase_address string"
    ),
    "channel_responses": f"{_RESPONSE_METADATA_SCHEMA}, body string",
    "playlist_responses": f"{_RESPONSE_METADATA_SCHEMA}, pull_id bigint, playlist_id string, page_token string, body string",
    "video_responses": f"{_RESPONSE_METADATA_SCHEMA}, body string",
    "comment_responses": f"{_RESPONSE_METADATA_SCHEMA}, video_id string, body string",
    "stop_words": "word string, list_name string",
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_checked_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table and validate its stored schema against the declared one.

    Jobs that persist results use this because applying a declared schema alone reads a missing column as nulls.
    """
    return require_schema(
        spark.read.parquet(get_table_path(data_dir, name)), SCHEMAS[name], name
    )


def require_schema(df: DataFrame, schema: str, table_name: str) -> DataFrame:
    """Select the declared columns, or raise ``SchemaMismatchError`` listing every missing or mistyped one."""
    expected_schema = StructType.fromDDL(schema)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(mismatches)}")
    return df.select(*expected_schema.names)
