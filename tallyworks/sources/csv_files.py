"""Round-trip CSV I/O that preserves quotes, line breaks, surrounding whitespace, timestamps and arrays."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tallyworks.functions.columns import named

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # If unset, this defaults to the NUL character, which would then be stripped from quoted text.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}
_MICROSECOND_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Multiline CSV files are not splittable (one task reads each file), so cap their size.
_ROWS_PER_FILE = 1_000_000


def _is_nested(data_type: DataType) -> bool:
    return isinstance(data_type, ArrayType | MapType | StructType)


def write_csv(
    df: DataFrame,
    folder: str,
    mode: str = "errorifexists",
    partition_by: str | None = None,
) -> None:
    """Write a folder of CSV files, each with a header. Nested columns are serialized as JSON."""
    json_columns = {
        field.name: F.to_json(named(field.name))
        for field in df.schema
        if _is_nested(field.dataType)
    }
    serialized = df.withColumns(json_columns)
    if partition_by:
        serialized = serialized.hint("rebalance", partition_by)
    options = {
        **_CSV_OPTIONS,
        **_MICROSECOND_FORMATS,
        "maxRecordsPerFile": _ROWS_PER_FILE,
    }
    serialized.write.save(folder, "csv", mode, partition_by, **options)


def read_csv(
    spark: SparkSession,
    location: str | list[str],
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read CSV files that share a schema, or a folder of them, skipping each header. Empty fields are null.

    An explicit schema is applied by position, and its nested columns are parsed from JSON. Without one, types
    are inferred in an extra pass and header names are converted to snake_case. ``options`` are passed to
    Spark's reader: ``multiLine="false"`` lets it split large files that have no line breaks inside fields.
    """
    reader = spark.read.options(**{**_CSV_OPTIONS, "multiLine": "true", **options})
    if schema is None:
        inferred = reader.option("inferSchema", "true").csv(location)
        return inferred.toDF(*map(snake_case, inferred.columns))
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    nested_types = {
        field.name: field.dataType
        for field in target_schema
        if _is_nested(field.dataType)
    }
    csv_fields = [
        StructField(f.name, StringType() if f.name in nested_types else f.dataType)
        for f in target_schema
    ]
    df = reader.schema(StructType(csv_fields)).csv(location)
    return df.withColumns(
        {
            name: F.from_json(named(name), data_type)
            for name, data_type in nested_types.items()
        }
    )


def snake_case(name: str) -> str:
    """Convert a name to snake_case, e.g. ``Order ID`` to ``order_id`` and ``viewCount`` to ``view_count``."""
    return re.sub(r"\W+|(?<=[a-z0-9])(?=[A-Z])", "_", name).strip("_").lower()
