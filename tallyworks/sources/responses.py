"""Parse saved JSON responses from a paginated API using an explicit item schema."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import prevent_inlining

USABLE = "usable"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
# Randomized per application so that it cannot collide with a key in a saved response body.
_END_SENTINEL = f"end_{secrets.token_hex(16)}"


def _parse_json_body(fields_ddl: str) -> Column:
    """Parse ``body`` wrapped in a JSON envelope that ends with a sentinel.

    ``from_json`` ignores trailing content after the first value. The sentinel is parsed as the second
    array element only if the body is exactly one JSON value.
    """
    envelope = F.concat(
        F.lit('{"values":['), "body", F.lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )
    schema = (
        f"values array<struct<{fields_ddl} {_END_SENTINEL} boolean>>, unparsed string"
    )
    return F.from_json(envelope, schema, _STRICT_JSON)


def _is_single_json_object(parsed: Column) -> Column:
    body = F.get(parsed["values"], 0)
    sentinel = F.get(parsed["values"], 1)
    return (
        parsed["unparsed"].isNull()
        & body.isNotNull()
        & sentinel[_END_SENTINEL].isNotNull()
    )


def parse_responses(responses: DataFrame, item_schema: str) -> DataFrame:
    """Parse each row's ``body`` and add ``status``, ``error_code``, ``next_page_token`` and ``items``.

    The status is ``missing`` if the body is null, ``malformed`` if it is not a well-formed JSON object,
    ``usable`` if it has an items array, and ``refused`` otherwise. Only usable rows have ``items`` and only
    refused rows have an ``error_code``. Fields outside ``item_schema`` are skipped without being decoded.
    """
    fields_ddl = f"items array<struct<{item_schema}>>, nextPageToken string, error struct<code int>,"
    parsed = responses.withColumn(
        "_parsed", prevent_inlining(_parse_json_body(fields_ddl))
    )
    body = F.get("_parsed.values", 0)
    # A type mismatch also fails the typed parse, so fall back to a syntax-only check on failure.
    has_valid_syntax = F.exists(F.array(_parse_json_body("")), _is_single_json_object)
    is_well_formed = F.when(_is_single_json_object(F.col("_parsed")), True).otherwise(
        has_valid_syntax
    )
    status = (
        F.when(F.col("body").isNull(), "missing")
        .when(~is_well_formed, "malformed")
        .when(body["items"].isNotNull(), USABLE)
        .otherwise("refused")
    )
    payload_columns = {
        "error_code": F.when(F.col("status") == "refused", body["error"]["code"]),
        "next_page_token": body["nextPageToken"],
        "items": F.when(F.col("status") == USABLE, body["items"]),
    }
    return (
        parsed.withColumn("status", prevent_inlining(status))
        .withColumns(payload_columns)
        .drop("_parsed")
    )


def usable(parsed: DataFrame) -> DataFrame:
    """Return the parsed responses that have an items array, even an empty one."""
    return parsed.filter(F.col("status") == USABLE)


def get_failed_responses(parsed: DataFrame) -> DataFrame:
    """Return the failed responses with their raw bodies, for inspection or retry."""
    return parsed.filter(F.col("status") != USABLE).drop("next_page_token", "items")
