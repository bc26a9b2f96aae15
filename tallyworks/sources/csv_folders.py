"""Union a folder of CSV files by column name, without silently dropping files or fields."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.sources import files
from tallyworks.sources.csv_files import read_csv, snake_case
from tallyworks.sources.results import VerificationError, run_concurrently
from tallyworks.sources.tables import SchemaMismatchError

# Success markers and checksum files written alongside the data files.
_BOOKKEEPING = re.compile(r"_SUCCESS|\..*\.crc")
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
_FIELD = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'


class CsvFolder(NamedTuple):
    """A scanned folder's ``rows`` and the paths of the listed files that contain data rows.

    Each row has the declared columns as strings, its ``file_path``, and ``surplus_fields``, which holds any
    fields beyond the file's header and is null for a well-formed row.
    """

    rows: DataFrame
    filled_files: set[str]

    def store(
        self, write: Callable[[DataFrame], DataFrame]
    ) -> tuple[DataFrame, dict[str, int]]:
        """Pass the rows to ``write``, then verify that every file was read and the output row count matches."""
        observation = Observation()
        metrics = (
            F.count("*").alias("rows"),
            F.count("surplus_fields").alias("malformed"),
            F.collect_set("file_path").alias("paths"),
        )
        stored = write(self.rows.observe(observation, *metrics))
        if unread_files := self.filled_files - {
            unquote(urlsplit(path).path) for path in observation.get["paths"]
        }:
            raise VerificationError(
                f"{len(unread_files)} listed files went unread, such as {min(unread_files)}"
            )
        if (row_count := stored.count()) != observation.get["rows"]:
            raise VerificationError(
                f"The files hold {observation.get['rows']} rows, but {row_count} were stored"
            )
        return stored, {
            "files_read": len(observation.get["paths"]),
            "rows": row_count,
            "malformed_rows": observation.get["malformed"],
        }


def scan_csv_folder(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> CsvFolder:
    """Scan ``folder`` recursively, matching each file's snake_cased header names to ``columns``.

    Missing columns are filled with null. Raises if a header has an undeclared or duplicate name, or if Spark would
    skip a file as hidden. Only the file listing and the first lines of each file are read eagerly.
    """
    data_files = [
        file
        for file in files.list_files(spark, folder)
        if file.size and not _BOOKKEEPING.fullmatch(file.parts[-1])
    ]
    if hidden := [
        file.location
        for file in data_files
        if any(part.startswith(("_", ".")) for part in file.parts)
    ]:
        raise ValueError(
            f"Spark skips names that begin with _ or a dot; rename or move {', '.join(hidden[:5])}"
        )
    head_lines = run_concurrently(
        spark,
        {
            file.location: partial(files.first_lines, spark, file.location, 2)
            for file in data_files
        },
    )
    files_by_header = defaultdict(list)
    for location, lines in head_lines.items():
        if lines:
            files_by_header[
                tuple(
                    map(snake_case, next(csv.reader([lines[0].removeprefix("\ufeff")])))
                )
            ].append(location)
    scans = (
        _scan_files_with_header(spark, *group, columns)
        for group in files_by_header.items() or [(tuple(columns), [])]
    )
    return CsvFolder(
        reduce(DataFrame.union, scans),
        {file.path for file in data_files if len(head_lines[file.location]) > 1},
    )


def _scan_files_with_header(
    spark: SparkSession,
    header: tuple[str, ...],
    locations: list[str],
    columns: Sequence[str],
) -> DataFrame:
    if len(set(header) & set(columns)) < len(header):
        raise SchemaMismatchError(
            f"{locations[0]} has the columns {list(header)}, expected some of {list(columns)}"
        )
    schema = ", ".join(f"`{name}` string" for name in (*header, "_record"))
    escaped_paths = [
        _GLOB_CHARACTER.sub(r"\\\g<0>", location) for location in locations
    ]
    options = {
        "columnNameOfCorruptRecord": "_record",
        "columnPruning": "false",
        "recursiveFileLookup": "true",
    }
    return read_csv(spark, escaped_paths, schema, **options).select(
        *(
            name if name in header else F.lit(None).cast("string").alias(name)
            for name in columns
        ),
        "_metadata.file_path",
        _extract_extra_fields(len(header), F.col("_record")).alias("surplus_fields"),
    )


def _extract_extra_fields(num_columns: int, record: Column) -> Column:
    """Return a raw record's fields after the first ``num_columns``, unquoted, or null if there are none."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), F.btrim(record, F.lit("\r\n"))), F.lit(_FIELD)
    )
    extra_fields = F.when(
        F.size(fields) > num_columns, F.slice(fields, num_columns + 1, F.size(fields))
    )
    return F.transform(
        extra_fields, lambda field: F.regexp_replace(field, r'\A"|"\z|"(")', "$1")
    )


def file_name(origin: str) -> Column:
    """Extract the file name from ``file_path``, or the partition value if its folder is ``<origin>=<name>``."""

    def percent_decode(name: Column) -> Column:
        # Paths are percent-encoded, but plus signs are literal and must not be decoded as spaces.
        decoded = F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
        return F.coalesce(F.when(F.col("file_path").contains("%"), decoded), name)

    parent = F.substring_index(F.substring_index("file_path", "/", -2), "/", 1)
    name = F.substring_index("file_path", "/", -1)
    partition_value = percent_decode(
        percent_decode(F.substr(parent, F.lit(len(origin) + 2)))
    )
    return (
        F.when(parent.startswith(f"{origin}="), partition_value)
        .otherwise(percent_decode(name))
        .alias(origin)
    )


def read_csv_folder(
    spark: SparkSession, folder: str, schema: str, origin: str
) -> DataFrame:
    """Scan a CSV folder, cast to ``schema`` and add ``file_name`` as ``origin``. Extra fields raise an error."""
    target_schema = StructType.fromDDL(schema)
    error_message = F.concat(
        F.lit("A row has more fields than the header of "), "file_path"
    )
    no_extra_fields = F.assert_true(F.isnull("surplus_fields"), error_message).isNull()
    df = scan_csv_folder(spark, folder, target_schema.names).rows.filter(
        no_extra_fields
    )
    return df.select(
        *(F.col(field.name).try_cast(field.dataType) for field in target_schema),
        file_name(origin),
    )
