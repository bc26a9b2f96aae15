"""Parse single-line postal addresses. Extracted fields are never trimmed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName
from tallyworks.functions.text import piece


def city(address: ColumnOrName) -> Column:
    """Extract the city from ``Street, City, ST 12345``."""
    return piece(address, ",", 2)


def city_state(address: ColumnOrName) -> Column:
    """Format ``Street, City, ST 12345`` as ``City (ST)`` to distinguish same-named cities in different states."""
    state = piece(piece(address, ",", 3), " ", 2)
    return F.concat(city(address), F.lit(" ("), state, F.lit(")"))


def split_address(address: ColumnOrName) -> tuple[Column, Column, Column]:
    """Split ``STREET, CITY, STATE`` into street, city and state, indexing from the end. Missing fields are null."""
    return piece(address, ",", -3), piece(address, ",", -2), piece(address, ",", -1)
