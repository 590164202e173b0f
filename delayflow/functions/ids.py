"""Route and stop id parsing.

A route id's number is the integer token after the first underscore
(``NTR_0050`` -> 50). A stop id's number drops the first character after the
underscore, whatever it is (``NTR_F01234`` and ``NTR_001234`` -> 1234). Only
ASCII digits count, the token must end the string or be followed by another
underscore, and the number must fit a 32-bit int; anything else is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the route and stop number tokens.
ROUTE_PATTERN = r"^[^_]*_([+-]?[0-9]+)(_|$)"
STOP_PATTERN = r"^[^_]*_[^_]([+-]?[0-9]+)(_|$)"


def _number(raw: Column, pattern: str) -> Column:
    token = F.regexp_extract(raw, pattern, 1)
    return F.when(token != "", token.try_cast("int"))


def route_number(raw: Column) -> Column:
    return _number(raw, ROUTE_PATTERN)


def stop_number(raw: Column) -> Column:
    return _number(raw, STOP_PATTERN)
