"""Regexes for the lexical forms of XSD built-in types, compatible with both Java and Python."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    TimestampType,
)

XML_WHITESPACE = " \t\r\n"

_NON_LEAP_DAY_PATTERN = (
    r"[0-9]{4}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])"
    r"|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
)
_LEAP_DAY_PATTERN = r"(?:[0-9]{2}(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00)-02-29"
_DATE_PATTERN = rf"(?!0000)(?:{_NON_LEAP_DAY_PATTERN}|{_LEAP_DAY_PATTERN})"
_TIME_PATTERN = (
    r"(?:(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?|24:00:00(?:\.0+)?)"
)
_TIMEZONE_PATTERN = r"(?:Z|[+-](?:(?:0[0-9]|1[0-3]):[0-5][0-9]|14:00))?"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_INTEGER_PATTERN = r"[+-]?[0-9]+"

# Maps each Spark type to its source XSD built-in type.
XSD_TYPES = {
    BooleanType: "boolean",
    DateType: "date",
    TimestampType: "dateTime",
    DecimalType: "decimal",
    DoubleType: "double",
    IntegerType: "int",
    LongType: "long",
}

# Built-in types that are not listed here are read as strings.
LEXICAL_FORMS = {
    "boolean": r"(?:true|false|1|0)",
    "date": _DATE_PATTERN + _TIMEZONE_PATTERN,
    "dateTime": f"{_DATE_PATTERN}T{_TIME_PATTERN}{_TIMEZONE_PATTERN}",
    "time": _TIME_PATTERN + _TIMEZONE_PATTERN,
    "decimal": _DECIMAL_PATTERN,
    "double": rf"(?:{_DECIMAL_PATTERN}(?:[eE]{_INTEGER_PATTERN})?|-?INF|NaN)",
    "integer": _INTEGER_PATTERN,
    "int": _INTEGER_PATTERN,
    "long": _INTEGER_PATTERN,
}
