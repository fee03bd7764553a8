"""Parse and format typed CSV fields.

Parsing is strict. Spark's built-in casts accept padding, exponents and partial dates, and round
excess digits. Such values are source data errors, so they are parsed as null rather than coerced.
The functions return SQL for ``selectExpr``, since they are applied to entire tables.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    ShortType,
    StringType,
    StructField,
)

_DATE_PATTERN = "(19|[2-9][0-9])[0-9]{2}-[0-9]{2}-[0-9]{2}"
_YEAR_PATTERN = "[0-9]{4}"
_BOOLEAN_PATTERN = "True|False"


def _get_validation_pattern(data_type: DataType) -> str | None:
    match data_type:
        case DateType():
            return _DATE_PATTERN
        case ShortType():
            return _YEAR_PATTERN
        case BooleanType():
            return _BOOLEAN_PATTERN
        case DecimalType(precision=precision, scale=scale):
            fraction = f"([.][0-9]{{1,{scale}}})?" if scale else ""
            return f"-?[0-9]{{1,{precision - scale}}}{fraction}"
    return None


def build_parse_sql(field: StructField) -> str:
    """Build SQL to cast a string column to the field's type; null if empty or malformed."""
    column = f"`{field.name}`"
    if isinstance(field.dataType, StringType):
        return f"IF({column} = '', NULL, {column})"
    cast_sql = f"try_cast({column} AS {field.dataType.simpleString()})"
    pattern = _get_validation_pattern(field.dataType)
    return (
        rf"IF({column} RLIKE r'\A({pattern})\z', {cast_sql}, NULL)"
        if pattern
        else cast_sql
    )


def build_is_malformed_sql(field: StructField) -> str:
    """Build a SQL predicate for non-empty values that fail to parse. It is never null."""
    return (
        f"(coalesce(`{field.name}` <> '', false) AND {build_parse_sql(field)} IS NULL)"
    )


def build_format_sql(field: StructField) -> str:
    """Build SQL to format a typed column as a string that ``build_parse_sql`` can parse."""
    column = f"`{field.name}`"
    if isinstance(field.dataType, BooleanType):
        return f"CASE {column} WHEN true THEN 'True' WHEN false THEN 'False' END"
    return f"CAST({column} AS string)"
