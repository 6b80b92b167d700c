"""Strict parsers for string fields. Each returns null for unparseable input and never raises.

Spark's casts alone are too lenient for raw meter data: they accept ``1d``, ``Infinity``, a bare year or a timestamp
with a zone offset. Input is therefore validated with a regex first, and the cast only converts the value.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    try_to_timestamp,
    unix_micros,
    when,
)

from farehouse.schema import NULL_TOKENS

_MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in NULL_TOKENS)

_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_HMS_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_TIME_OF_DAY_PATTERN = rf"[ T]{_HMS_PATTERN}(?:\.[0-9]{{1,6}})?"
_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_MONTH_DAY_PATTERN = (
    r"(?!02-29|02-3|0[469]-31|11-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])"
)

# Common formats only: no padding, exponent, overflow, negative zero or leap day.
_FAST_PATH_PATTERNS = {
    "int": r"[0-9]{1,9}+(?:\.0++)?+",
    "double": r"(?:-(?=[0.]*+[1-9]))?+(?:[0-9]{1,30}+(?:\.[0-9]++)?+|\.[0-9]++)",
    "timestamp_ntz": f"{_YEAR_PATTERN}-{_MONTH_DAY_PATTERN}{_TIME_OF_DAY_PATTERN}",
}


def _full_match_literal(pattern: str) -> str:
    """Build a SQL regex literal that must match the entire field, ignoring surrounding spaces."""
    return rf"r'\A *+{pattern} *+\z'"


def _nullify_missing_sql(text: str) -> str:
    return f"if({text} IN ({_MISSING_TOKENS_SQL}), NULL, {text})"


def _parse_double_sql(text: str) -> str:
    number = f"if({text} RLIKE {_full_match_literal(_NUMBER_PATTERN)}, try_cast({text} AS DOUBLE), NULL)"
    # Modulo infinity preserves finite values and turns an overflow into NaN, without parsing the string twice.
    return f"(nanvl({number} % double('inf'), NULL) + 0D)"


def _parse_int_sql(text: str) -> str:
    return f"if({_parse_double_sql(text)} % 1 = 0, try_cast(try_cast({text} AS DOUBLE) AS INT), NULL)"


def _parse_timestamp_sql(text: str) -> str:
    pattern = _full_match_literal(
        f"{_YEAR_PATTERN}-[0-9][0-9]-[0-9][0-9]{_TIME_OF_DAY_PATTERN}"
    )
    return f"if({text} RLIKE {pattern}, try_cast(trim({text}) AS TIMESTAMP_NTZ), NULL)"


_SQL_PARSERS = {
    "int": _parse_int_sql,
    "double": _parse_double_sql,
    "timestamp_ntz": _parse_timestamp_sql,
    "string": _nullify_missing_sql,
}


def nullify_missing(text: str) -> Column:
    """Replace any of the ``NULL_TOKENS`` with null, leaving other strings unchanged."""
    return expr(_nullify_missing_sql(text))


def parse_double(text: str) -> Column:
    """Parse a finite decimal number, normalizing negative zero to zero."""
    return expr(_parse_double_sql(text))


def parse_int(text: str) -> Column:
    """Parse a 32-bit integer in any numeric notation, such as ``1``, ``1.0`` or ``1e0``."""
    return expr(_parse_int_sql(text))


def parse_timestamp(text: str) -> Column:
    """Parse a valid ISO date and time, separated by a space or ``T``, as ``timestamp_ntz``."""
    return expr(_parse_timestamp_sql(text))


def parse_as(text: str, dtype: str) -> Column:
    """Parse a field as one of the trip schema's data types."""
    return expr(_SQL_PARSERS[dtype](text))


def select_fields(fields: str, positions: str) -> Column:
    """Select the elements of ``fields`` at the zero-based ``positions``. Absent elements and null tokens become null."""
    return expr(
        f"transform({positions}, position -> {_nullify_missing_sql(f'get({fields}, position)')})"
    )


def parse_fields(dtypes: Mapping[str, str]) -> Column:
    """Parse the string columns named in ``dtypes`` into a struct of typed fields."""
    field_exprs = ", ".join(
        f"{_SQL_PARSERS[dtype](name)} AS {name}" for name, dtype in dtypes.items()
    )
    # Spark evaluates the argument of a higher-order function in interpreted mode. That keeps the many regexes out of
    # codegen, where the generated code would grow too large for the JVM to compile.
    return expr(f"transform(array(struct({field_exprs})), row -> row)[0]")


def is_fast_path_row(dtypes: Mapping[str, str]) -> Column:
    """Check that every field is valid and in a common format, so that ``cast_fields`` matches ``parse_fields``.

    Nearly all rows qualify, and one regex per row is much cheaper than one per field.
    """
    non_string_dtypes = {
        name: dtype for name, dtype in dtypes.items() if dtype != "string"
    }
    field_exprs = ", ".join(f"nvl({name}, '')" for name in non_string_dtypes)
    pattern = ";".join(
        (
            _FAST_PATH_PATTERNS[dtype]
            if dtype == "int"
            else f"(?:{_FAST_PATH_PATTERNS[dtype]})?+"
        )
        for dtype in non_string_dtypes.values()
    )
    return expr(rf"concat_ws(';', {field_exprs}) RLIKE r'\A{pattern}\z'")


def cast_fields(dtypes: Mapping[str, str]) -> Column:
    """Cast the fields directly. This is the fast path of ``parse_fields`` for rows that pass ``is_fast_path_row``."""

    def cast_sql(name: str, dtype: str) -> str:
        operand = f"try_cast({name} AS DOUBLE)" if dtype == "int" else name
        return (
            _nullify_missing_sql(name)
            if dtype == "string"
            else f"try_cast({operand} AS {dtype})"
        )

    return expr(
        f"struct({', '.join(f'{cast_sql(name, dtype)} AS {name}' for name, dtype in dtypes.items())})"
    )


def invalid_fields(dtypes: Mapping[str, str], parsed: str) -> Column:
    """Return the names of the columns that failed to parse into the struct ``parsed``. Only int fields are required."""
    null_allowed = {
        name: "false" if dtype == "int" else f"{_nullify_missing_sql(name)} IS NULL"
        for name, dtype in dtypes.items()
    }
    name_exprs = (
        f"if({parsed}.{name} IS NOT NULL OR {null_allowed[name]}, NULL, '{name}')"
        for name in dtypes
    )
    return expr(f"array_compact(array({', '.join(name_exprs)}))")


def numeric_comparison_key(columns: Sequence[str]) -> Column:
    """Build a key that two rows share if and only if each field is the same number, the same text or missing in both."""
    fields = "array(" + ", ".join(f"nvl({text}, 'NaN')" for text in columns) + ")"
    fast_path = f"named_struct('numbers', try_cast({fields} AS ARRAY<DOUBLE>), 'others', array_repeat('', {len(columns)}))"
    # NaN and the empty string are sentinels for null, which hash functions would skip.
    slow_path = f"""
        named_struct(
          'numbers', transform({fields}, field -> nvl({_parse_double_sql("field")}, double('NaN'))),
          'others', transform({fields}, field -> nvl2({_parse_double_sql("field")}, '', nvl({_nullify_missing_sql("field")}, ''))))"""
    use_fast_path = is_fast_path_row(dict.fromkeys(columns, "double")) & expr(
        f"NOT array_contains({fields}, '')"
    )
    return when(use_fast_path, expr(fast_path)).otherwise(expr(slow_path))


def month_first_to_iso(text: str) -> Column:
    """Convert ``MM/DD/YYYY HH:MM:SS`` to ISO format, leaving other strings unchanged."""
    month_first_pattern = _full_match_literal(
        "([0-9]{2})/([0-9]{2})/([0-9]{4}) " + f"({_HMS_PATTERN})"
    )
    return expr(f"regexp_replace({text}, {month_first_pattern}, '$3-$1-$2 $4')")


def normalize_timestamp(text: str, patterns: Sequence[str]) -> Column:
    """Convert a timestamp matching one of the Spark datetime ``patterns`` to ISO, leaving other strings unchanged."""
    # Spark parses into instants. Parsing as UTC and offsetting from the epoch avoids using the session time zone.
    utc_text = expr(f"concat(trim({text}), ' Z')")
    micros = unix_micros(
        coalesce(
            *(try_to_timestamp(utc_text, lit(f"{pattern} X")) for pattern in patterns)
        )
    )
    timestamp = (
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + expr("INTERVAL '0.000001' SECOND") * micros
    )
    return coalesce(timestamp.cast("string"), expr(text))


def strip_unit(text: str) -> Column:
    """Strip the unit from values such as ``$12.50`` or ``3.2 miles``, leaving other strings unchanged."""
    unit_pattern = _full_match_literal(
        rf"(?:\$({_NUMBER_PATTERN})|({_NUMBER_PATTERN}) miles)"
    )
    return expr(f"regexp_replace({text}, {unit_pattern}, '$1$2')")


def parse_formatted_number(text: str) -> Column:
    """Parse a number with an optional dollar sign, thousands separators or unit, e.g. ``-$1,234.50`` or ``3.2 miles``.

    Unlike ``parse_display_number``, this is strict: any other input, such as ``4,32``, returns null.
    """
    thousands_pattern = r"[+-]?+[1-9][0-9]{0,2}+(?:,[0-9]{3})++(?:\.[0-9]*+)?+"
    formatted_pattern = _full_match_literal(
        rf"(?:(-?)\$)?({thousands_pattern}|{_NUMBER_PATTERN})(?: (?:miles?|USD))?"
    )
    stripped = f"replace(regexp_replace({text}, {formatted_pattern}, '$1$2'), ',', '')"
    return when(expr(f"{text} RLIKE {formatted_pattern}"), parse_double(stripped))


def _strip_non_numeric_sql(text: str) -> str:
    return f"regexp_replace({text}, '[^0-9.-]+', '')"


def parse_display_number(text: str) -> Column:
    """Extract the number from a display string such as ``$1,234.50`` or ``2.50 miles``."""
    return parse_double(_strip_non_numeric_sql(text))


def parse_display_count(text: str) -> Column:
    """Extract the count from a display string such as ``1,234``. Negative or fractional values return null."""
    return expr(
        f"if({_strip_non_numeric_sql(text)} RLIKE '^[0-9]+$', try_cast({_strip_non_numeric_sql(text)} AS BIGINT), NULL)"
    )
