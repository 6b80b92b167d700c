"""Expressions that split a CSV line into fields.

Spark's CSV reader silently repairs stray quotes, so a malformed line would be accepted as a record with shifted
fields. These expressions distinguish malformed lines from valid ones.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"r'\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z'"


def split_fields(line: str) -> Column:
    """Split a line into unquoted fields, or return null if it has a stray or unclosed quote."""
    return expr(f"""
        CASE
          WHEN NOT contains({line}, '"') THEN split({line}, ',')
          WHEN {line} RLIKE {_VALID_LINE_PATTERN} THEN transform(
            regexp_extract_all(concat({line}, ','), '({_FIELD_PATTERN}),', 1),
            field -> if(startswith(field, '"'), replace(substring(field, 2, length(field) - 2), '""', '"'), field))
        END
        """)


def count_fields(line: str) -> Column:
    """Count the fields that ``split_fields`` would return, at a fraction of the cost of materializing them."""

    def field_count_sql(text: str) -> str:
        return f"octet_length({text}) - octet_length(replace({text}, ',', '')) + 1"

    outside_quotes = f"""regexp_replace({line}, '"[^"]*+"', '')"""
    return expr(f"""
        CASE
          WHEN NOT contains({line}, '"') THEN {field_count_sql(line)}
          WHEN {line} RLIKE {_VALID_LINE_PATTERN} THEN {field_count_sql(outside_quotes)}
        END
        """)
