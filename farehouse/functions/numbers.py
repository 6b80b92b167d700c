"""Expressions that normalize, sum and format numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Above this dollar amount, a double lacks the precision to represent cents with headroom for summation.
MAX_EXACT_AMOUNT = 1e12


def normalize_double(value: str) -> Column:
    """Convert NaN to null and negative zero to zero, so that equal values compare, hash and print identically."""
    return expr(f"nanvl({value}, NULL) + 0D")


def sum_money(amount: str) -> Column:
    """Sum dollar amounts, returning 0 if there are no values.

    Cents are summed as whole numbers, so the result is independent of row order and a refund cancels its charge
    exactly. Any remainder, including infinity, is summed separately so that nothing is lost. This avoids the cost of a
    decimal cast on every row.
    """
    cents = f"if(abs({amount}) < {MAX_EXACT_AMOUNT}D, rint({amount} * 100), 0D)"
    return expr(f"coalesce(sum({cents}) / 100 + sum({amount} - {cents} / 100), 0D)")


def round_to_cents(amount: str) -> Column:
    """Convert dollars to integer cents, rounding half away from zero. Null and infinite amounts become 0."""
    scaled = f"({amount} * 100)"
    truncated = f"CAST({scaled} AS BIGINT)"
    return expr(
        f"if(abs({amount}) < double('inf'), {truncated} + CAST(({scaled} - {truncated}) * 2 AS BIGINT), 0L)"
    )


def _format_number_sql(value: str, pattern: str) -> str:
    return f"""
        CASE
          WHEN {value} IS NULL OR isnan({value}) THEN 'nan'
          WHEN abs({value}) = double('inf') THEN if({value} > 0, 'inf', '-inf')
          ELSE format_number({value}, '{pattern}')
        END"""


def format_count(count: str) -> Column:
    """Format a count, e.g. ``1,234``."""
    return expr(f"format_number({count}, 0)")


def format_dollars(amount: str) -> Column:
    """Format a dollar amount, e.g. ``$1,234.50`` or ``$-5.00``."""
    return expr(f"concat('$', {_format_number_sql(amount, '#,##0.00')})")


def format_miles(distance: str) -> Column:
    """Format a distance, e.g. ``2.50 miles``, or ``nan miles`` if it is missing."""
    return expr(f"concat({_format_number_sql(distance, '0.00')}, ' miles')")
