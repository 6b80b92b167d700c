"""Expressions that map codes and value ranges to labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from farehouse.schema import DISTANCE_BANDS


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def decode(code: str, labels: Mapping[int, str]) -> Column:
    """Map a code to its label, or to null if the code is unknown."""
    cases = " ".join(
        f"WHEN {known_code} THEN {_quote_literal(label)}"
        for known_code, label in labels.items()
    )
    return expr(f"CASE {code} {cases} END")


def _band_case_expr(
    value: str, lower_bounds: Sequence[float], results: Sequence[str]
) -> Column:
    bands_desc = sorted(zip(lower_bounds, results, strict=True), reverse=True)
    cases = " ".join(
        f"WHEN {value} > {bound} THEN {result}" for bound, result in bands_desc
    )
    return expr(f"CASE WHEN isnan({value}) THEN NULL {cases} END")


def band_label(value: str, bands: Mapping[str, float] = DISTANCE_BANDS) -> Column:
    """Return the label of the band containing the value. ``bands`` maps labels to exclusive lower bounds."""
    return _band_case_expr(
        value, list(bands.values()), [_quote_literal(label) for label in bands]
    )


def band_order(value: str, bands: Mapping[str, float] = DISTANCE_BANDS) -> Column:
    """Return the 1-based position of the band containing the value."""
    return _band_case_expr(
        value,
        list(bands.values()),
        [str(position) for position in range(1, len(bands) + 1)],
    )
