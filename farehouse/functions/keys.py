"""Hash-based surrogate keys and record comparison.

A key derived from the natural key needs no lookup, sequence or coordination: task retries, separate runs and streaming
jobs all produce the same key. Keys have 126 bits, so the collision probability for a trillion distinct values is about
one in 10^14. The hash is fast but not cryptographic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, unhex, xxhash64

ROW_ADDRESS_COLUMNS = ("_file", "_place")


def surrogate_key(*values: str) -> Column:
    """Hash the values into a null-safe key of 32 hex digits. Doubles must be normalized (see ``normalize_double``)."""
    # xxhash64 skips nulls, so without the null flags (null, x) and (x, null) would collide.
    hash_inputs = ", ".join(f"{value} IS NULL, {value}" for value in values)
    # Setting the top bit makes each hash exactly 16 hex digits, at a third of the cost of padding.
    hex_hashes = (
        f"hex(xxhash64({seed}, {hash_inputs}) | shiftleft(1L, 63))" for seed in (1, 2)
    )
    return expr(f"concat({', '.join(hex_hashes)})")


def digest(*values: str) -> Column:
    """Return the surrogate key as 16 bytes, to shuffle in place of a wide record."""
    # On a nullable key, a join would add a null check that recomputes the digest and all of its inputs.
    return coalesce(unhex(surrogate_key(*values)), expr("X''"))


def pack_key(key: str) -> Column:
    """Losslessly encode a string key as binary. A ``surrogate_key`` suffix takes 16 bytes, and null takes none."""
    suffix = f"right({key}, 32)"
    has_hash_suffix = f"length({key}) >= 32 AND hex(unhex({suffix})) = {suffix}"
    packed_hash_key = (
        f"concat(X'01', unhex({suffix}), binary(left({key}, length({key}) - 32)))"
    )
    return expr(
        f"coalesce(if({has_hash_suffix}, {packed_hash_key}, concat(X'00', binary({key}))), X'')"
    )


def unpack_key(packed: str) -> Column:
    """Decode a key encoded by ``pack_key``."""
    hash_key = (
        f"concat(string(substring({packed}, 18)), hex(substring({packed}, 2, 16)))"
    )
    plain_key = f"string(substring({packed}, 2))"
    return expr(
        f"CASE substring({packed}, 1, 1) WHEN X'01' THEN {hash_key} WHEN X'00' THEN {plain_key} END"
    )


def with_address(scan: DataFrame, scan_number: int = 0) -> DataFrame:
    """Add ``ROW_ADDRESS_COLUMNS`` to a Parquet scan: a 64-bit hash of the file path and the row index in that file.

    The address distinguishes duplicate rows and is stable across reads, regardless of file splits or task retries.
    """
    values = xxhash64(lit(scan_number), "_metadata.file_path"), col(
        "_metadata.row_index"
    )
    return scan.withColumns(dict(zip(ROW_ADDRESS_COLUMNS, values, strict=True)))


def changed_fields(old: str, new: str, fields: Sequence[str]) -> Column:
    """Return the names of the fields that differ between two structs, in the given order, using null-safe equality."""
    name_exprs = ", ".join(
        f"if({old}.{field} <=> {new}.{field}, NULL, '{field}')" for field in fields
    )
    return expr(f"array_compact(array({name_exprs}))")
