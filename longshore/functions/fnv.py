"""The 32-bit FNV hash that the warehouse uses to distribute rows, as a Spark expression.

The input is the low byte of each UTF-16 code unit of the key's string form. The hash state carries
over between key columns, so a composite key hashes like the concatenation of its columns.

An ``aggregate`` over the characters handles any key, but Spark interprets its lambda. Common keys
(integers and short ASCII strings) use equivalent unrolled arithmetic, which supports codegen.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    ByteType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StructField,
    StructType,
    TimestampType,
)

from longshore.names import quote

# Standard 32-bit FNV parameters.
OFFSET_BASIS = 2166136261
PRIME = 16777619

_LOW_32_BITS = 2**32 - 1
_SIGN_BIT = 2**31
_SHORT_TEXT_BYTES = 16
_DECIMAL_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}


@dataclass(frozen=True)
class FnvVariant:
    """An FNV algorithm variant and the signedness of its 32-bit result."""

    name: str
    xor_first: bool
    signed: bool


FNV1_SIGNED = FnvVariant("fnv1_signed", xor_first=False, signed=True)
FNV1_UNSIGNED = FnvVariant("fnv1_unsigned", xor_first=False, signed=False)
FNV1A_SIGNED = FnvVariant("fnv1a_signed", xor_first=True, signed=True)


def fnv_hash(keys: Sequence[StructField], variant: FnvVariant = FNV1_SIGNED) -> Column:
    """Hash the key columns to an ``int``, or to a ``bigint`` for an unsigned variant.

    The result is null if any key column is null.
    """
    if not keys:
        raise ValueError("a distribution key needs at least one column")
    text = f"concat({', '.join(map(_key_to_string_sql, keys))})"
    if all(key.dataType in _DECIMAL_DIGITS for key in keys):
        fast_path = _hash_digits_sql(keys, variant)
    else:
        fast_path = _hash_short_ascii_sql(text, variant)
    state = f"coalesce({fast_path}, {_hash_text_sql(text, variant)})"
    if variant.signed:
        state = f"CAST(({state} ^ {_SIGN_BIT}L) - {_SIGN_BIT}L AS INT)"
    return F.expr(state)


def _key_to_string_sql(key: StructField) -> str:
    if isinstance(key.dataType, (BinaryType, ArrayType, MapType, StructType)):
        raise TypeError(
            f"{key.name}: a {key.dataType.typeName()} cannot be a distribution key"
        )
    if isinstance(key.dataType, TimestampType):
        raise TypeError(
            f"{key.name}: the text of an instant depends on the session's time zone; "
            "cast the key to timestamp_ntz or string"
        )
    return f"CAST({quote(key.name)} AS STRING)"


def _fnv_step_sql(
    state: str, byte: str, variant: FnvVariant, present: str = "true"
) -> str:
    """Build SQL to hash one byte. The state is a masked bigint to avoid overflow in ANSI mode.

    When ``present`` is false, the byte must be zero, which leaves the state unchanged. Operators
    use function call syntax because Spark takes seconds to parse deeply nested parentheses.
    """
    factor = f"if({present}, {PRIME}L, 1L)"
    if variant.xor_first:
        return f"`&`(`^`({state}, {byte}) * {factor}, {_LOW_32_BITS}L)"
    return f"`^`(`&`({state} * {factor}, {_LOW_32_BITS}L), {byte})"


def _hash_text_sql(text: str, variant: FnvVariant) -> str:
    """Build SQL to hash any string. Surrogate pairs (above U+FFFF) contribute two bytes."""
    high_surrogate = "shiftright(ascii(c) - 65536, 10) & 255"
    state = f"if(octet_length(c) = 4, {_fnv_step_sql('h', high_surrogate, variant)}, h)"
    step = _fnv_step_sql(state, "ascii(c) & 255", variant)
    return f"aggregate(split({text}, ''), {OFFSET_BASIS}L, (h, c) -> if(c = '', h, {step}))"


def _hash_short_ascii_sql(text: str, variant: FnvVariant) -> str:
    """Build SQL to hash short ASCII by shifting bytes out of bigints. Other text yields null."""
    size = f"octet_length({text})"
    is_short_ascii = f"{size} <= {_SHORT_TEXT_BYTES} AND {size} = length({text})"
    padded = (
        f"rpad(CAST(if({is_short_ascii}, {text}, NULL) AS BINARY), {_SHORT_TEXT_BYTES})"
    )
    state = f"{OFFSET_BASIS}L"
    for offset in range(_SHORT_TEXT_BYTES):
        word = f"CAST(conv(hex(substr({padded}, {offset // 8 * 8 + 1}, 8)), 16, 10) AS BIGINT)"
        byte = f"shiftright({word}, {56 - offset % 8 * 8}) & 255"
        state = _fnv_step_sql(state, byte, variant, present=f"{size} > {offset}")
    return state


def _hash_digits_sql(keys: Sequence[StructField], variant: FnvVariant) -> str:
    """Build SQL to hash integer digits by division, with no string cast. Negatives yield null."""
    state = f"{OFFSET_BASIS}L"
    for key in keys:
        number = quote(key.name)
        for power in range(_DECIMAL_DIGITS[key.dataType] - 1, 0, -1):
            present = f"{number} >= {10**power}L"
            digit = f"if({present}, 48 + {number} DIV {10**power}L % 10, 0L)"
            state = _fnv_step_sql(state, digit, variant, present)
        state = _fnv_step_sql(
            state, f"if({number} >= 0, 48L + {number} % 10, NULL)", variant
        )
    return state
