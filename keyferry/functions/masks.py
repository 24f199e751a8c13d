"""Change masks: hexadecimal bitmasks in which bit `ordinal - 1` flags a changed column.

Masks are processed in chunks rather than cast to a single integer, so tables can have any number
of columns. A null, empty or otherwise non-hexadecimal mask is treated as having no bits set.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    array_join,
    array_max,
    array_prepend,
    array_repeat,
    call_function,
    ceil,
    coalesce,
    concat,
    conv,
    flatten,
    getbit,
    greatest,
    length,
    lit,
    lpad,
    ltrim,
    regexp_replace,
    reverse,
    sequence,
    shiftright,
    size,
    split,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

WORD_BITS = 60

_LIMB_DIGITS = 17
_LIMB = 10**_LIMB_DIGITS
_HEX_DIGITS_PER_LIMB = 14


def is_hex(mask: Column) -> Column:
    """Check whether the mask is a non-empty string of hexadecimal digits. Never null."""
    return mask.isNotNull() & mask.rlike(r"\A[0-9A-Fa-f]+\z")


def is_bit_set(mask: Column, ordinal: int) -> Column:
    """Check whether the bit for the given manifest column ordinal is set. Never null."""
    return is_any_bit_set(mask, [ordinal])


def is_any_bit_set(mask: Column, ordinals: Iterable[int]) -> Column:
    """Check whether the bit for any of the given ordinals is set. Never null."""
    any_set = lit(False)
    for ordinal in ordinals:
        if ordinal < 1:
            raise ValueError(f"ordinals start at 1, but got {ordinal}")
        digit_index, bit = divmod(ordinal - 1, 4)
        digits_with_bit = [
            digit for digit in string.hexdigits if int(digit, 16) >> bit & 1
        ]
        any_set |= substring(mask, -1 - digit_index, 1).isin(digits_with_bit)
    return any_set & is_hex(mask)


def is_dynamic_bit_set(mask: Column, ordinal: Column) -> Column:
    """Check a bit like `is_bit_set`, taking the ordinal from a column."""
    index = ordinal.try_cast("int") - 1
    digit = conv(substring(mask, -1 - shiftright(index, 2), 1), 16, 10).try_cast("int")
    is_set = (index >= 0) & (getbit(digit, index.bitwiseAND(3)) == 1)
    return is_set.eqNullSafe(True) & is_hex(mask)


def is_single_bit_set(mask: Column) -> Column:
    """Check whether exactly one bit is set."""
    return mask.rlike(r"\A0*[1248]0*\z")


def mask_word(mask: Column, index: int) -> Column:
    """Extract `WORD_BITS` bits of a hex mask as a long. Word 0 starts at ordinal 1."""
    digits_per_word = WORD_BITS // 4
    word = reverse(
        substring(reverse(mask), index * digits_per_word + 1, digits_per_word)
    )
    return zeroifnull(conv(word, 16, 10).cast("long"))


def mask_ordinals(mask: Column) -> Column:
    """Return the ordinals of all set bits as an ascending array; null for invalid hex."""

    def decode_digit(digit: Column, digit_index: Column) -> Column:
        set_bits = F.filter(lit([0, 1, 2, 3]), lambda bit: getbit(digit, bit) == 1)
        return when(
            digit > 0, transform(set_bits, lambda bit: digit_index * 4 + bit + 1)
        )

    ordinals_per_digit = transform(_digit_values(reverse(mask)), decode_digit)
    return when(is_hex(mask), flatten(array_compact(ordinals_per_digit)))


def mask_bit_length(mask: Column) -> Column:
    """Return the ordinal of the highest set bit; 0 for a zero mask, null for invalid hex."""
    digits = ltrim(mask, lit("0"))
    leading_bits = length(conv(substring(digits, 1, 1), 16, 2))
    return when(is_hex(mask), coalesce((length(digits) - 1) * 4 + leading_bits, lit(0)))


def mask_value(mask: Column) -> Column:
    """Return the mask's exact unsigned value as a decimal string; null for invalid hex.

    The number is built in base-10^17 limbs, least significant first. The base is a multiple of 16,
    so a limb times 16 always leaves room for the incoming carry, and carries never cascade.
    """

    def append_hex_digit(limbs: Column, digit: Column) -> Column:
        carries = transform(
            limbs, lambda limb: call_function("div", limb * 16, lit(_LIMB))
        )
        carries_in = F.slice(array_prepend(carries, digit.cast("long")), 1, size(limbs))
        return zip_with(
            limbs, carries_in, lambda limb, carry: limb * 16 % _LIMB + carry
        )

    limb_count = ceil(length(mask) / _HEX_DIGITS_PER_LIMB).cast("int")
    zero = array_repeat(lit(0).cast("long"), limb_count)
    limbs = reverse(aggregate(_digit_values(mask), zero, append_hex_digit))
    padded = transform(limbs, lambda limb: lpad(limb.cast("string"), _LIMB_DIGITS, "0"))
    return when(is_hex(mask), regexp_replace(array_join(padded, ""), r"\A0+(?=\d)", ""))


def mask_from_ordinals(ordinals: Column) -> Column:
    """Encode an array of ordinals as an unpadded uppercase hex mask; '0' for an empty array."""

    def encode_digit(digit_index: Column) -> Column:
        bit_values = [
            when(
                array_contains(ordinals, digit_index * 4 + bit + 1), 1 << bit
            ).otherwise(0)
            for bit in range(4)
        ]
        return F.hex(sum(bit_values))

    max_index = shiftright(greatest(array_max(ordinals), lit(1)) - 1, 2)
    return array_join(transform(sequence(max_index, lit(0), lit(-1)), encode_digit), "")


def mask_from_conditions(conditions: Mapping[int, Column]) -> Column:
    """Build a byte-aligned uppercase hex mask from the ordinals whose conditions are true."""
    digits = [lit(0)] * ((max(conditions) + 7) // 8 * 2)
    for ordinal, condition in conditions.items():
        digit_index, bit = divmod(ordinal - 1, 4)
        digits[digit_index] += when(condition, 1 << bit).otherwise(0)
    return concat(*map(F.hex, reversed(digits)))


def _digit_values(mask: Column) -> Column:
    return transform(split(mask, ""), lambda digit: conv(digit, 16, 10).cast("int"))
