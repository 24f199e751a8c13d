"""Type widening and read compatibility checks for schema evolution."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

MAX_DECIMAL_PRECISION = 38

_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}


def narrowest_common_type(types: Collection[DataType]) -> DataType:
    """Return the narrowest type that losslessly represents all `types`, falling back to string."""
    distinct = set(types)
    if len(distinct) == 1 or distinct <= _INTEGER_DIGITS.keys():
        return max(distinct, key=lambda dtype: _INTEGER_DIGITS.get(dtype, 0))
    if distinct <= {ByteType(), ShortType(), IntegerType(), DoubleType()}:
        return DoubleType()
    promoted = [
        DecimalType(_INTEGER_DIGITS[t]) if t in _INTEGER_DIGITS else t for t in distinct
    ]
    if all(isinstance(dtype, DecimalType) for dtype in promoted):
        scale = max(dtype.scale for dtype in promoted)
        precision = scale + max(dtype.precision - dtype.scale for dtype in promoted)
        if precision <= MAX_DECIMAL_PRECISION:
            return DecimalType(precision, scale)
    return StringType()


def is_read_compatible(stored: DataType, target: DataType) -> bool:
    """Check whether Spark can losslessly read a Parquet column of type `stored` as `target`."""
    if stored.simpleString() == target.simpleString():
        return True
    # The Parquet reader requires precision 20 for a 64-bit integer, although it has only 19 digits.
    min_type = DecimalType(20) if stored == LongType() else stored
    return (
        target != StringType() and narrowest_common_type([min_type, target]) == target
    )
