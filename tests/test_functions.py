"""Tests for the change mask, timestamp and name normalization column expressions."""

from __future__ import annotations

from datetime import datetime
from random import Random

import pytest
from pyspark.sql.functions import array, col, lit, transform, when

from keyferry.functions import masks
from keyferry.functions.names import normalize_name, formatted_name
from keyferry.functions.times import hour_start, parse_timestamp, seconds_between
from tests.support.compare import collect_rows, collect_sorted_tuples
from tests.support.rows import at, create_df

ORDINALS = [1, 4, 5, 60, 61, 64, 65, 69, 200, 300]


def decode_masks(spark, mask_strings: list[str | None]) -> list[dict]:
    mask = col("mask")
    return collect_rows(
        create_df(spark, zip(mask_strings), "mask string").select(
            mask,
            array(*(masks.is_bit_set(mask, ordinal) for ordinal in ORDINALS)).alias(
                "bits"
            ),
            transform(
                lit(ORDINALS), lambda ordinal: masks.is_dynamic_bit_set(mask, ordinal)
            ).alias("by_row"),
            masks.is_any_bit_set(mask, [5, 69]).alias("either"),
            masks.mask_ordinals(mask).alias("ordinals"),
            masks.mask_bit_length(mask).alias("length"),
            masks.mask_value(mask).alias("value"),
            when(masks.is_hex(mask), masks.mask_word(mask, 1)).alias("second_word"),
            when(
                masks.is_hex(mask), masks.mask_from_ordinals(masks.mask_ordinals(mask))
            ).alias("rebuilt"),
        )
    )


def test_masks_of_any_width_decode_like_python_integers(spark):
    rng = Random(0)
    numbers = [
        0,
        *(1 << bit for bit in range(200)),
        *(rng.getrandbits(n) for n in range(260)),
    ]
    numbers += [10**digits + offset for digits in (17, 34, 51) for offset in (-1, 0)]
    for row in decode_masks(
        spark, [format(n, rng.choice(["x", "X", "040X"])) for n in numbers]
    ):
        number = int(row["mask"], 16)
        set_ordinals = [
            bit + 1 for bit in range(number.bit_length()) if number >> bit & 1
        ]
        assert row == {
            "mask": row["mask"],
            "bits": [ordinal in set_ordinals for ordinal in ORDINALS],
            "by_row": [ordinal in set_ordinals for ordinal in ORDINALS],
            "either": 5 in set_ordinals or 69 in set_ordinals,
            "ordinals": set_ordinals,
            "length": number.bit_length(),
            "value": str(number),
            "second_word": (number >> masks.WORD_BITS) % (1 << masks.WORD_BITS),
            "rebuilt": f"{number:X}",
        }


def test_malformed_masks_have_no_bits_set(spark):
    for row in decode_masks(
        spark, [None, "", "zz", "FFzzFF", " FF", "FF\n", "0xFF", "-1", "ＦＦ"]
    ):
        assert {*row["bits"], *row["by_row"], row["either"]} == {False}
        assert {row["ordinals"], row["length"], row["value"]} == {None}


def test_ordinals_start_at_one(spark):
    with pytest.raises(ValueError, match="start at 1"):
        masks.is_bit_set(lit("FF"), 0)


def test_parse_timestamp_accepts_only_valid_values_in_exact_format(spark):
    malformed = [
        "",
        "now",
        "2024-03-10",
        "2024-03-10 02:30:00",
        "2024-02-30 00:00:00.000000",
    ]
    malformed += ["2024-03-10 24:00:00.000000", "2024-03-10T02:30:00.000000"]
    input_df = create_df(
        spark, zip(["2024-03-10 02:30:00.000001", *malformed]), "text string"
    )
    parsed_df = input_df.select(parse_timestamp(col("text")).alias("time")).dropna()
    assert collect_sorted_tuples(parsed_df) == [(datetime(2024, 3, 10, 2, 30, 0, 1),)]


def test_timestamp_arithmetic_rounds_down_and_ignores_session_time_zone(spark):
    intervals_df = create_df(
        spark,
        [(at(-30), at(90.01)), (at(30), at(29.99))],
        "start timestamp_ntz, end timestamp_ntz",
    )
    result_df = intervals_df.select(
        seconds_between(col("start"), col("end")), hour_start(col("start"))
    )
    assert collect_sorted_tuples(result_df) == [(-1, at(0)), (7200, at(-60))]


def test_name_normalization_matches_between_python_and_spark(spark):
    names = {
        "Credit-Limit": "credit_limit",
        " A  b": "_a__b",
        "Preço$": "pre_o_",
        "x😀": "x_",
    }
    normalized_df = create_df(spark, zip(names), "name string").select(
        "*", formatted_name(col("name"))
    )
    assert (
        dict(collect_sorted_tuples(normalized_df))
        == {name: normalize_name(name) for name in names}
        == names
    )
