"""Unit tests for column expressions. All malformed inputs are synthetic."""

import json
import math
from contextlib import suppress

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tests.support import START, time_at, make_df, to_epoch_millis, collect_rows
from wickline.functions.json import (
    leading_object,
    to_json_object,
    whole_object,
    whole_object_with_lists,
)
from wickline.functions.numbers import (
    is_non_negative,
    is_positive,
    parse_number,
    rate_per_second,
)
from wickline.functions.symbols import (
    to_binance_stream,
    is_pair,
    to_kraken_symbol,
    normalize_symbol,
)
from wickline.functions.times import (
    DAY,
    floor_time,
    from_millis,
    parse_timestamp,
    utc_date,
)
from wickline.schemas import DOUBLE, STRING, struct_of

VALUE = "value"


def assert_maps(spark, expression, cases: dict, data_type: str = "string") -> None:
    input_df = make_df(spark, ({VALUE: case} for case in cases), f"{VALUE} {data_type}")
    actual = [
        row["result"]
        for row in collect_rows(input_df.select(expression.alias("result")))
    ]
    assert dict(zip(cases, actual)) == cases


def test_normalize_symbol_returns_canonical_form_and_is_idempotent(spark):
    cases = {
        "SOLUSDT": "SOL-USDT",
        "adausdc": "ADA-USDC",
        "dot/eur": "DOT-EUR",
        "ETHBTC": "ETH-BTC",
        "USDTUSD": "USDT-USD",
        "XRP-GBP": "XRP-GBP",
        "A-BUSD": "A-BUSD",
        "USDT": "USDT",
        "gold": "GOLD",
        "btcusd ": "BTCUSD ",
        "BTCUSD\n": "BTCUSD\n",
        "": "",
        None: None,
    }
    assert_maps(spark, normalize_symbol(VALUE), cases)
    assert_maps(spark, normalize_symbol(normalize_symbol(VALUE)), cases)


def test_symbols_convert_to_venue_formats(spark):
    assert_maps(spark, to_binance_stream(VALUE), {"SOL-USDT": "solusdt@aggTrade"})
    assert_maps(
        spark, to_kraken_symbol(VALUE), {"SOL-USDT": "SOL/USDT", "A-B-C": "A/B/C"}
    )
    assert_maps(
        spark, is_pair(VALUE), {"A-B": True, "A-B-C": False, "-B": False, "AB": False}
    )


def test_parse_timestamp_handles_time_zones_and_truncates_precision(spark):
    start_ms = to_epoch_millis(START)
    cases = {
        "2025-03-10T00:00:00.250Z": start_ms + 250,
        "2025-03-10T00:00:00.999999999Z": start_ms + 999,
        "2025-03-10T05:30:01+05:30": start_ms + 1000,
        "2025-03-10T00:00:02": start_ms + 2000,
        "2025-03-10t00:00:03z": start_ms + 3000,
        **dict.fromkeys(["2025-02-30T00:00:00Z", "12:30", "2025", "now", "", None]),
    }
    assert_maps(spark, F.unix_millis(parse_timestamp(F.col(VALUE))), cases)


def test_day_boundaries_use_utc_regardless_of_session_time_zone(spark):
    assert_maps(
        spark,
        floor_time(VALUE, DAY),
        {time_at(1): START, time_at(-1): time_at(-86_400)},
        "timestamp",
    )
    assert_maps(
        spark,
        utc_date(VALUE),
        {time_at(1): START.date(), time_at(-1): time_at(-1).date()},
        "timestamp",
    )


def test_from_millis_returns_null_when_out_of_range(spark):
    cases = {
        to_epoch_millis(START): START,
        2**63 - 1: None,
        -(2**63): None,
        10**15: None,
    }
    assert_maps(spark, from_millis(F.col(VALUE)), cases, "long")


def test_parse_number_accepts_only_decimal_strings(spark):
    valid_cases = {"1.5": 1.5, "+2e1": 20.0, ".5": 0.5, "5.": 5.0, " -3 ": -3.0}
    invalid_cases = dict.fromkeys(
        ["1f", "2d", "0x1p3", "NaN", "Infinity", "1,5", "", None]
    )
    assert_maps(spark, parse_number(VALUE), valid_cases | invalid_cases)


def test_sign_checks_reject_nan_and_infinity(spark):
    invalid_cases = dict.fromkeys([math.nan, math.inf, -math.inf, -1.0], False)
    assert_maps(
        spark, is_positive(VALUE), {**invalid_cases, 0.0: False, 1e-300: True}, "double"
    )
    assert_maps(spark, is_non_negative(VALUE), {**invalid_cases, 0.0: True}, "double")


def test_rate_per_second_rounds_half_to_even_and_requires_positive_duration(spark):
    assert_maps(
        spark,
        rate_per_second(VALUE, F.lit(4_000_000), 1),
        {1: 0.2, 3: 0.8, 8: 2.0},
        "long",
    )
    assert_maps(
        spark, rate_per_second(F.lit(1), F.col(VALUE), 1), {0: None, -5: None}, "long"
    )


def test_leading_object_ignores_trailing_text_and_whole_object_rejects_it(spark):
    schema = struct_of(id=STRING, size=DOUBLE)
    valid_cases = {
        '{"id":"a"}': "a",
        ' {"id":7,"more":[1]} ': "7",
        '{"size":"1","id":"a"}': "a",
    }
    null_cases = dict.fromkeys(
        ['{"ID":"a"}', '{"id":"a"', '[{"id":"a"}]', "words", "", None]
    )
    with_trailing_text = ['{"id":"a"} and more', '{"id":"a"}{"id":"b"}']
    leading, whole = (
        reader(F.col(VALUE), schema) for reader in (leading_object, whole_object)
    )
    assert_maps(
        spark,
        leading["id"],
        valid_cases | null_cases | dict.fromkeys(with_trailing_text, "a"),
    )
    assert_maps(
        spark, whole["id"], valid_cases | null_cases | dict.fromkeys(with_trailing_text)
    )
    assert_maps(spark, leading["size"], {'{"size":2}': 2.0, '{"size":"2"}': None})


@pytest.mark.parametrize("reader", [whole_object, whole_object_with_lists])
def test_whole_object_parsers_reject_trailing_json_fragments(spark, reader):
    schema = struct_of(id=STRING, size=DOUBLE)
    objects = ['{"id":"a"}', '{"id":"a","size":"many"}']
    suffixes = [',"x":1', ',"closed":true}', "]", "] more", "}", ",{}", ",", '],"x":[1']
    invalid_cases = dict.fromkeys(
        text + suffix for text in objects for suffix in suffixes
    )
    assert_maps(
        spark,
        reader(F.col(VALUE), schema)["id"],
        dict.fromkeys(objects, "a") | invalid_cases,
    )


def test_json_parsers_match_stdlib_on_mutated_input(spark):
    valid_json = (
        '{"id":"a","size":1.5,"note":{"b":[1,"c"]},"list":[{"id":"d"}],"end":"e"}'
    )
    mutations = {
        valid_json[:pos] + inserted + valid_json[pos + num_removed :]
        for pos in range(9, len(valid_json) + 1)
        for inserted in ["", *'{}[]",:\\x']
        for num_removed in (0, 1, len(valid_json))
    }

    def get_expected_ids(parse) -> dict:
        ids_by_text = dict.fromkeys(mutations)
        for text in mutations:
            with suppress(ValueError):
                ids_by_text[text] = parse(text)["id"]
        return ids_by_text

    flat_schema = struct_of(id=STRING, size=DOUBLE, note=STRING, end=STRING)
    json_col = F.col(VALUE)
    nested_schema = struct_of(flat_schema, list=ArrayType(struct_of(id=STRING)))
    leading_cases = get_expected_ids(
        lambda text: json.JSONDecoder().raw_decode(text)[0]
    )
    assert_maps(spark, leading_object(json_col, flat_schema)["id"], leading_cases)
    assert_maps(
        spark, whole_object(json_col, flat_schema)["id"], get_expected_ids(json.loads)
    )
    assert_maps(
        spark,
        whole_object_with_lists(json_col, nested_schema)["id"],
        get_expected_ids(json.loads),
    )


def test_to_json_object_preserves_nulls_and_microseconds_in_utc(spark):
    cases = {
        time_at(0.000001): '{"value":"2025-03-10T00:00:00.000001+00:00"}',
        None: '{"value":null}',
    }
    assert_maps(spark, to_json_object(VALUE), cases, "timestamp")
