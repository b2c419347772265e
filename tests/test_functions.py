"""Tests for column expressions: payload parsing, local time, text and labels."""

import json
import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, col, concat_ws, struct
from pyspark.sql.types import ArrayType

from tests.support import frame, ms
from tillstream.functions import calendar, labels, money, payloads, text
from tillstream.operators.records import with_json_object
from tillstream.schemas import STRING, build_schema, build_string_schema


def evaluate(spark, function, values, data_type="string"):
    """Apply a column function to each value and return the results in input order."""
    input_df = frame(spark, f"index int, value {data_type}", list(enumerate(values)))
    return [
        result
        for _, result in sorted(
            input_df.select("index", function(col("value"))).collect()
        )
    ]


def assert_function_outputs(spark, function, expected, data_type="string"):
    assert (
        dict(zip(expected, evaluate(spark, function, expected, data_type))) == expected
    )


def parse_payloads(spark, raw_payloads, schema):
    """Parse each payload as a JSON object and return the results in input order."""
    messages_df = frame(
        spark, "index int, payload string", list(enumerate(raw_payloads))
    )
    return [
        row.read
        for row in with_json_object(messages_df, "read", "payload", schema)
        .orderBy("index")
        .collect()
    ]


class TestPayloads:
    def test_payload_must_be_exactly_one_json_object(self, spark):
        # Fuzz a synthetic payload, using Python's strict parser as the reference for which variants are valid objects.
        valid_payload = '{"a": {"b": [1, -2.50, 3e2, "x\\"}"]}, "c": null, "d": "1.0"}'
        rng = random.Random(3)
        cases = [
            valid_payload,
            "{}",
            " {} ",
            "",
            "null",
            "[{}]",
            "{} x",
            "{}{}",
            "{},{}",
            "{}]",
            "{'a':1}",
            '{"a":NaN}',
        ]
        for _ in range(1500):
            position = rng.randrange(len(valid_payload))
            insertion = rng.choice(["", '"', *"{}[],:.-e0 \\"])
            cases.append(
                valid_payload[:position]
                + insertion
                + valid_payload[position + rng.randrange(3) :]
            )

        def is_object(payload):
            try:
                return isinstance(json.loads(payload, parse_constant=int), dict)
            except ValueError:
                return False

        results = parse_payloads(spark, cases, build_schema(a=build_string_schema("b")))
        assert [parsed is not None for parsed in results] == list(map(is_object, cases))

    def test_type_mismatch_nulls_only_affected_value(self, spark):
        schema = build_schema(
            page=build_string_schema("id"),
            shown=ArrayType(build_string_schema("id")),
            ts=STRING,
        )
        payload = '{"page": "oops", "shown": [5, {"id": 1}, null, {}], "ts": 9}'
        [parsed] = parse_payloads(spark, [payload], schema)
        assert parsed.asDict(True) == {
            "page": None,
            "shown": [None, {"id": "1"}, None, {"id": None}],
            "ts": "9",
        }

    def test_unquoted_numbers_keep_original_text(self, spark):
        numbers = [
            "7",
            "-0",
            "13.0",
            "1.50",
            "1e3",
            "1e400",
            "0.00000001",
            "1" * 45,
            "0." + "123456789" * 6,
        ]
        flat = parse_payloads(
            spark,
            [f'{{"s": "2.50", "n": {number}}}' for number in numbers],
            build_string_schema("n"),
        )
        assert [parsed.n for parsed in flat] == numbers
        nested_payloads = [
            f'{{"outer": [{{}}, {{"inner": [{number}]}}]}}' for number in numbers
        ]
        nested = parse_payloads(
            spark,
            nested_payloads,
            build_schema(outer=ArrayType(build_schema(inner=ArrayType(STRING)))),
        )
        assert [parsed.outer[1].inner[0] for parsed in nested] == numbers

    def test_typical_payload_is_parsed_only_once(self, spark):
        schema = build_string_schema("os", "id", "day", "price")

        def needs_reparse(value):
            return payloads.needs_reparse(
                payloads.parse_json_fast(value, schema), value, schema, ["price"]
            )

        typical_payload = (
            '{"os": "Any 13.0", "id": 7, "day": "2024-06-01", "price": 1.50}'
        )
        assert_function_outputs(
            spark, needs_reparse, {typical_payload: False, '{"id": 7.10}': True}
        )

    def test_extract_field_json_preserves_numeric_precision(self, spark):
        data = (
            '{"rate":0.'
            + "123456789" * 6
            + ',"list":[1.50,"1.50",1E+400],"note":"say \\"2.0\\""}'
        )
        fields = [data, '{"rate":1.5}', '{"rate":1.50}']
        expected = {
            f'{{"old":{{"rate":1.5}},"data":{padding}{field}}}': field
            for field in fields
            for padding in ("", " ")
        }
        assert_function_outputs(
            spark, lambda value: payloads.extract_field_json(value, "data"), expected
        )

    def test_numbers_are_parsed_strictly(self, spark):
        invalid = dict.fromkeys(["", " 1", "1\n", "NaN", "Infinity", "1d", "１", None])
        assert_function_outputs(
            spark,
            payloads.as_integer,
            {"-12": -12, "007": 7, "1.0": None, "9" * 19: None, **invalid},
        )
        assert_function_outputs(
            spark,
            payloads.as_number,
            {"-12": -12.0, "2.50": 2.5, "1e3": 1000.0, **invalid},
        )

    def test_encode_omits_nulls_and_keeps_empty_strings(self, spark):
        assert_function_outputs(
            spark, payloads.encode, {None: "{}", "": '{"value":""}'}
        )


class TestCalendar:
    def test_day_and_hour_roll_over_at_local_midnight(self, spark):
        expected = {
            ms("2024-06-17 23:59:59.999"): "2024-06-17 23",
            ms("2024-06-18 00:00"): "2024-06-18 00",
            0: "1970-01-01 08",
            -8 * calendar.HOUR_MS - 1: "1969-12-31 23",
            2**63 - 1: "",
        }

        def format_day_and_hour(ts):
            return concat_ws(" ", calendar.local_day(ts), calendar.local_hour(ts))

        assert_function_outputs(spark, format_day_and_hour, expected, "long")

    def test_custom_time_zone_observes_dst(self, spark):
        expected = {ms("2024-01-15 20:00"): "13", ms("2024-07-15 20:00"): "14"}
        assert_function_outputs(
            spark, lambda ts: calendar.local_hour(ts, "Europe/Berlin"), expected, "long"
        )

    @pytest.mark.parametrize(
        ("as_of", "age"), [(date(2023, 2, 28), 22), (date(2023, 3, 1), 23)]
    )
    def test_age_years(self, spark, as_of, age):
        invalid = dict.fromkeys(
            ["0000-00-00", "1991-02-30", "2000-2-9", "2000-02-29 ", "", None]
        )
        expected = {"2000-02-29": age, "2023-12-01": 0, "2025-12-01": -2, **invalid}
        assert_function_outputs(
            spark, lambda birthday: calendar.age_years(birthday, as_of), expected
        )

    def test_parses_timestamp_strings(self, spark):
        def extract_parts(value):
            return struct(
                calendar.extract_day(value),
                calendar.extract_hour(value),
                calendar.parse_epoch_ms(value),
            )

        expected = {
            "2024-06-18 09:05:00": ("2024-06-18", "09", ms("2024-06-18 09:05")),
            "0000-00-00 00:00:00": ("0000-00-00", "00", None),
            "2024-06-18 24:00:00": ("2024-06-18", "24", None),
            "2024-06-18": ("2024-06-18", None, None),
            None: (None, None, None),
        }
        assert_function_outputs(spark, extract_parts, expected)

    @pytest.mark.parametrize(
        "day", ["2024-02-30", "20240618", "2024-6-18", "", None, datetime(2024, 6, 18)]
    )
    def test_parse_day_rejects_invalid_input(self, day):
        with pytest.raises(ValueError):
            calendar.parse_day(day)


class TestText:
    def test_tokens(self, spark):
        expected = {
            "岚舟5 Pro手机 8GB+": ["岚", "舟", "5", "pro", "手", "机", "8gb"],
            "𠮷É🎁Ｐｒｏ_x": ["𠮷", "é", "ｐｒｏ", "x"],
            "…": [],
            None: None,
        }
        assert_function_outputs(spark, text.tokens, expected)

    def test_matching(self, spark):
        terms = text.tokenize_query(spark, "red SEA, red!")
        assert terms == ["red", "sea"]

        def match_terms(title):
            return array(
                text.holds_all(title, terms),
                text.holds_any(title, terms),
                text.holds_all(title, []),
            )

        expected = {
            "Sea-RED": [True, True, False],
            "red river": [False, True, False],
            "bored seal": [False] * 3,
        }
        assert_function_outputs(spark, match_terms, expected)

    def test_highlight_preserves_unmatched_text(self, spark):
        long_title = "x " * 5000
        expected = {
            "bored RED-手机$1\\": "bored <em>RED</em>-<em>手</em>机$1\\",
            f"{long_title}red": f"{long_title}<em>red</em>",
            "": "",
            None: None,
        }
        assert_function_outputs(
            spark, lambda title: text.highlight(title, ["red", "手"]), expected
        )


def test_labels(spark):
    under_twenty, twenties, thirty_plus = labels.AGE_BANDS
    bands = {
        -1: under_twenty,
        19: under_twenty,
        20: twenties,
        29: twenties,
        30: thirty_plus,
        None: None,
    }
    assert_function_outputs(spark, labels.age_band, bands, "int")
    assert_function_outputs(
        spark, labels.gender_label, {"F": "女", "M": "男", "f": "f", "": "", None: None}
    )


def test_money_sums_are_exact(spark):
    amounts_df = frame(spark, "amount double", [(0.1,)] * 1000 + [(None,)]).repartition(
        7
    )
    assert amounts_df.agg(money.money_sum("amount")).first()[0] == 100.0


def test_payload_cannot_escape_json_wrapper(spark):
    # These suffixes are deliberate JSON injection attempts.
    suffixes = [
        "",
        '],"x":[1',
        '],"complete":true} junk',
        '],"values":[{}',
        ',{"_seal":"x"}]} junk',
        ",{}",
    ]
    input_df = frame(
        spark,
        "payload string",
        [('{"id":"a","_seal":[1]}' + suffix,) for suffix in suffixes],
    )
    parsed_df = with_json_object(input_df, "read", "payload", build_string_schema("id"))
    assert [row.read for row in parsed_df.collect()] == [("a",), *[None] * 5]


def test_sums_large_amounts_and_rejects_infinite_values(spark):
    amounts_df = frame(
        spark,
        "kind int, amount double",
        [(0, 1e17), (0, 0.1), (0, -1e17), (0, 0.2), (1, 1e308), (1, 5.0)],
    )
    assert sorted(
        amounts_df.groupBy("kind").agg(money.money_sum("amount")).collect()
    ) == [(0, 0.3), (1, 1e308)]
    assert evaluate(spark, payloads.as_number, ["1e999", "-1e999", "1e308"]) == [
        None,
        None,
        1e308,
    ]
