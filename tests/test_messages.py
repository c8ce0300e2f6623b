"""Tests for JSON message parsing. All payloads, including the malformed ones, are synthetic."""

import pytest

from ratewood.schema import MESSAGE_SCHEMA
from ratewood.sources.messages import (
    parse_messages,
    get_typed_records,
    get_unreadable_payloads,
)
from ratewood.workspace import create_local_df
from tests.support import assert_same_rows


def parse(spark, *payloads):
    return parse_messages(create_local_df(spark, enumerate(payloads), MESSAGE_SCHEMA))


def test_rejects_payloads_that_are_not_strict_json_arrays_of_objects(spark):
    payloads = [
        *(
            None,
            "",
            "null",
            "{}",
            '"[]"',
            "[1]",
            "[null]",
            "[{}, []]",
            '["{}"]',
            "[{}",
            "[{},]",
        ),
        *(
            "[{}] x",
            "[{}][{}]",
            "[{}],[{}]",
            "[{}]]",
            "[{}],1]",
            "[{'Area': 'A'}]",
            "[{Area: 1}]",
        ),
        *(
            '[{"x": NaN}]',
            '[{"x": 01}]',
            '[{"x": 1,}]',
            '[{"x": "\t"}]',
            "[{} /* note */]",
        ),
    ]
    parsed_df = parse(spark, *payloads)
    assert_same_rows(get_unreadable_payloads(parsed_df), enumerate(payloads))
    assert get_typed_records(parsed_df).isEmpty()


def test_empty_array_yields_no_rows(spark):
    assert parse(spark, " [\n] ").isEmpty()


def test_values_are_never_coerced(spark):
    cases = {
        '"VehAge": 6.0, "Exposure": 1, "Area": "\\u00c9 "': (6, 1.0, "\xc9 ", 0),
        '"VehAge": 1e2, "Exposure": -2.5E-1, "Area": ""': (100, -0.25, "", 0),
        '"VehAge": 9223372036854775807, "Exposure": null': (2**63 - 1, None, None, 0),
        '"VehAge": 9223372036854775808, "Exposure": 1e999': (None, None, None, 2),
        '"VehAge": "6", "Exposure": "1", "Area": 7': (None, None, None, 3),
        '"VehAge": 2.5, "Exposure": true, "Area": {"a": 1, "a": 2}': (
            None,
            None,
            None,
            3,
        ),
        '"VehAge": 1, "VehAge": 2, "Area": "A", "Area": null': (2, None, None, 0),
        '"vehage": 1, "Broker": {"Area": "A"}': (None, None, None, 0),
    }
    batch_payload = "[" + ",\n".join("{" + fields + "}" for fields in cases) + "]"
    single_payloads = ("[{" + fields + "}]" for fields in cases)
    records_df = get_typed_records(
        parse(spark, batch_payload, *single_payloads)
    ).orderBy("message_id", "record_no")
    values_df = records_df.select("vehage", "exposure", "area", "n_mistyped")
    assert values_df.collect() == [*cases.values()] * 2


def test_large_batch_preserves_all_records_in_order(spark):
    payload = "[" + ",".join(f'{{"VehAge": {i}}}' for i in range(20_000)) + "]"
    assert (
        get_typed_records(parse(spark, payload)).filter("record_no = vehage").count()
        == 20_000
    )


@pytest.mark.parametrize(
    "ignored",
    [
        '"' + "x" * 21_000_000 + '"',
        "9" * 1200,
        *('[{"]":' * depth + "0" + "}]" * depth for depth in (550, 20_000)),
    ],
    ids=["long string", "long number", "deep", "very deep"],
)
def test_extreme_valid_values_in_unknown_fields_do_not_drop_records(spark, ignored):
    valid_payload = f'[{{"Note": {ignored}, "VehAge": 3}}, {{"Area": "A"}}]'
    parsed_df = parse(
        spark, valid_payload, valid_payload.replace(ignored, f"{ignored[:-1]}!")
    )
    records_df = get_typed_records(parsed_df).select(
        "message_id", "vehage", "area", "n_mistyped"
    )
    assert_same_rows(records_df, [(0, 3, None, 0), (0, None, "A", 0)])


def test_integers_are_parsed_without_precision_loss(spark):
    cases = {
        "9007199254740993e0": 9007199254740993,
        "9.223372036854775807e18": 2**63 - 1,
        "1e-400": None,
        "1." + "0" * 50 + "1": None,
        "7." + "0" * 50: 7,
    }
    records_df = get_typed_records(
        parse(spark, *(f'[{{"VehAge": {text}}}]' for text in cases))
    )
    assert_same_rows(
        records_df.select("message_id", "vehage"), enumerate(cases.values())
    )


def test_parsing_leaves_session_config_unchanged(spark):
    assert (
        get_typed_records(parse(spark, '[{"VehAge": 1, "VehAge": 2}]')).first().vehage
        == 2
    )
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
