"""Parse request records from JSON messages or Python dictionaries."""

import json
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ratewood.operators.parsing import with_typed_record
from ratewood.schema import MESSAGE_SCHEMA, RECORD_KEYS, RECORD_SCHEMA
from ratewood.sources.exact_json import read_objects
from ratewood.workspace import create_local_df

UNREADABLE_RECORD_NO = -1

_MEMBERS_TYPE = "map<string, string>"
_STRING_FIELDS_TYPE = f"struct<{', '.join(f'{key}: binary' for key in RECORD_KEYS)}>"

# Matches a number with an exponent, or with more digits than the maximum decimal precision.
_LOSSY_NUMBER_PATTERN = "[0-9]([eE][-+0-9]|[0-9.]{38})"


def _explode_payloads(messages_df: DataFrame) -> DataFrame:
    """Explode each valid payload into one row per JSON object.

    An invalid payload produces a single row with ``record_no`` set to `UNREADABLE_RECORD_NO`.

    ``members`` maps an object's keys to their values as text. A field of the ``strings`` struct
    is non-null only if the value is a JSON string, since no other type can be cast to binary.

    Spark's parser handles most payloads. It rejects duplicate keys and very long or deeply nested
    values, and rounds some numbers, so only those payloads fall back to the Python parser.
    """
    # Spark's parser ignores trailing content after the first value. Parsing "[payload, its hash]"
    # and finding the hash at index 1 verifies that the payload is exactly one JSON value.
    wrapped_payload_expr = (
        "try_parse_json(concat('[', payload, ',', xxhash64(payload), ']'))"
    )
    is_single_value = "try_variant_get(sealed, '$[1]', 'bigint') = xxhash64(payload)"
    contains_only_objects = "forall(members, item -> item IS NOT NULL)"
    is_exact = f"({is_single_value} AND NOT payload RLIKE '{_LOSSY_NUMBER_PATTERN}')"
    objects_expr = "if(is_settled, arrays_zip(members, strings), reread)"
    fallback_udf = F.arrow_udf(
        _parse_payloads_exact,
        f"array<struct<members: {_MEMBERS_TYPE}, strings: {_STRING_FIELDS_TYPE}>>",
    )
    return (
        messages_df.selectExpr(
            "message_id", "payload", f"{wrapped_payload_expr} AS sealed"
        )
        .selectExpr(
            "message_id",
            "payload",
            f"{is_exact} AS is_exact",
            f"try_variant_get(sealed, '$[0]', 'array<{_MEMBERS_TYPE}>') AS members",
            f"try_variant_get(sealed, '$[0]', 'array<{_STRING_FIELDS_TYPE}>') AS strings",
        )
        .selectExpr(
            "*", f"(is_exact AND {contains_only_objects}) IS TRUE AS is_settled"
        )
        .withColumn("reread", fallback_udf(F.expr("if(is_settled, NULL, payload)")))
        .selectExpr("*", "is_settled OR reread IS NOT NULL AS readable")
        .withColumn("payload", F.expr("if(readable, NULL, payload)"))
        .selectExpr("*", f"posexplode_outer({objects_expr}) AS (record_no, item)")
        .filter("record_no IS NOT NULL OR NOT readable")
        .selectExpr(
            "message_id",
            f"coalesce(record_no, {UNREADABLE_RECORD_NO}) AS record_no",
            "item.*",
            "payload",
        )
    )


def _parse_payloads_exact(payloads: pa.Array) -> pa.Array:
    strings_type = pa.struct(dict.fromkeys(RECORD_KEYS, pa.binary()))
    item_type = pa.struct(
        {"members": pa.map_(pa.string(), pa.string()), "strings": strings_type}
    )
    return pa.array(list(map(read_objects, payloads.to_pylist())), pa.list_(item_type))


def _text_if_well_typed(key: str) -> Column:
    expects_string = RECORD_SCHEMA[key.lower()].dataType == StringType()
    return F.expr(
        f"if(isnotnull(strings.{key}) = {expects_string}, members['{key}'], NULL)"
    )


def _filter_record_keys(predicate_template: str) -> Column:
    """Return the record keys matching a SQL predicate templated on ``{key}`` and ``{column}``."""
    predicates = {
        key: predicate_template.format(key=key, column=key.lower())
        for key in RECORD_KEYS
    }
    key_exprs = ", ".join(
        f"if({predicates[key]}, '{key}', NULL)" for key in RECORD_KEYS
    )
    return F.expr(f"array_compact(array({key_exprs}))")


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Parse payloads, each a strict JSON array of objects, against the request schema.

    Keys are case-sensitive and unknown keys are ignored. Types are not coerced: a quoted number
    is invalid in a numeric column, although ``6.0`` is accepted as an integer.

    Returns:
        ``message_id``, ``record_no``, the request columns, and arrays of the ``absent`` and
        ``mistyped`` keys. An unparseable payload produces one row, with ``record_no`` set to
        `UNREADABLE_RECORD_NO` and the raw text in ``payload``.
    """
    raw_values = F.array(*map(_text_if_well_typed, RECORD_KEYS))
    objects_df = (
        _explode_payloads(messages_df).withColumn("texts", raw_values).drop("strings")
    )
    return with_typed_record(objects_df, RECORD_SCHEMA).select(
        "message_id",
        "record_no",
        "record.*",
        _filter_record_keys("NOT map_contains_key(members, '{key}')").alias("absent"),
        _filter_record_keys(
            "record.{column} IS NULL AND members['{key}'] IS NOT NULL"
        ).alias("mistyped"),
        "payload",
    )


def get_typed_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records from parseable payloads, each with its count of mistyped values."""
    return parsed_df.filter(F.col("record_no") != UNREADABLE_RECORD_NO).select(
        "message_id",
        "record_no",
        *RECORD_SCHEMA.names,
        F.size("mistyped").alias("n_mistyped"),
    )


def get_unreadable_payloads(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("record_no") == UNREADABLE_RECORD_NO).select(
        "message_id", "payload"
    )


def parse_records(
    spark: SparkSession, records: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Apply `parse_messages` to a small list of records, such as ``{"Area": "D", ...}``."""
    message_df = create_local_df(
        spark, [(0, json.dumps(records, allow_nan=False))], MESSAGE_SCHEMA
    )
    return parse_messages(message_df)
