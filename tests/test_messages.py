"""Test decoding and encoding against Python's json module. Payloads are synthetic, many deliberately malformed."""

import json
import math
import random

import pytest
from pyspark.sql import functions as F

from swelter.functions.unusual_json import read_exactly, parse_top_level_members
from swelter.operators.messages import (
    ENRICHED_FIELDS,
    QUARANTINE_SCHEMA,
    READING_FIELDS,
    RejectedMessageError,
    decode,
)
from swelter.plans.audits.topics import payload_key_census
from swelter.plans.ingest.messages import (
    decode_readings,
    encode_readings,
    quarantine_messages,
)
from swelter.plans.steps.ingest import sink_json_stream
from swelter.schemas import MESSAGES_SCHEMA
from swelter.sources.tables import Table
from swelter.sources.topics import FolderTopic
from swelter.streaming.enrich import enrich_messages, stream_enrich
from swelter.streaming.relay import stream_relay
from tests.awkward import ENRICHED_PAYLOADS, RAW_PAYLOADS
from tests.rows import append_rows, make_dataframe, messages, make_raw_payload


def decode_in_python(payload: bytes) -> tuple:
    """Return a tuple of the payload's three reading fields, or of its rejection reason if it is invalid."""

    def raise_invalid_json(_):
        raise ValueError

    def require_unique_keys(pairs):
        return (
            dict(pairs) if len(dict(pairs)) == len(pairs) else raise_invalid_json(pairs)
        )

    if not payload:
        return ("empty",)
    try:
        value = json.loads(
            payload.decode(),
            parse_constant=raise_invalid_json,
            object_pairs_hook=require_unique_keys,
            parse_int=float,
        )
    except ValueError as error:
        return ("bad_utf8" if isinstance(error, UnicodeDecodeError) else "bad_json",)
    if not isinstance(value, dict):
        return ("not_object",)
    location, *numbers = fields = [value.get(key) for key in READING_FIELDS]
    if None in fields:
        return ("missing_field",)
    is_valid = isinstance(location, str) and all(
        isinstance(n, float) and math.isfinite(n) for n in numbers
    )
    return tuple(fields) if is_valid else ("bad_value",)


@pytest.mark.parametrize(
    ("cases", "fields"),
    [(RAW_PAYLOADS, READING_FIELDS), (ENRICHED_PAYLOADS, ENRICHED_FIELDS)],
)
def test_decode_reports_first_matching_rejection_reason(spark, cases, fields):
    decoded = decode(
        make_dataframe(
            spark, messages(payload for payload, _ in cases), MESSAGES_SCHEMA
        ),
        fields,
    )
    assert [
        tuple(row) for row in decoded.select("payload", "reason").collect()
    ] == cases


def make_mutated_payloads() -> list[bytes]:
    rng = random.Random(3)
    seeds = [payload for payload, reason in RAW_PAYLOADS if reason is None] + [
        make_raw_payload()
    ] * 8
    tokens = [
        bytes([byte]) for byte in b'{}[]",:\\ \n\r\t\x00\x0c\x7f\xc30123456789.-+eE'
    ] + [b"null", b'"a":1', b""]
    payloads = []
    for _ in range(30_000):
        payload = rng.choice(seeds)
        for _ in range(rng.randint(1, 2)):
            position = rng.choice(
                [0, len(payload), *rng.choices(range(len(payload)), k=8)]
            )
            payload = (
                payload[:position]
                + rng.choice(tokens)
                + payload[position + rng.randrange(2) :]
            )
        payloads.append(payload)
    return payloads


def test_decoder_matches_python_on_mutated_payloads(spark):
    for row in (
        decode(
            make_dataframe(spark, messages(make_mutated_payloads()), MESSAGES_SCHEMA)
        )
        .drop("document")
        .collect()
    ):
        actual = (
            (row.reason,)
            if row.reason
            else (row.location, row.temperature, row.humidity)
        )
        assert actual == decode_in_python(row.payload), row.payload


def test_fallback_parser_matches_python_on_mutated_payloads():
    for payload in make_mutated_payloads():
        expected = decode_in_python(payload)
        if expected == ("bad_json",):
            with pytest.raises(ValueError):
                parse_top_level_members(payload.decode())
        elif expected == ("not_object",):
            assert parse_top_level_members(payload.decode()) is None
        elif expected != ("bad_utf8",):
            members = parse_top_level_members(payload.decode())
            assert {
                json.loads(key): json.loads(value) for key, value in members
            } == json.loads(payload)


def make_payload_with_members(members: str, **overrides) -> bytes:
    return make_raw_payload(**overrides)[:-1] + f", {members}}}".encode()


def test_json_edge_cases_are_handled_consistently_across_jobs(spark, tmp_path):
    long_number = "30." + "0" * 1100
    nested_array = "[" * 5000 + "]" * 5000
    cases = [
        (make_payload_with_members(f'"{"k" * 60_000}": 1'), None),
        (make_payload_with_members(f'"deep": {nested_array}'), None),
        (make_payload_with_members(f'"serial": {"7" * 1100}'), None),
        (
            f'{{"location": "A", "temperature": {long_number}, "humidity": 70}}'.encode(),
            None,
        ),
        (
            f'{{"humidity": 70, "temperature": {long_number}, "location": "A"}}'.encode(),
            None,
        ),
        (make_payload_with_members(r'"\ud800": 1, "\\ud800": 2'), None),
        (make_payload_with_members(r'"\ud800": 1, "\uD800": 2'), "bad_json"),
        (make_payload_with_members(f'"deep": {nested_array}]'), "bad_json"),
        (
            make_payload_with_members(
                f'"deep": {nested_array.replace("[]", """[{"a": 1, "a": 2}]""")}'
            ),
            "bad_json",
        ),
        (
            f'{{"humidity": 70, "temperature": {"7" * 1100}, "location": "A"}}'.encode(),
            "bad_value",
        ),
        (nested_array.encode(), "not_object"),
    ]
    input_rows = messages(payload for payload, _ in cases)
    append_rows(tmp_path, "sensor_payloads", [message[1:] for message in input_rows])
    source = append_rows(tmp_path, "raw_messages", input_rows)
    reasons = dict(enumerate(reason for _, reason in cases))
    readings = (
        decode_readings(spark, source)
        .select("message_offset", *READING_FIELDS)
        .collect()
    )
    assert sorted(readings) == [
        (n, "A", 30.0, 70.0) for n in reasons if reasons[n] is None
    ]
    quarantined = (
        quarantine_messages(spark, source).select("message_offset", "reason").collect()
    )
    assert dict(quarantined) == {n: reason for n, reason in reasons.items() if reason}
    relayed = dict(
        stream_relay(spark, source).select("payload_id", "message").collect()
    )
    assert relayed == {
        n: cases[n][0].decode() for n in reasons if reasons[n] != "bad_json"
    }


def test_typical_messages_skip_python_fallback(spark, monkeypatch):
    def fail_on_fallback(text, _):
        return read_exactly(
            F.when(F.isnotnull(text), F.raise_error(text).cast("string"))
        )

    monkeypatch.setattr("swelter.functions.unusual_json.read_exactly", fail_on_fallback)
    decoded = decode(
        make_dataframe(
            spark, messages(payload for payload, _ in RAW_PAYLOADS), MESSAGES_SCHEMA
        )
    )
    assert [
        tuple(row) for row in decoded.select("payload", "reason").collect()
    ] == RAW_PAYLOADS


def test_overwriting_stale_keys_preserves_other_values_verbatim(spark):
    values = [
        "1e999",
        "1e-400",
        "1234567890" * 4 + "123",
        r'"\ud83c"',
        '{"time_id": [1.50]}',
    ]
    payload = make_payload_with_members(
        ", ".join(f'"v{n}": {value}' for n, value in enumerate(values)),
        warning_level=9,
        time_id=[],
    )
    published = (
        enrich_messages(make_dataframe(spark, messages([payload]), MESSAGES_SCHEMA))
        .first()
        .payload.decode()
    )
    members = {
        json.loads(key): value for key, value in parse_top_level_members(published)
    }
    assert [members[f"v{n}"] for n in range(len(values))] == values
    assert (members["warning_level"], members["time_id"]) == ("2", '"12:00:00"')


def test_enrichment_sets_derived_fields_and_preserves_others(spark):
    payloads = [payload for payload, reason in RAW_PAYLOADS if reason is None]
    payloads += [
        make_raw_payload(log="x" * 70_000),
        make_raw_payload()[:-1] + b', "huge": 1e999, "half": "\\ud83c"}',
    ]
    enriched = enrich_messages(
        make_dataframe(spark, messages(payloads), MESSAGES_SCHEMA)
    ).collect()
    for payload, row in zip(payloads, enriched, strict=True):
        original, published = json.loads(payload), json.loads(row.payload)
        derived = {
            key: published[key] for key in ("feels_like_temperature", "warning_level")
        }
        assert published == original | derived | {
            "time_id": "12:00:00",
            "date_id": "2025-10-19",
        }
        assert derived["warning_level"] in (None, 0, 1, 2, 3, 4, 5)
        assert decode_in_python(row.payload) == decode_in_python(payload)


def test_decodes_surrogate_pairs_and_escaped_backslashes(spark):
    codes = ["\U0001f321", "\\ud800", "\\\U0001f321\\", "퟿"]
    decoded = decode(
        make_dataframe(
            spark,
            messages(make_raw_payload(location=code) for code in codes),
            MESSAGES_SCHEMA,
        )
    )
    assert [row.location for row in decoded.select("location").collect()] == codes


def test_jobs_tolerate_lone_surrogates_in_keys(spark, tmp_path):
    surrogate_members = b', "\\ud800": 1, "\\ud801": {"\\ud800": 1, "\\ud801": 2}'
    payloads = [
        make_raw_payload()[:-1] + surrogate_members + b"}",
        make_raw_payload(time_id=1)[:-1] + surrogate_members + b"}",
    ]
    payloads.append(
        b'{"location": "A", "humidity": 1, "temperature": {"a": 1'
        + surrogate_members
        + b"}}"
    )
    source = append_rows(tmp_path, "raw_messages", messages(payloads))
    assert len(stream_enrich(spark, source).collect()) == 2
    assert {row.json_type for row in payload_key_census(spark, source).collect()} == {
        "string",
        "number",
        "object",
    }


def test_quarantine_preserves_original_bytes(spark, tmp_path):
    source = append_rows(
        tmp_path, "raw_messages", messages(payload for payload, _ in RAW_PAYLOADS)
    )
    quarantine_messages(spark, source, f"{tmp_path}/out")
    stored = (
        Table(spark, f"{tmp_path}/out", QUARANTINE_SCHEMA)
        .read()
        .orderBy("message_offset")
        .select("payload", "reason")
    )
    assert [tuple(row) for row in stored.collect()] == [
        case for case in RAW_PAYLOADS if case[1]
    ]


def test_strict_quarantine_raises_on_rejected_message(spark, tmp_path):
    source = append_rows(tmp_path, "raw_messages", messages([make_raw_payload()]))
    assert quarantine_messages(spark, source, strict=True).count() == 0
    append_rows(tmp_path, "raw_messages", messages([b"{bad"], first_offset=41))
    with pytest.raises(RejectedMessageError, match="message 41 .* bad_json"):
        quarantine_messages(spark, source, strict=True)


def test_encoded_readings_are_valid_single_line_json_with_three_keys(
    spark, awkward_warehouse, tmp_path
):
    rows = encode_readings(spark, awkward_warehouse, f"{tmp_path}/topic").collect()
    for row in rows:
        assert "\n" not in row.message and decode_in_python(row.message.encode()) != (
            "bad_json",
        )
        assert list(json.loads(row.message).items()) == [
            (key, row[key]) for key in READING_FIELDS
        ]
    offsets = (
        FolderTopic(f"{tmp_path}/topic")
        .read(spark)
        .select("topic_partition", "message_offset")
    )
    assert offsets.distinct().count() == len(rows)
    streamed = sink_json_stream(spark, awkward_warehouse).collect()
    assert sorted(row.message for row in streamed) == sorted(
        row.message for row in rows
    )
