"""Fuzz tests that check thousands of corrupted JSON messages and CSV lines against pure-Python reference parsers."""

import json
import random
import re
from datetime import datetime

import pytest

from fareloom.sources.csv_lines import parse_lines_permissive, find_rejected_lines
from fareloom.sources.tables import create_dataframe
from fareloom.streaming import decoding

JSON_FRAGMENTS = [
    *'{}[]",:\\ \t\n.-+eE01xé',
    "null",
    "true",
    "NaN",
    '"x":1,',
    '"n"',
    "\\u006e",
    "9" * 19,
    "//",
    "",
]
CSV_FRAGMENTS = [*',,"" .-+:eT0139é\\#\t\x1f', '""', "9" * 19, ""]

FIELDS = {
    "n": decoding.INTEGER,
    "f": decoding.NUMBER,
    "s": decoding.STRING,
    "v": decoding.STRING_OR_INTEGER,
}
PYTHON_TYPES = {"n": (int,), "f": (int, float), "s": (str,), "v": (str, int)}
CSV_SCHEMA = {"id": "bigint", "time": "timestamp", "note": "string", "amount": "double"}


def make_corrupted_variants(
    text: str, fragments: list[str], count: int = 20_000
) -> list[str]:
    rng, variants = random.Random(7), set()
    for _ in range(count):
        variant = text
        for _ in range(rng.choice([1, 1, 2, 3])):
            start = rng.randrange(len(variant) + 1)
            variant = (
                variant[:start]
                + rng.choice(fragments)
                + variant[start + rng.choice([0, 0, 1, 1, 2, 4]) :]
            )
        variants.add(variant)
    return sorted(variants)


def fits_in_int64(number: int) -> bool:
    return -(2**63) <= number < 2**63


def refuse(constant: str):
    raise ValueError(constant)


def get_expected_decode_result(text: str, required: bool, direction: int) -> tuple:
    """Return the expected values or error. JSON leaves duplicate keys undefined: ``direction`` 1 keeps the last, -1 the first."""
    try:
        record = json.loads(
            text,
            parse_constant=refuse,
            object_pairs_hook=lambda pairs: dict(pairs[::direction]),
        )
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return "not_json", None
    for name, allowed_types in PYTHON_TYPES.items():
        value = record.get(name)
        if value is None:
            if required:
                return "missing_field", name
        elif type(value) not in allowed_types or (
            type(value) is int
            and float not in allowed_types
            and not fits_in_int64(value)
        ):
            return "wrong_type", name
    converters = {"n": int, "f": float, "s": str, "v": str}
    return tuple(
        None if record.get(name) is None else convert(record[name])
        for name, convert in converters.items()
    )


@pytest.mark.parametrize("required", [False, True])
def test_corrupted_json_decoding_matches_reference_parser(spark, required):
    messages = make_corrupted_variants(
        '{"n": 12, "f": 1.5, "s": "ab", "v": 7, "more": [1]}', JSON_FRAGMENTS
    )
    messages += [
        json.dumps({"n": 1, "f": 1, "s": "", "v": 1, name: None}) for name in FIELDS
    ]
    decoded_df = decoding.decode_json(
        create_dataframe(spark, zip(messages), "msg_value string").repartition(4),
        FIELDS,
        required,
    )
    actual = {
        row.msg_value: row[-2:] if row.fault else row[1:-2]
        for row in decoded_df.collect()
    }
    for message in messages:
        assert actual[message] in [
            get_expected_decode_result(message, required, direction)
            for direction in (1, -1)
        ], message


def split_line(line: str) -> list[str]:
    fields, in_quotes = [""], False
    for char in line:
        in_quotes ^= char == '"'
        if char == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += char
    return [
        field[1:-1].replace('""', '"') if re.fullmatch('".*"', field) else field
        for field in fields
    ]


def parse_field(text: str, data_type: str):
    patterns = {
        "bigint": r"-?\d+",
        "double": r"-?[\d.]+",
        "timestamp": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
        "string": ".+",
    }
    convert = {
        "bigint": int,
        "double": float,
        "timestamp": datetime.fromisoformat,
        "string": str,
    }[data_type]
    try:
        value = convert(text) if re.fullmatch(patterns[data_type], text) else None
    except ValueError:
        return None
    return None if type(value) is int and not fits_in_int64(value) else value


def test_corrupted_csv_parsing_matches_reference_parser(spark):
    lines = make_corrupted_variants("12,2020-02-29 23:59:59,ab,-1.50", CSV_FRAGMENTS)
    lines_df = create_dataframe(
        spark, zip(lines, lines), "original string, line_text string"
    ).repartition(4)
    parsed_values = {
        row["original"]: list(row.values())[1:]
        for row in parse_lines_permissive(lines_df, CSV_SCHEMA).toArrow().to_pylist()
    }
    rejections = {
        row.original: (row.reason, row.bad_column)
        for row in find_rejected_lines(lines_df, CSV_SCHEMA).collect()
    }
    for line in lines:
        fields = split_line(line)
        expected = [
            parse_field(field, data_type)
            for field, data_type in zip([*fields, "", "", ""], CSV_SCHEMA.values())
        ]
        record_id, timestamp, *rest = parsed_values[line]
        assert [
            record_id,
            timestamp and timestamp.replace(tzinfo=None),
            *rest,
        ] == expected, line
        if len(fields) != len(CSV_SCHEMA):
            assert rejections[line] == (
                (
                    "too_few_fields"
                    if len(fields) < len(CSV_SCHEMA)
                    else "too_many_fields"
                ),
                None,
            )
        else:
            invalid_columns = [
                name
                for name, field, value in zip(CSV_SCHEMA, fields, expected)
                if field and value is None
            ]
            assert rejections.get(line) == (
                ("bad_value", invalid_columns[0]) if invalid_columns else None
            ), line
