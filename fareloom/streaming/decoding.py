"""Decode message text into typed columns. Malformed messages get a ``fault`` instead of failing the job."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from fareloom.functions.json_text import STRICT_JSON_OPTIONS, parse_json_object
from fareloom.functions.parsing import parse_as_type


@dataclass(frozen=True)
class JsonType:
    """Decoding rule for a JSON field: parse it as the SQL type ``read_as``, then convert it with ``value``.

    ``value`` and ``blank`` are SQL templates in which ``$`` is the placeholder for the parsed field. A field that is
    present but whose ``value`` is null is a type mismatch, unless the ``blank`` predicate is true.
    """

    read_as: str
    value: str = "$"
    blank: str = "false"


def json_string_as(data_type: str, empty_is_null: bool = False) -> JsonType:
    """Return a `JsonType` for a JSON string that must parse as the given SQL type."""
    return JsonType(
        "string",
        parse_as_type("$", data_type),
        "$ <=> ''" if empty_is_null else "false",
    )


# The bounds restrict timestamps to the years 1 through 9999.
_EPOCH_MILLIS_TO_TIMESTAMP_SQL = (
    "IF($ >= -62135596800000 AND $ < 253402300800000, timestamp_millis(floor($)), NULL)"
)
_UNWRAP_STRING_SQL = """CASE schema_of_variant($)
    WHEN 'STRING' THEN string($)
    WHEN 'ARRAY<STRING>' THEN array_join(CAST($ AS array<string>), ',', '')
END"""

INTEGER = JsonType("bigint")
NUMBER = JsonType("double")
STRING = JsonType("string")
STRING_OR_INTEGER = JsonType(
    "variant", "IF(schema_of_variant($) IN ('STRING', 'BIGINT'), string($), NULL)"
)
EPOCH_MILLIS = JsonType("bigint", _EPOCH_MILLIS_TO_TIMESTAMP_SQL)
FRACTIONAL_EPOCH_MILLIS = JsonType("double", _EPOCH_MILLIS_TO_TIMESTAMP_SQL)
TIMESTAMP = json_string_as("timestamp")
TIMESTAMP_OR_SINGLETON_ARRAY = JsonType(
    "variant", parse_as_type(_UNWRAP_STRING_SQL, "timestamp")
)


def _has_value_sql(name: str, json_type: JsonType) -> str:
    return f"({name.lower()} IS NOT NULL OR {json_type.blank.replace('$', f'_typed.{name}')})"


def _is_present_sql(expr: str, sql_type: str = "variant") -> str:
    return (
        f"({expr} IS NOT NULL AND NOT is_variant_null({expr}))"
        if sql_type == "variant"
        else f"isnotnull({expr})"
    )


def _build_fast_path_predicate(fields: Mapping[str, JsonType]) -> str:
    """Build SQL checking that a message has every field, ends at its first closing brace and quotes its strings."""
    conditions = [
        _is_present_sql(f"_typed.{name}", json_type.read_as)
        for name, json_type in fields.items()
    ]
    conditions.append("instr(msg_value, '}') = length(msg_value)")
    if string_fields_pattern := "|".join(
        name for name, json_type in fields.items() if json_type.read_as == "string"
    ):
        unquoted_value_pattern = rf':(?!\s*+")(?<="(?:{string_fields_pattern})":|\s:)'
        conditions.append(
            rf"NOT contains(msg_value, r'\u') AND NOT msg_value RLIKE r'{unquoted_value_pattern}'"
        )
    return " AND ".join(conditions)


def _build_first_error_sql(fields: Mapping[str, JsonType], required: bool) -> str:
    """Build SQL for a struct of a message's first ``fault`` and its ``bad_field``, both null if it is valid."""
    cases = ["WHEN NOT _plain AND _object IS NULL THEN array('not_json', NULL)"]
    for name, json_type in fields.items():
        is_present = f"(_plain OR {_is_present_sql(f'_object.{name}')})"
        has_wrong_type = f"NOT {_has_value_sql(name, json_type)}"
        if json_type.read_as == "string":
            has_wrong_type += f" OR schema_of_variant(_object.{name}) != 'STRING'"
        cases.append(
            f"WHEN {is_present} AND ({has_wrong_type}) THEN array('wrong_type', '{name}')"
        )
        if required:
            cases.append(f"WHEN NOT {is_present} THEN array('missing_field', '{name}')")
    # `transform` keeps the CASE out of the whole-stage codegen method, which the JVM only JIT-compiles if it is small.
    return f"transform(array(CASE {' '.join(cases)} END), first -> struct(first[0] fault, first[1] bad_field))[0]"


def decode_json(
    messages_df: DataFrame, fields: Mapping[str, JsonType], required: bool = False
) -> DataFrame:
    """Decode JSON into one lowercase column per field, plus ``fault`` and ``bad_field`` (null for valid messages).

    The fault is ``not_json`` unless msg_value is exactly one JSON object. Otherwise the first invalid field
    determines it: ``wrong_type``, or ``missing_field`` if the field is absent or null and ``required`` is set.
    Field names are case-sensitive and unknown fields are ignored. For duplicate keys, either value may be used.

    Nearly all messages take the fast path, a single ``from_json`` pass. That parser returns null for both missing
    and mistyped fields and accepts any value as a string, so ambiguous messages are reparsed as variants.
    """
    schema = ", ".join(
        f"{name} {json_type.read_as}" for name, json_type in fields.items()
    )
    value_exprs = [
        f"{json_type.value.replace('$', f'_typed.{name}')} AS {name.lower()}"
        for name, json_type in fields.items()
    ]
    return (
        messages_df.selectExpr(
            "*", f"from_json(msg_value, '{schema}', {STRICT_JSON_OPTIONS}) AS _typed"
        )
        .selectExpr("*", f"{_build_fast_path_predicate(fields)} AS _plain")
        .selectExpr(
            "*",
            *value_exprs,
            f"IF(_plain, NULL, {parse_json_object('msg_value', fields)}) AS _object",
        )
        .selectExpr("*", f"{_build_first_error_sql(fields, required)} AS _fault")
        .selectExpr(
            "*", f"struct({', '.join(map(str.lower, fields))}, _fault.*) AS _decoded"
        )
        # The generator blocks predicate pushdown. Without it, Spark would inline the whole parse into every filter.
        .selectExpr(*messages_df.columns, "inline(array(_decoded))")
    )


def require_fields(decoded_df: DataFrame, *field_names: str) -> DataFrame:
    """Flag otherwise valid messages as ``missing_field`` if any of the given fields is absent or null."""
    cases = " ".join(
        f"WHEN {name.lower()} IS NULL THEN '{name}'" for name in field_names
    )
    missing_field = F.expr(f"CASE WHEN fault IS NOT NULL THEN NULL {cases} END")
    fault = when(missing_field.isNotNull(), "missing_field").otherwise(col("fault"))
    return decoded_df.withColumns(
        {"fault": fault, "bad_field": coalesce(missing_field, "bad_field")}
    )


def filter_valid_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded messages that have no fault."""
    return decoded_df.where("fault IS NULL")


def decode_delimited(
    messages_df: DataFrame, layout: Mapping[str, str], separator: str = ", "
) -> DataFrame:
    """Parse a stream of delimited messages into typed columns by position. Missing or invalid fields become null."""
    if not messages_df.isStreaming:
        raise ValueError("delimited messages must come from a stream")
    value_exprs = [
        f"{parse_as_type(f'get(pieces, {index})', data_type)} AS {name}"
        for index, (name, data_type) in enumerate(layout.items())
    ]
    return messages_df.selectExpr(
        rf"split(msg_value, r'\Q{separator}\E') AS pieces"
    ).selectExpr(*value_exprs)
