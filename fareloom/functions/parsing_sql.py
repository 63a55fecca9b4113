"""The rules for reading CSV lines and JSON messages in DuckDB SQL, shared by the ``*_sql`` modules.

Those modules state in plain SQL what the job beside them returns. They expect the tables as views and the time zone
set to UTC, and serve only to cross-check the jobs.
"""

from collections.abc import Collection, Mapping

from fareloom.services import Service

_TYPE_PATTERNS = {
    "bigint": r"-?\d+",
    "timestamp": r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d",
    "string": "(?s).+",
}
_JSON_TYPES = {
    "integer": "'BIGINT', 'UBIGINT'",
    "number": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "string": "'VARCHAR'",
}


def try_cast_sql(text: str, kind: str) -> str:
    """The text as a value of a type, or null if it does not fit."""
    value = f"try_cast({text} AS {'timestamptz' if kind == 'timestamp' else kind})"
    in_range = {
        "double": f"isfinite({value})",
        "float": f"isfinite({value})",
        "timestamp": f"{text} >= '0001'",
    }
    shape = _TYPE_PATTERNS.get(kind, r"-?(\d+|\d+\.\d*|\.\d+)")
    return f"CASE WHEN regexp_full_match({text}, '{shape}') AND {in_range.get(kind, 'true')} THEN {value} END"


SPLIT_LINES_SQL = """
SELECT *, [
    nullif(CASE WHEN piece LIKE '"%"' THEN replace(piece[2:-2], '""', '"') ELSE piece END, '')
    FOR piece IN regexp_extract_all(',' || line_text, ',((?:"[^"]*"?|[^,])*)', 1)
] AS f
FROM trip_csv_lines WHERE line_text <> ''
"""


def parsed_lines_sql(
    service: Service,
    layout: Mapping[str, str] | None = None,
    as_written: Collection[str] = (),
) -> str:
    """A service's data lines with their typed fields, field_count and first_misfit."""
    fields = [
        (f"f[{place}]", name, kind)
        for place, (name, kind) in enumerate((layout or service.layout).items(), 1)
    ]
    values = ", ".join(
        f"{text if name in as_written else try_cast_sql(text, kind)} AS {name}"
        for text, name, kind in fields
    )
    misfits = " ".join(
        f"WHEN {text} NOTNULL AND {try_cast_sql(text, kind)} ISNULL THEN '{name}'"
        for text, name, kind in fields
    )
    return f"""
        SELECT * EXCLUDE (f), len(f) AS field_count, CASE {misfits} END AS first_misfit, {values}
        FROM ({SPLIT_LINES_SQL}) WHERE line_no <> 1 AND service = '{service.name}'"""


def valid_lines_sql(service: Service, as_written: Collection[str] = ()) -> str:
    """The data lines that a strict load accepts."""
    lines = parsed_lines_sql(service, as_written=as_written)
    return f"FROM ({lines}) WHERE field_count = {len(service.layout)} AND first_misfit ISNULL"


def json_objects_sql(messages: str) -> str:
    """Messages with ``doc``: the value if it is a JSON object, else null."""
    doc = "CASE WHEN json_valid(msg_value) THEN CASE json_type(msg_value) WHEN 'OBJECT' THEN msg_value::JSON END END"
    return f"SELECT *, {doc} AS doc FROM {messages}"


def has_type_sql(field: str, kind: str) -> str:
    """Whether a field of ``doc`` is an integer, a number, a string or a time."""
    if kind == "time":
        return f"({has_type_sql(field, 'string')} AND {try_cast_sql(field_text_sql(field), 'timestamp')} NOTNULL)"
    in_range = (
        f" AND try_cast({field_text_sql(field)} AS BIGINT) NOTNULL"
        if kind == "integer"
        else ""
    )
    return f"(json_type(doc, '$.{field}') IN ({_JSON_TYPES[kind]}){in_range})"


def field_text_sql(field: str) -> str:
    """A field of ``doc`` as text; null if it is absent or null."""
    return f"(doc->>'$.{field}')"


def valid_messages_sql(messages: str, **fields: str) -> str:
    """The messages that are JSON objects in which each field is absent, null or of its type."""
    checks = " AND ".join(
        f"({field_text_sql(field)} ISNULL OR {has_type_sql(field, kind)})"
        for field, kind in fields.items()
    )
    return f"FROM ({json_objects_sql(messages)}) WHERE doc NOTNULL AND {checks}"
