"""Strict JSON parsing."""

from collections.abc import Iterable

# Disable the non-standard syntax that Spark's JSON parser accepts by default.
STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '_broken')"


def parse_json_object(json_expr: str, keys: Iterable[str]) -> str:
    """Return SQL that extracts ``keys`` as a struct of variants, or null unless the input is exactly one JSON object.

    Spark stops parsing after the first JSON value and ignores trailing content. To detect it, the input is wrapped
    in an array and followed by a sentinel holding its hash, which is the second element only if nothing trails.
    """
    fields = ", ".join(f"{key}: variant" for key in keys)
    wrapped = f"""concat('{{"pair": [', {json_expr}, ', {{"_hash": ', xxhash64({json_expr}), '}}]}}')"""
    parsed = f"from_json({wrapped}, 'pair array<struct<{fields}, _hash: bigint>>, _broken string', {STRICT_JSON_OPTIONS})"
    is_valid = (
        f"read._broken IS NULL AND get(read.pair, 1)._hash = xxhash64({json_expr})"
    )
    return f"transform(array({parsed}), read -> IF({is_valid}, read.pair[0], NULL))[0]"
