"""Strict parsing of JSON payloads against an explicit schema.

``from_json`` is too permissive for landed documents: it ignores content after the first value and returns
partial results on a syntax error. The body is therefore wrapped in an envelope whose final sentinel field is
parsed only if the body is well-formed. Trailing content could be mistaken for extra envelope fields, so the
body must also parse as the only element of an array. No trailing content can pass both checks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    json_array_length,
    lit,
    transform,
    when,
)

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_document(body: Column) -> Column:
    """Check whether the body is a well-formed JSON object or array."""
    return (
        body.rlike(r"\A\s*[\[{]")
        & _is_single_json_value(body)
        & _parse_envelope(body, []).isNotNull()
    )


def json_records(
    body: Column, record_fields: str, path: Sequence[str | int] = ()
) -> Column:
    """Parse the array of records at ``path`` (field names and array indexes), or return null if there is none.

    Non-object elements keep their position as all-null records, and arrays along the path may contain any type
    at other indexes. Only these payloads incur the cost of the element-by-element fallback.
    """
    records = coalesce(
        _parse_json_array(body, f"struct<{record_fields}>", path),
        transform(
            _extract_json_elements(body, path),
            lambda element: from_json(element, record_fields),
        ),
    )
    return when(_is_single_json_value(body), records)


def _is_single_json_value(body: Column) -> Column:
    return json_array_length(concat(lit("["), body, lit("]"))).eqNullSafe(1)


def _extract_json_elements(body: Column, path: Sequence[str | int]) -> Column:
    """Return the elements at ``path`` as JSON strings, parsing only the indexed element of intermediate arrays."""
    for i, key in enumerate(path):
        if isinstance(key, int):
            return _extract_json_elements(
                get(_parse_json_array(body, "string", path[:i]), key), path[i + 1 :]
            )
    return _parse_json_array(body, "string", path)


def _parse_json_array(
    body: Column, element_type: str, path: Sequence[str | int]
) -> Column:
    document_type = f"array<{element_type}>"
    for key in reversed(path):
        document_type = (
            f"array<{document_type}>"
            if isinstance(key, int)
            else f"struct<{key} {document_type}>"
        )
    node = _parse_envelope(body, [f"document {document_type}"])["document"]
    for key in path:
        node = get(node, key) if isinstance(key, int) else node[key]
    return node


def _parse_envelope(body: Column, fields: list[str]) -> Column:
    envelope = concat(lit('[{"document":'), body, lit(',"document_ended":true}]'))
    schema = f"array<struct<{', '.join([*fields, 'document_ended boolean'])}>>"
    return get(
        F.filter(
            from_json(envelope, schema, _STANDARD_JSON),
            lambda parsed: parsed["document_ended"],
        ),
        0,
    )
