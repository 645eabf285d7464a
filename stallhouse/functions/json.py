"""Strict JSON parsing that preserves the original formatting of numbers.

``from_json`` alone is not enough for raw ingestion. It ignores content after the first value,
cannot distinguish malformed JSON from a field type mismatch, and normalises ``12.50`` to ``12.5``
and ``1e2`` to ``100.0``. ``parse_top_level_fields`` therefore validates the syntax and extracts
flat fields, and ``parse_string_fields`` reads nested values and verbatim numbers where needed.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A field name that producers cannot predict. The body is wrapped in a field of this name and
# followed by a sentinel element; reaching the sentinel proves that the entire body was parsed.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"

_STRING_PATTERN = r'"[^"\\]*(?:\\.[^"\\]*)*+"'

# Matches up to and including the next string value, skipping field names.
_NEXT_STRING_VALUE_PATTERN = (
    rf'\G((?:[^"]+|{_STRING_PATTERN}(?=\s*:))*+){_STRING_PATTERN}'
)

# Matches up to and including the next number outside a string.
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"0-9-]+|{_STRING_PATTERN})*+)([-+.0-9eE]+)'

# Forms Spark may normalise a number to in a string field. Integers are unchanged, except -0.
_NORMALISED_NUMBER_PATTERN = r'\A(?:0|-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?|"-?Infinity")\z'


def _parse_strict(
    body: Column,
    schema: str,
    sentinel_json: str,
    get_sentinel: Callable[[Column], Column],
) -> Column:
    """Parse the body, returning null unless it is exactly one valid value matching ``schema``."""
    wrapped_json = F.concat(
        F.lit(f'{{"{_END_SENTINEL}":['), body, F.lit(f",{sentinel_json}]}}")
    )
    parsed = F.from_json(
        wrapped_json,
        f"{_END_SENTINEL} array<{schema}>, damaged string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "damaged"},
    )

    def extract_if_valid(result: Column) -> Column:
        reached_end = get_sentinel(F.get(result[_END_SENTINEL], 1)).isNotNull()
        return F.when(
            result["damaged"].isNull() & reached_end, F.get(result[_END_SENTINEL], 0)
        )

    # Bind the result to a lambda variable via a one-element array so the body is parsed only once.
    return F.transform(F.array(parsed), extract_if_valid)[0]


def parse_top_level_fields(body: Column, field_names: Sequence[str] = ()) -> Column:
    """Parse the named top-level fields into a struct; null unless the body is one JSON object."""
    fields = [f"`{name}`: string" for name in (_END_SENTINEL, *field_names)]
    schema = f"struct<{', '.join(fields)}>"
    return _parse_strict(
        body,
        schema,
        f'{{"{_END_SENTINEL}":1}}',
        lambda sentinel: sentinel[_END_SENTINEL],
    )


def is_array_of_objects(body: Column) -> Column:
    """Check whether the body is a single valid JSON array containing only objects. Never null."""
    parsed = _parse_strict(
        body,
        f"array<struct<{_END_SENTINEL}: string>>",
        f'[{{"{_END_SENTINEL}":1}}]',
        lambda sentinel: F.get(sentinel, 0)[_END_SENTINEL],
    )
    return F.coalesce(
        F.forall(parsed, lambda element: element.isNotNull()), F.lit(False)
    )


def parse_numeric_fields(body: Column, field_names: Sequence[str]) -> Column:
    """Parse fields of valid JSON into a struct of doubles; non-numbers, even "12", become null."""
    return F.from_json(
        body,
        ", ".join(f"`{name}` double" for name in field_names),
        _STRICT_JSON_OPTIONS,
    )


def may_be_normalised_number(text: Column) -> Column:
    """Check whether a ``parse_top_level_fields`` value could be a number that Spark normalised."""
    return text.rlike(_NORMALISED_NUMBER_PATTERN)


def parse_string_fields(body: Column, schema: str) -> Column:
    """Parse valid JSON with a schema whose leaf fields are strings, keeping numbers verbatim."""
    return F.from_json(F.regexp_replace(body, _NEXT_NUMBER_PATTERN, '$1"$2"'), schema)


def mask_string_values(body: Column) -> Column:
    """Replace each string value in valid JSON with "s" and strip leading whitespace."""
    return F.regexp_replace(
        F.regexp_replace(body, r"\A\s+", ""), _NEXT_STRING_VALUE_PATTERN, '$1"s"'
    )


def infer_json_type(value: Column) -> Column:
    """Infer the JSON type of a value read as a string from ``mask_string_values`` output."""
    type_by_prefix = {
        "s": "string",
        "t": "boolean",
        "f": "boolean",
        "[": "array",
        "{": "object",
    }
    type_cases = [
        F.when(value.startswith(prefix), json_type)
        for prefix, json_type in type_by_prefix.items()
    ]
    return F.coalesce(F.when(value.isNull(), "null"), *type_cases, F.lit("number"))
