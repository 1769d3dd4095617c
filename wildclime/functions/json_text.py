"""JSON parsing that is strict at the document level and lenient at the element level.

A truncated document must parse to null, but a type mismatch in one element must not affect the
others. A document that does not match its declared schema is therefore split into per-element JSON
strings, which are parsed individually. Splitting uses variants, which distinguish arrays and
objects from strings containing JSON, and falls back to strings when variants reject duplicate keys.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Random member names prevent the input from spoofing the envelope.
_OPENED = secrets.token_hex(12)
_CLOSED = secrets.token_hex(12)


def parse_lenient(text: Column, schema: str) -> Column:
    """Parse a JSON value, setting missing or mistyped fields to null."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def parse_strict(text: Column, schema: str) -> Column:
    """Parse a JSON value, returning null unless the whole text is valid and matches the schema."""
    # from_json ignores trailing content after the first value. An envelope turns that into a parse
    # error, and input that closes the envelope early is detected because it changes the keys.
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"members":{{"{_OPENED}":['), text, F.lit(f'],"{_CLOSED}":[]}}}}')
        ),
        f"members map<string, array<{schema}>>, damaged string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "damaged"},
    )

    def unwrap_envelope(parsed: Column) -> Column:
        values = parsed["members"][_OPENED]
        keys_match = F.map_keys(parsed["members"]) == F.lit([_OPENED, _CLOSED])
        return F.when(
            keys_match & parsed["damaged"].isNull() & (F.size(values) == 1), values[0]
        )

    return F.transform(F.array(envelope), unwrap_envelope)[0]


def has_quotes_in_strings(text: Column) -> Column:
    """Check for escaped quotes, which may indicate a JSON object embedded in a string."""
    return text.contains(r"\"") | text.contains(r"\u0022")


def remove_quotes_in_strings(text: Column) -> Column:
    """Replace escaped quotes and backslashes with underscores, preserving the JSON structure."""
    return F.regexp_replace(text, r'\\(?:\\|"|u0022)', "_")


def mask_string_elements(elements: Column, unquoted: Column) -> Column:
    """Null out array elements that are strings containing embedded JSON.

    ``unquoted`` holds the same elements, parsed from the output of `remove_quotes_in_strings`.
    """
    return F.zip_with(
        elements,
        unquoted,
        lambda raw, clean: F.when(raw.contains('"') == clean.contains('"'), raw),
    )


def array_elements(text: Column, schema: str) -> Column:
    """Parse each array element leniently. Return null if the text is not a valid JSON array."""
    variant_json = F.transform(
        parse_strict(text, "array<variant>"), lambda value: F.to_json(value)
    )
    json_strings = F.coalesce(variant_json, parse_strict(text, "array<string>"))
    fallback = F.transform(json_strings, lambda element: parse_lenient(element, schema))
    return F.coalesce(parse_strict(text, f"array<{schema}>"), fallback)


def object_members(text: Column, schema: str) -> Column:
    """Parse a JSON object into ``(key, value)`` entries, as leniently as `array_elements`.

    Source order and duplicate keys are preserved.
    """
    variants = parse_strict(text, "map<string,variant>")
    variant_json = F.transform_values(variants, lambda _, value: F.to_json(value))
    json_strings = F.coalesce(variant_json, parse_strict(text, "map<string,string>"))
    fallback = F.transform_values(
        json_strings, lambda _, value: parse_lenient(value, schema)
    )
    return F.map_entries(
        F.coalesce(parse_strict(text, f"map<string,{schema}>"), fallback)
    )
