"""Strict JSON parsing that preserves the original representation of every value.

Spark's parser ignores anything after the first value, so it would accept `{"a": 1} junk`. The text
is therefore parsed inside an array that ends with a sentinel, a random token that producers cannot
predict. The sentinel is the second element only if the text was exactly one complete object.

Spark also rounds numbers through a double, and `7` is indistinguishable from `"7"` when read as a
string. Before parsing, numbers and booleans are therefore enclosed in a pair of sentinels, and
strings that could be mistaken for an array or object are prefixed with two. In this module, a
*value* is a string in this encoding; JSON null maps to SQL null.

The parser can skip a value of any depth, but cannot return one nested more than 1,000 levels deep.
Parsing only the declared fields may therefore succeed where parsing all fields fails.
"""

import secrets
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# By default the parser treats long strings and deep nesting as malformed.
UNLIMITED_SIZE_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNestingDepth", "maxNumLen"), str(2**31 - 1)
)

_STRICT_OPTIONS = UNLIMITED_SIZE_OPTIONS | {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_SENTINEL = f"~{secrets.token_hex(6)}"

# Possessive quantifiers keep matching linear in the length of the text.
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_SKIP_PATTERN = rf'(?:[^"\dtf-]++|"(?![\[{{\\]){_STRING_BODY_PATTERN}"|"{_STRING_BODY_PATTERN}"\s*+:)*+'
_VALUE_TO_WRAP_PATTERN = rf'\G({_SKIP_PATTERN})(?:({_NUMBER_PATTERN}|true|false)(?!\s*+:)|"({_STRING_BODY_PATTERN})")'


def decode_utf8(payload: Column) -> Column:
    """Decode bytes to a string, returning null if they are not valid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def _parse_with_sentinel(text: Column, object_type: str) -> Column:
    encoded = F.regexp_replace(
        text, _VALUE_TO_WRAP_PATTERN, f'$1"{_SENTINEL}$2{_SENTINEL}$3"'
    )
    with_sentinel = F.concat(
        F.lit("["), encoded, F.lit(f',{{"__seal":"{_SENTINEL}"}}]')
    )
    parsed = F.from_json(with_sentinel, f"array<{object_type}>", _STRICT_OPTIONS)
    # Binding the parsed pair to a lambda variable avoids parsing it twice.
    validated = F.filter(
        F.array(parsed), lambda pair: F.get(pair, 1)["__seal"] == _SENTINEL
    )
    return F.get(F.get(validated, 0), 0)


def parse_object(
    text: Column, field_names: Iterable[str], array_field: str | None = None
) -> Column:
    """Parse the named fields into a struct, or return null unless `text` is one valid JSON object.

    If given, `array_field` is parsed as an array of structs with the same named fields.
    """
    fields_ddl = ", ".join(f"{name} string" for name in (*field_names, "__seal"))
    array_ddl = f", {array_field} array<struct<{fields_ddl}>>" if array_field else ""
    return _parse_with_sentinel(text, f"struct<{fields_ddl}{array_ddl}>")


def structs_to_fields(structs: Column, field_names: Iterable[str]) -> Column:
    """Convert each struct in an array from `parse_object` to its named (key, value) fields."""

    def to_fields(parsed: Column) -> Column:
        entries = (
            F.struct(F.lit(name).alias("key"), parsed[name].alias("value"))
            for name in field_names
        )
        return F.when(parsed.isNotNull(), F.array(*entries))

    return F.transform(structs, to_fields)


def parse_fields(text: Column) -> Column:
    """Return an array of all (key, value) fields, or null unless `text` is one valid JSON object."""
    return F.map_entries(_parse_with_sentinel(text, "map<string,string>"))


def starts_like_object(text: Column) -> Column:
    """Check whether `text` starts with an opening brace, ignoring leading whitespace."""
    return text.rlike(r"\A[ \t\r\n]*+\{")


def wrap_as_object(text: Column, name: str) -> Column:
    """Wrap non-object text in a field `name`. The result is valid iff `text` is one JSON value."""
    # Repeating the text in an array rejects trailing content: no suffix is valid in both contexts.
    wrapped = F.concat(F.lit(f'{{"{name}":'), text, F.lit(',"":['), text, F.lit("]}"))
    return F.when(starts_like_object(text), text).otherwise(wrapped)


def parse_any(text: Column, name: str) -> Column:
    """Like `parse_fields`, but return a non-object JSON value as a single field `name`."""
    wrapped = F.concat(F.lit(f'{{"{name}":'), text, F.lit("}"))
    fields = parse_fields(F.when(starts_like_object(text), text).otherwise(wrapped))
    validated = F.filter(
        F.array(fields),
        lambda entries: starts_like_object(text) | (F.size(entries) == 1),
    )
    return F.get(validated, 0)


def parse_object_array(value: Column) -> Column:
    """Parse the fields of each object in an array. Other values yield null, or null elements."""
    objects = F.from_json(value, "array<map<string,string>>", _STRICT_OPTIONS)
    return F.when(value.startswith("["), F.transform(objects, F.map_entries))


def has_field(fields: Column, name: str) -> Column:
    """Check whether the field is present, even if its value is null."""
    return F.array_contains(fields["key"], name)


def get_field(fields: Column, name: Column | str) -> Column:
    """Return the field's value, using the last occurrence if the key is duplicated."""
    position_from_end = F.array_position(F.reverse(fields["key"]), name).cast("int")
    return F.get(fields, F.size(fields) - position_from_end)["value"]


def get_unknown_fields(fields: Column, known_names: Iterable[str]) -> Column:
    """Return the fields not in `known_names`, keeping the last value of each duplicate key."""
    return F.transform(
        F.array_except(fields["key"], F.lit(list(known_names))),
        lambda name: F.struct(
            name.alias("key"), get_field(fields, name).alias("value")
        ),
    )


def fields_to_text_map(fields: Column) -> Column:
    """Convert fields with unique keys to a map of decoded text, or null if there are no fields."""
    entries = F.transform(
        fields, lambda field: F.struct(field["key"], as_text(field["value"]))
    )
    return F.map_from_entries(
        F.get(F.filter(F.array(entries), lambda items: F.size(items) > 0), 0)
    )


def as_text(value: Column) -> Column:
    """Return the content of a string, or the compact JSON of any other value."""
    decoded = F.regexp_replace(
        value, rf'{_SENTINEL}{_SENTINEL}|"?{_SENTINEL}([\w.+-]++){_SENTINEL}"?', "$1"
    )
    return F.when(value.contains(_SENTINEL), decoded).otherwise(value)


def as_literal(value: Column) -> Column:
    """Return the original text of a number or boolean, or null for any other value."""
    is_literal = value.startswith(_SENTINEL) & ~value.startswith(_SENTINEL * 2)
    return F.when(is_literal, F.replace(value, F.lit(_SENTINEL)))


def as_number(value: Column) -> Column:
    """Convert a JSON number to the nearest double, returning null for any other value."""
    return as_literal(value).try_cast("double")


def json_type(value: Column) -> Column:
    """Return a value's JSON type: string, number, boolean, null, array or object."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(as_literal(value).isNull(), "string")
        .when(as_literal(value).isin("true", "false"), "boolean")
        .otherwise("number")
    )
