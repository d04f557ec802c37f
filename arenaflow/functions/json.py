"""Exact JSON value conversions on top of Spark's VARIANT type.

A record is parsed once with ``try_parse_json``; fields are read with
``try_variant_get`` and converted by the type rules of the warehouse:

* integer columns take a JSON integer or a string holding a decimal integer;
* double columns take any JSON number or a numeric string;
* string columns take JSON strings unchanged (no trimming or case change);
* boolean columns take JSON booleans;
* anything else, and a missing field, becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A string holding a decimal integer, and a string holding a decimal number.
# ``\z`` anchors at the very end; ``$`` would also accept a trailing line break.
INTEGER_TEXT = r"^-?[0-9]+\z"
NUMBER_TEXT = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Bytes of text that never give a VARIANT above 128 MiB, which takes a few times the space of its text at most.
SURELY_READABLE = 16 << 20

_TEXT_OPTIONS = {"maxStringLen": str(2**31 - 1)}

_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def is_whole(text: Column | str) -> Column:
    """Whether the text is one JSON value and nothing else.

    Spark's parsers stop after the first value. Put into an array and into an
    object, text that goes on behind it gives several values or none.
    """
    one = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(one & F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull(), F.lit(False))


def parse(text: Column | str) -> Column:
    """Parse JSON text into a VARIANT; NULL for text that is not one JSON value."""
    return F.when(is_whole(text), F.try_parse_json(text))


def is_large(text: Column | str) -> Column:
    """Whether the text may exceed what a VARIANT holds."""
    return F.octet_length(text) >= SURELY_READABLE


def normal_text(text: Column) -> Column:
    """The text of one JSON value, in Spark's notation; a value too large for a VARIANT as it is. NULL for other text."""
    return F.when(is_whole(text), F.coalesce(F.to_json(F.try_parse_json(text)), F.when(is_large(text), text)))


def member(text: Column | str, name: str, kind: str = "variant") -> Column:
    """A member of a JSON object's text, read without its other members."""
    return F.from_json(text, f"`{name}` {kind}", _TEXT_OPTIONS)[name]


def member_text(text: Column | str, name: str) -> Column:
    """JSON text of a member of a JSON object's text. Arrays and objects may be larger than a VARIANT."""
    kinds = ("array<variant>", "map<string,variant>", "variant")
    return F.coalesce(*[F.to_json(member(text, name, k)) for k in kinds], member(text, name, "string"))


def object_text(before: Column, name: str, value: Column, after: Column) -> Column:
    """JSON text of an object: the fields of struct ``before``, ``name`` with the JSON text ``value``, the fields of ``after``."""
    head, tail = (F.to_json(part, {"ignoreNullFields": "false"}) for part in (before, after))
    return F.concat(
        F.substr(head, F.lit(1), F.length(head) - 1), F.lit(f',"{name}":'), F.coalesce(value, F.lit("null")), F.lit(","), F.substr(tail, F.lit(2))
    )


def _split(text: Column | str) -> Column:
    """Elements of an array's text. Where one is too large for a VARIANT, the others.

    The others are then read from their own texts, and strings among them as the JSON that they hold, if any.
    """
    def alone(item: Column) -> Column:
        string = F.when(~is_large(item), item.cast("variant"))
        return F.coalesce(F.when(item.isNull(), F.parse_json(F.lit("null"))), F.try_parse_json(item), string)

    one_by_one = F.filter(F.transform(F.from_json(text, "array<string>", _TEXT_OPTIONS), alone), lambda item: item.isNotNull())
    return F.coalesce(F.from_json(text, "array<variant>", _TEXT_OPTIONS), F.when(is_large(text), one_by_one))


def elements(text: Column | str) -> Column:
    """Elements of a JSON array's text as ``array<variant>``; NULL for any other text.

    The array is split while it is read, so Spark's limit of 128 MiB for a
    VARIANT holds for each element, not for the array. A larger element is
    left out.
    """
    return F.when(is_whole(text), _split(text))


def records(text: Column | str) -> Column:
    """A JSON array's elements, or a JSON object as the only one; none or NULL for any other text."""
    return F.when(is_whole(text), F.coalesce(_split(text), F.filter(F.array(F.try_parse_json(text)), is_object)))


def array_length(text: Column | str) -> Column:
    """Number of elements that :func:`elements` gives; NULL where it is NULL.

    Short texts are only scanned, since none of their elements can be too large.
    """
    return F.when(is_whole(text), _length(text))


def _length(text: Column | str) -> Column:
    return F.when(is_large(text), F.size(_split(text))).otherwise(F.json_array_length(text))


def record_count(text: Column | str) -> Column:
    """Number of records that :func:`records` gives; NULL where the text is neither an array nor an object.

    Texts may be long, so each is checked once and only parsed if it is not an array.
    """
    return F.when(is_whole(text), F.coalesce(_length(text), F.when(is_object(F.try_parse_json(text)), F.lit(1))))


def path(name: str) -> str:
    """JSON path of a top-level field, quoted so names like ``<id>`` work."""
    return '$["' + name.replace("\\", "\\\\").replace('"', '\\"') + '"]'


def field(value: Column, name: str) -> Column:
    """The field ``name`` of a JSON object as a VARIANT (SQL NULL when missing)."""
    return F.try_variant_get(value, path(name), "variant")


def kind(value: Column) -> Column:
    """Type name of a VARIANT: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID, OBJECT<..>, ARRAY<..>."""
    return F.schema_of_variant(value)


def is_object(value: Column) -> Column:
    """True when the VARIANT holds a JSON object (cheap: no schema walk)."""
    return F.coalesce(F.try_variant_get(value, "$", "struct<zz_object_probe:int>").isNotNull(), F.lit(False))


def as_array(value: Column) -> Column:
    """Elements of a JSON array as ``array<variant>``; NULL when not an array."""
    return F.try_variant_get(value, "$", "array<variant>")


def as_map(value: Column) -> Column:
    """Top-level fields of a JSON object as ``map<string,variant>``; NULL when not an object."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def is_json_null(value: Column) -> Column:
    return F.coalesce(F.is_variant_null(value), F.lit(False))


def _text(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def to_bigint(value: Column) -> Column:
    k = kind(value)
    return (
        F.when(k.isin(*_INTEGER_KINDS), F.try_variant_get(value, "$", "bigint"))
        .when((k == "STRING") & _text(value).rlike(INTEGER_TEXT), _text(value).try_cast("bigint"))
    )


def to_double(value: Column) -> Column:
    k = kind(value)
    numeric = k.isin(*_INTEGER_KINDS, "DOUBLE", "FLOAT") | k.startswith("DECIMAL")
    return (
        F.when(numeric, F.try_variant_get(value, "$", "double"))
        .when((k == "STRING") & _text(value).rlike(NUMBER_TEXT), _text(value).try_cast("double"))
    )


def to_string(value: Column) -> Column:
    return F.when(kind(value) == "STRING", _text(value))


def to_boolean(value: Column) -> Column:
    return F.when(kind(value) == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))


def to_json_text(value: Column) -> Column:
    """JSON text of the value; NULL when missing or JSON null."""
    return F.when(value.isNotNull() & ~is_json_null(value), F.to_json(value))


def to_bigint_array(value: Column) -> Column:
    """A JSON array as ``array<bigint>``, each element converted like an integer column."""
    return F.transform(as_array(value), to_bigint)


def with_field(record: Column, name: str, value: Column) -> Column:
    """JSON text of an object record with field ``name`` set to ``value`` (a BIGINT).

    Any existing field of that name is replaced; a NULL value is written as
    JSON null. Records that are not objects are returned unchanged.
    """
    fields = as_map(record)
    new_value = F.parse_json(F.coalesce(value.cast("string"), F.lit("null")))
    merged = F.map_concat(
        F.map_filter(fields, lambda k, _v: k != F.lit(name)),
        F.create_map(F.lit(name), new_value),
    )
    return F.when(is_object(record), F.to_json(merged)).otherwise(F.to_json(record))


CONVERTERS = {
    "bigint": to_bigint,
    "double": to_double,
    "string": to_string,
    "boolean": to_boolean,
    "json": to_json_text,
    "bigint_array": to_bigint_array,
}
