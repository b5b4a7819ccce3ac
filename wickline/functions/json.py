"""Schema-based JSON parsing. Field names are case-sensitive and undeclared fields are ignored."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline.schemas import BOOLEAN, STRING, struct_of

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct expression into columns, evaluating it once per row.

    After a plain ``select``, Catalyst inlines the expression into every downstream predicate, so a
    message is parsed once per predicate. These predicates are not pushed down through a generator.
    """
    return F.inline(F.array(struct))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.get(F.transform(F.array(value), lambda bound: func(bound)), 0)


def leading_object(text: Column, schema: StructType) -> Column:
    """Parse the JSON object at the start of ``text``, ignoring trailing content.

    On a type mismatch, numeric fields are null and string fields hold the value's JSON text.
    If there is no complete object, every field is null.
    """

    def validate(parsed: Column) -> Column:
        # The parser treats a syntax error inside a value as a type mismatch and keeps the preceding
        # fields, so the few records flagged as corrupt get a second, syntax-only check.
        is_well_formed = parsed["misfit"].isNull() | F.isnotnull(
            F.json_object_keys(text)
        )
        return F.when(is_well_formed, parsed.dropFields("misfit"))

    options = {"allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "misfit"}
    return bind_once(
        F.from_json(text, struct_of(schema, misfit=STRING), options), validate
    )


def whole_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` as exactly one JSON object, ignoring whitespace; otherwise return null.

    Field types are handled as in `leading_object`, except that doubles also accept the strings
    ``NaN`` and ``Infinity``, which is how JSON writers serialize those values.
    """
    return bind_once(
        _parse_wrapped(text, schema),
        lambda parsed: F.when(
            parsed["closed"] & _is_single_json_value(text), parsed["body"]
        ),
    )


def whole_object_with_lists(text: Column, schema: StructType) -> Column:
    """Like `whole_object`, for arrays of structs with string fields. Mistyped elements are null.

    The JSON parser discards the entire array at the first mistyped element, so those few messages
    are reparsed as a variant, which is slower but casts each element separately.
    """
    fallback = F.try_variant_get(
        F.try_parse_json(_wrap_in_array(text)), "$[0]", schema.simpleString()
    )

    def extract_body(parsed: Column) -> Column:
        body = F.when(parsed["misfit"].isNull(), parsed["body"]).otherwise(fallback)
        is_well_formed = F.coalesce(
            parsed["closed"], F.isnotnull(F.json_object_keys(_wrap_in_object(text)))
        )
        return F.when(is_well_formed & _is_single_json_value(text), body)

    return bind_once(_parse_wrapped(text, schema), extract_body)


def to_json_object(*columns: Column | str) -> Column:
    """Serialize columns to a JSON object, keeping nulls and using microsecond UTC timestamps."""
    return F.to_json(F.struct(*columns), _WRITE_OPTIONS)


def _wrap_in_array(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit("]"))


def _wrap_in_object(text: Column) -> Column:
    return F.concat(F.lit('{"body":'), text, F.lit(',"closed":true}'))


def _is_single_json_value(text: Column) -> Column:
    """Check that ``text`` parses as a single element when wrapped in an array.

    Combined with the object wrapper check, this allows only whitespace after the value.
    """
    return F.json_array_length(_wrap_in_array(text)) == 1


def _parse_wrapped(text: Column, schema: StructType) -> Column:
    """Parse ``text`` as a field of an outer object, where most trailing text is a syntax error."""
    outer_schema = struct_of(body=schema, closed=BOOLEAN, misfit=STRING)
    return F.from_json(
        _wrap_in_object(text), outer_schema, {"columnNameOfCorruptRecord": "misfit"}
    )
