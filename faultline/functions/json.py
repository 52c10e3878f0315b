"""JSON helpers over text columns, built on Spark's variant type.

Payload columns arrive as JSON text. They are parsed once into variants so that
a field's JSON type can be checked (the string ``"5"`` and the number ``5`` are
different values), then read back into plain Spark types before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON number types as schema_of_variant names them (decimals carry a precision).
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FLOAT_TYPES = ("FLOAT", "DOUBLE")

_END = "end of the json text"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole(text: Column | str) -> Column:
    """The JSON text as the first item of a list that ends with a mark; null when it can't be read.

    The parser stops after the first value, so anything that follows it keeps the mark from
    being the list's second item. Hold the result in a column of its own before taking
    :func:`whole_value`, so that the text is parsed once.
    """
    return F.try_parse_json(F.concat(F.lit("["), col_of(text), F.lit(f',"{_END}"]')))


def whole_value(v: Column | str) -> Column:
    """The value held by a :func:`whole` list; null when the text wasn't one JSON value."""
    return F.when(_complete(col_of(v)), F.variant_get(col_of(v), "$[0]", "variant"))


def _complete(v: Column) -> Column:
    return F.coalesce(F.try_variant_get(v, "$[1]", "string") == _END, F.lit(False))


def parse(text: Column | str) -> Column:
    """Variant of a JSON text; null when the text is null or not valid JSON."""
    return whole_value(whole(text))


def is_valid(text: Column | str) -> Column:
    """True when the text parses as JSON, false when it doesn't or is null."""
    return _complete(whole(text))


def looks_like_object(text: Column | str) -> Column:
    """True when the JSON text is an object (first token is ``{``)."""
    return col_of(text).rlike(r"^[ \t\n\r]*\{")


def looks_like_array(text: Column | str) -> Column:
    return col_of(text).rlike(r"^[ \t\n\r]*\[")


def is_object(text: Column | str) -> Column:
    """True when the text is a valid JSON object; false for other JSON; null for null text."""
    t = col_of(text)
    return F.when(t.isNull(), F.lit(None)).otherwise(looks_like_object(t) & is_valid(t))


def is_json_null(text: Column | str) -> Column:
    return F.is_variant_null(parse(text))


def _path(key: str) -> str:
    if key.replace("_", "").isalnum():
        return f"$.{key}"
    return "$['" + key.replace("'", "\\'") + "']"


def field(v: Column, key: str) -> Column:
    """The value under ``key`` of a variant object, as a variant (null if absent)."""
    return F.variant_get(v, _path(key), "variant")


def type_of(v: Column) -> Column:
    """JSON type name of a variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, OBJECT<..>, ARRAY<..>, VOID."""
    return F.schema_of_variant(v)


def is_string(v: Column) -> Column:
    return type_of(v) == "STRING"


def is_number(v: Column) -> Column:
    t = type_of(v)
    return t.isin(*_INTEGER_TYPES, *_FLOAT_TYPES) | t.startswith("DECIMAL")


def is_array(v: Column) -> Column:
    return type_of(v).startswith("ARRAY")


def string_field(v: Column, key: str) -> Column:
    """``v[key]`` when it is a JSON string, else null."""
    f = field(v, key)
    return F.when(is_string(f), F.variant_get(f, "$", "string"))


def number_field(v: Column, key: str, spark_type: str = "double") -> Column:
    """``v[key]`` when it is a JSON number, cast to ``spark_type``, else null."""
    f = field(v, key)
    return F.when(is_number(f), F.try_variant_get(f, "$", spark_type))


def integer_field(v: Column, key: str) -> Column:
    """``v[key]`` as a long when it is a JSON number (fractions truncated), else null."""
    return number_field(v, key, "bigint")


def with_key(text: str, key: str, value: Column) -> Column:
    """The JSON object in column ``text`` with ``key`` set to a variant value (added or replaced)."""
    members = F.try_variant_get(F.try_parse_json(text), "$", "map<string,variant>")
    kept = F.map_filter(F.coalesce(members, F.create_map().cast("map<string,variant>")), lambda k, v: k != key)
    return F.to_json(F.to_variant_object(F.map_concat(kept, F.create_map(F.lit(key), value))))
