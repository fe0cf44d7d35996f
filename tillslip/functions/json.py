"""Column helpers for reading fields out of a parsed export document.

Documents are parsed once into Spark's ``VARIANT`` type.  Unlike a struct
schema, a variant keeps three things the cleaning rules depend on: whether a
key is absent or explicitly ``null``, the JSON type of each value (a number may
arrive as a JSON number or as a string), and unknown keys.  Every helper here
is a built-in expression, so it stays inside whole-stage code generation.

Conventions: ``field(v, path)`` returns a variant, SQL NULL when the key is
absent and a variant ``null`` when it is present with ``null``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text of a plain decimal number between white space: optional sign, digits with an
# optional fraction, or a bare fraction.  No exponent, no NaN or infinity.
PLAIN_DECIMAL = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\z"

NUMBER_TYPE = "decimal(38,10)"

# JSON kinds by the first two letters of a variant's type name (STRING, BIGINT, OBJECT<...>).
_KINDS = {"ST": "string", "BI": "number", "DE": "number", "DO": "number", "FL": "number",
          "VO": "null", "OB": "object", "AR": "array", "BO": "boolean"}


def _kind_map() -> Column:
    return F.create_map(*[F.lit(x) for pair in _KINDS.items() for x in pair])


def field(v: Column | str, path: str) -> Column:
    """The value at ``path`` as a variant; NULL when the path is absent."""
    return F.try_variant_get(v, path, "variant")


def json_kind(x: Column) -> Column:
    """JSON type name of a variant value.

    One of 'string', 'number', 'boolean', 'object', 'array', 'null' (an explicit
    JSON null); SQL NULL when the value is absent.  The variant's type name is
    looked up in a constant map, so the expression stays small after codegen: Java runs
    methods of more than 8,000 bytes uncompiled, many times slower.
    """
    return F.element_at(_kind_map(), F.left(F.schema_of_variant(x), F.lit(2)))


def with_fields(df: DataFrame, source: str, paths: Mapping[str, str]) -> DataFrame:
    """Extract each path of the variant column ``source`` once, then its kind once.

    Adds ``_f_<name>`` (the value as a variant) and ``_k_<name>`` (its JSON kind)
    for every entry of ``paths``.  Staging the extraction keeps each projection
    small, so whole-stage code generation stays within its method-size limits
    and every path is looked up a single time per row.
    """
    staged = df.select("*", *[field(F.col(source), p).alias(f"_f_{n}") for n, p in paths.items()])
    return staged.select("*", *[json_kind(F.col(f"_f_{n}")).alias(f"_k_{n}") for n in paths])


def fv(name: str) -> Column:
    """The staged variant value of a field added by ``with_fields``."""
    return F.col(f"_f_{name}")


def fk(name: str) -> Column:
    """The staged JSON kind of a field added by ``with_fields``."""
    return F.col(f"_k_{name}")


def is_json_null(x: Column) -> Column:
    """True when the key exists with an explicit JSON ``null``."""
    return F.coalesce(F.is_variant_null(x), F.lit(False))


def string_value(x: Column, kind: Column | None = None) -> Column:
    """The string when the value is a JSON string, else NULL."""
    kind = json_kind(x) if kind is None else kind
    return F.when(kind == "string", F.try_variant_get(x, "$", "string"))


def text_value(x: Column, kind: Column | None = None) -> Column:
    """The value as text: strings unchanged, numbers and booleans as written,
    NULL for absent, ``null``, objects and arrays."""
    kind = json_kind(x) if kind is None else kind
    return F.when(kind.isin("string", "number", "boolean"),
                  F.try_variant_get(x, "$", "string"))


def boolean_value(x: Column, kind: Column | None = None) -> Column:
    """The boolean when the value is a JSON boolean, else NULL."""
    kind = json_kind(x) if kind is None else kind
    return F.when(kind == "boolean", F.try_variant_get(x, "$", "boolean"))


def number_value(x: Column, kind: Column | None = None,
                 data_type: str = NUMBER_TYPE) -> Column:
    """A JSON number, or a string whose trimmed text is a plain decimal number.

    Anything else -- '', 'n/a', null, absent, objects -- gives NULL, as does a
    value that does not fit ``data_type``.
    """
    kind = json_kind(x) if kind is None else kind
    plain = F.regexp_extract(F.try_variant_get(x, "$", "string"), PLAIN_DECIMAL, 1)
    return (F.when(kind == "number", F.try_variant_get(x, "$", data_type))
            .when(kind == "string", plain.try_cast(data_type)))


def epoch_millis_value(millis: Column, kind: Column | None = None) -> Column:
    """A ``$date`` value (epoch milliseconds) to a UTC timestamp.

    NULL unless the value is a JSON number.
    """
    kind = json_kind(millis) if kind is None else kind
    return F.when(kind == "number",
                  F.timestamp_millis(F.try_variant_get(millis, "$", "bigint")))


def epoch_millis_time(date_object: Column) -> Column:
    """``{"$date": <epoch ms>}`` to a UTC timestamp with milliseconds.

    Absent, ``null``, ``{}`` or a ``$date`` that is not a JSON number give NULL.
    """
    return epoch_millis_value(field(date_object, "$.$date"))


def string_or_default(x: Column, default: str, kind: Column | None = None) -> Column:
    """Absent key gives ``default``; otherwise the string (``null`` stays NULL)."""
    return F.when(x.isNull(), F.lit(default)).otherwise(string_value(x, kind))
