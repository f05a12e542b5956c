"""Decoding of raw message tables (one JSON text per row) into typed columns.

A value that is not one complete JSON object gives an all-NULL row, and a field whose JSON type
does not fit its column is NULL on its own. Text columns and the entries of string maps take any
JSON value: numbers as they are written, nested objects as JSON text. `from_json` runs in the JVM
and reads only the fields that the caller names; without names it reads them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas

#: Only what the JSON standard allows.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

#: How a number with a fraction or an exponent reads once it went through a double.
PRINTED_DOUBLE = r"^-?[0-9]+\.[0-9]"
#: A number with a fraction or an exponent, between the quoted parts of a JSON text.
FRACTION = r"-?[0-9]+(?:\.[0-9]+)?[eE][-+]?[0-9]+|-?[0-9]+\.[0-9]+"


def _only_object(value: Column) -> Column:
    """The text as the only element of a JSON array.

    Wrapped like this, text after the object is a syntax error or a second element.
    """
    return F.concat(F.lit("["), value, F.lit("]"))


def parse_object(df: DataFrame, value: Column, schema: T.StructType | str, name: str) -> DataFrame:
    """Add `name`: the text parsed against `schema`; NULL unless it is one complete JSON object.

    The object comes out of a generator, which filters on its fields can't pass. Otherwise a join on
    two of them would parse every text dozens of times, once for each mention of the object.
    """
    kind = schema.simpleString() if isinstance(schema, T.StructType) else f"struct<{schema}>"
    found = F.from_json(_only_object(value), f"array<{kind}>", STRICT)
    only = F.when(F.size(name) == 1, F.get(name, F.lit(0)))
    return df.withColumn(name, found).withColumn(name, F.explode(F.array(only)))


def whole_objects(value: Column) -> Column:
    """The text where it is one complete JSON object, else NULL."""
    found = F.from_json(_only_object(value), "array<struct<_:int>>", STRICT)
    return F.when(F.aggregate(found, F.lit(0), lambda n, x: n + F.when(x.isNull(), 2).otherwise(1)) == 1, value)


def quote_fractions(value: Column) -> Column:
    """The JSON text with every number that has a fraction or an exponent turned into a string."""
    # Without escaped quotes, every second part between quotes is text and stays as it is.
    plain = F.regexp_replace(F.regexp_replace(value, r"\\\\", r"\\u005c"), r'\\"', r"\\u0022")
    parts = F.transform(F.split(plain, '"', -1), lambda part, i: F.when(
        i % 2 == 0, F.regexp_replace(part, FRACTION, '"$0"')).otherwise(part))
    return F.array_join(parts, '"')


def _holds_fraction(kind: T.DataType, read: Column) -> Column:
    """Whether a text, or one inside a map or array, may be a number that was printed anew."""
    if isinstance(kind, T.StringType):
        return read.rlike(PRINTED_DOUBLE)
    if isinstance(kind, T.MapType):
        return F.exists(F.map_values(read), lambda x: _holds_fraction(kind.valueType, x))
    if isinstance(kind, T.ArrayType):
        return F.exists(read, lambda x: _holds_fraction(kind.elementType, x))
    return _any(_holds_fraction(f.dataType, read[f.name]) for f in kind.fields)


def _any(tests: Iterable[Column]) -> Column:
    """True if a test is true; tests that are NULL count as false."""
    return reduce(Column.__or__, (F.coalesce(t, F.lit(False)) for t in tests))


def _as_written(kind: T.DataType, read: str, quoted: str, depth: int = 0) -> str:
    """SQL for `read` with the numbers inside text values taken from `quoted`, where they are strings."""
    a, b = f"a{depth}", f"b{depth}"
    if isinstance(kind, T.StringType):
        return f"if(left({read}, 1) in ('[', '{{'), {read}, {quoted})"
    if isinstance(kind, T.MapType):
        return f"map_zip_with({read}, {quoted}, (k, {a}, {b}) -> {_as_written(kind.valueType, a, b, depth + 1)})"
    if isinstance(kind, T.ArrayType):
        return f"zip_with({read}, {quoted}, ({a}, {b}) -> {_as_written(kind.elementType, a, b, depth + 1)})"
    if isinstance(kind, T.StructType):
        parts = [f"'{f.name}', {_as_written(f.dataType, f'{read}.{f.name}', f'{quoted}.{f.name}', depth)}" for f in kind.fields]
        return f"if({read} is null, null, named_struct({', '.join(parts)}))"
    return read


def _holds_fraction(kind: T.DataType, read: str, depth: int = 0) -> str:
    """SQL for whether a text, or one inside a map or array, may be a number that was printed anew."""
    x = f"x{depth}"
    if isinstance(kind, T.StringType):
        return f"coalesce({read} rlike r'{PRINTED_DOUBLE}', false)"
    if isinstance(kind, T.MapType):
        return _holds_fraction(T.ArrayType(kind.valueType), f"map_values({read})", depth)
    if isinstance(kind, T.ArrayType):
        return f"coalesce(exists({read}, {x} -> {_holds_fraction(kind.elementType, x, depth + 1)}), false)"
    return "(" + " or ".join(_holds_fraction(f.dataType, f"{read}.{f.name}", depth) for f in kind.fields) + ")"


def parse(raw: DataFrame, schema: T.StructType, keep: list[str] | None = None,
          fields: list[str] | None = None) -> DataFrame:
    """Parse the `value` column against `schema`, or only its `fields`; `keep` lists raw columns
    to carry along."""
    if fields is not None:
        schema = T.StructType([f for f in schema.fields if f.name in fields])
    carried = [F.col(c) for c in (keep or [])]
    if not schema.fields:
        return raw.select(*carried)
    texts = T.StructType([f for f in schema.fields if isinstance(f.dataType, (T.StringType, T.MapType, T.ArrayType))])
    parsed = parse_object(raw.select(*carried, F.col("value").alias("_text")), F.col("_text"), schema, "_read")
    if not texts.fields:
        return parsed.select(*carried, "_read.*")
    # Few messages hold such numbers; only those are parsed a second time.
    odd = F.when(F.expr(_holds_fraction(texts, "_read")), quote_fractions(F.col("_text")))
    parsed = parse_object(parsed, odd, texts, "_quoted")
    exact = [f"if(_quoted is null, _read.{f.name}, {_as_written(f.dataType, f'_read.{f.name}', f'_quoted.{f.name}')}) as {f.name}"
             if f in texts.fields else f"_read.{f.name}" for f in schema.fields]
    return parsed.selectExpr(*(keep or []), *exact)


def decode_products(raw: DataFrame, keep: list[str] | None = None,
                    fields: list[str] | None = None) -> DataFrame:
    """Product messages to 20 typed columns, nested sellers, breadcrumbs and specs included."""
    return parse(raw, schemas.PRODUCT_MESSAGE, keep, fields)


def decode_reviews(raw: DataFrame, keep: list[str] | None = None,
                   fields: list[str] | None = None) -> DataFrame:
    """Review messages to 10 typed columns; created_by, seller and timeline stay maps."""
    return parse(raw, schemas.REVIEW_MESSAGE, keep, fields)


def decode_shops(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Shop messages to 12 flat typed columns; a failed fetch ('0') is an all-NULL row."""
    return parse(raw, schemas.SHOP_MESSAGE, keep)
