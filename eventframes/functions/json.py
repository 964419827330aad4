"""JSON payloads: lenient decoding, strict parsing and encoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options for reading message JSON: standard JSON, except that bare NaN and
# Infinity tokens count as numbers (Spark's default) and that single quotes
# are refused.
LENIENT_OPTIONS = {"allowSingleQuotes": "false"}

# Text appended inside the array that wraps a document for strict parsing.
# A parser that stops after the first complete value would otherwise accept
# trailing text; with the wrapper, trailing text makes the array invalid or
# moves the sentinel.
_SENTINEL = "\u0000eof"
_SENTINEL_JSON = ',"\\u0000eof"]'

# Field of the object that ends such an array in lenient parsing.
_END = "\u0000end"
_END_JSON = ',{"\\u0000end":1}]'

# Number text as a JSON number or a numeric string may carry it.
NUMBER_TEXT = r"^-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z|^(?:NaN|-?Infinity)\z"
INTEGER_TEXT = r"^-?[0-9]+\z"


# A number as JSON allows it, or a token for one that is not finite.
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|NaN|-?Infinity"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def single_object(df: DataFrame, text, schema: T.StructType, out: str) -> DataFrame:
    """Add struct ``out``: ``text`` parsed as exactly one JSON object.

    It is null when the text is null, empty, not JSON, has text after the
    object, or holds anything but a single object.  Fields are matched by
    exact name, the last repeated name wins, missing fields and fields that
    do not fit their type are null.

    The object is parsed as the first element of an array that ends in a
    marker, in a projection of its own, so the text is parsed once and text
    after the object leaves the marker out of place."""
    arr = f"_arr_{out}"
    keep = [F.col(f"`{c}`") for c in df.columns]
    element = T.StructType([*schema.fields, T.StructField(_END, T.IntegerType())])
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    wrapped = F.concat(F.lit("["), quoted_numbers(text, texts) if texts else _col(text), F.lit(_END_JSON))
    parsed = df.select(*keep, F.from_json(wrapped, T.ArrayType(element), LENIENT_OPTIONS).alias(arr))
    whole = (F.size(arr) == 2) & F.get(arr, F.lit(1))[_END].isNotNull()
    first = F.get(arr, F.lit(0))
    fields = F.struct(*[first[f.name].alias(f.name) for f in schema.fields])
    return parsed.select(*keep, F.when(whole & first.isNotNull(), fields).alias(out))


def quoted_numbers(text, names: list[str]) -> Column:
    """JSON text in which the numbers of the named fields are strings, so that
    reading them as text gives each number as it was written."""
    named = "|".join(names)
    return F.regexp_replace(_col(text), rf'("(?:{named})"\s*:\s*)({_JSON_NUMBER})(?=\s*[,}}])', '$1"$2"')


def same_case_names(text, names: list[str]) -> Column:
    """JSON text in which the named fields are spelled as given, whatever the
    case of their ASCII letters was."""
    text = _col(text)
    for name in names:
        text = F.regexp_replace(text, rf'(?i)"{name}"(?=\s*:)', f'"{name}"')
    return text


def decode_json(df: DataFrame, text, schema: T.StructType, out: str) -> DataFrame:
    """Add struct ``out``: a JSON object read against a declared reader schema.

    String fields receive a field's text whatever its JSON type: a number
    gives its literal, true and false their words.  Bad text gives null
    fields; nothing fails the job.  The text is parsed once, in a projection
    of its own, before the fields are read."""
    tmp = f"_jd_{out}"
    keep = [F.col(f"`{c}`") for c in df.columns]
    parsed = single_object(df, text, schema, tmp)
    return parsed.select(*keep, F.struct(*[F.col(tmp)[f.name].alias(f.name) for f in schema.fields]).alias(out))


def text_to_int(c: Column) -> Column:
    """An integer literal within int range, else null."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def whole_number(c: Column) -> Column:
    """A variant that holds an integer number as long, else null; text and
    numbers with a fraction don't count."""
    return F.when(F.schema_of_variant(c) == "BIGINT", F.try_variant_get(c, "$", "bigint"))


def text_to_double(c: Column) -> Column:
    """A number or numeric text as double, else null."""
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast("double"))


def strict_json(text) -> Column:
    """Parse ``text`` wrapped as ``[text,<sentinel>]`` into a variant; use
    :func:`strict_json_value` on the result to get the value itself.

    Null for anything that is not standard JSON: a byte-order mark, NaN or
    Infinity tokens, repeated names in one object, single quotes, trailing
    text, an empty or null text.  Surrounding white space is allowed."""
    return F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(_SENTINEL_JSON)))


def strict_json_value(w_col: str) -> Column:
    """From a wrapped strict parse (see :func:`strict_json`), the value itself
    when the sentinel sits right after it, else null."""
    return F.expr(
        f"CASE WHEN try_variant_get({w_col}, '$[1]', 'string') = '{_SENTINEL}' "
        f"AND try_variant_get({w_col}, '$[2]', 'string') IS NULL "
        f"AND variant_get({w_col}, '$[2]') IS NULL "
        f"THEN variant_get({w_col}, '$[0]') END"
    )


def encode_json(record: Column) -> Column:
    """One JSON object per record as UTF-8 bytes.  Null fields are left out;
    NaN and infinities are written as NaN, Infinity and -Infinity."""
    return F.to_json(record).cast("binary")
