"""Message codecs for an event type: typed decoding and framed encoding.

Decoding never fails a job: a payload that cannot be read gives null fields,
so rows out always equal rows in.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventframes.functions import avro as avro_fn
from eventframes.functions.frames import add_frame, frame_schema_id, payload_text, strip_frame
from eventframes.functions.json import decode_json, encode_json, single_object, text_to_double, text_to_int, whole_number
from eventframes.functions.keys import random_key, stable_key
from eventframes.functions.time import event_time, stamp
from eventframes.model import AvroField, EventType

_counter = itertools.count()
FORMATS = ("json", "avro")


def check_format(fmt: str) -> str:
    """Refuse anything but ``json`` or ``avro`` before any work starts."""
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, not {fmt!r}")
    return fmt


def avro_field_fits(f: AvroField, c: Column) -> Column:
    """True when a non-null value can be written as the field's Avro type."""
    return avro_fn.field_fits(f, c)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pack_record(df: DataFrame, event_type: EventType, out: str = "record") -> DataFrame:
    """Gather the event type's declared fields, in schema order, into one
    struct column ``out``."""
    return df.withColumn(out, F.struct(*[F.col(n) for n in event_type.field_names]))


def with_stamp(df: DataFrame, field: str = "event_timestamp", clock: str | None = None) -> DataFrame:
    """Stamp rows with their creation time in whole epoch milliseconds: the
    query's current time (one value per batch), or the ``clock`` column."""
    return df.withColumn(field, stamp(clock))


def with_key(df: DataFrame, from_cols: list[str] | None = None, out: str = "key_text") -> DataFrame:
    """Give each row a UUID-shaped key: fresh per row, or derived from
    ``from_cols`` so that a resent record keeps its key."""
    return df.withColumn(out, stable_key(*from_cols) if from_cols else random_key())


def native_avro_available(spark) -> bool:
    """Whether Spark's own Avro functions can run in this session (they need
    the spark-avro package on the classpath).  Checked by analyzing a tiny
    plan, since importing the Python functions succeeds either way."""
    try:
        from pyspark.sql.avro.functions import from_avro

        spark.range(1).select(from_avro(F.lit(b"").cast("binary"), '{"type": "string"}')).schema
        return True
    except Exception:
        return False


# ------------------------------------------------------------------ JSON


def json_reader_schema(event_type: EventType) -> T.StructType:
    """What the JSON parser reads for each field before typing it: text for
    ids, names and readings (so numbers, numeric strings and NaN tokens can
    all be judged), and the value with its type for whole numbers such as the event
    time, so that the last of repeated fields is judged."""
    fields = []
    for f in event_type.schema.fields:
        t = T.VariantType() if isinstance(f.dataType, (T.TimestampType, T.LongType)) else T.StringType()
        fields.append(T.StructField(f.name, t, True))
    return T.StructType(fields)


def json_text_fields(df: DataFrame, text, schema: T.StructType, out: str) -> DataFrame:
    """Add struct ``out``: a JSON object read under a text reader schema."""
    return decode_json(df, text, schema, out)


def json_fields_typed(obj: Column, event_type: EventType) -> Column:
    """Type the fields of a parsed JSON object (see :func:`json_reader_schema`).

    int: an integer literal (number or string) within range; string: the
    field's text; double: a number or numeric string, NaN and infinities
    included; timestamp: an integer number of epoch milliseconds, as UTC."""
    out = []
    for f in event_type.schema.fields:
        raw = obj[f.name]
        dt = f.dataType
        if isinstance(dt, T.IntegerType):
            c = text_to_int(raw)
        elif isinstance(dt, T.DoubleType):
            c = text_to_double(raw)
        elif isinstance(dt, T.TimestampType):
            c = event_time(whole_number(raw))
        elif isinstance(dt, T.LongType):
            c = whole_number(raw)
        else:
            c = raw
        out.append(c.alias(f.name))
    return F.struct(*out)


def json_typed(df: DataFrame, text, event_type: EventType, out: str) -> DataFrame:
    """Add struct ``out``: a JSON payload as a typed record of ``event_type``.

    The text is parsed once into its own column and typed in a second
    projection that only reads fields of it, so the parser runs once per
    row however often the typing rules look at a field."""
    tmp = f"_jt{next(_counter)}"
    keep = [F.col(f"`{c}`") for c in df.columns]
    parsed = single_object(df, text, json_reader_schema(event_type), tmp)
    return parsed.select(*keep, json_fields_typed(F.col(tmp), event_type).alias(out))


def encode_json_value(record_cols: list[Column], schema_id: int) -> Column:
    """A framed JSON message value from the record's columns."""
    return add_frame(encode_json(F.struct(*record_cols)), schema_id)


# ------------------------------------------------------------------ Avro


def avro_typed(df: DataFrame, payload, event_type: EventType, out: str) -> DataFrame:
    """Add struct ``out``: a bare Avro record of the event type's value schema
    decoded and typed (float widened exactly to double, epoch milliseconds of
    the time field as a UTC timestamp)."""
    tmp = f"_av{next(_counter)}"
    decoded = avro_fn.decode_avro(df, _col(payload), event_type.avro_value_schema, tmp)
    out_fields = []
    for f in event_type.schema.fields:
        c = F.col(f"{tmp}.{f.name}")
        if isinstance(f.dataType, T.TimestampType):
            c = event_time(c)
        out_fields.append(c.cast(f.dataType).alias(f.name))
    keep = [F.col(f"`{c}`") for c in df.columns]
    return decoded.select(*keep, F.struct(*out_fields).alias(out))


def encode_avro_value(df: DataFrame, event_type: EventType, schema_id: int, out: str = "value",
                      sources: dict[str, Column] | None = None) -> DataFrame:
    """Add ``out``: the framed Avro value of each record, null when the record
    does not fit the schema."""
    tmp = f"_ae{next(_counter)}"
    enc = avro_fn.encode_avro(df, event_type.avro_value_schema, tmp, sources)
    return enc.withColumn(out, add_frame(F.col(tmp), schema_id)).drop(tmp)


def encode_avro_key(df: DataFrame, key, schema_id: int, out: str = "key") -> DataFrame:
    """Add ``out``: the key text wrapped as a one-field Avro record and framed
    under the key schema id."""
    tmp = f"_ak{next(_counter)}"
    enc = avro_fn.encode_avro_string(df, _col(key), tmp)
    return enc.withColumn(out, add_frame(F.col(tmp), schema_id)).drop(tmp)


def avro_key_text(df: DataFrame, key, out: str) -> DataFrame:
    """Add ``out``: the text of a framed Avro key, null if it cannot be read."""
    return avro_fn.decode_avro_string(df, strip_frame(_col(key)), out)


# ------------------------------------------------------------- both formats


def observe_decoded(df: DataFrame, event: str, label: str) -> DataFrame:
    """Count messages and undecodable payloads as observed metrics.

    Besides reporting progress per batch, the metrics step marks the end of
    decoding for the optimizer: filters written on decoded fields stay above
    it instead of being rewritten into copies of the whole decode
    expression, which is evaluated once per message."""
    first = event + "." + df.select(f"{event}.*").columns[0]
    return df.observe(
        f"{label}_{next(_counter)}",
        F.count(F.lit(1)).alias("messages"),
        F.count(F.col(first)).alias("decoded"),
    )


def decode_as(df: DataFrame, fmt: Column, event_type: EventType, out: str = "event", formats: tuple[str, ...] = FORMATS) -> DataFrame:
    """Decode the value of every message in the format that ``fmt`` gives for
    it, one of ``formats``; where it gives none, all fields are null."""
    tmp = f"_dm{next(_counter)}"
    cols = [F.col(f"`{c}`") for c in df.columns]
    payload, read = strip_frame("value"), {"avro": (avro_typed, lambda p: p), "json": (json_typed, payload_text)}
    staged = df.select(*cols, fmt.alias(f"{tmp}f"))
    is_in = {f: F.col(f"{tmp}f") == f for f in formats}
    for f in formats:
        typed, content = read[f]
        staged = typed(staged, F.when(is_in[f], content(payload)), event_type, f"{tmp}{f}")
    fields = []
    for field in event_type.schema.fields:
        c = F.lit(None).cast(field.dataType)
        for f in formats:
            c = F.when(is_in[f], F.col(f"{tmp}{f}.{field.name}")).otherwise(c)
        fields.append(c.alias(field.name))
    return observe_decoded(staged.select(*cols, F.struct(*fields).alias(out)), out, "decode")


def decode_versions(df: DataFrame, schemas: dict[int, str], reader_schema: str, out: str = "event") -> DataFrame:
    """Decode framed Avro messages as records of one schema, each by the
    schema that its header names.

    ``schemas`` holds the writers' schemas by id; messages with other ids, or
    without a header, get null fields."""
    tmp = f"_dv{next(_counter)}"
    cols = [F.col(f"`{c}`") for c in df.columns]
    staged = df.withColumn(f"{tmp}id", frame_schema_id("value"))
    for schema_id, schema in schemas.items():
        payload = F.when(F.col(f"{tmp}id") == schema_id, strip_frame("value"))
        staged = avro_fn.decode_avro(staged, payload, schema, f"{tmp}{schema_id}", reader_schema)
    event = F.lit(None)
    for schema_id in schemas:
        event = F.when(F.col(f"{tmp}id") == schema_id, F.col(f"{tmp}{schema_id}")).otherwise(event)
    return observe_decoded(staged.select(*cols, event.alias(out)), out, "versions")


def decode_messages(df: DataFrame, formats: dict[str, str], event_type: EventType, out: str = "event") -> DataFrame:
    """Decode the value of every message under the rules of its topic's
    format, in one pass over the log.

    ``formats`` maps a topic name to ``json`` or ``avro``; messages of other
    topics get null fields."""
    fmt = F.lit(None).cast("string")
    for topic, name in formats.items():
        fmt = F.when(F.col("topic") == topic, F.lit(check_format(name))).otherwise(fmt)
    return decode_as(df, fmt, event_type, out, tuple(f for f in ("avro", "json") if f in formats.values()))


def message_key_text(df: DataFrame, formats: dict[str, str], out: str = "key_text") -> DataFrame:
    """Add the text of each message key: UTF-8 bytes on a JSON topic, the
    framed Avro string on an Avro topic (null when it cannot be read)."""
    json_topics = [t for t, f in formats.items() if f == "json"]
    avro_topics = [t for t, f in formats.items() if f == "avro"]
    tmp = f"_kt{next(_counter)}"
    if avro_topics:
        staged = avro_key_text(df, F.when(F.col("topic").isin(avro_topics), F.col("key")), tmp)
    else:
        staged = df.withColumn(tmp, F.lit(None).cast("string"))
    text = F.when(F.col("topic").isin(json_topics), F.col("key").cast("string")).when(
        F.col("topic").isin(avro_topics), F.col(tmp)
    )
    return staged.withColumn(out, text).drop(tmp)
