"""Data model: the message envelope and event types.

An event type bundles what both wire formats need to know about one kind of
record: its fields in wire order, the Avro schema the producer writes with,
and the JSON contract a record must meet before it is sent.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import types as T

# The columns a Kafka source yields, and what a topic folder stores.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]

# Avro primitive types the column-expression codec handles, with the Spark
# type each one decodes to.
AVRO_TO_SPARK = {
    "int": T.IntegerType(),
    "long": T.LongType(),
    "float": T.DoubleType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
}


@dataclass(frozen=True)
class AvroField:
    name: str
    avro_type: str
    timestamp_millis: bool = False
    #: Place of null in the field's union; None for a field that is never null.
    null_branch: int | None = None
    #: What a reader takes for the field where the writer has none.
    has_default: bool = False
    default: int | float | str | None = None
    #: Earlier names of the field, under which a writer may have it.
    aliases: tuple[str, ...] = ()


def parse_avro_record(schema_text: str) -> list[AvroField]:
    """Read a flat Avro record schema into its fields, refusing what the codec
    cannot handle (nested records, arrays, maps, bytes, and unions other than
    of null and one type)."""
    doc = json.loads(schema_text)
    if not isinstance(doc, dict) or doc.get("type") != "record":
        raise ValueError("Avro schema must be a record")
    fields = []
    for f in doc.get("fields", []):
        t = f.get("type")
        millis, null_branch = False, None
        if isinstance(t, list) and len(t) == 2 and t.count("null") == 1:
            null_branch = t.index("null")
            t = t[1 - null_branch]
        if isinstance(t, dict):
            # A logical type only counts when it sits inside the type.
            millis = t.get("logicalType") == "timestamp-millis"
            t = t.get("type")
        if not isinstance(t, str) or t not in AVRO_TO_SPARK:
            raise ValueError(f"unsupported Avro type for field {f.get('name')!r}: {t!r}")
        fields.append(AvroField(f["name"], t, millis and t == "long", null_branch,
                                "default" in f, f.get("default"), tuple(f.get("aliases", ()))))
    if not fields:
        raise ValueError("Avro record has no fields")
    return fields


@dataclass(frozen=True)
class EventType:
    """One kind of event: its typed fields and its two wire schemas."""

    name: str
    schema: T.StructType
    avro_value_schema: str
    avro_key_schema: str
    json_contract: str
    time_field: str | None = None

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def avro_fields(self) -> list[AvroField]:
        return parse_avro_record(self.avro_value_schema)

    def contract(self) -> dict:
        return json.loads(self.json_contract)


# The reading record: field names, Avro types and order are those of the
# producer's value schema (int, string, float, long); the key schema is a
# one-field record holding the key text.
_READING_AVRO = json.dumps(
    {
        "type": "record",
        "name": "Reading",
        "fields": [
            {"name": "sensor_id", "type": "int"},
            {"name": "sensor_type", "type": "string"},
            {"name": "sensor_reading", "type": "float"},
            {"name": "event_timestamp", "type": "long"},
        ],
    }
)
_READING_KEY_AVRO = json.dumps(
    {"type": "record", "name": "ReadingKey", "fields": [{"name": "id", "type": "string"}]}
)
# The JSON contract (draft-07 subset): three required fields, a positive id,
# an optional numeric timestamp, extra fields allowed.
_READING_CONTRACT = json.dumps(
    {
        "type": "object",
        "properties": {
            "sensor_id": {"type": "number", "exclusiveMinimum": 0},
            "sensor_type": {"type": "string"},
            "sensor_reading": {"type": "number"},
            "event_timestamp": {"type": "number"},
        },
        "required": ["sensor_id", "sensor_type", "sensor_reading"],
    }
)

SENSOR_READING = EventType(
    name="sensor_reading",
    schema=T.StructType(
        [
            T.StructField("sensor_id", T.IntegerType(), True),
            T.StructField("sensor_type", T.StringType(), True),
            T.StructField("sensor_reading", T.DoubleType(), True),
            T.StructField("event_timestamp", T.TimestampType(), True),
        ]
    ),
    avro_value_schema=_READING_AVRO,
    avro_key_schema=_READING_KEY_AVRO,
    json_contract=_READING_CONTRACT,
    time_field="event_timestamp",
)

# The second version of the reading schema: wider numbers, fields that may be
# null, and the revision of the producer that wrote the record.
READING_UPGRADE = json.dumps(
    {
        "type": "record",
        "name": "Reading",
        "fields": [
            {"name": "event_timestamp", "type": ["null", "long"]},
            {"name": "sensor_id", "type": ["null", "long"]},
            {"name": "sensor_reading", "type": ["null", "double"]},
            {"name": "sensor_type", "type": ["null", "string"]},
            {"name": "revision", "type": "int", "default": 1},
        ],
    }
)

# What a gateway notes when a device's request body comes in.
GATEWAY_RECEIPT = EventType(
    name="gateway_receipt",
    schema=T.StructType(
        [
            T.StructField("payload_id", T.LongType(), True),
            T.StructField("source", T.StringType(), True),
            T.StructField("received_at", T.TimestampType(), True),
            T.StructField("body", T.StringType(), True),
        ]
    ),
    avro_value_schema=json.dumps(
        {
            "type": "record",
            "name": "GatewayReceipt",
            "fields": [
                {"name": "payload_id", "type": "long"},
                {"name": "source", "type": "string"},
                {"name": "received_at", "type": "long"},
                {"name": "body", "type": "string"},
            ],
        }
    ),
    avro_key_schema=_READING_KEY_AVRO,
    json_contract=json.dumps(
        {
            "type": "object",
            "properties": {
                "payload_id": {"type": "number"},
                "source": {"type": "string"},
                "received_at": {"type": "number"},
                "body": {"type": "string"},
            },
            "required": ["payload_id", "source", "received_at", "body"],
        }
    ),
    time_field="received_at",
)

# Default topic names and registry ids of the reading topics.
JSON_TOPIC = "readings_json"
AVRO_TOPIC = "readings_avro"
AVRO_VALUE_SCHEMA_ID = 1
AVRO_KEY_SCHEMA_ID = 2
JSON_VALUE_SCHEMA_ID = 3
RECEIPT_TOPIC = "gateway_receipts"
RECEIPT_SCHEMA_ID = 5
# The versions of the reading schema by the id that message headers carry.
READING_VERSIONS = {AVRO_VALUE_SCHEMA_ID: _READING_AVRO, 6: READING_UPGRADE}
VALUE_SCHEMA_ID = {JSON_TOPIC: JSON_VALUE_SCHEMA_ID, AVRO_TOPIC: AVRO_VALUE_SCHEMA_ID}

# Largest finite 32-bit float, the bound of the Avro float type.
FLOAT32_MAX = 3.4028234663852886e38
INT32_MIN, INT32_MAX = -2147483648, 2147483647
# Epoch milliseconds of 0001-01-01 and 9999-12-31 23:59:59.999 UTC.
MIN_EPOCH_MS, MAX_EPOCH_MS = -62135596800000, 253402300799999
