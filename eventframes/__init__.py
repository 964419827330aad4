"""eventframes: publish and ingest schema-framed event streams with Spark.

Sensor readings travel through a message log (Kafka, or a Parquet folder laid
out like one) as JSON or Avro payloads behind a five-byte schema-registry
header.  This package checks records against their contracts, encodes and
frames them, reads them back as flat typed rows without failing on corrupt
messages, and reports on delivery, schema use and the readings themselves.

Everything is expressed as DataFrame transformations so that the same code
runs in batch and in Structured Streaming, and Catalyst plans the work.
"""

from eventframes.model import ENVELOPE_SCHEMA, SENSOR_READING, EventType

__all__ = ["ENVELOPE_SCHEMA", "SENSOR_READING", "EventType"]
