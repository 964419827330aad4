"""The schema-registry frame: byte 00, a 4-byte big-endian schema id, payload."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_BYTES = 5


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def header_bytes(schema_id: int) -> bytes:
    """The five header bytes for a schema id."""
    if not 0 <= int(schema_id) <= 0xFFFFFFFF:
        raise ValueError(f"schema id out of range: {schema_id}")
    return b"\x00" + int(schema_id).to_bytes(4, "big")


def strip_frame(value) -> Column:
    """Payload bytes: the value without its first five bytes, unread.

    Five or fewer bytes give empty bytes; null stays null."""
    return F.substring(_col(value), HEADER_BYTES + 1, 2147483647)


def add_frame(payload, schema_id: int) -> Column:
    """Prefix a payload with the registry header of ``schema_id``."""
    return F.concat(F.lit(header_bytes(schema_id)), _col(payload))


def frame_magic(value) -> Column:
    """First byte of the value as 0..255; null for a null or empty value."""
    v = _col(value)
    return F.when(F.length(v) >= 1, F.conv(F.hex(F.substring(v, 1, 1)), 16, 10).cast("int"))


def is_framed(value) -> Column:
    """True when the value has at least five bytes and starts with 00."""
    v = _col(value)
    return (F.length(v) >= HEADER_BYTES) & (F.substring(v, 1, 1) == F.lit(b"\x00"))


def frame_schema_id(value) -> Column:
    """Schema id of a well-formed frame (unsigned big-endian bytes 2 to 5)."""
    v = _col(value)
    return F.when(is_framed(v), F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("bigint"))


def payload_text(payload) -> Column:
    """Payload bytes read as UTF-8 text; invalid bytes become U+FFFD."""
    return _col(payload).cast("string")
