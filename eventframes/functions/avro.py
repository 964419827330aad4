"""Avro binary encoding of flat records, written as Spark column expressions.

Spark's own ``from_avro``/``to_avro`` need the external spark-avro package.
When it is absent these expressions do the same work inside the JVM for flat
records of ``int``, ``long``, ``float``, ``double`` and ``string`` fields:

* int and long are zigzag varints: 7 bits per byte, least significant group
  first, the high bit marking that another byte follows;
* float and double are the 4- and 8-byte IEEE 754 patterns, little-endian;
* string is a varint byte count followed by the UTF-8 bytes;
* a field that may be null starts with the place of its type in the union.

Decoding works on the payload's upper-case hex text and walks a position
(in hex characters) from field to field, one projection per field so that
expressions do not grow with the number of fields.  Any failure (payload too
short, varint too long or out of range, negative length) makes the position
null, which nulls every field of the record.  Bytes after the record are
ignored.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventframes.model import AVRO_TO_SPARK, FLOAT32_MAX, INT32_MAX, INT32_MIN, AvroField, parse_avro_record

# One varint in hex: up to nine continuation bytes (high nibble 8..F), then a
# final byte (high nibble 0..7).
_VARINT_HEX = "^((?:[89A-F][0-9A-F]){0,9}[0-7][0-9A-F])"
_counter = itertools.count()


def _fresh(prefix: str = "_avro") -> str:
    return f"{prefix}{next(_counter)}_"


# ---------------------------------------------------------------- encoding


def zigzag(v: str) -> str:
    """SQL for the zigzag mapping of a bigint expression."""
    return f"(shiftleft(cast({v} as bigint), 1) ^ shiftright(cast({v} as bigint), 63))"


def varint_hex(z: str) -> str:
    """SQL giving the hex text of an unsigned varint of bigint expression ``z``.

    Unrolled over the ten possible bytes: byte ``i`` is written when it or a
    later group is non-zero, with the high bit set when a later group is."""
    parts = []
    for i in range(10):
        group = f"(shiftrightunsigned({z}, {7 * i}) & 127)"
        more = f"(shiftrightunsigned({z}, {7 * (i + 1)}) != 0)" if i < 9 else "false"
        byte = f"lpad(hex({group} | if({more}, 128, 0)), 2, '0')"
        parts.append(byte if i == 0 else f"if(shiftrightunsigned({z}, {7 * i}) != 0, {byte}, '')")
    return f"concat({', '.join(parts)})"


def float_exponent(d: str) -> str:
    """SQL for the binary exponent of a finite non-zero double ``d``: the
    log2 estimate, corrected by one step either way."""
    a = f"abs({d})"
    e0 = f"cast(floor(log2({a})) as int)"
    return f"({e0} - if(pow(2D, {e0}) > {a}, 1, 0) + if(pow(2D, {e0} + 1) <= {a}, 1, 0))"


def float_bits_of(d: str, e: str) -> str:
    """SQL giving the IEEE 754 single-precision bits (as bigint) of ``d``, a
    double that already holds a 32-bit float value, with ``e`` its exponent
    from :func:`float_exponent`.  Exponent and mantissa come from exact
    power-of-two arithmetic."""
    a = f"abs({d})"
    normal = f"(shiftleft(cast({e} + 127 as bigint), 23) | cast(({a} * pow(2D, -{e}) - 1D) * 8388608D as bigint))"
    denormal = f"cast({a} * pow(2D, 149) as bigint)"
    sign = f"if({d} < 0 or ({d} = 0 and cast({d} as string) like '-%'), 2147483648L, 0L)"
    return (
        f"(CASE WHEN {d} IS NULL THEN NULL "
        f"WHEN isnan({d}) THEN 2143289344L "
        f"WHEN {d} = double('Infinity') THEN 2139095040L "
        f"WHEN {d} = double('-Infinity') THEN 4286578688L "
        f"WHEN {d} = 0 THEN {sign} "
        f"WHEN {a} < pow(2D, -126) THEN {sign} | {denormal} "
        f"ELSE {sign} | {normal} END)"
    )


def float_bits(x: str) -> str:
    """SQL giving the IEEE 754 bits (as bigint) of ``x`` rounded to a 32-bit
    float, as one expression (see :func:`encode_record` for the staged form)."""
    d = f"cast(try_cast({x} as float) as double)"
    return float_bits_of(d, float_exponent(d))


def double_bits_of(d: str, e: str) -> str:
    """SQL giving the IEEE 754 double-precision bits (as bigint) of ``d``, with
    ``e`` its exponent from :func:`float_exponent`."""
    a = f"abs({d})"
    sign = f"if({d} < 0 or ({d} = 0 and cast({d} as string) like '-%'), shiftleft(1L, 63), 0L)"
    normal = f"shiftleft(cast({e} + 1023 as bigint), 52) | cast(({a} * pow(2D, -{e}) - 1D) * 4503599627370496D as bigint)"
    # 2 to the 1074th is beyond the double range, so it is applied in halves.
    denormal = f"cast({a} * pow(2D, 537) * pow(2D, 537) as bigint)"
    return (
        f"(CASE WHEN {d} IS NULL THEN NULL "
        f"WHEN isnan({d}) THEN 9221120237041090560L "
        f"WHEN {a} = double('Infinity') THEN {sign} | 9218868437227405312L "
        f"WHEN {d} = 0 THEN {sign} "
        f"WHEN {a} < pow(2D, -1022) THEN {sign} | {denormal} "
        f"ELSE {sign} | {normal} END)"
    )


def swapped(h: str, size: int) -> str:
    """SQL that turns the order of the ``size`` bytes in hex text ``h`` round."""
    return f"concat({', '.join(f'substring({h}, {2 * i + 1}, 2)' for i in reversed(range(size)))})"


def little_endian_hex(bits: str, size: int) -> str:
    """SQL for the little-endian hex of the low ``size`` bytes of ``bits``."""
    return swapped(f"lpad(hex({bits}), {2 * size}, '0')", size)


def field_fits(f: AvroField, c: Column) -> Column:
    """True when a value can be written as the field's Avro type."""
    fits = c.isNotNull()
    if f.avro_type == "int":
        fits = fits & c.between(INT32_MIN, INT32_MAX)
    if f.avro_type == "float":
        fits = fits & ~(
            ~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))) & (F.abs(c) > F.lit(FLOAT32_MAX))
        )
    return fits if f.null_branch is None else c.isNull() | fits


def _branch_hex(place: int) -> str:
    """Hex of a type's place, 0 or 1, in a union of two."""
    return f"{2 * place:02d}"


def _encode_field(f: AvroField, name: str) -> Column:
    value = _encode_value(f, name)
    if f.null_branch is None:
        return value
    null, other = (F.lit(bytes.fromhex(_branch_hex(i))) for i in (f.null_branch, 1 - f.null_branch))
    return F.when(F.col(name).isNull(), null).otherwise(F.concat(other, value))


def _encode_value(f: AvroField, name: str) -> Column:
    if f.avro_type in ("int", "long"):
        return F.unhex(F.expr(varint_hex(zigzag(f"`{name}`"))))
    if f.avro_type in ("float", "double"):
        return F.unhex(F.expr(little_endian_hex(f"`{name}_bits`", 4 if f.avro_type == "float" else 8)))
    # string: byte count, then UTF-8 bytes
    return F.concat(
        F.unhex(F.expr(varint_hex(zigzag(f"octet_length(`{name}`)")))),
        F.col(name).cast("binary"),
    )


def encode_record(df: DataFrame, fields: list[AvroField], out: str, sources: dict[str, Column] | None = None) -> DataFrame:
    """Add column ``out``: the Avro binary record of the given fields.

    ``sources`` maps a field name to the column holding it (by default the
    column of the same name).  A row with an out-of-range field, or a null in
    one that is never null, gets a null record, since Avro cannot hold it.
    Float fields are rounded,
    given their exponent and turned into bits in projections of their own,
    so each step is computed once per row."""
    sources = sources or {}
    tmp = _fresh("_enc")
    names = {f.name: f"{tmp}{i}" for i, f in enumerate(fields)}
    keep = [F.col(f"`{c}`") for c in df.columns]
    staged = df.select(*keep, *[sources.get(f.name, F.col(f.name)).alias(names[f.name]) for f in fields])
    floats = {names[f.name]: f.avro_type for f in fields if f.avro_type in ("float", "double")}
    for n, kind in floats.items():
        staged = staged.withColumn(f"{n}_f", F.expr(f"cast(try_cast(`{n}` as {kind}) as double)"))
        ordinary = f"{n}_f != 0 AND NOT isnan({n}_f) AND abs({n}_f) != double('Infinity')"
        staged = staged.withColumn(f"{n}_e", F.expr(f"CASE WHEN {ordinary} THEN {float_exponent(f'{n}_f')} END"))
        bits_of = float_bits_of if kind == "float" else double_bits_of
        staged = staged.withColumn(f"{n}_bits", F.expr(bits_of(f"{n}_f", f"{n}_e")))
    fits = F.lit(True)
    for f in fields:
        fits = fits & field_fits(f, F.col(names[f.name]))
    record = F.when(fits, F.concat(*[_encode_field(f, names[f.name]) for f in fields]))
    return staged.select(*keep, record.alias(out))


# ---------------------------------------------------------------- decoding


def _float_from_bits(bits: str) -> str:
    e = f"(shiftright({bits}, 23) & 255)"
    m = f"({bits} & 8388607)"
    sgn = f"if((shiftright({bits}, 31) & 1) = 1, -1D, 1D)"
    return (
        f"(CASE WHEN {bits} IS NULL THEN NULL "
        f"WHEN {e} = 255 AND {m} = 0 THEN {sgn} * double('Infinity') "
        f"WHEN {e} = 255 THEN double('NaN') "
        f"WHEN {e} = 0 THEN {sgn} * (cast({m} as double) * pow(2D, -149)) "
        f"ELSE {sgn} * (cast({m} + 8388608 as double) * pow(2D, {e} - 150)) END)"
    )


def _double_from_bits(bits: str) -> str:
    e, m = f"(shiftright({bits}, 52) & 2047)", f"({bits} & 4503599627370495)"
    sgn = f"if({bits} < 0, -1D, 1D)"
    return (
        f"(CASE WHEN {bits} IS NULL THEN NULL "
        f"WHEN {e} = 2047 AND {m} = 0 THEN {sgn} * double('Infinity') "
        f"WHEN {e} = 2047 THEN double('NaN') "
        f"WHEN {e} = 0 THEN {sgn} * (cast({m} as double) * pow(2D, -1074)) "
        f"ELSE {sgn} * (cast({m} + 4503599627370496 as double) * pow(2D, {e} - 1075)) END)"
    )


#: Avro types that a reader may widen each written type to.
WIDENED = {
    "int": ("int", "long", "float", "double"),
    "long": ("long", "float", "double"),
    "float": ("float", "double"),
    "double": ("double",),
    "string": ("string",),
}


def resolve(writer: list[AvroField], reader: list[AvroField], values: list[Column]) -> tuple[Column, list[Column]]:
    """The reader's fields, from the ``values`` of the writer's, and whether
    the reader can hold them.

    Fields match by name or by one of the reader's aliases, numbers are
    widened, and a field that the writer lacks gets its default.  Schemas that
    don't fit together are refused."""
    written = {f.name: (f, value) for f, value in zip(writer, values)}
    holds, found = F.lit(True), []
    for f in reader:
        source, value = next((written[n] for n in (f.name, *f.aliases) if n in written), (None, F.lit(f.default)))
        if source is None and not f.has_default:
            raise ValueError(f"field {f.name!r} is not written and has no default")
        if source is not None:
            if f.avro_type not in WIDENED[source.avro_type]:
                raise ValueError(f"field {f.name!r} is written as {source.avro_type} and can't be read as {f.avro_type}")
            if source.null_branch is not None and f.null_branch is None:
                holds = holds & value.isNotNull()
            if f.avro_type == "float" and source.avro_type != "float":
                value = value.cast("float")
        found.append(value.cast(AVRO_TO_SPARK[f.avro_type]).alias(f.name))
    return holds, found


def decode_record(df: DataFrame, payload: Column, fields: list[AvroField], out: str,
                  reader: list[AvroField] | None = None) -> DataFrame:
    """Add struct column ``out`` decoded from the Avro binary ``payload``.

    ``fields`` are those it was written with.  With ``reader`` the struct has
    the reader's fields instead (see :func:`resolve`).  A null, empty, short
    or corrupt payload gives a struct of nulls, and so does a record with a
    null that the reader can't hold."""
    t = _fresh("_dec")
    h, pos, m, nb, raw, val = (f"{t}{s}" for s in ("hex", "pos", "m", "nb", "raw", "v"))
    keep = [F.col(f"`{c}`") for c in df.columns]
    cur = df.select(*keep, F.hex(payload).alias(h), F.lit(0).alias(pos))
    done: list[str] = []

    def proj(*cols):
        return cur.select(*keep, F.col(h), *[F.col(d) for d in done], *cols)

    for i, f in enumerate(fields):
        fv, after_null = f"{t}f{i}", f"{t}n{i}"
        if f.null_branch is not None:
            branch = f"substring({h}, {pos} + 1, 2)"
            cur = proj(
                F.expr(f"CASE WHEN {branch} IN ('00', '02') THEN {pos} + 2 END").alias(pos),
                F.expr(f"CASE WHEN {branch} = '{_branch_hex(f.null_branch)}' THEN {pos} + 2 END").alias(after_null),
            )
            done.append(after_null)
        if f.avro_type in ("int", "long", "string"):
            # A varint has ten bytes at most; searching further would copy the rest.
            cur = proj(F.col(pos), F.expr(f"regexp_extract(substring({h}, {pos} + 1, 20), '{_VARINT_HEX}', 1)").alias(m))
            cur = proj(F.col(pos), F.col(m), F.expr(f"length({m}) div 2").alias(nb))
            cur = proj(
                F.col(pos),
                F.col(m),
                F.col(nb),
                F.expr(
                    f"CASE WHEN {nb} > 0 THEN aggregate(sequence(0, {nb} - 1), 0L, (acc, i) -> "
                    f"acc | shiftleft(cast(conv(substring({m}, 2 * i + 1, 2), 16, 10) as bigint) & 127L, 7 * i)) END"
                ).alias(raw),
            )
            zz = f"(shiftrightunsigned({raw}, 1) ^ (0L - ({raw} & 1L)))"
            if f.avro_type == "int":
                ok = f"({nb} BETWEEN 1 AND 5 AND {raw} <= 4294967295L)"
            else:
                ok = f"({nb} BETWEEN 1 AND 9 OR ({nb} = 10 AND substring({m}, 19, 2) IN ('00', '01')))"
            cur = proj(
                F.expr(f"CASE WHEN {ok} THEN {pos} + 2 * {nb} END").alias(pos),
                F.expr(f"CASE WHEN {ok} THEN {zz} END").alias(val),
            )
            if f.avro_type == "int":
                cur = proj(F.col(pos), F.expr(f"cast({val} as int)").alias(fv))
            elif f.avro_type == "long":
                cur = proj(F.col(pos), F.col(val).alias(fv))
            else:
                fits = f"({val} >= 0 AND {val} <= (length({h}) - {pos}) div 2)"
                cur = proj(
                    F.expr(f"CASE WHEN {fits} THEN {pos} + cast(2 * {val} as int) END").alias(pos),
                    F.expr(
                        f"CASE WHEN {fits} THEN cast(unhex(substring({h}, {pos} + 1, cast(2 * {val} as int))) as string) END"
                    ).alias(fv),
                )
        elif f.avro_type == "double":
            bits, b = f"{t}bits", f"substring({h}, {pos} + 1, 16)"
            high, low = (f"cast(conv({swapped(f'substring({b}, {at}, 8)', 4)}, 16, 10) as bigint)" for at in (9, 1))
            cur = proj(
                F.expr(f"CASE WHEN length({b}) = 16 THEN {pos} + 16 END").alias(pos),
                F.expr(f"CASE WHEN length({b}) = 16 THEN shiftleft({high}, 32) | {low} END").alias(bits),
            )
            cur = proj(F.col(pos), F.expr(_double_from_bits(bits)).alias(fv))
        else:  # float
            bits = f"{t}bits"
            have = f"(length({h}) >= {pos} + 8)"
            b = f"substring({h}, {pos} + 1, 8)"
            cur = proj(
                F.expr(f"CASE WHEN {have} THEN {pos} + 8 END").alias(pos),
                F.expr(
                    f"CASE WHEN {have} THEN cast(conv(concat(substring({b}, 7, 2), substring({b}, 5, 2), "
                    f"substring({b}, 3, 2), substring({b}, 1, 2)), 16, 10) as bigint) END"
                ).alias(bits),
            )
            cur = proj(F.col(pos), F.expr(_float_from_bits(bits)).alias(fv))
        if f.null_branch is not None:
            # What follows a null belongs to the next field.
            cur = proj(F.coalesce(after_null, pos).alias(pos), F.when(F.col(after_null).isNull(), F.col(fv)).alias(fv))
        done.append(fv)
    holds, values = resolve(fields, reader or fields, [F.col(f"{t}f{i}") for i in range(len(fields))])
    ok_all = F.col(pos).isNotNull() & holds
    struct = F.struct(*[F.when(ok_all, value).alias(f.name) for f, value in zip(reader or fields, values)])
    return cur.select(*keep, struct.alias(out))


def decode_avro(df: DataFrame, payload, schema_text: str, out: str = "event", reader_schema: str | None = None) -> DataFrame:
    """Decode bare Avro records of ``schema_text`` from binary column
    ``payload``, as records of ``reader_schema`` if one is given."""
    p = F.col(payload) if isinstance(payload, str) else payload
    return decode_record(df, p, parse_avro_record(schema_text), out, parse_avro_record(reader_schema) if reader_schema else None)


def encode_avro(df: DataFrame, schema_text: str, out: str = "payload", sources: dict[str, Column] | None = None) -> DataFrame:
    """Encode columns named after the schema's fields as Avro binary records."""
    return encode_record(df, parse_avro_record(schema_text), out, sources)


def encode_avro_string(df: DataFrame, text: Column, out: str) -> DataFrame:
    """An Avro string on its own: varint byte count, then UTF-8 bytes."""
    return encode_record(df, [AvroField("s", "string")], out, {"s": text})


def decode_avro_string(df: DataFrame, payload: Column, out: str) -> DataFrame:
    """Read one Avro string from the start of ``payload`` (null if it fails)."""
    tmp = _fresh("_str")
    decoded = decode_record(df, payload, [AvroField("s", "string")], tmp)
    return decoded.select(*[F.col(f"`{c}`") for c in df.columns], F.col(f"{tmp}.s").alias(out))
