"""Schema contracts as column predicates.

A producer refuses a record that breaks its topic's contract.  Instead of a
per-record validator, each rule becomes a column expression and every row
gets the sorted list of labels it breaks, so valid and invalid rows can be
split with a filter and counted with a group-by.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventframes.functions.json import strict_json, strict_json_value
from eventframes.model import parse_avro_record
from eventframes.operators.codecs import avro_field_fits

_counter = itertools.count()

# Variant type names by JSON Schema type, as SQL tests of a type-name column.
def _numeric(t: str) -> str:
    return f"({t} IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT') OR {t} LIKE 'DECIMAL%')"


_TYPE_TEST = {
    "number": _numeric,
    "integer": lambda t: f"({t} IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT') OR {t} LIKE 'DECIMAL(%,0)')",
    "string": lambda t: f"{t} = 'STRING'",
    "boolean": lambda t: f"{t} = 'BOOLEAN'",
    "null": lambda t: f"{t} = 'VOID'",
    "object": lambda t: f"{t} LIKE 'OBJECT%'",
    "array": lambda t: f"{t} LIKE 'ARRAY%'",
}
_BOUNDS = {
    "exclusiveMinimum": "<=",
    "minimum": "<",
    "exclusiveMaximum": ">=",
    "maximum": ">",
}


def _compare(c: Column, op: str, bound) -> Column:
    return {"<=": c <= bound, "<": c < bound, ">=": c >= bound, ">": c > bound}[op]


def _labels(cols: list[Column]) -> Column:
    return F.array_sort(F.array_compact(F.array(*cols))) if cols else F.array().cast("array<string>")


def _path(name: str) -> str:
    return "$['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']"


def check_json(df: DataFrame, text, contract: dict, out: str = "violations") -> DataFrame:
    """Label each row's JSON text against a JSON Schema contract.

    Supported: a top-level ``type`` of object, ``properties`` with ``type``
    and numeric bounds, ``required``.  Labels are ``$:malformed`` (not one
    strict JSON value), ``$:type`` (not an object), ``<name>:required``,
    ``<name>:type`` (JSON null included) and ``<name>:<bound keyword>``.
    Adds ``out`` (sorted labels) and ``valid``."""
    t = f"_jc{next(_counter)}_"
    src = F.col(text) if isinstance(text, str) else text
    props: dict = contract.get("properties", {})
    required = set(contract.get("required", []))
    staged = df.select("*", strict_json(src).alias(f"{t}w"))
    staged = staged.select("*", strict_json_value(f"{t}w").alias(f"{t}v")).drop(f"{t}w")
    types = [F.expr(f"schema_of_variant({t}v)").alias(f"{t}root")]
    for i, name in enumerate(props):
        types.append(F.expr(f"schema_of_variant(variant_get({t}v, \"{_path(name)}\"))").alias(f"{t}t{i}"))
    staged = staged.select("*", *types)
    field_labels = []
    for i, (name, rule) in enumerate(props.items()):
        tc = f"{t}t{i}"
        present = F.col(tc).isNotNull()
        if name in required:
            field_labels.append(F.when(~present, F.lit(f"{name}:required")))
        want = rule.get("type")
        if want:
            wants = want if isinstance(want, list) else [want]
            ok = " OR ".join(_TYPE_TEST[w](tc) for w in wants)
            field_labels.append(F.when(present & ~F.expr(f"({ok})"), F.lit(f"{name}:type")))
        for kw, op in _BOUNDS.items():
            if kw in rule:
                val = F.expr(f"try_variant_get({t}v, \"{_path(name)}\", 'double')")
                broken = _compare(val, op, rule[kw])
                field_labels.append(F.when(present & F.expr(_numeric(tc)) & broken, F.lit(f"{name}:{kw}")))
    root = F.col(f"{t}root")
    labels = (
        F.when(F.col(f"{t}v").isNull(), F.array(F.lit("$:malformed")))
        .when(~root.startswith("OBJECT"), F.array(F.lit("$:type")))
        .otherwise(_labels(field_labels))
    )
    keep = [F.col(f"`{c}`") for c in df.columns]
    return staged.select(*keep, labels.alias(out)).withColumn("valid", F.size(out) == 0)


def record_json_labels(df: DataFrame, contract: dict, out: str = "violations") -> DataFrame:
    """The JSON contract applied to a record's typed columns rather than to
    text: a null required field is ``<name>:required`` and numeric bounds
    apply to numeric columns.  Used before a record is encoded as JSON."""
    props: dict = contract.get("properties", {})
    required = set(contract.get("required", []))
    labels = []
    for name, rule in props.items():
        if name not in df.columns:
            if name in required:
                labels.append(F.lit(f"{name}:required"))
            continue
        c = F.col(name)
        if name in required:
            labels.append(F.when(c.isNull(), F.lit(f"{name}:required")))
        for kw, op in _BOUNDS.items():
            if kw in rule:
                labels.append(F.when(c.isNotNull() & _compare(c, op, rule[kw]), F.lit(f"{name}:{kw}")))
    out_col = _labels(labels)
    return df.withColumn(out, out_col).withColumn("valid", F.size(out) == 0)


def check_avro(df: DataFrame, schema_text: str, out: str = "violations", sources: dict[str, Column] | None = None) -> DataFrame:
    """Label why each row cannot be written under a flat Avro record schema:
    ``<field>:required`` for a null, ``<field>:range`` for an int outside
    32 bits or a finite float beyond the 32-bit range.  NaN, infinities and
    any text pass."""
    sources = sources or {}
    labels = []
    for f in parse_avro_record(schema_text):
        c = sources.get(f.name, F.col(f.name))
        if f.null_branch is None:
            labels.append(F.when(c.isNull(), F.lit(f"{f.name}:required")))
        if f.avro_type in ("int", "float"):
            labels.append(F.when(c.isNotNull() & ~avro_field_fits(f, c), F.lit(f"{f.name}:range")))
    return df.withColumn(out, _labels(labels)).withColumn("valid", F.size(out) == 0)


__all__ = ["check_json", "check_avro", "record_json_labels"]
