"""Find credentials in text.

An Aho-Corasick automaton finds the keywords that credentials start with;
regular expressions run only where a keyword was found, anchored at it.
Tokens that embed a checksum are reported only when the checksum holds.
"""

from __future__ import annotations

import re
import string
import zlib
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventframes.sources.tables import load

#: Kinds without a checksum, in the order spans with equal starts are listed.
PLAIN_KINDS = ("assign", "access", "hex")
#: Tokens whose last six characters are the CRC32 of the thirty before them in base 62.
CHECKED_PREFIXES = {"ghp_": "github", "gho_": "github", "ghu_": "github", "ghs_": "github", "ghr_": "github", "npm_": "npm"}
KINDS = (*PLAIN_KINDS, "github", "npm")
MASK = "[secret]"
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"

ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
CHECKED = re.compile(r"[a-z]{3}_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
HEX = re.compile(r"[0-9a-f]{16,}")
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase


def checksum62(body: str) -> str:
    """The CRC32 of ``body`` as six base-62 digits."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


@cache
def _keywords() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word in ASSIGN_WORDS:
        found.add_word(word, ("assign", len(word)))
    found.add_word("akia", ("access", 4))
    for prefix, kind in CHECKED_PREFIXES.items():
        found.add_word(prefix, (kind, len(prefix)))
    found.make_automaton()
    return found


def _lower(text: str) -> str:
    # The dotted capital I is the one letter whose lower case is longer.
    return text.lower() if text.isascii() else text.replace("İ", " ").lower()


def secrets_in(text: str) -> list[tuple[str, int, int]]:
    """The (kind, start, end) of each secret in ``text``, by start and kind."""
    spans = [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    free = dict.fromkeys(KINDS, 0)  # where the last match of a kind ended
    for last, (kind, length) in _keywords().iter(_lower(text)):
        start = last + 1 - length
        if start < free[kind]:
            continue
        if kind == "assign":
            match = ASSIGN.match(text, start)
            good = match and len(match[2]) >= 12
        elif kind == "access":
            match = ACCESS.match(text, start)
            good = match and len(match[0]) >= 18
        else:
            match = CHECKED.match(text, start)
            good = match and checksum62(match[1]) == match[2] and CHECKED_PREFIXES.get(match[0][:4]) == kind
        if match:
            free[kind] = match.end()
        if good:
            spans.append((kind, start, match.end()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _spans(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in secrets_in(t.as_py() or "")] for t in texts], kind)


def _masked(texts: pa.Array) -> pa.Array:
    masked = []
    for item in texts:
        text, at, parts = item.as_py(), 0, []
        for _, start, end in secrets_in(text or ""):
            if start >= at:
                parts += [text[at:start], MASK]
            at = max(at, end)
        masked.append("".join([*parts, text[at:]]) if parts else text)
    return pa.array(masked, pa.string())


def find_secrets(text: Column) -> Column:
    """The secrets of a text as an array of kind, start and end, in code
    points with the end exclusive.

    A null or empty text has none.  Matches of one kind never overlap;
    matches of different kinds may, and all are returned."""
    return F.arrow_udf(_spans, SPANS)(text)


def mask_secrets(text: Column) -> Column:
    """The text with every secret, or run of overlapping secrets, replaced by
    ``[secret]``.  Null stays null."""
    return F.arrow_udf(_masked, "string")(text)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: how many of each plain kind, a digest of the
    plain ones for comparing runs, and all spans."""
    found = load(spark, data_dir, "documents").select("doc_id", find_secrets(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    plain = F.filter("found", lambda s: s["kind"].isin(*PLAIN_KINDS))
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in PLAIN_KINDS],
        F.sha2(listed(plain), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
