"""Token ids of texts, by a public vocabulary file."""

from __future__ import annotations

import os
import re
import unicodedata
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Type in which ids are stored; the vocabularies have fewer than 65,536 entries.
ID_TYPE = np.dtype("<u2")
#: Words with these characters go through the tokenizer as they are.
LATER = re.compile(r"[\u3000-\U0010ffff]")
#: Most words are letters only, or letters and one of these.
MARKS = (".", ",", "!", "?")
#: Such a mark between a word and white space.
LAST_MARK = re.compile(r"[.,!?](?<=[^\W_\u3000-\U0010ffff].)(?=[ \n])")
#: At most twice as many words are remembered by a worker, none of them longer than ``LONGEST``.
REMEMBERED, LONGEST = 200_000, 48


class WordIds(dict):
    """The packed ids of a word, by a BPE vocabulary that ignores case and
    white space.

    Words repeat far more often than the tokenizer can be called, so each is
    split into runs of letters, single digits and runs of other signs once,
    and only runs not met lately go through the vocabulary's merges.  When the
    memory is full, words that were not asked for since the last time are
    forgotten."""

    RUNS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\t-\r \x85\p{Z}\p{L}\p{N}]+")

    def __init__(self, path: str):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        # Merges are stated over one printable character per byte.
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = [b for b in range(256) if b not in shown]
        self.letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.split(word)
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    @staticmethod
    def plain(text: str) -> str:
        """A text as the vocabulary spells it."""
        return text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def split(self, word: str) -> bytes:
        if word.isascii() and word.isalpha() and word.islower():
            return self.run(word)
        if LATER.search(word):
            return self.whole(word)
        plain = self.plain(word)
        if plain.isalpha():
            runs = [plain]
        elif plain[-1:] in MARKS and plain[:-1].isalpha():
            runs = [plain[:-1], plain[-1]]
        else:
            runs = self.RUNS.findall(plain)
        return self.run(word) if runs == [word] else b"".join([self[r] for r in runs])

    def run(self, run: str) -> bytes:
        shown = run if run.isascii() and run.isalpha() else run.encode().decode("latin-1").translate(self.letters)
        return array("H", [t.id for t in self.model.tokenize(shown)]).tobytes()

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE).tobytes()

    def encode(self, text: str) -> bytes:
        if "<|" in text:  # may hold the vocabulary's special tokens
            return self.whole(text)
        # Fewer different words are met without capitals and marks.
        if text.isascii() or not LATER.search(text):
            text = self.plain(text)
        text = LAST_MARK.sub(r" \g<0>", text)
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@cache
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def vocabulary(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one that
    TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_ids(text: Column, path: str) -> Column:
    """The ids of a text as packed little-endian 16-bit integers; a null text
    has none.  ``path`` names a vocabulary file that every worker can read."""
    def encoded(texts: pa.Array) -> pa.Array:
        encode = word_ids(path).encode
        return pa.array([encode(t.as_py() or "") for t in texts], pa.binary())

    return F.arrow_udf(encoded, "binary")(text)
