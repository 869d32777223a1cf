"""Secret scan: keywords first, anchored expressions only where a keyword stands, then checksums.

One Aho-Corasick pass finds all keywords of a text. Expressions run only from those places, so a
text without keywords costs a single pass. Runs of hexadecimal digits have no keyword; they are
found by the same kind of search over the text's character classes. Token formats that embed a
checksum are reported only if it holds.
"""

from __future__ import annotations

import re
import zlib
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from pulseboard.llm.tables import listed, read_table

# Kinds in the order in which spans of equal start are listed.
KINDS = ("assign", "access", "hex", "checked")
BASE = KINDS[:3]
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "api_key", "apikey"),
    "access": ("akia",),
    "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}
PATTERNS = {
    "assign": re.compile(
        rb"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"),
    "access": re.compile(rb"(AKIA[A-Z0-9]+)"),
    "checked": re.compile(rb"(?:gh[pousr]|npm)_([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
}
LEAST = {"assign": 12, "access": 18, "hex": 16}  # characters
BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
HEX_CLASS = bytes(ord("x") if chr(b) in "0123456789abcdef" else ord(" ") for b in range(256))


@cache
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def checksum_holds(body: bytes) -> bool:
    """Whether the last six characters are the CRC-32 of those before, in base 62."""
    crc, digits = zlib.crc32(body[:-6]), bytearray()
    for _ in range(6):
        crc, digit = divmod(crc, 62)
        digits.append(BASE62[digit])
    return bytes(reversed(digits)) == body[-6:]


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in ``text``, in code points, by start and kind."""
    # One byte for each code point: no other character takes part in any of the patterns.
    data = (text or "").encode("ascii", "replace")
    spans, free = [], dict.fromkeys(KINDS, 0)
    hits = sorted((last + 1 - size, kind) for last, (kind, size)
                  in _keywords().iter(data.lower().decode("ascii")))
    for start, kind in hits:
        if start >= free[kind] and (found := PATTERNS[kind].match(data, start)):
            free[kind] = found.end()
            if (checksum_holds(found[1]) if kind == "checked"
                    else len(found[1]) >= LEAST[kind]):
                spans.append((kind, start, found.end()))
    classes, run = data.translate(HEX_CLASS), b"x" * LEAST["hex"]
    start = classes.find(run)
    while start >= 0:
        end = classes.find(b" ", start)
        end = len(classes) if end < 0 else end
        spans.append(("hex", start, end))
        start = classes.find(run, end)
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: the kind, start and end of each secret in the whole text.

    Null and empty texts have none. Rows of equal texts get equal spans. A column named
    ``secrets`` is replaced, all others pass through.
    """
    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t)])

    return docs.withColumn("secrets", spans(F.col(text)))


def run_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the base kinds, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
              .alias(f"n_{kind}") for kind in BASE]
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
