"""Secrets in whole texts: known forms by pattern, unknown ones by how little the text around them explains them."""

from __future__ import annotations

import re

import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

# Kinds in the order in which spans with one start are listed; re.A keeps (?i:) to ASCII letters.
ASSIGN, ACCESS, HEX, NOVEL = "assign", "access", "hex", "novel"
KINDS = (ASSIGN, ACCESS, HEX, NOVEL)
ASSIGNED = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
LEAST_ASSIGNED, LEAST_ACCESS = 6, 20

CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
# Letters with digits, or small letters before capitals: words and plain numbers have neither.
MIXED = re.compile(r"(?=.*[A-Za-z])(?=.*[0-9]|.*[a-z].*[A-Z])")
SENSITIVE = re.compile(r"(?i:key|secret|token|passw|pwd|credential|auth|private|bearer|signature|cert)", re.A)
# Names that stand near secrets in code and settings without being secret.
IDENTIFIERS = """
localhost example.com username placeholder changeme environment process.env os.environ getenv config settings password
secret token api_key access_key secret_key private_key public_key client_id client_secret authorization bearer basic
credentials session cookie header request response string return function const static public private protected class
import from include require module export default undefined null true false application json content type version
https http www org net github repository license encoding utf-8 base64 sha256 md5 hmac signature certificate begin end
rsa ssh aes salt nonce hash digest value name path file home user usr bin etc lib local tmp var opt data database host
port url connection server client service account project region bucket storage message error warning debug info test
sample dummy abcdefghijklmnopqrstuvwxyz 01234567890123456789 0123456789abcdef xxxxxxxxxxxxxxxx ****************
"""


def spellings(text: str) -> str:
    """A text in capitals, with initial capitals, and as it is, so that names in any case are found in it."""
    return text.upper() + text.title() + text


class Novelty:
    """Compressed bytes that a string adds to the text around it, for each of its characters."""

    def __init__(self, identifiers: str = IDENTIFIERS):
        known = zstandard.ZstdCompressionDict(spellings(identifiers).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False, write_dict_id=False)

    def size(self, text: str) -> int:
        return len(self.compressor.compress(text.encode()))

    def __call__(self, candidate: str, around: str) -> float:
        """Copies of the candidate nearby do not explain it."""
        around = spellings(around.replace(candidate, ""))
        return (self.size(around + candidate) - self.size(around)) / len(candidate)


def known_secrets(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of assigned values with their name, access keys and long hexadecimal runs."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), ASSIGN, m.end()) for m in ASSIGNED.finditer(text) if len(m[1]) >= LEAST_ASSIGNED]
    found += [(m.start(), ACCESS, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    return found + [(m.start(), HEX, m.end()) for m in HEX_RUN.finditer(text)]


def find_secrets(text: str | None, novelty: Novelty, least_novelty: float = 0.9, reach: int = 48,
                 surroundings: int = 500) -> list[tuple[int, str, int]]:
    """(start, kind, end) in code points, by start and kind.

    A string of 16 or more characters that no pattern covers is ``novel`` if a
    sensitive word stands in the ``reach`` characters before it and it adds
    ``least_novelty`` compressed bytes or more for each of its characters to the
    ``surroundings`` on both sides.
    """
    if not text:
        return []
    found = known_secrets(text)
    covered = [(start, end) for start, _, end in found]
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        if (MIXED.match(m[0]) and SENSITIVE.search(text, max(0, start - reach), start)
                and not any(a < end and start < b for a, b in covered)
                and novelty(m[0], text[max(0, start - surroundings):start] + text[end:end + surroundings]) >= least_novelty):
            found.append((start, NOVEL, end))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def secret_spans(text: Column, least_novelty: float = 0.9) -> Column:
    """Spans of secrets in a text as an array of ``kind``, ``start`` and ``end`` (code points, end exclusive).

    Null and empty texts have none.  Whole texts are read, each by itself, so
    the work is one pass without a shuffle.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(texts: pa.Array) -> pa.Array:
        novelty = Novelty()
        spans = (find_secrets(t.as_py(), novelty, least_novelty) for t in texts)
        return pa.array([[{"kind": k, "start": a, "end": b} for a, k, b in found] for found in spans], kind)

    return F.arrow_udf(scan, "array<struct<kind:string,start:bigint,end:bigint>>")(text)
