"""Find secrets in texts, confirming encoded keys and signed tokens by their structure.

Patterns find assignments, access keys and hexadecimal runs. Runs of base64 or hex are
also decoded: one that parses as a key file's nested lengths, as a public key in wire
format or as a signed token with a readable header is reported as such.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.sources.tables import table_path

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII)
ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
#: The first line of base64 that begins as a key does. It may follow a written line break or a key file's dashes.
ENCODED = re.compile(r"(?:(?<![A-Za-z0-9+/_.-])|(?<=\\[nrt])|(?<=-----))(?=M[A-P]|b3BlbnNza|AAAA[B-P])[A-Za-z0-9+/_-]{32,}")
#: A further line of it, perhaps indented, after a line break that may be written as \n.
NEXT_LINE = re.compile(r"[ \t]*(?:\r?\n|(?:\\+r)?\\+n)[ \t]*([A-Za-z0-9+/_-]+)")
HEX_BYTES = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){32,}(?![0-9A-Fa-f])")
SIGNED = re.compile(r"(?<![A-Za-z0-9_.-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)")
LONG_WORD = re.compile(r"(?<!\S)\S{32}")

#: In this order where spans begin at one place. The last two are confirmed by structure.
KINDS = ("assign", "access", "hex", "key", "signed")
#: Names that begin a public key in wire format.
WIRE_KEYS = (b"ssh-rsa", b"ssh-dss", b"ssh-ed25519", b"ecdsa-sha2-")
#: Fields of a public key, its name included; elliptic ones have three.
WIRE_FIELDS = {b"ssh-rsa": 3, b"ssh-dss": 5, b"ssh-ed25519": 2}
PRIVATE_MAGIC = b"openssh-key-v1\0"

Span = tuple[int, int, int]


def decoded(text: str) -> bytes:
    """Base64 of either alphabet, white space and missing padding allowed; b"" if it isn't any."""
    text = "".join(text.split()).rstrip("=").replace("-", "+").replace("_", "/")
    text = text[:len(text) - (len(text) % 4 == 1)]
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4))
    except (binascii.Error, ValueError):
        return b""


def field(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the content of the length-prefixed (DER) field at ``at``."""
    if at + 2 > len(data):
        return None
    size, start = data[at + 1], at + 2
    if size > 128:
        start += size - 128
        if size > 132 or start > len(data):
            return None
        size = int.from_bytes(data[at + 2:start], "big")
    elif size == 128:
        return None
    return data[at], start, start + size


def fields(data: bytes, start: int, end: int) -> list[tuple[int, int, int]]:
    """The fields that fill ``start`` to ``end`` exactly, or none."""
    out = []
    while start < end:
        one = field(data, start)
        if one is None or one[2] > end:
            return []
        out.append(one)
        start = one[2]
    return out


def wire_fields(data: bytes, at: int, most: float) -> tuple[int, int]:
    """How many fields with a four-byte length follow from ``at``, up to ``most``, and where they end."""
    n = 0
    while n < most and at + 4 <= len(data) and (end := at + 4 + int.from_bytes(data[at:at + 4], "big")) <= len(data):
        at, n = end, n + 1
    return n, at


def is_wire_key(data: bytes) -> bool:
    return data[:3] == b"\0\0\0" and data[4:].startswith(WIRE_KEYS)


def key_size(data: bytes) -> int:
    """Bytes of the key that ``data`` begins with; 0 if there is none."""
    if data.startswith(PRIVATE_MAGIC):
        # cipher, key derivation and its options; a count; so many public keys and the private part
        n, at = wire_fields(data, len(PRIVATE_MAGIC), 3)
        keys = int.from_bytes(data[at:at + 4], "big") + 1
        m, end = wire_fields(data, at + 4, keys)
        return end if n == 3 and m == keys else len(data)
    if is_wire_key(data):
        name = data[4:4 + data[3]]
        usual = 3 if name.startswith(b"ecdsa-") and b"-cert-" not in name else float("inf")
        n, end = wire_fields(data, 0, WIRE_FIELDS.get(name, usual))
        return end if n >= 2 else 0
    outer = field(data, 0)
    if outer is None or outer[0] != 0x30 or outer[2] > len(data):
        return 0
    inner = fields(data, outer[1], outer[2])
    tags = [tag for tag, _, _ in inner]
    private = tags[:1] == [2] and (
        len(tags) >= 6 and set(tags) == {2}  # RSA and DSA: integers only
        or tags[1:3] == [0x30, 4]            # algorithm, then the wrapped key
        or tags[1:2] == [4] and len(tags) > 2)  # elliptic curve
    public = tags == [0x30, 3] and bool(fields(data, *inner[0][1:]))
    return outer[2] if private or public else 0


def encoded_keys(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of the keys in base64, over as many lines as each one needs."""
    at = 0
    while first := ENCODED.search(text, at):
        at = first.end()
        head = decoded(first[0])
        outer = field(head, 0)
        if head.startswith(PRIVATE_MAGIC) or is_wire_key(head):
            wanted = len(text)
        else:
            wanted = -(-outer[2] * 4 // 3) if outer else 0
        lines, held = [first.span()], len(first[0])
        while held < wanted and (more := NEXT_LINE.match(text, lines[-1][1])):
            lines.append(more.span(1))
            held += len(more[1])
        if size := key_size(decoded("".join(text[a:b] for a, b in lines))):
            # the span ends with the character that holds the key's last bits
            left = -(-size * 4 // 3)
            for start, end in lines:
                if left <= end - start:
                    break
                left -= end - start
            at = start + min(left, end - start)
            at += len(re.match("={0,2}", text[at:at + 2])[0])
            yield first.start(), at


def is_signed_token(head: str, body: str) -> bool:
    """Whether the first part is a header that names an algorithm, and there is a payload."""
    try:
        header = json.loads(decoded(head))
    except ValueError:
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and bool(decoded(body))


def pattern_spans(text: str) -> list[Span]:
    """(start, kind, end) of assignments, access keys and hex runs."""
    lower = text.lower()
    found = []
    if any(w in lower for w in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def structure_spans(text: str) -> list[Span]:
    """(start, kind, end) of keys and signed tokens that decode and parse."""
    if not LONG_WORD.search(text):
        return []
    found = [(m.start(), 4, m.end()) for m in SIGNED.finditer(text) if is_signed_token(m[1], m[2])]
    found += [(start, 3, end) for start, end in encoded_keys(text)]
    for m in HEX_BYTES.finditer(text):
        if size := key_size(bytes.fromhex(m[0])):
            found.append((m.start(), 3, m.start() + 2 * size))
    return found


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def scan(text: str | None) -> tuple[int, int, int, str, str]:
    base = pattern_spans(text or "")
    count = [sum(kind == k for _, kind, _ in base) for k in range(3)]
    return (*count, hashlib.sha256(listed(base).encode()).hexdigest(),
            listed(base + structure_spans(text or "")))


RESULT = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


def scan_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    names = [part.split()[0] for part in RESULT.split(", ")]
    for texts in batches:
        yield pd.DataFrame([scan(t) for t in texts], columns=names)


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, counts of assignments, access keys and hex runs, a
    digest of those spans, and ``spans``: all of them and the confirmed keys and signed
    tokens as kind:start:end (characters, end exclusive), by start.

    Whole texts are read; null counts as empty and has no spans. Repeated rows give
    repeated results. Extra columns are ignored.
    """
    found = F.pandas_udf(scan_texts, RESULT)
    return docs.select("doc_id", found("text").alias("_found")).select("doc_id", "_found.*")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where the documents hold passwords, tokens and keys."""
    return find_secrets(spark.read.parquet(table_path(folder, "documents")))
