"""Find secrets in texts: by their form, and by decoding what looks encoded.

Three kinds are found by form alone: values assigned to names such as password
or token (``assign``), access key ids (``access``) and long hexadecimal runs
(``hex``). Others must prove their structure first. Runs of base64 or
hexadecimal characters are decoded and reported if the bytes are a key in DER
or OpenSSH encoding, whose nested lengths must fill each other exactly
(``key``), or if they are a token of three dotted parts whose first part is a JSON header that
names its algorithm (``signed``). A key block in PEM armour is decoded whole; if
its header lines say that it is encrypted, it must name its cipher and consist of
whole cipher blocks.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "key", "signed")
BASE_KINDS = KINDS[:3]

# (?a) keeps letters in either case to A-Z and a-z
_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_NAMED = ("passw", "secret", "token", "api")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
_MARK = re.compile(r"-----(BEGIN|END) ([A-Z ]*KEY)-----")
_HEADER = re.compile(r"[A-Za-z][A-Za-z0-9-]*:")
_BODY = re.compile(r"[A-Za-z0-9+/=\s]+")
_ENCRYPTED = re.compile(r"(?s)Proc-Type:\s*4,\s*ENCRYPTED.*DEK-Info:\s*[A-Z0-9-]+,\s*[0-9A-Fa-f]{16,}")
_OPENSSH = b"openssh-key-v1\0"
#: DER keys are SEQUENCEs, so base64 begins with M and hexadecimal digits with 30; OpenSSH keys begin with their name.
_ENCODED = re.compile(r"(?<![A-Za-z0-9+/])(?:M|b3BlbnNzaC1rZXktdjEA)[A-Za-z0-9+/]{39,}={0,2}|(?<![0-9A-Fa-f])30[0-9A-Fa-f]{60,}")


def is_nested(data: bytes, depth: int = 0) -> bool:
    """Whether the bytes are DER values whose lengths, and those of what they hold, add up."""
    at = 0
    while at < len(data):
        if at + 2 > len(data) or depth > 20:
            return False
        tag, size = data[at], data[at + 1]
        at += 2
        if size > 127:
            n = size & 127
            if not 0 < n <= 4 or at + n > len(data):
                return False
            size = int.from_bytes(data[at:at + n], "big")
            at += n
        if at + size > len(data) or tag & 0x1F == 0x1F or tag & 0x20 and not is_nested(data[at:at + size], depth + 1):
            return False
        at += size
    return True


def is_key(data: bytes) -> bool:
    """One DER SEQUENCE that fills the data and begins with a number or another SEQUENCE, as key encodings do."""
    if len(data) < 16 or data[0] != 0x30 or not is_nested(data):
        return False
    inner = data[2 + (data[1] & 127 if data[1] > 127 else 0):]
    return inner[:1] in (b"\x02", b"\x30")


def _fields(data: bytes) -> list[bytes] | None:
    """The fields that the data consists of, each after its length in four bytes; None if the lengths do not add up."""
    out, at = [], 0
    while at < len(data):
        size = int.from_bytes(data[at:at + 4], "big")
        if at + 4 + size > len(data):
            return None
        out.append(data[at + 4:at + 4 + size])
        at += 4 + size
    return out


def is_openssh_key(data: bytes) -> bool:
    """The name of the format, cipher, key derivation and its options, a number of public keys, these, and the private part."""
    if not data.startswith(_OPENSSH):
        return False
    at = len(_OPENSSH)
    for _ in range(3):
        at += 4 + int.from_bytes(data[at:at + 4], "big")
    keys, number = _fields(data[at + 4:]), int.from_bytes(data[at:at + 4], "big")
    return bool(keys) and 0 < number == len(keys) - 1 and all(_fields(k) for k in keys[:-1]) and len(keys[-1]) >= 8


def _armoured(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, headers, body) of each block between two marks of one kind of key."""
    out, begin = [], None
    for mark in _MARK.finditer(text):
        if mark[1] == "BEGIN":
            begin = mark
        elif begin is not None and begin[2] == mark[2]:
            lines, k = text[begin.end():mark.start()].split("\n"), 1
            while k < len(lines) and not lines[0].strip() and (_HEADER.match(lines[k]) or k > 1 and lines[k][:1] in (" ", "\t")):
                k += 1
            headers, body = ("\n".join(lines[:k]), "\n".join(lines[k:])) if k > 1 else ("", "\n".join(lines))
            if _BODY.fullmatch(body):
                out.append((begin.start(), mark.end(), headers, body))
            begin = None
    return out


def _is_armoured_key(headers: str, body: str) -> bool:
    data = _decoded(re.sub(r"\s", "", body))
    return is_key(data) or is_openssh_key(data) or bool(_ENCRYPTED.search(headers)) and len(data) >= 16 and len(data) % 8 == 0


def _decoded(text: str) -> bytes:
    try:
        if re.fullmatch(r"30[0-9A-Fa-f]+", text):
            return bytes.fromhex(text[:len(text) // 2 * 2])
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (ValueError, binascii.Error):
        return b""


def _has_header(token: str) -> bool:
    first = token.partition(".")[0]
    try:
        header = json.loads(base64.urlsafe_b64decode(first + "=" * (-len(first) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret, by start and then by kind; positions count characters, the end is exclusive."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMED):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    armoured = _armoured(text) if "-----BEGIN " in text else []
    found += [("key", start, end) for start, end, headers, body in armoured if _is_armoured_key(headers, body)]
    starts = [start for start, *_ in armoured]
    for m in _ENCODED.finditer(text):
        block = bisect_right(starts, m.start()) - 1
        if (block < 0 or m.start() >= armoured[block][1]) and (is_key(data := _decoded(m[0])) or is_openssh_key(data)):
            found.append(("key", *m.span()))
    if "eyJ" in text:
        found += [("signed", *m.span()) for m in _SIGNED.finditer(text) if _has_header(m[0])]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, secrets) for each row: an array of (kind, start, end), empty for texts without secrets and null texts."""
    @F.pandas_udf("array<struct<kind string, start int, end int>>")
    def secrets(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda t: [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)])

    return docs.select("doc_id", secrets(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("secrets"))
