"""Secrets in text: pattern matches, and encoded keys and tokens confirmed by their structure.

Patterns alone either miss keys or report every long identifier.  So base64 and
hexadecimal text is also decoded, and reported only when the bytes have the structure of a
secret: DER with nested lengths that add up and a leading version number, OpenSSH private
key fields, or a signed token whose header is JSON that names an algorithm.

A key is looked for from every place where its first bytes could stand, and ends where the
length that they state does.  So it doesn't matter what text comes before and after.

A linear-time search over a whole column picks the few texts worth a closer look.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "der", "openssh", "jwt")

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.(eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+")

#: Where base64 of a DER sequence or of an OpenSSH private key may begin, in either alphabet.
ENCODED_START = re.compile(r"(?=M[B-J][A-Za-z0-9+/_-]{6}|b3BlbnNzaC1rZXktdjEA)")
ENCODED_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
LINE_END = re.compile(r"[ \t]*\r?\n[ \t]*")
PADDING = re.compile("={0,2}")
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30(?:[0-9A-Fa-f]{2}){31,}(?![0-9A-Fa-f])")

#: A text without a match here has none of the above (RE2 syntax).
CANDIDATE = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{8}"""
    r"|AKIA[A-Z0-9]{12}|[0-9a-f]{32}|eyJ[A-Za-z0-9_-]+\.eyJ|[A-Za-z0-9+/_-]{32}"
)


def _der_fields(data: bytes, at: int, end: int) -> list[tuple[int, int, int]] | None:
    """(tag, start, end) of the DER fields that fill data[at:end] exactly; None if they don't."""
    fields = []
    while at < end:
        if at + 2 > end:
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size & 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > end:
                return None
            size = int.from_bytes(data[at : at + width], "big")
            at += width
        if at + size > end:
            return None
        fields.append((tag, at, at + size))
        at += size
    return fields


def is_der_key(data: bytes) -> bool:
    """Whether the bytes are a private key: one sequence, a small version number, then key fields."""
    outer = _der_fields(data, 0, len(data)) if data[:1] == b"\x30" else None
    if not outer or len(outer) != 1:
        return False
    inner = _der_fields(data, *outer[0][1:])
    if not inner or len(inner) < 3 or inner[0][0] != 0x02 or inner[0][2] - inner[0][1] != 1 or data[inner[0][1]] > 1:
        return False
    return all(_der_fields(data, a, b) is not None for tag, a, b in inner if tag & 0x20)


def is_openssh_key(data: bytes) -> bool:
    """Whether the bytes start like an OpenSSH private key: magic, then three length-prefixed names."""
    return openssh_size(data) is not None


def openssh_size(data: bytes) -> int | None:
    """Bytes of the OpenSSH private key at the start, all of them if its inner lengths don't fit; None if there is none."""
    magic = b"openssh-key-v1\0"
    if not data.startswith(magic):
        return None

    def after(at: int, fields: int) -> int | None:
        for _ in range(fields):
            at += 4 + int.from_bytes(data[at : at + 4], "big")
            if at > len(data):
                return None
        return at

    at = after(len(magic), 3)
    if at is None or at + 4 > len(data):
        return None
    keys = int.from_bytes(data[at : at + 4], "big")
    return after(at + 4, keys + 1) or len(data) if keys < 100 else len(data)


def der_size(data: bytes) -> int | None:
    """Stated size of the DER sequence at the start, if a version number follows its length."""
    if len(data) < 6 or data[0] != 0x30:
        return None
    width = data[1] & 0x7F if data[1] & 0x80 else 0
    body = 2 + width
    if width > 3 or data[body : body + 2] != b"\2\1"[: len(data) - body]:
        return None
    return body + (int.from_bytes(data[2:body], "big") if width else data[1])


def _json_part(part: str) -> object:
    try:
        return json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (ValueError, binascii.Error, RecursionError):
        return None


def is_signed_token(header: str, claims: str) -> bool:
    """Whether two base64url parts are a token's JSON header with an algorithm and its JSON claims."""
    head = _json_part(header)
    return isinstance(head, dict) and isinstance(head.get("alg"), str) and isinstance(_json_part(claims), dict)


def _decoded(body: str) -> bytes:
    """Bytes of base64 text in either alphabet, without padding; a last character that holds no whole byte is left out."""
    body = body[: len(body) - (len(body) % 4 == 1)]
    return base64.b64decode(body.translate({45: "+", 95: "/"}) + "=" * (-len(body) % 4))


def _encoded_text(text: str, at: int, limit: int | None = None) -> tuple[str, int]:
    """Base64 characters from ``at`` on across line ends, ``limit`` at most, and where they end."""
    parts, size, end = [], 0, at
    while line := ENCODED_LINE.match(text, at):
        part = line[0] if limit is None else line[0][: limit - size]
        parts.append(part)
        size, end = size + len(part), at + len(part)
        following = LINE_END.match(text, line.end())
        if size == limit or not following:
            break
        at = following.end()
    return "".join(parts), end


def _decoded_keys(text: str) -> list[tuple[int, int, str]]:
    found, done = [], 0
    for start in (m.start() for m in ENCODED_START.finditer(text)):
        if start < done:
            continue
        kind = "der" if text[start] == "M" else "openssh"
        if kind == "der":
            size = der_size(_decoded(text[start : start + 8]))
        else:
            size = openssh_size(_decoded(_encoded_text(text, start)[0]))
        if size is None:
            continue
        chars = -(-size * 4 // 3)
        body, end = _encoded_text(text, start, chars)
        if len(body) == chars and (kind == "openssh" or is_der_key(_decoded(body)[:size])):
            done = PADDING.match(text, end).end()
            found.append((start, done, kind))
    for match in HEX_KEY.finditer(text):
        if is_der_key(bytes.fromhex(match[0])):
            found.append((*match.span(), "der"))
    return found


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, in code points with the end left out, by start and then kind."""
    found = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(*m.span(), "hex") for m in HEX.finditer(text) if len(m[0]) >= 32]
    found += _decoded_keys(text)
    found += [(*m.span(), "jwt") for m in SIGNED.finditer(text) if is_signed_token(m[1], m[2])]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("kind", T.StringType())]))
_ARROW_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))


@F.arrow_udf(SPANS)
def _spans(texts: pa.Array) -> pa.Array:
    worth = pc.fill_null(pc.match_substring_regex(texts, CANDIDATE), False).to_pylist()
    return pa.array([
        [{"start": a, "end": b, "kind": k} for a, b, k in find_secrets(texts[i].as_py())] if look else []
        for i, look in enumerate(worth)
    ], _ARROW_SPANS)


def secret_spans(text: Column) -> Column:
    """array<struct<start, end, kind>> of the secrets in each text, in order; empty for null."""
    return _spans(text)


@F.arrow_udf(T.StringType())
def _redacted(texts: pa.Array, spans: pa.Array, mark: pa.Array) -> pa.Array:
    out = []
    for i, found in enumerate(spans.to_pylist()):
        if not found:
            out.append(texts[i].as_py())
            continue
        text, parts, at = texts[i].as_py(), [], 0
        for s in found:
            if s["start"] >= at:
                parts += [text[at : s["start"]], mark[i].as_py()]
            at = max(at, s["end"])
        out.append("".join([*parts, text[at:]]))
    return pa.array(out, pa.string())


MARK = "[SECRET]"


def redact(text: Column, mark: str = MARK) -> Column:
    """The text with every secret replaced by ``mark``; overlapping secrets share one mark."""
    return _redacted(text, secret_spans(text), F.lit(mark))
