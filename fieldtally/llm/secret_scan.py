"""Detect secrets in text by regex matching and by decoding and validating candidates."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import suppress
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fieldtally.llm.batches import Columns, map_text_column
from fieldtally.llm.corpus import valid_utf8_text
from fieldtally.llm.encoded_text import (
    BASE64,
    HEX,
    DigitStream,
    Encoding,
    decode_base64,
)
from fieldtally.llm.key_formats import validate_jwt_structure, parse_private_key

Span = tuple[str, int, int]

# Patterns reported without decoding: (regex, capture group of the value, minimum value length).
PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}

# Candidates validated by decoding. A base64-encoded JSON object starts with "ew" or "ey".
_JWT_PATTERN = r"(e[wy][\w-]{14,})\.[\w-]*\.([\w-]{40,})"
_BOUNDARY_LOOKBEHIND = r"(?:(?<![\w-])|(?<=\\[nrt])|(?<=%[0-3][0-9A-F]))"

# Key prefixes as space-separated digits, in order: a long-form ASN.1 sequence, a short-form one
# starting with an integer or a sequence, OpenSSH's "openss", and an OpenPGP secret key whose
# version follows a one-byte or two-byte length.
_KEY_PREFIXES = {
    BASE64: (
        "M I [E-T]",
        "M [A-H] [A-Za-z0-9] [Cw]",
        "b 3 B l b n N z",
        "[lx] [A-Zab] [AEIMQUYcgkosw048] [EFG]",
        "[lx] [QRcd] [A-Za-z0-9+/] [A-Za-z0-9+/] B",
    ),
    HEX: (
        "3 0 8 [1-4]",
        "3 0 [0-7] [0-9a-fA-F] [03] [20]",
        "6 [fF] 7 0 6 5 6 [eE] 7 3 7 3",
        "[9cC] [45] [0-9a-fA-F] [0-9a-fA-F] 0 [456]",
        "[9cC] 5 [01cdCD] [0-9a-fA-F] [0-9a-fA-F] [0-9a-fA-F] 0 [456]",
    ),
}

# "PRIVAT", "RIVATE" and "IVATE " in base64. An encoded key file contains one of these regardless
# of the byte alignment of its ASCII armour.
_BASE64_ARMOUR_MARKERS = ("U F J J V k F U", "U k l W Q V R F", "S V Z B V E U g")

_PREFILTER_PATTERN = "|".join(
    [
        *(pattern for pattern, *_ in PATTERNS.values()),
        _JWT_PATTERN,
        *(
            "|".join(prefixes).replace(" ", enc.gap)
            for enc, prefixes in _KEY_PREFIXES.items()
        ),
        "|".join(_BASE64_ARMOUR_MARKERS).replace(" ", BASE64.gap),
    ]
)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, a usually empty array of (``kind``, ``start``, ``end``).

    Offsets are 0-based code point positions, and ``end`` is exclusive. For ``PATTERNS``, the span
    is the full match, and matches of the same kind do not overlap. Validated secrets are also
    reported: JWTs, and ASN.1, OpenSSH and OpenPGP private keys in base64 or hex, with or without
    ASCII armour. A key may have any length, be line-wrapped anywhere, and be quoted or escaped as
    in source code, JSON or a URL. An armoured key may also be base64-encoded a second time, as in
    deployment configs. A key's span runs from its first encoded digit to its last.

    Spans are sorted by start, then in ``PATTERNS`` order with validated secrets last. Null text has
    no secrets, and duplicate rows are reported separately. Other columns are ignored, and empty
    input gives empty output. Long texts are never truncated.
    """
    return map_text_column(
        docs.select("doc_id", valid_utf8_text().alias("text")),
        _scan_batch,
        "secrets array<struct<kind: string, start: long, end: long>>",
    )


def _scan_batch(texts: pa.Array) -> Columns:
    """Scan a batch, using a linear-time prefilter so that most texts skip the detailed scan."""
    hits = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        [
            _find_secret_spans(text.as_py()) if hit else []
            for text, hit in zip(texts, hits)
        ]
    ]


def _find_secret_spans(text: str) -> list[Span]:
    finders = (
        _find_pattern_matches,
        _find_private_keys,
        _find_keys_in_encoded_files,
        _find_jwts,
    )
    return sorted(
        (span for find in finders for span in find(text)), key=lambda span: span[1]
    )


def _find_pattern_matches(text: str) -> Iterator[Span]:
    for kind, (pattern, group, min_length) in PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[group]) >= min_length:
                yield kind, *match.span()


def _find_jwts(text: str) -> Iterator[Span]:
    for match in re.finditer(_BOUNDARY_LOOKBEHIND + _JWT_PATTERN, text, re.ASCII):
        with suppress(ValueError):
            validate_jwt_structure(decode_base64(match[1]), decode_base64(match[2]))
            yield "signed_token", *match.span()


def _find_private_keys(text: str) -> Iterator[Span]:
    """Yield private key spans, reusing each digit stream across candidates for linear run time."""
    for encoding, prefixes in _KEY_PREFIXES.items():
        prefix_pattern = _compile_prefix_pattern(prefixes, encoding)
        stream = None
        pos = 0
        while candidate := prefix_pattern.search(text, pos):
            start = candidate.start()
            pos = candidate.start() + 1
            if stream is None or start >= stream.end:
                stream = DigitStream(text, start, encoding)
            with suppress(ValueError):
                data = stream.from_place(start)
                kind, size = parse_private_key(data)
                yield kind, start, (pos := data.place_after(size))


def _find_keys_in_encoded_files(text: str) -> Iterator[Span]:
    """Yield the spans of private keys inside base64-encoded key files.

    Each stream is decoded at most once for each of the four possible base64 alignments.
    """
    stream, seen_alignments = None, set()
    for marker in _compile_prefix_pattern(_BASE64_ARMOUR_MARKERS, BASE64).finditer(
        text
    ):
        if stream is None or marker.start() >= stream.end:
            stream = DigitStream(text, marker.start(), BASE64)
            seen_alignments = set()
        data = stream.from_place(marker.start())
        if data.first % 4 not in seen_alignments:
            seen_alignments.add(data.first % 4)
            for kind, start, end in _find_private_keys(
                data[0 : len(data)].decode("latin-1")
            ):
                yield kind, data.place_of(start), data.place_after(end)


@cache
def _compile_prefix_pattern(
    prefixes: tuple[str, ...], encoding: Encoding
) -> re.Pattern:
    return re.compile("|".join(prefixes).replace(" ", f"{encoding.gap}+"), re.ASCII)
