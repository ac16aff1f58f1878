"""Decode base64 or hex embedded in text, regardless of line wrapping, quoting or escaping.

Consecutive digits are collected once and decoded lazily. This gives random access to the bytes, so
a parser can seek by length fields without decoding the data in between.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

# Separators allowed between digits. The patterns work in both the Python and Arrow regex engines.
_SEPARATOR_PATTERNS = (
    r"\n[ \t]*// ",  # line comment continuation
    r"[\s#>*|]",  # whitespace, comment markers and blockquote markers
    r"""["'`](?:[\s+,.]|\\[nrt]?)*["'`]""",  # boundary between adjacent string literals
    r"\\+(?:[nrt]|u000[9aAdD])?",  # escaped whitespace, or the backslash before a slash or quote
    r"%0[9aAdD]|&#(?:1[03]|x[aAdD]);|<br ?/?>",  # line breaks in URLs and markup
)

# Prefix of the JSON and URL escape sequences for "+", "/" and "=".
_ESCAPE_PATTERN = r"(?:(?<=\\)u00|%)"


@dataclass(frozen=True)
class Encoding:
    """A binary-to-text encoding with ``bits`` per digit. ``digit`` is its regex character class."""

    bits: int
    digit: str
    gaps: tuple[str, ...]
    decode: Callable[[str], bytes]

    @cached_property
    def gap(self) -> str:
        return f"(?:{'|'.join(self.gaps)})*"

    @cached_property
    def next_run(self) -> re.Pattern:
        escaped = f"{_ESCAPE_PATTERN}(?P<code>2[bfBF])|" if "+" in self.digit else ""
        return re.compile(
            f"{self.gap}+(?:{escaped}(?P<digits>{self.digit}+))", re.ASCII
        )

    @cached_property
    def padding(self) -> re.Pattern:
        return re.compile(f"{self.gap}+(?:=|{_ESCAPE_PATTERN}3[dD])", re.ASCII)


def decode_base64(digits: str) -> bytes:
    """Decode unpadded standard or URL-safe base64, ignoring a last digit that completes no byte."""
    return base64.urlsafe_b64decode(
        digits[: len(digits) - (len(digits) % 4 == 1)] + "=="
    )


def decode_hex(digits: str) -> bytes:
    return bytes.fromhex(digits[: len(digits) - len(digits) % 2])


BASE64 = Encoding(6, "[A-Za-z0-9+/]", _SEPARATOR_PATTERNS, decode_base64)
HEX = Encoding(4, "[0-9a-fA-F]", (r"[:,]|0x|\\+x", *_SEPARATOR_PATTERNS), decode_hex)


class DigitStream:
    """The consecutive encoded digits starting at a text position, with separators removed."""

    def __init__(self, text: str, start: int, encoding: Encoding) -> None:
        self.text, self.encoding = text, encoding
        runs = []
        self._text_ends = [start]
        self._digit_ends = [0]
        while run := encoding.next_run.match(text, self.end):
            runs.append(run["digits"] or chr(int(run["code"], 16)))
            self._text_ends.append(run.end())
            self._digit_ends.append(self._digit_ends[-1] + len(runs[-1]))
        self.digits = "".join(runs)

    @property
    def end(self) -> int:
        return self._text_ends[-1]

    def from_place(self, pos: int) -> LazyDecodedBytes:
        """Return a lazy byte view starting from the digit at text position ``pos``."""
        run_idx = bisect_right(self._text_ends, pos)
        return LazyDecodedBytes(
            self, max(self._digit_ends[run_idx] - (self._text_ends[run_idx] - pos), 0)
        )

    def place_after(self, digit_idx: int) -> int:
        """Return the text position just after the digit at ``digit_idx``."""
        run_idx = bisect_right(self._digit_ends, digit_idx)
        return self._text_ends[run_idx] - (self._digit_ends[run_idx] - digit_idx - 1)


@dataclass(frozen=True)
class LazyDecodedBytes:
    """A byte view of a stream starting at digit index ``first``. Slices are decoded on demand."""

    stream: DigitStream
    first: int

    def __len__(self) -> int:
        return (len(self.stream.digits) - self.first) * self.stream.encoding.bits // 8

    def __getitem__(self, span: slice) -> bytes:
        # Align to 3-byte groups, which are a whole number of digits in both encodings.
        digits_per_group = 24 // self.stream.encoding.bits
        skip_bytes = span.start % 3
        start = self.first + span.start // 3 * digits_per_group
        stop = self.first + (span.stop + 2) // 3 * digits_per_group
        decoded = self.stream.encoding.decode(self.stream.digits[start:stop])
        return decoded[skip_bytes : skip_bytes + span.stop - span.start]

    def place_of(self, offset: int) -> int:
        """Return the text position of the first digit that encodes the byte at ``offset``."""
        return (
            self.stream.place_after(
                self.first + 8 * offset // self.stream.encoding.bits
            )
            - 1
        )

    def place_after(self, size: int) -> int:
        """Return the text position just after the first ``size`` bytes and their padding, if any."""
        encoding = self.stream.encoding
        pos = self.stream.place_after(self.first + (8 * size - 1) // encoding.bits)
        for _ in range(-8 * size % encoding.bits // 2):
            if padding := encoding.padding.match(self.stream.text, pos):
                pos = padding.end()
        return pos
