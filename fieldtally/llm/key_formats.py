"""Detect private keys and signed tokens by validating their structure.

Each parser takes decoded bytes and raises ``ValueError`` if they do not match its format. Public
keys and certificates are also well formed, but have different structures. Key parsers seek from
header to header using the declared lengths, so a key of any size takes the same few reads.
"""

from __future__ import annotations

import json
import re
from contextlib import suppress
from typing import NamedTuple

from fieldtally.llm.encoded_text import LazyDecodedBytes

# Maps ASN.1 tags to the letters used in the patterns below.
_TAG_LETTERS = {0x02: "I", 0x04: "O", 0x30: "S", 0x81: "x", 0xA0: "x", 0xA1: "x"}

# Members of the outer sequence (RFC 8017, 5915, 5958): Integer, Octets, Sequence, optional extra.
_KEY_TAG_PATTERNS = {
    "rsa_key": "I{9}S?",
    "dsa_key": "I{6}",
    "ec_key": "IOx*",
    "pkcs8_key": "ISOx*",
    "encrypted_key": "SO",
}

_OID_TAG = 0x06

# OID arcs 1.2.840.113549.1.5 and 1.2.840.113549.1.12: password-based encryption schemes.
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)

# No supported key format has more members than this.
_MAX_DER_MEMBERS = 10

_DER_SEQUENCE = b"\x30"
_SSH_MAGIC = b"openssh-key-v1\0"

# OpenPGP packet tags (RFC 9580): secret key, signature, and the other packets a key may contain
# (secret subkey, trust, user id, public subkey and user attribute).
_PGP_SECRET_KEY = 5
_PGP_SIGNATURE = 2
_PGP_PARTS = (7, 12, 13, 14, 17)
_PGP_VERSIONS = (4, 5, 6)

# Public fields of each OpenPGP signing algorithm: a curve OID, an MPI, or a fixed number of bytes.
_PGP_PUBLIC_FIELDS = {
    1: ("number",) * 2,  # RSA
    3: ("number",) * 2,  # RSA, for signing only
    17: ("number",) * 4,  # DSA
    19: ("curve", "number"),  # ECDSA
    22: ("curve", "number"),  # EdDSA
    27: (32,),  # Ed25519
    28: (57,),  # Ed448
}

# OpenPGP S2K usage octets: secret fields are unencrypted or use one of three password-based modes.
_PGP_S2K_USAGES = (b"\0", b"\xfd", b"\xfe", b"\xff")

# Every part of a key is signed, so at most this many packets appear between two signatures.
_MAX_UNSIGNED_PACKETS = 3

# JWT signature sizes in bytes, by algorithm (RFC 7518, 8037).
_RSA_SIZES = range(128, 2049, 64)
_SIGNATURE_SIZES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **dict.fromkeys(("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), _RSA_SIZES),
}


class _Element(NamedTuple):
    """An ASN.1 or OpenPGP tag and the byte range of its content."""

    tag: int
    start: int
    stop: int


def parse_private_key(data: LazyDecodedBytes) -> tuple[str, int]:
    """Return the type and byte length of the private key at the start of ``data``."""
    parsers = {_DER_SEQUENCE: _parse_der_key, _SSH_MAGIC[:1]: _parse_ssh_key}
    return parsers.get(data[0:1], _parse_pgp_key)(data)


def validate_jwt_structure(header: bytes, signature: bytes) -> None:
    """Check that the header is a JSON object whose algorithm matches the signature length."""
    try:
        has_valid_length = len(signature) in _SIGNATURE_SIZES[json.loads(header)["alg"]]
    except (KeyError, TypeError, RecursionError) as error:
        raise ValueError("The header names no signing algorithm") from error
    _require(has_valid_length)


def _parse_der_key(data: LazyDecodedBytes) -> tuple[str, int]:
    root = _parse_der_element(data, 0, len(data))
    members = _parse_der_members(data, root)
    tags = "".join(_TAG_LETTERS.get(member.tag, "?") for member in members)
    key_type = next(
        (
            name
            for name, pattern in _KEY_TAG_PATTERNS.items()
            if re.fullmatch(pattern, tags)
        ),
        None,
    )
    _require(key_type is not None)
    if key_type == "encrypted_key":
        _require(_read_algorithm_oid(data, members[0]).startswith(_PBE_OID_PREFIXES))
    else:
        _require(_read_content_prefix(data, members[0]) in (b"\0", b"\1"))
    if key_type == "pkcs8_key":
        _read_algorithm_oid(data, members[1])
        _require(len(_parse_der_members(data, members[2])) == 1)
    return key_type, root.stop


def _read_algorithm_oid(data: LazyDecodedBytes, identifier: _Element) -> bytes:
    members = _parse_der_members(data, identifier)
    _require(bool(members) and members[0].tag == _OID_TAG)
    return _read_content_prefix(data, members[0])


def _read_content_prefix(data: LazyDecodedBytes, element: _Element) -> bytes:
    """Read just enough content to identify a version or an algorithm family."""
    return data[
        element.start : min(element.stop, element.start + len(_PBE_OID_PREFIXES[0]))
    ]


def _parse_der_members(data: LazyDecodedBytes, parent: _Element) -> list[_Element]:
    """Parse the child elements, which must exactly fill the parent's content."""
    members, offset = [], parent.start
    while offset < parent.stop:
        _require(len(members) < _MAX_DER_MEMBERS)
        members.append(_parse_der_element(data, offset, parent.stop))
        offset = members[-1].stop
    return members


def _parse_der_element(data: LazyDecodedBytes, offset: int, limit: int) -> _Element:
    _require(offset + 2 <= limit)
    (tag, length), start = data[offset : offset + 2], offset + 2
    if length > 0x7F:
        start += length & 0x7F
        length = int.from_bytes(data[offset + 2 : start])
    _require(start + length <= limit)
    return _Element(tag, start, start + length)


def _parse_ssh_key(data: LazyDecodedBytes) -> tuple[str, int]:
    """Parse an OpenSSH key: cipher, KDF, KDF options, key count of 1, public and private parts."""

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
        _require(offset <= len(data))
        return offset

    _require(data[0 : len(_SSH_MAGIC)] == _SSH_MAGIC)
    key_count_offset = skip_strings(len(_SSH_MAGIC), 3)
    _require(int.from_bytes(data[key_count_offset : key_count_offset + 4]) == 1)
    return "ssh_key", skip_strings(key_count_offset + 4, 2)


def _parse_pgp_key(data: LazyDecodedBytes) -> tuple[str, int]:
    """Parse a secret key packet and its user ids and subkeys through the last binding signature."""
    packet = _parse_pgp_packet(data, 0)
    _validate_pgp_secret_key(data, packet)
    end = num_unsigned = 0
    # Stop at the first bytes that do not parse as a valid packet.
    with suppress(ValueError):
        while num_unsigned <= _MAX_UNSIGNED_PACKETS:
            packet = _parse_pgp_packet(data, packet.stop)
            if packet.tag == _PGP_SIGNATURE:
                version, _, algorithm, *_ = _read_content_prefix(data, packet)
                _require(version in _PGP_VERSIONS and algorithm in _PGP_PUBLIC_FIELDS)
                end, num_unsigned = packet.stop, 0
            else:
                _require(packet.tag in _PGP_PARTS)
                num_unsigned += 1
    _require(end > 0)
    return "pgp_key", end


def _validate_pgp_secret_key(data: LazyDecodedBytes, packet: _Element) -> None:
    """Check that secret fields follow the version, creation time, algorithm and public fields."""
    offset = packet.start + 6
    version, *_, algorithm = data[packet.start : offset]
    _require(packet.tag == _PGP_SECRET_KEY)
    _require(version in _PGP_VERSIONS and algorithm in _PGP_PUBLIC_FIELDS)
    if version > 4:
        offset += 4
    for field in _PGP_PUBLIC_FIELDS[algorithm]:
        if field == "curve":
            offset += 1 + int.from_bytes(data[offset : offset + 1])
        elif field == "number":
            offset += 2 + (int.from_bytes(data[offset : offset + 2]) + 7) // 8
        else:
            offset += field
    _require(offset + 1 < packet.stop and data[offset : offset + 1] in _PGP_S2K_USAGES)


def _parse_pgp_packet(data: LazyDecodedBytes, offset: int) -> _Element:
    """Parse a packet header. The tag byte (legacy) or first length byte sizes the length field."""
    tag_byte, length_byte = data[offset : offset + 2]
    _require(tag_byte >= 0x80)
    if tag_byte < 0xC0:
        tag = tag_byte >> 2 & 0x0F
        start = offset + 1 + (1 << (tag_byte & 3))
        length = int.from_bytes(data[offset + 1 : start])
    elif length_byte < 0xC0:
        tag = tag_byte & 0x3F
        start = offset + 2
        length = length_byte
    elif length_byte < 0xFF:
        tag, start = tag_byte & 0x3F, offset + 3
        length = int.from_bytes(data[offset + 1 : start]) - 0xC000 + 0xC0
    else:
        tag, start = tag_byte & 0x3F, offset + 6
        length = int.from_bytes(data[offset + 2 : start])
    _require(start + length <= len(data))
    return _Element(tag, start, start + length)


def _require(condition: bool) -> None:
    if not condition:
        raise ValueError("The bytes do not have the structure of a secret")
