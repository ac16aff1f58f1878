"""Secret scanning tests. All keys, tokens and passwords here are synthetic and grant no access."""

import base64
import hashlib
import json
import random
import re
import textwrap
import time
from collections import Counter
from urllib.parse import quote

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldtally.llm import queries, secret_scan
from fieldtally.llm.secret_scan import find_secrets
from tests.llm.samples import EDGE_CASE_ROWS, make_numbered_documents, generate_text

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""


def reference_spans(text):
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 12
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def random_bytes(size):
    return random.Random(size).randbytes(size)


def encode_der(tag, *members):
    body = b"".join(members)
    size = max(2, (len(body).bit_length() + 7) // 8)
    length = bytes(
        [len(body)] if len(body) < 128 else [128 + size, *len(body).to_bytes(size)]
    )
    return bytes([tag]) + length + body


def encode_ssh_strings(*strings):
    return b"".join(len(string).to_bytes(4) + string for string in strings)


def encode_pgp_packet(tag, *fields, legacy=False):
    body = b"".join(fields)
    if legacy:
        has_two_byte_length = len(body) > 255
        return (
            bytes([0x80 | tag << 2 | has_two_byte_length])
            + len(body).to_bytes(1 + has_two_byte_length)
            + body
        )
    if len(body) > 8383:
        return bytes([0xC0 | tag, 255]) + len(body).to_bytes(4) + body
    length = (
        bytes([len(body)])
        if len(body) < 192
        else (len(body) - 192 + 0xC000).to_bytes(2)
    )
    return bytes([0xC0 | tag]) + length + body


def make_pgp_mpis(*sizes):
    return b"".join((8 * size - 1).to_bytes(2) + random_bytes(size) for size in sizes)


def pgp_key(version, algorithm, public, secret, tags=(5, 7), legacy=False, photo=9):
    """Build a primary key packet plus user ID, photo and subkey packets, each with a signature."""
    header = bytes([version]) + random_bytes(4) + bytes([algorithm])
    fields = header, len(public).to_bytes(4) * (version > 4), public, secret
    signature = 2, bytes([version, 0x13, algorithm]), random_bytes(70)
    signed_packets = (
        (13, b"Nobody <nobody@example.org>"),
        (17, random_bytes(photo)),
        (tags[1], *fields),
    )
    packets = [
        (tags[0], *fields),
        *(packet for signed in signed_packets for packet in (signed, signature)),
    ]
    return b"".join(
        encode_pgp_packet(*packet, legacy=legacy and packet[0] < 16)
        for packet in packets
    )


def encode_base64(data):
    return base64.b64encode(data).decode()


def make_jwt(header, signature):
    parts = json.dumps(header).encode(), b'{"sub":"nobody"}', signature
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def collect_secret_spans(spark, texts):
    rows = sorted(find_secrets(make_numbered_documents(spark, texts)).collect())
    return [[tuple(span) for span in row.secrets] for row in rows]


ED25519_ALGORITHM_ID = encode_der(0x30, encode_der(0x06, bytes.fromhex("2b6570")))
PBES2_ALGORITHM_ID = encode_der(
    0x30, encode_der(0x06, bytes.fromhex("2a864886f70d01050d")), encode_der(0x30)
)
OPENSSH_HEADER = (
    b"openssh-key-v1\0" + encode_ssh_strings(b"none", b"none", b"") + (1).to_bytes(4)
)
PGP_PUBLIC_KEY_FIELDS = bytes.fromhex("092b06010401da470f01") + make_pgp_mpis(33)
KEYS = {
    "rsa_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        *(encode_der(2, random_bytes(64 + n)) for n in range(8)),
    ),
    "dsa_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        *(encode_der(2, random_bytes(20 + n)) for n in range(5)),
    ),
    "ec_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA1, encode_der(3, random_bytes(66))),
    ),
    "pkcs8_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        ED25519_ALGORITHM_ID,
        encode_der(4, encode_der(4, random_bytes(32))),
    ),
    "encrypted_key": encode_der(
        0x30, PBES2_ALGORITHM_ID, encode_der(4, random_bytes(200))
    ),
    "ssh_key": OPENSSH_HEADER + encode_ssh_strings(random_bytes(51), random_bytes(137)),
    "pgp_key": pgp_key(
        4, 1, make_pgp_mpis(256, 3), b"\xfe" + random_bytes(700), legacy=True
    ),
}


def test_query_matches_reference_regexes(spark, small_dir, given_docs):
    actual = {
        row.doc_id: row for row in queries.document_secrets(spark, small_dir).collect()
    }
    for doc in given_docs:
        spans = reference_spans(doc["text"])
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert actual[doc["doc_id"]][1:] == (*counts, digest, serialized_spans)
    assert any(row.n_assign for row in actual.values())


def test_pattern_edge_cases(spark):
    texts = [
        '😀é API_KEY\' :  "0123456789abcdef0" Passwd=exactly12.ch token=eleven.char',
        "token=secret: swallowed-by-the-short-match; to\u212aen=not-an-ascii-letter",
        "AKIA" + "X" * 13 + " AKIA" + "7" * 16 + " " + "a" * 15 + " " + "ABCDEF" * 3,
        generate_text(1, 30_000) + " secret = at-the-very-end",
    ]
    assert collect_secret_spans(spark, texts) == list(map(reference_spans, texts))


def test_detects_base64_and_hex_encoded_keys(spark):
    texts, expected = [], []
    for kind, key in KEYS.items():
        lines = textwrap.wrap(encode_base64(key), 64)
        for encoded in (
            "\n".join(lines),
            "\\n".join(lines),
            "".join(lines),
            key.hex().upper(),
        ):
            texts.append(f"😀 -----\n{encoded} and\n{encoded}\nmore words")
            size = len(encoded)
            expected.append([(kind, 8, 8 + size), (kind, 13 + size, 13 + 2 * size)])
    confirmed = [
        [span for span in spans if span[0] != "hex"]
        for spans in collect_secret_spans(spark, texts)
    ]
    assert confirmed == expected


def test_reports_both_jwt_and_enclosing_assignment(spark):
    text = "token=" + make_jwt({"alg": "HS256", "typ": "JWT"}, random_bytes(32))
    assert collect_secret_spans(spark, [text]) == [
        [("assign", 0, len(text)), ("signed_token", 6, len(text))]
    ]


def test_lookalikes_are_not_reported(spark):
    rsa = KEYS["rsa_key"]
    texts = [
        encode_base64(
            encode_der(0x30, ED25519_ALGORITHM_ID, encode_der(3, random_bytes(33)))
        ),
        encode_base64(
            encode_der(0x30, encode_der(2, random_bytes(257)), encode_der(2, b"\1\0\1"))
        ),
        encode_base64(rsa[:-9]),
        encode_base64(rsa[:8] + b"\x41" + rsa[9:]),
        encode_base64(KEYS["ssh_key"][:-1]),
        "\n".join(textwrap.wrap(encode_base64(random_bytes(60_000)), 76)),
        make_jwt({"alg": "HS256"}, random_bytes(31)),
        make_jwt({"alg": "none", "typ": "JWT"}, random_bytes(32)),
        make_jwt({"alg": ["HS256"]}, random_bytes(32)),
        make_jwt({"name": "no algorithm"}, random_bytes(32)),
    ]
    assert collect_secret_spans(spark, texts) == [[]] * len(texts)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    actual = find_secrets(odd_docs).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert all(row.secrets == [] for row in actual)
    assert find_secrets(no_docs).collect() == []


def find_confirmed_secrets(text):
    """Return (kind, matched substring) for each confirmed secret in the text."""
    ((spans,),) = secret_scan._scan_batch(pa.array([text]))
    return [
        (kind, text[start:end])
        for kind, start, end in spans
        if kind not in ("assign", "hex")
    ]


def wrap_lines(encoded, width, separator="\n"):
    return separator.join(
        encoded[pos : pos + width] for pos in range(0, len(encoded), width)
    )


def json_escape(text):
    return json.dumps(text)[1:-1]


KEY_FORMATTERS = {
    "json": lambda key: (
        "-----\\n",
        json_escape(wrap_lines(encode_base64(key), 64, "\r\n")),
    ),
    "json twice": lambda key: (
        "\\\\n",
        json_escape(json_escape(wrap_lines(encode_base64(key), 64))),
    ),
    "escaped slashes": lambda key: ('"', encode_base64(key).replace("/", "\\/")),
    "escaped signs": lambda key: (
        "",
        encode_base64(key).replace("+", "\\u002B").replace("=", "\\u003d"),
    ),
    "url": lambda key: ("%0A", quote(wrap_lines(encode_base64(key), 64), safe="")),
    "joined strings": lambda key: (
        '"',
        wrap_lines(encode_base64(key), 50, '\\n" +\n    "'),
    ),
    "comment": lambda key: ("// ", wrap_lines(encode_base64(key), 64, "\n  // ")),
    "quoted mail": lambda key: ("> ", wrap_lines(encode_base64(key), 32, "\n> ")),
    "a digit a line": lambda key: ("", wrap_lines(encode_base64(key), 1)),
    "after other digits": lambda key: ("MIIword", encode_base64(key)),
    "hex number": lambda key: ("0x", key.hex()),
    "short hex lines": lambda key: ("", wrap_lines(key.hex().upper(), 32)),
    "hex with colons": lambda key: ("", wrap_lines(key.hex(":"), 45, "\n    ")),
    "byte array": lambda key: ("{0x", wrap_lines(key.hex(), 2, ", 0x")),
    "byte string": lambda key: ("b'\\x", wrap_lines(key.hex(), 2, "\\x")),
}


@pytest.mark.parametrize("writing", KEY_FORMATTERS)
def test_detects_every_key_type_in_every_format(writing):
    for kind, key in KEYS.items():
        prefix, encoded = KEY_FORMATTERS[writing](key)
        assert (
            find_confirmed_secrets(f"é {prefix}{encoded} and {prefix}{encoded}")
            == [(kind, encoded)] * 2
        )


def test_detects_secrets_in_json_credentials_file(spark):
    body = wrap_lines(encode_base64(KEYS["pkcs8_key"]), 32)
    bearer_token = make_jwt({"alg": "HS256"}, random_bytes(32))
    text = json.dumps(
        {"private_key": f"-----BEGIN-----\n{body}\n-----END-----\n{bearer_token}"}
    )
    actual = [
        (kind, text[start:end])
        for kind, start, end in collect_secret_spans(spark, [text])[0]
    ]
    assert actual == [("pkcs8_key", json_escape(body)), ("signed_token", bearer_token)]


@pytest.mark.parametrize("legacy", [False, True])
@pytest.mark.parametrize(
    "version, algorithm, public, secret",
    [
        (
            4,
            1,
            make_pgp_mpis(512, 3),
            b"\0" + make_pgp_mpis(512, 256, 256, 256) + random_bytes(2),
        ),
        (4, 17, make_pgp_mpis(256, 32, 256, 256), b"\xfe" + random_bytes(80)),
        (4, 22, PGP_PUBLIC_KEY_FIELDS, b"\0" + make_pgp_mpis(32) + random_bytes(2)),
        (4, 19, PGP_PUBLIC_KEY_FIELDS, b"\xff" + random_bytes(170)),
        (6, 27, random_bytes(32), b"\0" + random_bytes(32)),
    ],
    ids=["rsa", "dsa", "eddsa", "ecdsa", "version 6"],
)
def test_distinguishes_secret_from_public_pgp_keys(
    version, algorithm, public, secret, legacy
):
    key = pgp_key(version, algorithm, public, secret, legacy=legacy)
    for encoded in (wrap_lines(encode_base64(key), 64), key.hex()):
        assert find_confirmed_secrets(f"Version: 1\n\n{encoded}\n=AbCd\n-----") == [
            ("pgp_key", encoded)
        ]
    lookalikes = [
        pgp_key(version, algorithm, public, b"", (6, 14), legacy),
        pgp_key(version, algorithm, public, b"", legacy=legacy),
        pgp_key(version, 99, public, secret, legacy=legacy),
        key[: len(public) + 20],
    ]
    assert not any(
        find_confirmed_secrets(encode_base64(lookalike)) for lookalike in lookalikes
    )


def to_pem(content, label="PRIVATE KEY"):
    return f"-----BEGIN {label}-----\n{wrap_lines(encode_base64(content), 64)}\n-----END {label}-----\n"


@pytest.mark.parametrize("lead", range(3))
@pytest.mark.parametrize("quoting", [str, json_escape])
def test_detects_key_in_base64_encoded_pem(lead, quoting):
    for kind, key in KEYS.items():
        pem = " " * lead + quoting(to_pem(key))
        body = quoting(wrap_lines(encode_base64(key), 64))
        start = pem.index(body)
        encoded_pem = encode_base64(pem.encode())
        encoded_body = encoded_pem[start * 4 // 3 : -(-(start + len(body)) * 4 // 3)]
        assert find_confirmed_secrets(f"é tls.key: {encoded_pem}\n") == [
            (kind, encoded_body)
        ]
        ((actual_kind, lines),) = find_confirmed_secrets(wrap_lines(encoded_pem, 5))
        assert (actual_kind, lines.replace("\n", "")) == (
            kind,
            encoded_body,
        ) and lines == lines.strip()


def test_skips_encoded_pem_without_private_key_within_time_limit():
    public_pem = to_pem(
        encode_der(0x30, ED25519_ALGORITHM_ID, encode_der(3, random_bytes(33)))
    ).encode()
    line = encode_base64(public_pem).rstrip("=")
    key = encode_base64(to_pem(KEYS["ec_key"]).encode())
    text = "".join(f"{'x' * (n % 7)} {line}\n" for n in range(1_000_000 // len(line)))
    start_time = time.process_time()
    assert [kind for kind, _ in find_confirmed_secrets(text + key)] == ["ec_key"]
    assert time.process_time() - start_time < 4


@pytest.mark.parametrize("size", [46_000, 1_000_001])
def test_detects_very_long_keys(size):
    long_keys = {
        "ssh_key": OPENSSH_HEADER
        + encode_ssh_strings(random_bytes(51), random_bytes(size)),
        "encrypted_key": encode_der(
            0x30, PBES2_ALGORITHM_ID, encode_der(4, random_bytes(size))
        ),
        "pgp_key": pgp_key(
            6, 27, random_bytes(32), b"\0" + random_bytes(32), photo=size
        ),
    }
    for kind, key in long_keys.items():
        for encoded in (
            wrap_lines(encode_base64(key), 70),
            wrap_lines(key.hex().upper(), 32),
        ):
            assert find_confirmed_secrets(f"{encoded}\nmore") == [(kind, encoded)]


@pytest.mark.parametrize(
    "line",
    [
        encode_base64(
            encode_der(0x30, ED25519_ALGORITHM_ID, encode_der(3, random_bytes(79)))
        ),
        encode_base64(b"\x30\x83\x04\0\0\x02\x01\0" + b"\x05\0" * 20),
        "M" + " " * 9000 + '"' + "\\" * 9000,
    ],
    ids=["public keys", "long declared lengths", "long gaps"],
)
def test_detects_key_after_megabyte_of_near_misses_within_time_limit(line):
    key = encode_base64(KEYS["ec_key"])
    start_time = time.process_time()
    assert find_confirmed_secrets(f"{line}\n" * (1_000_000 // len(line)) + key) == [
        ("ec_key", key)
    ]
    assert time.process_time() - start_time < 4


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*"MIE0x3 \n\\\"',=%", "MII", "3082", "%2B", "\\u002f", "AgEA"])
    )
)
def test_encoding_fragments_yield_no_confirmed_secrets(fragments):
    assert find_confirmed_secrets("".join(fragments)) == []
