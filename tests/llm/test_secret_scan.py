# All keys, tokens and passwords in this file are synthetic test data and grant no access.

import base64
import random
import textwrap

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from harvestry.llm.key_formats import detect_private_key_format
from harvestry.llm.secret_scan import scan_secrets
from harvestry.llm.spans import redact_spans
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_id, create_documents_df
from tests.llm.plain_scans import SECRET_PATTERNS, scan

RANDOM_BYTES = random.Random(0).randbytes(600)


def encode_der(tag: int, *parts: bytes) -> bytes:
    size = sum(map(len, parts))
    length = bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2)
    return bytes([tag]) + length + b"".join(parts)


def integers(*numbers: int) -> bytes:
    return encode_der(
        0x30, *(encode_der(2, n.to_bytes(n.bit_length() // 8 + 1)) for n in numbers)
    )


def encode_ssh_strings(*strings: bytes) -> bytes:
    return b"".join(len(string).to_bytes(4) + string for string in strings)


def encode_base64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def encode_wrapped_base64(data: bytes) -> str:
    return textwrap.fill(encode_base64(data), 64)


def encode_pem(label: str, data: bytes) -> str:
    return (
        f"-----BEGIN {label}-----\n{encode_wrapped_base64(data)}\n-----END {label}-----"
    )


def make_jwt(header: bytes, signature_size: int) -> str:
    parts = header, b'{"sub":"nobody"}', RANDOM_BYTES[:signature_size]
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


P, Q = 2**521 - 1, 2**607 - 1
ED25519_ALGORITHM_ID = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
KEYS = {
    "rsa": integers(0, P * Q, 65537, P + 2, P, Q, 3, 5, 7),
    "dsa": integers(0, 2 * Q + 1, Q, 4, 16, 2),
    "ec": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, RANDOM_BYTES[:32]),
        encode_der(0xA0, encode_der(6, b"\x2b\x81\x04\0\n")),
    ),
    "pkcs8": encode_der(
        0x30,
        encode_der(2, b"\0"),
        ED25519_ALGORITHM_ID,
        encode_der(4, encode_der(4, RANDOM_BYTES[:32])),
    ),
    "encrypted pkcs8": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, RANDOM_BYTES[:64]),
    ),
    "openssh": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_ssh_strings(RANDOM_BYTES[:51], b"samesame" + RANDOM_BYTES[:128]),
}


@pytest.mark.parametrize("form", KEYS)
def test_detects_key_format_and_rejects_truncated_keys(form):
    assert detect_private_key_format(KEYS[form]) == form
    assert not any(
        detect_private_key_format(KEYS[form][:end]) for end in range(len(KEYS[form]))
    )


@settings(database=None, deadline=None, max_examples=500)
@given(st.sampled_from(list(KEYS.values())), st.integers(0, 60), st.binary(max_size=3))
def test_corrupted_keys_do_not_raise(key, offset, corrupt_bytes):
    assert detect_private_key_format(
        key[:offset] + corrupt_bytes + key[offset + len(corrupt_bytes) :]
    ) in (*KEYS, None)


def test_confirms_only_well_formed_keys_and_tokens(spark):
    rsa_pem = encode_pem("RSA PRIVATE KEY", KEYS["rsa"])
    expected = {
        **{
            encode_pem("PRIVATE KEY", key): key_format
            for key_format, key in KEYS.items()
        },
        **{encode_base64(key): key_format for key_format, key in KEYS.items()},
        rsa_pem.replace("\n", "\\n"): "rsa",
        encode_base64(rsa_pem.encode()): "rsa",
        encode_wrapped_base64(KEYS["rsa"]): "rsa",
        encode_wrapped_base64(KEYS["encrypted pkcs8"]): "encrypted pkcs8",
        KEYS["ec"].hex().upper(): "ec",
        make_jwt(b'{"alg":"HS256","typ":"JWT"}', 32): "HS256",
        make_jwt(b'{ "alg": "RS256" }', 256): "RS256",
    }
    negative_cases = [
        encode_base64(RANDOM_BYTES),
        RANDOM_BYTES.hex().upper(),
        encode_pem("RSA PRIVATE KEY", RANDOM_BYTES),
        encode_pem("RSA PRIVATE KEY", integers(0, P * Q + 2, 65537, 1, P, Q, 3, 5, 7)),
        encode_pem(
            "PUBLIC KEY",
            encode_der(0x30, ED25519_ALGORITHM_ID, encode_der(3, RANDOM_BYTES[:33])),
        ),
        make_jwt(b'{"alg":"HS256","typ":"JWT"}', 40),
        make_jwt(b'{"alg":"none","typ":"JWT"}', 32),
        make_jwt(b'{"alg":["HS256"], "cut', 32),
    ]
    texts = [
        f"é\U0001f33e key={body} and so on" for body in [*expected, *negative_cases]
    ]
    actual = {
        row.text[span.start : span.end]: span.evidence
        for row in scan_secrets(create_documents_df(spark, texts)).collect()
        for span in row.spans
        if span.evidence != "pattern"
    }
    assert actual == expected


def test_pattern_spans_match_reference_scan(spark):
    fragments = (
        "PassWord api_key token ſecret toKen AKIA ABCDEFGH23 0123456789ab".split()
    )
    rng = random.Random(1)
    texts = [
        "".join(rng.choices([*fragments, *fragments[-3:], *"=: '\"é"], k=30))
        for _ in range(400)
    ]
    docs = create_documents_df(
        spark, [*texts, *EDGE_CASE_TEXTS, "ey" * 90_000, "\\n" * 90_000], repeated=True
    )
    rows = scan_secrets(docs).collect()
    assert len(rows) == docs.count()
    assert all(
        [span[:3] for span in row.spans] == scan(row.text, SECRET_PATTERNS)
        for row in rows
    )


def test_redaction_merges_overlapping_spans(spark):
    texts = [f"é token={'ab' * 12}, AKIA{'X' * 16}", "nothing here", None]
    findings_df = scan_secrets(create_documents_df(spark, texts))
    redacted = index_by_id(
        findings_df.select("doc_id", redact_spans(F.col("text"), F.col("spans"), "#"))
    )
    assert [redacted[doc_id][1] for doc_id in range(3)] == [
        "é #, #",
        "nothing here",
        None,
    ]


def test_handles_empty_input(spark):
    assert scan_secrets(create_documents_df(spark, [])).collect() == []
