"""Detect private keys and signed tokens by validating their binary structure.

All length fields in a format must be consistent, which is rarely true of random or truncated data.
Public keys and certificates are also well-formed, but are not secrets and so are not detected.
"""

import json

# DER tags, and the bit that marks a constructed element (one that contains other elements).
_INTEGER = 0x02
_OCTETS = 0x04
_OID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_MAX_NESTING_DEPTH = 16

# OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
_ENCRYPTION_SCHEMES = bytes.fromhex("2a864886f70d0105"), bytes.fromhex(
    "2a864886f70d010c"
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid signature sizes in bytes for each JSON Web Signature algorithm.
_SIGNATURE_SIZES = {
    "HS256": {32},
    "HS384": {48},
    "HS512": {64},
    "ES256": {64},
    "ES256K": {64},
    "ES384": {96},
    "ES512": {132},
    "EdDSA": {64, 114},
    **dict.fromkeys(
        ["RS256", "RS384", "RS512", "PS256", "PS384", "PS512"], range(128, 1025)
    ),
}


def detect_private_key_format(data: bytes) -> str | None:
    """Return the name of the private key format of ``data``, or None if it is not recognised."""
    try:
        return (
            _detect_openssh_format(data)
            if data.startswith(_OPENSSH_MAGIC)
            else _detect_der_format(data)
        )
    except (ValueError, IndexError):
        return None


def detect_signing_algorithm(header: bytes, signature: bytes) -> str | None:
    """Return the algorithm in a token's header if the signature size matches it, otherwise None."""
    try:
        algorithm = json.loads(header)["alg"]
        return algorithm if len(signature) in _SIGNATURE_SIZES[algorithm] else None
    except (ValueError, KeyError, TypeError, RecursionError):
        return None


def _detect_der_format(data: bytes) -> str | None:
    ((tag, fields),) = _parse_der_elements(data)
    if tag != _SEQUENCE:
        return None
    tags, values = zip(*fields)
    if tags == (_INTEGER,) * 9:
        version, modulus, _, _, p, q, *_ = map(int.from_bytes, values)
        return "rsa" if version == 0 and modulus == p * q else None
    if tags == (_INTEGER,) * 6:
        version, p, q, *_ = map(int.from_bytes, values)
        return "dsa" if version == 0 and q > 1 and p % q == 1 else None
    if tags[:2] == (_INTEGER, _OCTETS):
        return "ec" if values[0] == b"\1" and 20 <= len(values[1]) <= 66 else None
    if tags[:3] == (_INTEGER, _SEQUENCE, _OCTETS):
        is_wrapped = (
            values[1][0][0] == _OID and len(_parse_der_elements(values[2])) == 1
        )
        return "pkcs8" if values[0] in (b"\0", b"\1") and is_wrapped else None
    if tags == (_SEQUENCE, _OCTETS):
        tag, scheme = values[0][0]
        return (
            "encrypted pkcs8"
            if tag == _OID and scheme.startswith(_ENCRYPTION_SCHEMES)
            else None
        )
    return None


def _parse_der_elements(data: bytes, depth: int = 0) -> list[tuple[int, bytes | list]]:
    """Parse all of ``data`` into DER (tag, content) pairs, recursing into constructed elements."""
    elements, offset = [], 0
    while offset < len(data):
        tag = data[offset]
        size = data[offset + 1]
        offset = offset + 2
        if size >= 0x80:
            size, offset = (
                int.from_bytes(data[offset : offset + size - 0x80]),
                offset + size - 0x80,
            )
        content = data[offset : offset + size]
        offset = offset + size
        if offset > len(data) or depth > _MAX_NESTING_DEPTH:
            raise ValueError("an element doesn't fit into its parent")
        elements.append(
            (
                tag,
                (
                    _parse_der_elements(content, depth + 1)
                    if tag & _CONSTRUCTED
                    else content
                ),
            )
        )
    return elements


def _detect_openssh_format(data: bytes) -> str | None:
    (cipher, _, _), rest = _read_ssh_strings(data.removeprefix(_OPENSSH_MAGIC), 3)
    n_keys = int.from_bytes(rest[:4])
    (*public_keys, private), _ = _read_ssh_strings(rest[4:], n_keys + 1)
    # An unencrypted private section starts with two identical check integers.
    is_valid = len(private) > 8 and (cipher != b"none" or private[:4] == private[4:8])
    return "openssh" if public_keys and is_valid else None


def _read_ssh_strings(data: bytes, count: int) -> tuple[list[bytes], bytes]:
    """Read ``count`` length-prefixed strings and return them with the remaining bytes."""
    strings, offset = [], 0
    for _ in range(count):
        start = offset + 4
        offset = offset + 4 + int.from_bytes(data[offset : offset + 4])
        if offset > len(data):
            raise ValueError("a string runs past the end")
        strings.append(data[start:offset])
    return strings, data[offset:]
