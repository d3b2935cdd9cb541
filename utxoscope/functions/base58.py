"""Per-value helpers behind the address UDF: HASH160 and Base58Check.

Spark has SHA-256 but neither RIPEMD-160 nor Base58, so these few lines run
inside an Arrow-batched pandas UDF (see ``addresses.encode_address``).
"""

from __future__ import annotations

import hashlib

from utxoscope.config import BASE58_ALPHABET


def hash160(data: bytes) -> bytes:
    """RIPEMD160(SHA256(data))."""
    return hashlib.new("ripemd160", hashlib.sha256(data).digest()).digest()


def b58encode(data: bytes) -> str:
    number = int.from_bytes(data, "big")
    digits = []
    while number:
        number, rest = divmod(number, 58)
        digits.append(BASE58_ALPHABET[rest])
    leading_zeros = len(data) - len(data.lstrip(b"\0"))
    return "1" * leading_zeros + "".join(reversed(digits))


def base58check(version: int, payload: bytes) -> str:
    body = bytes([version]) + payload
    checksum = hashlib.sha256(hashlib.sha256(body).digest()).digest()[:4]
    return b58encode(body + checksum)


def encode(version: int | None, data_hex: str | None, hashed: bool | None) -> str | None:
    """Base58Check(version, HASH160(bytes) if hashed else bytes); NULL in,
    NULL out, and NULL for input that is not even-length hexadecimal."""
    if data_hex is None or version is None:
        return None
    try:
        raw = bytes.fromhex(data_hex)
    except ValueError:
        return None
    return base58check(int(version), hash160(raw) if hashed else raw)
