"""Pseudonyms: values that stand for a text and that nobody can trace back without a secret."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64  # bytes that SHA-256 takes in at a time


def keyed_hash(text: Column, secret: str) -> Column:
    """HMAC-SHA256 of ``text`` under ``secret``, in hexadecimal digits.

    Plain hashes of addresses can be undone by hashing every address; these
    can't without the secret. Query plans show the key, so event logs and
    ``explain`` output need the same care as the secret itself.
    """
    if not secret:
        raise ValueError("the secret is empty")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)
