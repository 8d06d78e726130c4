"""Plain-Python versions of the hashed features and the detector forward
pass, used as brute-force checks of the Spark jobs."""

from __future__ import annotations

import re

import numpy as np


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit as a signed integer."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = int.from_bytes(data[4 * i: 4 * i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n:]
    k = 0
    if len(tail) >= 3:
        k ^= tail[2] << 16
    if len(tail) >= 2:
        k ^= tail[1] << 8
    if len(tail) >= 1:
        k ^= tail[0]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def bucket(token: str, width: int = 2048) -> int:
    return murmur3_32(token.encode("utf-8")) % width


def windows(text: str | None, window: int = 6, step: int = 3) -> list[str]:
    if not text:
        return []
    return [text[i: i + window] for i in range(0, len(text), step)]


def clean(text: str) -> str:
    return re.sub("[0-9]", "", text).upper().strip(" ")


def counts(text: str | None, width: int = 2048, window: int = 6, step: int = 3) -> dict[int, int]:
    out: dict[int, int] = {}
    for t in windows(text, window, step):
        b = bucket(t, width)
        out[b] = out.get(b, 0) + 1
    return out


def forward(x: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Sigmoid hidden layers and a softmax output."""
    a = x
    for i, (w, b) in enumerate(layers):
        z = a @ w + b
        if i < len(layers) - 1:
            a = 1.0 / (1.0 + np.exp(-z))
        else:
            e = np.exp(z - z.max())
            a = e / e.sum()
    return a
