"""Pins pre-tokenization to Unicode 16 so that token ids match those of other encoders."""

from __future__ import annotations

from functools import cache

import numpy as np

# Code points unassigned in Unicode 16 that the `regex` package classifies as letters or digits.
_NEWER_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

_UNASSIGNED_CODE_POINT = 0xFFFF


@cache
def _newer_character_table() -> np.ndarray:
    table = np.zeros(0x110000, bool)
    for bounds in (span.split("-") for span in _NEWER_RANGES.split()):
        table[int(bounds[0], 16) : int(bounds[-1], 16) + 1] = True
    return table


def mask_newer_characters(text: str) -> str:
    """Replace each letter or digit added after Unicode 16 with an unassigned code point."""
    if text.isascii():
        return text
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    if not (is_newer := _newer_character_table().take(code_points)).any():
        return text
    return (
        np.where(is_newer, _UNASSIGNED_CODE_POINT, code_points)
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
