"""Word splitting on UTF-8 bytes, for the Python stages.

All separators are ASCII, so splitting bytes gives the same words as splitting code points,
without decoding the text.
"""

from __future__ import annotations

#: Lower-cases A-Z and leaves every other byte as it is.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: Lower-cases A-Z and turns every ASCII byte that is neither letter nor digit into a space.
ALNUM = bytes(LOWER[b] if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def spaced_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words between ASCII white space; null has none."""
    return text.translate(LOWER).split() if text else []


def alnum_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters; null has none."""
    return text.translate(ALNUM).split() if text else []
