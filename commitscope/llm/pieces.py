"""Texts cut where no token of a byte-level vocabulary can reach across, with a cache."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from itertools import filterfalse

#: Unicode white space.
SPACE = r"\t-\r \x85\xa0  -     　"
#: Latin letters.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: A word alone where a space, full stop or comma follows; else a word with what touches
#: it; or white space.  The usual split patterns cut at least here: none lets a piece go
#: on from a letter to a full stop, or after white space.
CHUNK = re.compile(f" ?[{LETTERS}]+(?=[.,{SPACE}])| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
CACHED = 400_000
LONG = 200


def chunks(text: str) -> list[str]:
    return CHUNK.findall(text)


class PieceCache:
    """Encoded chunks, in two generations so that memory stays bounded.

    When the new generation is full it becomes the old one, and what was not used
    since the last change is forgotten.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], limit: int = CACHED):
        self.encode, self.limit = encode, limit
        self.new: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def joined(self, parts: list[str]) -> bytes:
        """The encodings of ``parts``, one after the other."""
        if len(self.new) > self.limit:
            self.old, self.new = self.new, {}
        missing = []
        for part in filterfalse(self.new.__contains__, set(parts)):
            if part in self.old:
                self.new[part] = self.old.pop(part)
            else:
                missing.append(part)
        self.new.update(zip(missing, self.encode(missing)))
        encoded = b"".join(map(self.new.__getitem__, parts))
        for part in missing:
            if len(part) > LONG:
                del self.new[part]
        return encoded
