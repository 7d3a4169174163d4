"""Cut a batch of texts into chunks of bounded size for vectorised work."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CHUNK_CHARS = 1 << 19
PAD = "\n\n"


def code_chunks(texts: list[str], size: int = CHUNK_CHARS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (code points, piece starts, text index of each piece), texts lower-cased.

    Two line feeds precede each text and end each chunk, so windows of up to
    three characters never mix letters of two texts. A text longer than
    ``size`` is cut into several pieces, each at the end of its chunk, so memory
    stays bounded however long it is. The two characters that follow a cut then
    end the chunk, so the windows across it are complete and count once.
    """
    parts: list[str] = []
    starts: list[int] = []
    owners: list[int] = []
    length = 0
    for i, text in enumerate(texts):
        text = PAD + text.lower()
        for at in range(0, len(text), size):
            piece = text[at : at + size]
            parts.append(piece)
            starts.append(length)
            owners.append(i)
            length += len(piece)
            if length >= size:
                after = (text[at + size : at + size + len(PAD)] + PAD)[: len(PAD)]
                yield _codes(parts, after), np.array(starts), np.array(owners)
                parts, starts, owners, length = [], [], [], 0
    if parts:
        yield _codes(parts), np.array(starts), np.array(owners)


def _codes(parts: list[str], after: str = PAD) -> np.ndarray:
    return np.frombuffer(("".join(parts) + after).encode("utf-32-le", "surrogatepass"), np.uint32)
