"""Cutting long texts leaves the windows of characters as they are."""

from __future__ import annotations

from collections import Counter

import numpy as np

from patrolstat.llm.text_chunks import code_chunks


def windows(texts: list[str], size: int) -> Counter:
    found: Counter = Counter()
    for codes, starts, owners in code_chunks(texts, size):
        owner = np.repeat(owners, np.diff(np.append(starts, len(codes) - 2)))
        for i, text in enumerate(owner.tolist()):
            found[text, "".join(map(chr, codes[i : i + 3]))] += 1
    return found


def test_windows_do_not_depend_on_the_cut():
    texts = ["abcdefghij", "", "xy", "AÉz" * 9, "q"]
    whole = windows(texts, 1000)
    assert whole[0, "cde"] == 1 and whole[3, "éza"] == 8
    for size in (3, 4, 5, 7, 12):
        found = windows(texts, size)
        assert {k: n for k, n in found.items() if "\n" not in k[1]} == {k: n for k, n in whole.items() if "\n" not in k[1]}
