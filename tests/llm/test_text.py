"""The shared word and shingle arrays against Python's own text functions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from creditlens.llm.text import LOWER, NOT_SPACE, Hasher, find_words, shingles, text_slices

TEXTS = ["a b a b a b", None, "", "  \t", "Übel übel ÜBEL x", "one", "one two", "x " * 3000, "\x1f ok \x0b fine", "end"]


def test_words_shingles_and_slices_agree_with_python():
    hasher = Hasher()
    seen: dict[bytes, int] = {}
    for lo, hi, data, offsets in text_slices(pa.array(["skip", *TEXTS]).slice(1)):
        data = LOWER[data]
        words = find_words(data, offsets, NOT_SPACE)
        hashes = hasher(data, words.start, words.end)
        values, first = shingles(hashes, words.first, 2)
        for i, text in enumerate(TEXTS[lo:hi]):
            expected = (text or "").encode().lower().split()
            mine = slice(words.first[i], words.first[i + 1])
            assert [bytes(data[a:b]) for a, b in zip(words.start[mine], words.end[mine])] == expected
            for word, value in zip(expected, hashes[mine].tolist()):
                assert seen.setdefault(word, value) == value
            pairs = {tuple(expected[j : j + 2]) for j in range(max(1, len(expected) - 1))} if expected else set()
            assert first[i + 1] - first[i] == len(pairs)
    assert len(set(seen.values())) == len(seen)


def test_a_slice_holds_at_least_one_text_and_all_rows_come_up():
    column = pa.array(["y" * 3_000_000, "b", "c" * 900_000, "d" * 900_000])
    parts = [(lo, hi, len(data)) for lo, hi, data, _ in text_slices(column)]
    assert parts == [(0, 1, 3_000_000), (1, 3, 900_001), (3, 4, 900_000)]
    many = pa.array(["z"] * 10_000)
    assert sum(hi - lo for lo, hi, _, _ in text_slices(many)) == 10_000
    assert np.all([len(data) == hi - lo for lo, hi, data, _ in text_slices(many)])
