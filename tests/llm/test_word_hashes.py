"""Word hashes of long texts, which are taken in blocks."""

from __future__ import annotations

import numpy as np

from monsoon.llm import word_hashes


def test_blocks_do_not_change_the_hashes():
    words = [b"w%d" % (i % 977) for i in range(150_000)] + [b"x" * 700_000, b"end"]
    own = {word: word_hashes.word_hashes(word)[0] for word in set(words)}
    found = word_hashes.word_hashes(b" \n".join(words))
    assert np.array_equal(found, np.array([own[word] for word in words]))
    assert len(word_hashes.word_hashes(b"")) == 0 and len(word_hashes.word_hashes(b" " * 600_000)) == 0
