"""Fitting vectors to pairs in small blocks."""

import numpy as np

from chatlens.llm.word_vectors import WIDTH, _fit_pairs, _joined, fit_block


def test_blocks_are_small_and_give_the_vectors_of_all_pairs_at_once():
    random = np.random.default_rng(3)
    slots, partners = np.repeat(np.arange(1500), 40), np.tile(np.arange(40), 1500)
    counts = random.integers(1, 9, len(slots)).astype(np.float32)
    start, fixed = (random.normal(0, 0.5, (n, WIDTH)).astype(np.float16) for n in (1500, 40))
    noise = fixed[:16].astype(np.float32)
    found = list(_fit_pairs(_joined(slots, partners), counts, start, fixed, noise))
    # The vectors of a block's pairs take 4 MB at most.
    assert all(40 * len(own) * WIDTH * 4 <= 4 << 20 for own, _ in found)
    assert np.array_equal(np.concatenate([own for own, _ in found]), np.arange(1500))
    whole = fit_block(partners, counts, np.arange(0, len(slots) + 1, 40), start, fixed, noise)
    assert np.allclose(np.concatenate([vectors for _, vectors in found]), whole, atol=1e-4)
