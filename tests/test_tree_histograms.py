"""Tests that computing per-node histograms retains no references to the input block."""

import gc
import weakref

import numpy as np

from tallyfold.learning import trees
from tallyfold.learning.blocks import Block, Split


def test_block_is_freed_after_histograms_without_garbage_collection():
    ones = np.ones((8, 1), int)
    block = Block(np.zeros((8, 1, 2), np.uint8), np.zeros(8), np.arange(8), ones, ones)
    features_ref = weakref.ref(block.features)
    gc.disable()
    try:
        histograms = dict(
            trees._compute_histograms([(Split(), ((0, 1, True),))], 2, 4, block)
        )
        del block
        assert histograms[0].sum() == 16 and features_ref() is None
    finally:
        gc.enable()
