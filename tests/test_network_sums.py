"""Buffers are reused across networks and blocks without affecting the results."""

import tracemalloc

import numpy as np
import pytest

from tallyfold.learning import network_training
from tallyfold.learning.network import init_layers, compute_loss_sums
from tallyfold.learning.network_training import AdamState
from tallyfold.plans.passengers.saved_networks import VARIANTS
from tests.support import make_labelled_points

X, Y = make_labelled_points(4096, 9)


def make_networks(layer_sizes):
    regularisers = enumerate(VARIANTS.values())
    return [
        AdamState.start(init_layers(layer_sizes, seed), reg)
        for seed, reg in regularisers
    ]


def test_layer_buffers_are_reused_across_blocks():
    compute_sums = network_training._build_loss_calculator(
        make_networks([9, 10, 10, 1])
    )
    compute_sums(X, Y)
    tracemalloc.start()
    try:
        compute_sums(X, Y)
        assert tracemalloc.get_traced_memory()[1] < X.nbytes
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("sizes", [[9, 1], [9, 3, 1], [9, 10, 10, 1]])
def test_blockwise_sums_match_per_network_sums_for_any_block_size(sizes):
    networks = make_networks(sizes)
    compute_sums = network_training._build_loss_calculator(networks)
    split_indices = [5, 2600, 2600, 2601]
    totals = sum(
        map(compute_sums, np.split(X, split_indices), np.split(Y, split_indices))
    )
    for network, sums in zip(networks, totals, strict=True):
        assert sums == pytest.approx(
            compute_loss_sums(network.layers, network.regulariser, X, Y)
        )
