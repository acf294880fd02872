"""Assigning points holds few of them at once."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from rateweave.operators import clustering


def test_assigning_points_needs_little_more_than_the_batch():
    x = np.random.default_rng(1).random((10_000, 600))
    vectors = pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, 600), pa.int32()), pa.array(x.ravel()))
    assign = clustering._by_slices(lambda part: clustering._nearest(part, x[:10])).func
    tracemalloc.start()
    found = assign(vectors)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10e6  # the batch is 48 MB
    assert found.field("cluster_id").to_pylist()[:10] == list(range(10))
