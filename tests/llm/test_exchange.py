"""Check that shuffle blocks preserve every item and match their estimated size."""

import numpy as np
import pytest

from fleetspark.llm.exchange import ShuffleBlockCodec

INT64_PARCELS = ShuffleBlockCodec(np.dtype("<i8"), np.dtype("<i8"))


@pytest.mark.parametrize("shards", [1, 8, 300, 50_000])
def test_shuffle_blocks_round_trip_and_match_estimated_size(shards):
    headers = np.arange(200)
    items = np.arange(200 * 300)
    blocks = INT64_PARCELS.deal(
        np.random.default_rng(1).integers(shards, size=len(items)),
        items // 300,
        headers,
        items,
    )
    decoded_headers, sizes, decoded_items = INT64_PARCELS.unpack([blocks])
    assert np.array_equal(np.sort(decoded_items), items) and np.array_equal(
        decoded_headers.repeat(sizes), decoded_items // 300
    )
    shuffle_bytes = decoded_headers.nbytes + sizes.nbytes + decoded_items.nbytes
    assert shuffle_bytes / items.nbytes == pytest.approx(
        INT64_PARCELS.bulk(300, shards), 0.01
    )
