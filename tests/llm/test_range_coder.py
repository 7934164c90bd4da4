import numpy as np
import pytest

from footfall.llm.range_coder import HEADER, compress, decompress

RNG = np.random.default_rng(4)
CASES = {
    "none": [], "one": [7], "same": [3] * 5000, "random": RNG.integers(0, 50_000, 9000), "highest": [49_999] * 3,
    "pattern": np.tile(RNG.integers(0, 50_000, 40), 3000), "skewed": np.minimum(RNG.zipf(1.3, 200_000), 49_999),
}


@pytest.mark.parametrize("name", CASES)
def test_round_trip(name):
    ids = np.array(CASES[name], "<u4")
    block = compress(ids, 50_000)
    assert np.array_equal(decompress(block), ids)
    if name in ("same", "pattern", "skewed"):
        assert len(block) < 2 * len(ids)


def test_damage_is_noticed():
    block = bytearray(compress(CASES["random"], 50_000))
    block[HEADER.size + 40] ^= 1
    with pytest.raises(ValueError):
        decompress(bytes(block))
    with pytest.raises(ValueError):
        decompress(bytes(compress(CASES["random"], 50_000)[:-4000]))
    with pytest.raises(ValueError):
        compress([1], 1 << 20)
