import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tickloom.llm import arrays


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 5) | st.integers(0, 2**64 - 1)))
def test_factorize_keys_assigns_codes_in_first_seen_order(keys):
    codes, uniques = arrays.factorize_keys(np.array(keys, np.uint64))
    assert uniques.tolist() == list(dict.fromkeys(keys))
    assert uniques[codes].tolist() == keys


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9) | st.integers(2**64 - 9, 2**64 - 1)))
def test_factorize_keys_handles_hash_collisions(hashes):
    keys = [
        key_hash * pow(arrays.GOLDEN_GAMMA, -1, 2**64) % 2**64 for key_hash in hashes
    ]
    codes, uniques = arrays.factorize_keys(np.array(keys, np.uint64))
    assert uniques.tolist() == list(dict.fromkeys(keys))
    assert uniques[codes].tolist() == keys


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from([0, 0, 1, 65_535]), max_size=20)),
    st.sampled_from([np.uint16, np.int64]),
)
def test_encoded_lists_round_trip_after_reordering_and_chunking(lists, dtype):
    def reorder_and_chunk(rows: pa.Array) -> pa.ChunkedArray:
        return pa.chunked_array([rows[2:], rows[1:2], rows[:1]])

    values = np.array([value for row in lists for value in row], dtype)
    lengths = np.array([len(row) for row in lists], np.int64)
    raw_values, sizes = arrays.decode_binary_lists(
        reorder_and_chunk(arrays.encode_binary_lists(values, lengths)), dtype
    )
    rle_values = arrays.decode_rle_lists(
        reorder_and_chunk(arrays.encode_rle_lists(values, lengths)), dtype
    )
    expected = lists[2:] + lists[1:2] + lists[:1]
    assert sizes.tolist() == [len(row) for row in expected]
    assert (
        raw_values.tolist()
        == rle_values.tolist()
        == [value for row in expected for value in row]
    )
