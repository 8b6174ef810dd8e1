from itertools import product

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tickloom.llm.pre_tokens import SPLIT_PATTERN, pre_tokenize

PATTERN = regex.compile(SPLIT_PATTERN)


def assert_split_matches_regex(texts: list[str]) -> None:
    matches, offsets = pre_tokenize(pa.array(["sliced off", *texts])[1:])
    actual = pa.ListArray.from_arrays(offsets, matches.cast(pa.string()))
    assert actual.to_pylist() == [PATTERN.findall(text) for text in texts]


def test_pre_tokenize_matches_regex_on_all_short_texts():
    texts_by_length = (product(" \n\xa0'sl1é-", repeat=length) for length in range(6))
    assert_split_matches_regex(
        ["".join(chars) for texts in texts_by_length for chars in texts]
    )


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"' \t\x1c\x85strevmldS²中.", "'r", "'v", "'l"]))
    )
)
def test_matches_do_not_cross_text_boundaries(texts):
    assert_split_matches_regex(["".join(parts) for parts in texts])
