"""Test suffix arrays and bounded longest common prefix (LCP) arrays against naive implementations."""

from itertools import pairwise
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tillmark.llm.suffix_arrays import build_bounded_lcp_array, build_suffix_array


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2]), max_size=150)
    | st.lists(st.sampled_from([0, 7, 2**60]), max_size=50)
)
def test_suffixes_are_sorted(text):
    assert build_suffix_array(np.array(text, np.int64)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=30), st.integers(1, 5), st.integers(1, 40))
def test_lcp_values_are_exact_up_to_limit(pattern, repeats, limit):
    text = [*pattern * repeats, 0]
    suffix_array = build_suffix_array(np.array(text))
    expected = [
        min(len(commonprefix([text[a:], text[b:]])), limit)
        for a, b in pairwise(suffix_array)
    ]
    assert build_bounded_lcp_array(
        np.array(text, np.uint16)[suffix_array - 1], limit
    ).tolist() == [0, *expected]
