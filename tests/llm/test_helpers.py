from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from marketpanel.llm.arrays import hash_words, build_translation_table
from marketpanel.llm.tasks import text_slices, rebatch_by_key


@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"A", b"\0", b" ", b"x" * 31])).map(b"".join)
    )
)
def test_word_hashes_match_iff_words_match(texts):
    hashes, offsets = hash_words(texts, build_translation_table(b" "))
    words = [word for text in texts for word in text.lower().split()]
    assert np.diff(offsets).tolist() == [len(text.split()) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@given(st.lists(st.binary(max_size=30)), st.integers(1, 40))
def test_slices_contain_each_text_exactly_once(texts, size):
    slices = list(text_slices(pa.array(texts, pa.binary()), size))
    assert [text for _, chunk in slices for text in chunk] == texts
    assert all(texts[row_slice] == chunk != [] for row_slice, chunk in slices)


@given(st.lists(st.integers(0, 9)).map(sorted), st.integers(1, 7), st.integers(1, 7))
def test_rebatch_by_key_never_splits_a_group(keys, batch_rows, target_rows):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_rows)
    rebatched = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(batches, "key", target_rows)
    ]
    assert [key for batch_keys in rebatched for key in batch_keys] == keys and all(
        rebatched
    )
    assert [
        key for batch_keys in rebatched for key, _ in groupby(batch_keys)
    ] == sorted(set(keys))
