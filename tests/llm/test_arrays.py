import numpy as np
import pyarrow as pa
import pytest

from trustgraph.llm import arrays


def test_words_end_at_white_space_and_at_the_end_of_a_text():
    texts = pa.array(["a b c", None, "", " \n", "d\te\x1cf ", "a"])
    words = arrays.find_words(texts)
    found = [bytes(words.data[a:b]).decode() for a, b in zip(words.starts, words.ends)]
    assert found == ["a", "b c", "d", "e\x1cf", "a"]
    assert words.counts.tolist() == [2, 0, 0, 0, 2, 1]
    hashes = arrays.hash_words(words)
    assert hashes[0] == hashes[4] and len(set(hashes.tolist())) == 4


def test_hash_does_not_depend_on_the_place_of_a_word_even_if_it_is_huge():
    giant = "y" * 200_000
    texts = pa.array([f"{'x' * 33_000} word {giant}", f"word {giant}"])
    hashes = arrays.hash_words(arrays.find_words(texts))
    assert hashes[1:3].tolist() == hashes[3:].tolist()


def test_folding_makes_upper_case_equal():
    words = arrays.find_words(pa.array(["ABCÉ abcÉ abd"]))
    a, b, c = arrays.hash_words(words, arrays.LOWER)
    assert a == b != c


@pytest.mark.parametrize("k", [1, 2, 3, 5, 8, 13, 20])
def test_window_hashes_match_exactly_when_the_words_do(k):
    values = np.random.default_rng(k).integers(0, 2, 200).astype(np.uint64)
    hashes = arrays.hash_windows(arrays.mix(values), k)
    windows = [tuple(values[i:i + k]) for i in range(200 - k + 1)]
    assert len(hashes) == len(windows)
    assert len(set(zip(hashes.tolist(), windows))) == len(set(windows)) == len(set(hashes.tolist()))


def test_repeated_finds_every_value_that_occurs_twice():
    keys = np.random.default_rng(1).integers(0, 500, 600).astype(np.uint64) << np.uint64(1)
    counts = {k: (keys == k).sum() for k in set(keys.tolist())}
    assert arrays.repeated(keys).tolist() == [counts[k] > 1 for k in keys.tolist()]


def test_slices_hold_whole_texts_and_all_of_them():
    batch = pa.RecordBatch.from_arrays([pa.array(["a" * 10, None, "b" * 99, "", "c"])], ["text"])
    parts = list(arrays.slices([batch], "text", 20))
    assert [len(p) for p in parts] == [2, 1, 2]
    assert pa.Table.from_batches(parts).to_pydict() == pa.Table.from_batches([batch]).to_pydict()
