"""Test word tokenization and hashing against a pure Python reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import tokenize_words
from tillhouse.llm.text import CHUNK_BYTES, KeyIndex, TokenizedTexts, chunk_ranges


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aB9 é_\n\0😀", max_size=40), min_size=1))
def test_tokens_and_hashes_match_regex_tokenizer(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in tokenize_words(text)]
    assert tokenized.counts.tolist() == [len(tokenize_words(text)) for text in texts]
    assert [tokenized.spelled(i, 1)[0] for i in range(len(expected))] == expected
    hashes = tokenized.hashes.tolist()
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


def test_chunks_cover_every_text_once():
    texts = pa.array(["x" * (CHUNK_BYTES // 3), None, "y" * 3 * CHUNK_BYTES, ""] * 3)
    chunks = list(chunk_ranges(texts))
    assert len(chunks) > 3
    assert pa.concat_arrays([texts[chunk] for chunk in chunks]) == texts


def test_key_index_finds_exactly_the_indexed_keys():
    values = np.arange(1_000_000, dtype=np.uint64)
    assert KeyIndex(values[::1000]).find(values)[0].tolist() == values[::1000].tolist()
    assert not len(KeyIndex(values[:0]).find(values)[0])
