import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwatch.llm.components import UnionFind, components
from shelfwatch.llm.ragged import RaggedArray
from shelfwatch.llm.texts import WordCache, blocks, split_words
from tests.llm.corpus import reference_connected_components


@settings(deadline=None)
@given(st.lists(st.text("ab é\n\t\v"), max_size=8), st.integers(1, 9))
def test_blockwise_processing_preserves_words_and_bytes(texts, block_size):
    array = pa.array(texts, pa.string())
    actual_words = []
    actual_bytes = []
    for block in blocks(array, block_size):
        vocabulary, word_ids = split_words(array[block])
        actual_words += [
            [vocabulary[word_id].as_py() for word_id in row]
            for row in word_ids.to_lists().to_pylist()
        ]
        actual_bytes += RaggedArray.from_strings(array[block]).to_binary().to_pylist()
    assert actual_words == [text.split() or [""] for text in texts]
    assert actual_bytes == [text.encode() for text in texts]


def test_full_word_cache_returns_correct_values_and_stops_growing():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pc.utf8_length(words)

    cache = WordCache(compute_lengths, max_bytes=30)
    for words in (["a", "bb"], ["x" * 40, "a"], ["bb", "x" * 40]):
        assert cache(pa.array(words)).to_pylist() == [len(word) for word in words]
    assert cache_misses == ["a", "bb", "x" * 40, "x" * 40]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=12),
        max_size=3,
    )
)
def test_union_find_uses_smallest_node_as_root(batches):
    union_find = UnionFind(20)
    for edges in batches:
        union_find.link(*np.array(edges, int).reshape(-1, 2).T)
    assert dict(enumerate(union_find.roots)) == reference_connected_components(
        range(20), sum(batches, [])
    )


def test_chain_spanning_multiple_tasks_forms_one_component(spark):
    chain = np.random.default_rng(0).permutation(40).tolist()
    edges_df = spark.createDataFrame(
        [*zip(chain, chain[1:]), (90, 80)], "source long, target long"
    )
    assert dict(components(edges_df, edges_per_task=12).collect()) == {
        **dict.fromkeys(range(1, 40), 0),
        90: 80,
    }
