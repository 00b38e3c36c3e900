from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.llm.arrays import lengths_to_offsets, iter_chunks
from closebook.llm.tiles import compare_in_tiles
from closebook.llm.varints import pack_ascending, unpack_ascending
from closebook.llm.words import Words
from tests import support
from tests.llm.support import split_words

HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.none() | st.text() | st.text("aAb \n\x00", max_size=60)))
def test_word_hashes_match_iff_words_are_equal(texts):
    words = Words.split(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.lists(st.integers(0, 2**64 - 1), min_size=1).map(sorted)))
def test_varint_packing_round_trips(runs):
    values = np.array([value for run in runs for value in run], np.uint64)
    offsets = lengths_to_offsets(np.array([len(run) for run in runs], int))
    unpacked, unpacked_offsets = unpack_ascending(pack_ascending(values, offsets))
    assert np.array_equal(unpacked, values) and np.array_equal(
        unpacked_offsets, offsets
    )


def test_iter_chunks_does_not_split_values():
    texts = ["a" * 6, None, "b" * 3, "c" * 50, "", "d" * 8]
    chunks = [chunk.to_pylist() for chunk in iter_chunks(pa.array(texts), 10)]
    assert len(chunks) == 3 and sum(chunks, []) == texts


def test_small_tiles_compare_each_active_node_to_each_group_member_once(spark):
    def all_pairs(tile):
        assert len(tile["node"]) < 50
        grid = np.meshgrid(
            tile["node"][tile["in_row"]], tile["node"][tile["in_column"]]
        )
        return [side.ravel() for side in grid]

    rows = [(min(node // 3, 2), node, node % 4 == 0, 1) for node in range(120)]
    members = support.make_df(
        spark, "team int, node bigint, is_active boolean, weight int", rows
    )
    with support.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        pairs = compare_in_tiles(
            members, ["team"], 10, all_pairs, ["host", "guest"]
        ).collect()
    expected = [(a[1], b[1]) for a in rows for b in rows if a[2] and a[0] == b[0]]
    assert Counter(map(tuple, pairs)) == Counter(expected)
