import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from closebook.llm.double_array import ROOT, DoubleArray
from closebook.llm.pieces import Vocabulary, decode, encode
from closebook.llm.queries import sentencepiece_tokens
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    documents,
    read_table,
)
from tests.support import make_df

# Synthetic vocabulary for which greedy longest-match segmentation is not always optimal.
SCORES = {
    "▁": -3,
    "a": -4,
    "b": -4,
    "ab": -5,
    "ba": -2,
    "▁a": -3.5,
    "aba": -9,
    "b▁a": -1,
    "é": -6,
}
TOY_VOCABULARY = Vocabulary.build(
    [(256 + n, *item) for n, item in enumerate(SCORES.items())], range(256)
)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def best_score(text):
    """Return the highest score over all segmentations of ``text``."""
    best = [0.0]
    for end in range(1, len(text) + 1):
        suffixes = (piece for piece in SCORES if text[:end].endswith(piece))
        best.append(max(best[end - len(piece)] + SCORES[piece] for piece in suffixes))
    return best[-1]


def as_unigram_model(vocabulary):
    """Build a reference SentencePiece unigram encoder with the same pieces and scores."""

    def encode_field(number, payload):
        return bytes([number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        score_field = b"\x15" + struct.pack("<f", score)
        return encode_field(
            1, encode_field(1, text.encode()) + score_field + bytes([0x18, piece_type])
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        encode_piece("<s>", 0, 3),
        encode_piece("</s>", 0, 3),
    ]
    pieces += [encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)]
    for surface, score in list(zip(vocabulary.surfaces.to_pylist(), vocabulary.scores))[
        259:
    ]:
        pieces.append(encode_piece(surface.decode().replace(" ", "▁"), score, 1))
    byte_fallback = encode_field(2, b"\x98\x02\x01")
    keep_spaces = encode_field(3, b"\x20\x00")
    return SentencePieceProcessor(
        model_proto=b"".join([*pieces, byte_fallback, keep_spaces])
    )


@HYPOTHESIS_SETTINGS
@given(st.sets(st.binary(min_size=1, max_size=4), max_size=60), st.binary(max_size=4))
def test_trie_contains_exactly_the_inserted_keys(keys, probe_key):
    values = {key: n for n, key in enumerate(keys)}
    trie = DoubleArray.build(values)

    def lookup(key):
        node = ROOT
        for byte in key:
            parent, node = node, trie.base[node] + byte
            if trie.check[node] != parent:
                return -1
        return trie.value[node]

    assert all(
        lookup(key) == values.get(key, -1)
        for key in [*keys, probe_key, *(k[:-1] for k in keys)]
    )


@HYPOTHESIS_SETTINGS
@given(st.text("ab é", min_size=1, max_size=12), st.sampled_from([1, 40]))
def test_encode_finds_optimal_segmentation(text, repeats):
    (ids,) = TOY_VOCABULARY.encode(pa.array([text * repeats])).to_pylist()
    assert TOY_VOCABULARY.scores[ids].sum() == best_score(
        f" {text * repeats}".replace(" ", "▁")
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.none() | st.text() | st.text(" ▁\n"), min_size=1))
def test_arbitrary_text_round_trips(vocabulary, texts):
    for vocab in (TOY_VOCABULARY, vocabulary):
        assert (
            vocab.decode(vocab.encode(pa.array(texts, pa.string()))).to_pylist()
            == texts
        )


def test_unknown_characters_use_byte_fallback():
    assert TOY_VOCABULARY.encode(pa.array(["aü"])).to_pylist() == [[261, 0xC3, 0xBC]]


def test_edge_case_rows_round_trip(spark, vocabulary):
    encoded = encode(documents(spark, EDGE_CASE_ROWS), vocabulary, verify=True)
    rows = collect_and_check_passthrough(
        decode(encoded.withColumnRenamed("text", "before"), vocabulary), "n_tokens"
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert row.text == row.before and row.round_trip
        assert row.n_tokens == len(row.token_ids or []) and bool(row.n_tokens) == bool(
            row.text
        )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    df = make_df(
        spark, "token_ids array<bigint>", [([261, None, -1, 999, 256, 0xC3],), ([],)]
    )
    assert [row.text for row in decode(df, TOY_VOCABULARY).collect()] == ["a �", ""]


def test_handles_empty_input(spark):
    assert (
        decode(encode(documents(spark, []), TOY_VOCABULARY), TOY_VOCABULARY).collect()
        == []
    )


def test_sample_corpus_segmentation_scores_at_least_as_high_as_sentencepiece(
    spark, sample_dir, vocabulary
):
    texts = {row["doc_id"]: row["text"] for row in read_table(sample_dir, "documents")}
    reference_model = as_unigram_model(vocabulary)
    rows = sentencepiece_tokens(spark, sample_dir).collect()
    pairs = [(row.token_ids, reference_model.encode(texts[row.doc_id])) for row in rows]
    assert len(rows) == len(texts) and all(row.round_trip for row in rows)
    # SentencePiece sums scores in float32, so it may segment long texts slightly suboptimally.
    score_diffs = [
        vocabulary.scores[a].sum() - vocabulary.scores[b].sum() for a, b in pairs
    ]
    assert -1e-6 < min(score_diffs) and max(score_diffs) < 0.2
    assert sum(actual == expected for actual, expected in pairs) > 0.8 * len(rows)
