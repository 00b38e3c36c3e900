"""SentencePiece unigram tokenization, which picks the segmentation with the highest total log score.

The vocabulary is loaded from a published model file; nothing is trained here.
"""

import os
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from closebook.llm.arrays import (
    apply_in_chunks,
    lengths_to_offsets,
    pack_bytes,
    unpack_bytes,
)
from closebook.llm.columns import restore_input_columns, to_working_frame
from closebook.llm.double_array import ROOT, DoubleArray

MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARKER = "▁"

# Byte fallback tokens score this much below the lowest-scoring piece.
_BYTE_PENALTY = 10.0
# Segments longer than this are too rare to benefit from vectorized Viterbi.
_LOCKSTEP_BYTES = 64


@dataclass(frozen=True)
class Vocabulary:
    """A trie of pieces, each id's log score and bytes, and the byte pairs found within pieces."""

    trie: DoubleArray
    scores: np.ndarray
    surfaces: pa.Array
    joined_pairs: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a model with byte fallback, by default ``MODEL_FILE`` in ``$TOKENIZER_DIR``.

        BPE models store merge ranks instead of log scores; these are converted using Zipf's law.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
        model = SentencePieceProcessor(model_file=path)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(f"{path} has no byte fallback")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array(model.get_score(ids))
        if np.array_equal(scores, np.round(scores)):
            ranks = 1 + np.argsort(np.argsort(-scores, kind="stable"))
            scores = -np.log(ranks * np.sum(1 / ranks))
        return cls.build(list(zip(ids, model.id_to_piece(ids), scores)), byte_ids)

    @classmethod
    def build(
        cls, pieces: Sequence[tuple[int, str, float]], byte_ids: Sequence[int]
    ) -> "Vocabulary":
        """Build a vocabulary from ``(id, piece, log score)`` tuples and the 256 byte token ids."""
        byte_score = min(score for _, _, score in pieces) - _BYTE_PENALTY
        entries = [(i, bytes([byte]), byte_score) for byte, i in enumerate(byte_ids)]
        entries += [
            (i, text.replace(SPACE_MARKER, " ").encode(), s) for i, text, s in pieces
        ]
        size = 1 + max(i for i, _, _ in entries)
        scores = np.zeros(size)
        surfaces = [b""] * size
        joined_pairs = np.zeros((256, 256), bool)
        for i, surface, score in entries:
            scores[i], surfaces[i] = score, surface
        for pair in {
            pair for surface in surfaces for pair in zip(surface, surface[1:])
        }:
            joined_pairs[pair] = True
        trie = DoubleArray.build({surface: i for i, surface, _ in entries})
        return cls(trie, scores, pa.array(surfaces, pa.binary()), joined_pairs.ravel())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's best-scoring token ids, prefixing non-empty text with a space marker.

        Text is split between bytes that are never adjacent in any piece. No token can span such a
        boundary, so the segments are tokenized independently, once per distinct segment.
        """
        data, bounds = unpack_bytes(texts)
        non_empty = np.diff(bounds) > 0
        data = np.insert(data, bounds[:-1][non_empty], ord(" "))
        bounds = bounds + lengths_to_offsets(non_empty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joined_pairs.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[bounds] = True
        segment_bounds = np.flatnonzero(is_boundary)
        segments = pack_bytes(data, segment_bounds).dictionary_encode()
        tokens = self._best_splits(segments.dictionary).take(segments.indices)
        offsets = tokens.offsets.take(np.searchsorted(segment_bounds, bounds))
        return pa.ListArray.from_arrays(offsets, tokens.values, mask=texts.is_null())

    def decode(self, tokens: pa.ListArray) -> pa.Array:
        """Decode each list of ids, converting markers to spaces and removing one leading space."""
        ids = tokens.flatten()
        in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.surfaces)))
        data, starts = unpack_bytes(self.surfaces.take(pc.if_else(in_vocab, ids, None)))
        bounds = starts[
            lengths_to_offsets(pc.fill_null(tokens.value_lengths(), 0).to_numpy())
        ]
        texts = (raw.removeprefix(b" ") for raw in pack_bytes(data, bounds).to_pylist())
        is_null = tokens.is_null().to_numpy(zero_copy_only=False)
        return pa.array(
            [raw.decode(errors="replace") for raw in texts], pa.string(), mask=is_null
        )

    def _best_splits(self, segments: pa.Array) -> pa.ListArray:
        data, bounds = unpack_bytes(segments)
        starts, ends = bounds[:-1], bounds[1:]
        is_short = ends - starts <= _LOCKSTEP_BYTES
        token_at = np.full(len(data), -1, np.int32)
        self._viterbi_in_lockstep(data, starts[is_short], ends[is_short], token_at)
        for start, end in zip(starts[~is_short], ends[~is_short]):
            self._viterbi(data[start:end].tobytes(), token_at[start:end])
        token_starts = np.flatnonzero(token_at >= 0)
        offsets = np.searchsorted(token_starts, bounds).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, token_at[token_starts])

    def _viterbi(self, segment: bytes, token_at: np.ndarray) -> None:
        """Find the best segmentation and write each piece id to ``token_at`` at its start offset."""
        base = self.trie.base.data
        check = self.trie.check.data
        value = self.trie.value.data
        scores = self.scores.data
        best = np.append(0, np.full(len(segment), -np.inf)).data
        last_piece, last_start = (
            row.data for row in np.zeros((2, len(best)), np.int32)
        )
        for start in range(len(segment)):
            node = ROOT
            for end in range(start + 1, len(best)):
                parent, node = node, base[node] + segment[end - 1]
                if check[node] != parent:
                    break
                piece = value[node]
                if piece >= 0 and (score := best[start] + scores[piece]) > best[end]:
                    best[end], last_piece[end], last_start[end] = score, piece, start
        end = len(segment)
        while end:
            token_at[last_start[end]] = last_piece[end]
            end = last_start[end]

    def _viterbi_in_lockstep(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        token_at: np.ndarray,
    ) -> None:
        """Run ``_viterbi`` vectorized over segments. DP tables are indexed by a piece's last byte."""
        best = np.full(len(data), -np.inf)
        last_piece = np.zeros(len(data), np.int32)
        last_start = np.zeros(len(data), np.int64)
        start = starts
        limit = ends
        prefix_score = np.zeros(len(starts))
        while len(start):
            segment_idx = np.arange(len(start))
            pos = start
            node = np.full(len(start), ROOT)
            while len(segment_idx):
                child = self.trie.base[node] + data[pos]
                exists = self.trie.check[child] == node
                piece = self.trie.value[child]
                score = prefix_score[segment_idx] + self.scores[piece]
                improved = np.flatnonzero(exists & (piece >= 0) & (score > best[pos]))
                update_pos = pos[improved]
                best[update_pos], last_piece[update_pos] = (
                    score[improved],
                    piece[improved],
                )
                last_start[update_pos] = start[segment_idx[improved]]
                active = np.flatnonzero(exists & (pos + 1 < limit[segment_idx]))
                segment_idx = segment_idx[active]
                pos = pos[active] + 1
                node = child[active]
            active = start + 1 < limit
            start, limit, prefix_score = (
                start[active] + 1,
                limit[active],
                best[start[active]],
            )
        while len(starts):
            token_starts = last_start[ends - 1]
            token_at[token_starts] = last_piece[ends - 1]
            starts, ends = (
                starts[token_starts > starts],
                token_starts[token_starts > starts],
            )


def encode(docs: DataFrame, vocabulary: Vocabulary, verify: bool = False) -> DataFrame:
    """Tokenize each full ``text`` and add ``token_ids`` and ``n_tokens``.

    Out-of-vocabulary characters and literal space markers use byte fallback, so encoding is
    lossless. ``verify`` checks this by decoding, and adds the result as ``round_trip``.

    Rows are processed independently, regardless of id. Null text gives null ids and empty text an
    empty array; both count 0 tokens. Ties go to the segmentation with the longer last piece.
    Empty input gives empty output. Output columns overwrite columns of the same name.
    """

    def encode_chunk(texts: pa.Array) -> pa.Array:
        tokens = vocabulary.encode(texts)
        round_trip_ok = (
            pc.equal(vocabulary.decode(tokens), texts) if verify else texts.is_valid()
        )
        return pa.StructArray.from_arrays([tokens, round_trip_ok], ["ids", "same"])

    return_type = "struct<ids: array<int>, same: boolean>"
    encoded = apply_in_chunks(encode_chunk, "text", return_type, size=2**22).alias(
        "encoded"
    )
    return restore_input_columns(
        to_working_frame(docs, text="string(text)").select("*", encoded),
        docs,
        token_ids="encoded.ids",
        n_tokens="bigint(coalesce(array_size(encoded.ids), 0))",
        **({"round_trip": "coalesce(encoded.same, true)"} if verify else {}),
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` and add the result as ``text``.

    A null array gives null text. Control, null and out-of-vocabulary ids are skipped, and invalid
    UTF-8 bytes become the replacement character.
    """
    text = apply_in_chunks(vocabulary.decode, "ids", "string").alias("text")
    return restore_input_columns(
        to_working_frame(df, ids="token_ids").select("*", text), df, "text"
    )
