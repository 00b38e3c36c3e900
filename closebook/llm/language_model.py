"""Score a corpus with a distributed n-gram model trained on that same corpus.

Documents are packed into blocks. Each block sends its distinct n-grams and their local training
counts to the shards that own their hashes. Each shard aggregates the counts and returns the totals
to every requesting block. The block then builds only the part of the automaton its texts can reach
and scores them, so no machine holds the full model. No n-gram is pruned, and a frequent n-gram adds
only one entry per block to its shard.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from closebook.config import shuffle_partitions
from closebook.llm.arrays import iter_chunks
from closebook.llm.automaton import Automaton, Smoothing, Stream
from closebook.llm.varints import pack, pack_ascending, unpack, unpack_ascending

BLOCK_BYTES = 4 * 2**20

# Unigrams use 64-bit hashes. Longer n-grams use the bit length of the corpus size in bytes plus
# this many bits, so at any scale fewer than 1 in 100,000 share a count due to a hash collision.
_SPARE_BITS = 16
_ROW_BYTES = 16
_REQUEST_SCHEMA = "length int, shard bigint, block bigint, hashes binary, counts binary"
_RESPONSE_SCHEMA = "length int, shard bigint, block bigint, counts binary"
_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


def score_language(
    docs: DataFrame,
    train_filter: str = "true",
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each full ``text`` with a model fit on rows matching SQL predicate ``train_filter``.

    Text is split on ASCII whitespace, A-Z is lowercased and an end token is appended. Returns
    ``doc_id``, ``is_training``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and the log10 probabilities ``base_score`` (from the add-one smoothed unigram
    model, the final backoff) and ``score``. Other columns are ignored.

    Every row is scored, and used for training if it matches, including duplicates and null ids. A
    null predicate counts as false, and null text as empty. With no training rows all scores are 0.
    Empty input gives empty output. ``block_bytes`` limits task memory and does not affect results.
    """
    texts = docs.selectExpr(
        "doc_id",
        f"({train_filter}) <=> true AS is_training",
        "coalesce(text, '') AS text",
    )
    n_bytes = texts.selectExpr(
        f"coalesce(sum(octet_length(text) + {_ROW_BYTES}), 0)"
    ).first()[0]
    n_partitions = shuffle_partitions(docs.sparkSession)
    n_shards = 1 + n_bytes // block_bytes
    hash_bits = min(64, max(40, n_bytes.bit_length() + _SPARE_BITS))

    # Sort first so that block packing is deterministic across task retries.
    packed = texts.sortWithinPartitions(*texts.columns).mapInArrow(
        lambda batches: _pack_blocks(batches, block_bytes), "rows binary"
    )
    # The block and request shuffles are each written once and read twice.
    blocks = packed.withColumn("block", monotonically_increasing_id())
    blocks = blocks.repartition(n_partitions, "block").groupBy("block")
    requests = blocks.applyInArrow(
        lambda block: _build_count_requests(
            block, smoothing.order, n_shards, hash_bits
        ),
        _REQUEST_SCHEMA,
    )
    shards = requests.repartition(n_partitions, "length", "shard").groupBy(
        "length", "shard"
    )
    word_totals = shards.applyInArrow(_word_totals, "tokens bigint, types bigint")
    totals = word_totals.selectExpr(
        "struct(sum(tokens) AS tokens, sum(types) AS types)"
    ).scalar()
    responses = shards.applyInArrow(
        _build_count_responses, _RESPONSE_SCHEMA
    ).withColumn("totals", totals)
    responses = responses.repartition(n_partitions, "block").groupBy("block")
    schema = f"{texts.drop('text').schema.toNullable().toDDL()}, {_SCORE_SCHEMA}"
    return blocks.cogroup(responses).applyInArrow(
        lambda block, block_responses: _scores(block, block_responses, smoothing),
        schema,
    )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Serialize each block to one compressed value, roughly halving its shuffle size."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        for texts in iter_chunks(batch["text"], block_bytes):
            block = batch[: len(texts)]
            batch = batch[len(texts) :]
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
                writer.write_batch(block)
            yield pa.record_batch({"rows": [sink.getvalue().to_pybytes()]})


def _unpack_block(block: pa.Table) -> pa.Table:
    return pa.ipc.open_stream(block["rows"][0].as_py()).read_all()


def _build_count_requests(
    block: pa.Table, order: int, n_shards: int, hash_bits: int
) -> pa.Table:
    """Partition a block's n-grams by hash range into one request row per length and shard."""
    rows = _unpack_block(block)
    stream = Stream.read(rows["text"].combine_chunks(), order)
    counts = stream.counts(rows["is_training"].to_numpy())
    requests = []
    for length, (ngrams, count) in enumerate(zip(stream.grams, counts), start=1):
        shards, starts = np.unique(
            (ngrams.hashes >> 32) * n_shards >> 32, return_index=True
        )
        offsets = np.append(starts, len(count))
        hashes = ngrams.hashes if length == 1 else ngrams.hashes >> 64 - hash_bits
        columns = {
            "length": np.full(len(shards), length, np.int32),
            "shard": shards.astype(np.int64),
            "block": pa.repeat(block["block"][0], len(shards)),
            "hashes": pack_ascending(hashes, offsets),
            "counts": pack(count, offsets),
        }
        requests.append(pa.table(columns))
    return pa.concat_tables(requests)


def _sum_ngram_counts(shard: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the total per distinct n-gram, each entry's n-gram index and the request offsets."""
    hashes, offsets = unpack_ascending(shard["hashes"].combine_chunks())
    counts, _ = unpack(shard["counts"].combine_chunks())
    _, ngram_ids = np.unique(hashes, return_inverse=True)
    return (
        np.bincount(ngram_ids, counts.astype(float)).astype(np.int64),
        ngram_ids,
        offsets,
    )


def _build_count_responses(shard: pa.Table) -> pa.Table:
    totals, ngram_ids, offsets = _sum_ngram_counts(shard)
    request_keys = shard.select(["length", "shard", "block"])
    return request_keys.append_column("counts", pack(totals[ngram_ids], offsets))


def _word_totals(shard: pa.Table) -> pa.Table:
    totals = (
        _sum_ngram_counts(shard)[0]
        if shard["length"][0].as_py() == 1
        else np.zeros(0, np.int64)
    )
    return pa.table({"tokens": [totals.sum()], "types": [np.count_nonzero(totals)]})


def _scores(block: pa.Table, responses: pa.Table, smoothing: Smoothing) -> pa.Table:
    """Score a block. Shards own hash ranges, so sorted responses align with the block's n-grams."""
    rows = _unpack_block(block)
    stream = Stream.read(rows["text"].combine_chunks(), smoothing.order)
    responses = responses.sort_by([("length", "ascending"), ("shard", "ascending")])
    counts = unpack(responses["counts"].combine_chunks())[0].view(np.int64)
    counts = np.split(
        counts, np.cumsum([len(ngrams.hashes) for ngrams in stream.grams[:-1]])
    )
    totals = responses["totals"][0].as_py()
    unigram_probs = (counts[0] + 1) / (totals["tokens"] + totals["types"] + 1)
    automaton = Automaton.build(stream, counts, unigram_probs, smoothing)
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "is_training": rows["is_training"],
            "n_tokens": stream.lengths,
            "n_known": stream.sums(np.sign(counts[0])[stream.words]),
            "train_tokens": np.full(len(rows), totals["tokens"]),
            "base_score": stream.sums(np.log10(unigram_probs)[stream.words]),
            "score": stream.sums(automaton.traverse(stream.words, smoothing.order)),
        }
    )
