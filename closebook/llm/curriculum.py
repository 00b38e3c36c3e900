"""Mix data sources according to target weights that vary over the course of training.

A source's schedule is a piecewise linear weight function with evenly spaced knots from the start of
training to the end. Its integral determines how many words the source contributes. The integral up
to a given time is the cumulative demand, which is inverted to get each document's position.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from closebook.config import shuffle_partitions
from closebook.functions.sql import array_of, exprs, literal
from closebook.llm.columns import (
    restore_input_columns,
    null_safe_key,
    let,
    to_working_frame,
)
from closebook.operators.joins import lookup
from closebook.operators.ranking import number_rows, sort_with_ties
from closebook.sources.scratch import materialize, materialize_measured

MAX_EPOCHS = 3
# Areas are 5, 2 and 1. High-weight sources dominate early, and low-weight sources ramp up late.
SCHEDULES = ((7.0, 5.0, 3.0), (2.0, 2.0, 2.0), (0.5, 0.75, 2.0))

_WORD_COUNT = r"bigint(coalesce(regexp_count(text, '\\S+'), 0))"


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]] = SCHEDULES
) -> DataFrame:
    """Assign schedules to sources round-robin, in code point order with nulls last."""
    sources = number_rows(
        docs.select("source").distinct(), "place", asc_nulls_last("source")
    )
    choices = f"array({', '.join(array_of(map(float, knots)) for knots in schedules)})"
    return sources.selectExpr(
        "source", f"{choices}[(place - 1) % {len(schedules)}] AS schedule"
    )


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    size_ratio: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    shuffle_by: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each document is sampled during training.

    ``docs`` has ``source`` and ``size``; ``schedules`` has one ``schedule`` array per ``source``.
    The mix is ``size_ratio`` times the total size. Each source is capped at ``max_epochs`` times
    its size, and any shortfall is redistributed to the others by weight. Sampling cycles through a
    source's documents, ordered by a hash of ``shuffle_by``. Documents are never split, so a source
    misses its target by at most half a document.

    Adds ``source_size``, the source's ``target``, ``positions`` (training progress from 0 to 1 for
    each sample) and ``taken`` (size times sample count). Every row counts as a document, including
    duplicates and null ids; rows with equal hash and size may swap results. Null is treated as a
    regular source. Rows with a null or zero size, and sources without a schedule, are not sampled.
    Empty input gives empty output, and existing columns with an output name are overwritten.
    """
    working_df = to_working_frame(
        docs,
        source=null_safe_key("source"),
        size="bigint(greatest(size, 0))",
        turn=f"xxhash64({seed}, size, {', '.join(shuffle_by)})",
    )
    # Compute running totals per hash range so that no task has to sort an entire source.
    slice_bits = shuffle_partitions(docs.sparkSession).bit_length() + 2
    working_df = working_df.selectExpr(
        "*", f"shiftright(turn, {64 - slice_bits}) AS slice"
    )
    slices = materialize(
        working_df.groupBy("source", "slice").agg(*exprs("sum(size) AS size"))
    )
    sources = _with_targets(
        _summarize_sources(slices, schedules), size_ratio, max_epochs
    )
    slice_offsets = slices.selectExpr(
        "source", "slice", f"{_preceding_size_sum('source', 'slice')} AS start"
    )
    row_offset = _preceding_size_sum("source, slice", "turn, size")
    with_offsets = lookup(
        working_df.selectExpr("*", f"{row_offset} AS within"),
        slice_offsets,
        ["source", "slice"],
    )
    midpoints = f"""
        transform(sequence(0, {max_epochs - 1}), n -> n * source_size + start + within + size / 2)
    """
    positions = f"""
        transform(filter({midpoints}, middle -> size > 0 AND middle < target),
                  middle -> {_inverse_cumulative_demand('middle / target')})
    """
    plan = lookup(with_offsets, sources, ["source"]).selectExpr(
        "*", f"{positions} AS positions"
    )
    return restore_input_columns(
        plan, docs, "source_size", "target", "positions", taken="size * size(positions)"
    )


def with_size(docs: DataFrame) -> DataFrame:
    """Add ``size``: the word count of the full ``text`` split on ASCII whitespace, or 0 if null."""
    return docs.withColumn("size", expr(_WORD_COUNT))


def training_order(plan: DataFrame) -> DataFrame:
    """Explode a plan to one row per sample with ``epoch`` and ``position``, sorted by position."""
    working_df = to_working_frame(plan, positions="positions")
    samples = working_df.selectExpr("*", "posexplode(positions) AS (epoch, position)")
    return sort_with_ties(
        restore_input_columns(samples, plan, "epoch", "position"), "position", "source"
    )


def with_reading_number(df: DataFrame) -> DataFrame:
    """Add ``reading``: each row's zero-based index in a training order stored as Parquet.

    Spark does not read files in order, so downstream steps use this index to preserve it. It is
    null for rows that are not read directly from files.
    """
    try:
        working_df = to_working_frame(
            df, file="_metadata.file_path", within="_metadata.row_index"
        )
    except AnalysisException:
        return restore_input_columns(to_working_frame(df), df, reading="bigint(NULL)")
    row_counts = working_df.groupBy("file").count()
    offsets = row_counts.selectExpr(
        "file", "sum(count) OVER (ORDER BY file) - count AS start"
    )
    return restore_input_columns(
        lookup(working_df, materialize(offsets), ["file"]), df, reading="start + within"
    )


def _preceding_size_sum(partition_by: str, order_by: str) -> str:
    return f"sum(size) OVER (PARTITION BY {partition_by} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING) - size"


def _summarize_sources(slices: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return each source's size, schedule ``knots``, cumulative ``areas`` and total weight."""
    knots = let(
        given="transform(schedule, knot -> greatest(double(knot), 0D))",
        result="if(array_size(given) > 1, given, array_repeat(coalesce(get(given, 0), 0D), 2))",
    )
    areas = """
        aggregate(sequence(1, size(knots) - 1), array(0D), (areas, k) ->
            array_append(areas, areas[k - 1] + (knots[k - 1] + knots[k]) / 2 / (size(knots) - 1)))
    """
    sizes = slices.groupBy("source").agg(*exprs("sum(size) AS source_size"))
    keyed_schedules = schedules.selectExpr(
        f"{null_safe_key('source')} AS source", "schedule"
    )
    return (
        sizes.join(keyed_schedules, "source", "left")
        .selectExpr("source", "source_size", f"{knots} AS knots")
        .selectExpr("*", f"{areas} AS areas")
        .selectExpr("*", "element_at(areas, -1) AS weight")
    )


def _with_targets(sources: DataFrame, size_ratio: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the size per unit weight until no more sources cap."""
    sources, totals = materialize_measured(
        sources, "coalesce(sum(source_size), 0) AS size"
    )
    cap = f"double({max_epochs} * source_size)"
    scale = 0.0
    while True:
        is_capped = f"weight * {literal(scale)} >= {cap}"
        capped_size, uncapped_weight = sources.selectExpr(
            f"sum(if({is_capped}, {cap}, 0))", f"sum(if({is_capped}, 0, weight))"
        ).first()
        next_scale = (
            (size_ratio * totals["size"] - capped_size) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.selectExpr(
                "*", f"least(weight * {literal(scale)}, {cap}) AS target"
            )
        scale = next_scale


def _inverse_cumulative_demand(fraction: str) -> str:
    """Return SQL for the position where a source's demand reaches this fraction of its target.

    Cumulative demand is quadratic between knots. The form of the quadratic formula used here also
    handles a constant weight.
    """
    return let(
        demand=f"{fraction} * weight",
        spans="size(knots) - 1",
        k="least(size(filter(areas, area -> area <= demand)), spans) - 1",
        rest="(demand - areas[k]) * spans",
        reached="sqrt(greatest(pow(knots[k], 2) + 2 * (knots[k + 1] - knots[k]) * rest, 0))",
        result="least((k + coalesce(try_divide(2 * rest, knots[k] + reached), 0)) / spans, 1D)",
    )
