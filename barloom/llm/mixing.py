"""Interleave sources at target weights in Spark SQL using proportionate-fair scheduling (Baruah et al., 1996).

Each source's documents are shuffled and split into blocks. Block ``i`` of a source with weight ``w`` has release slot
``floor(i / w)`` and deadline ``ceil((i + 1) / w)``, and each slot takes the released block with the earliest deadline.
After any number of slots, every source is therefore less than one block from its target.

Weights are integer shares of a period of any length, and the schedule repeats with that period. Sources with equal
shares have the same releases and deadlines, so they are served round-robin as one stream. A pass over the per-stream
counters on the driver gives the starting state of each segment of the period, and tasks then compute the segments
independently.
"""

import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.errors import SettingsError
from barloom.llm.staging import (
    array_literal,
    numbered,
    get_shuffle_partitions,
    stage,
    unpack_struct,
)
from barloom.sources.scratch import create_small_df

BLOCK_DOCS = 4
# Sources with less than 1 / MAX_SMALL_SOURCES of all documents are pooled into one when computing the mean source size.
MAX_SMALL_SOURCES = 2000
MAX_PERIOD = 10_000
# Number of slots computed per segment row. Does not affect the resulting schedule.
SEGMENT_SLOTS = 500

# Computes the stream and turn of each slot from ``start``, given the number of blocks already ``served`` per stream.
EARLIEST_DEADLINE_FIRST_SQL = """
aggregate(
    sequence(start, stop - 1),
    named_struct('served', served, 'turns', cast(array() AS array<struct<stream: int, turn: bigint>>)),
    (state, slot) -> transform(
        array(array_min(transform(state.served, (turn, index) -> CASE
            WHEN (turn div widths[index]) * period div shares[index] <= slot THEN named_struct(
                'deadline', ((turn div widths[index] + 1) * period + shares[index] - 1) div shares[index],
                'index', index)
            END)).index),
        winner -> named_struct(
            'served', transform(state.served, (turn, index) -> turn + int(index = winner)),
            'turns', array_append(state.turns, named_struct('stream', winner, 'turn', state.served[winner]))))[0],
    state -> state.turns)
"""


def shares_from_weights(
    spark: SparkSession, weights: Mapping[str | None, float]
) -> DataFrame:
    """Convert relative weights, such as ``{"web": 0.7, "code": 0.3}``, to ``source``, ``stream`` and ``share`` rows."""
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise SettingsError(
            "weights must be finite and not negative, and one must be positive"
        )
    total = sum(weights.values())
    proportions = {
        source: Fraction(weight / total).limit_denominator(10**9)
        for source, weight in weights.items()
        if weight
    }
    period = math.lcm(*(proportion.denominator for proportion in proportions.values()))
    if period > MAX_PERIOD:
        raise SettingsError(
            f"round the weights to whole shares of at most {MAX_PERIOD} in all"
        )
    rows = [
        F.struct(
            F.lit(source).cast("string"),
            F.lit(index).cast("bigint"),
            F.lit(int(proportions[source] * period)),
        )
        for index, source in enumerate(sorted(proportions, key=repr))
    ]
    return (
        spark.range(1)
        .select(F.inline(F.array(*rows)))
        .toDF("source", "stream", "share")
    )


def tempered_shares(
    docs: DataFrame, exponent: float = 0.5, block_docs: int = BLOCK_DOCS
) -> DataFrame:
    """Return ``source``, ``stream`` and ``share`` rows that downweight large sources without upsampling small ones.

    A source up to the mean size is weighted by its size; one ``k`` times the mean is weighted ``k ** exponent`` times
    the mean. The share is that weight in blocks, so it is at least 1. Null is treated as a regular source. Sources
    with equal shares form one stream, so there are at most ``sqrt(2 * blocks)`` streams.
    """
    source_sizes = stage(
        docs.groupBy("source").agg(F.count("*").alias("docs")), "sources"
    )
    is_large = F.col("docs") * MAX_SMALL_SOURCES >= (
        source_sizes.agg(F.sum("docs")).first()[0] or 0
    )
    pooled_sizes = source_sizes.groupBy(
        is_large, F.when(is_large, F.col("source"))
    ).agg(F.sum("docs").alias("docs"))
    num_blocks = F.ceil(F.col("docs") / block_docs)
    mean_blocks = pooled_sizes.agg(F.avg(num_blocks)).first()[0] or 1.0
    share = F.least(
        num_blocks,
        F.when(is_large, F.ceil(mean_blocks * (num_blocks / mean_blocks) ** exponent)),
    )
    return source_sizes.select("source", share.alias("stream"), share.alias("share"))


def _split_period(
    shares: Sequence[int], widths: Sequence[int], period: int
) -> Iterator[tuple]:
    """Yield each segment's start slot, stop slot and the number of blocks served per stream before it starts."""
    served = [0] * len(shares)
    release_heap = [(0, stream) for stream in range(len(shares))]
    deadline_heap = []
    for slot in range(period):
        if slot % SEGMENT_SLOTS == 0:
            yield slot, min(slot + SEGMENT_SLOTS, period), served.copy()
        while release_heap and release_heap[0][0] <= slot:
            _, stream = heapq.heappop(release_heap)
            heapq.heappush(
                deadline_heap,
                (
                    -(
                        -(served[stream] // widths[stream] + 1)
                        * period
                        // shares[stream]
                    ),
                    stream,
                ),
            )
        _, stream = heapq.heappop(deadline_heap)
        served[stream] += 1
        heapq.heappush(
            release_heap,
            (served[stream] // widths[stream] * period // shares[stream], stream),
        )


def build_period_schedule(
    spark: SparkSession, shares: Sequence[int], widths: Sequence[int]
) -> DataFrame:
    """Return the ``stream`` and ``turn`` scheduled at each ``offset`` of one period.

    Stream ``i`` has ``widths[i]`` sources, each with share ``shares[i]``.
    """
    period = math.sumprod(shares, widths)
    segments = create_small_df(
        spark,
        _split_period(shares, widths, period),
        "start long, stop long, served array<long>",
    )
    constants = {
        "shares": array_literal(shares),
        "widths": array_literal(widths),
        "period": F.lit(period),
    }
    repartitioned = segments.repartition(get_shuffle_partitions(segments)).withColumns(
        constants
    )
    turns = repartitioned.select(
        "start",
        F.posexplode(F.expr(EARLIEST_DEADLINE_FIRST_SQL)).alias("step", "taken"),
    )
    return stage(
        turns.selectExpr("taken.stream", "taken.turn", "start + step AS offset"),
        "schedule",
    )


def _plan_sources(
    numbered_docs: DataFrame, shares: DataFrame, block_docs: int
) -> tuple[DataFrame, DataFrame]:
    """Return the per-source plans and the period schedule.

    A plan includes the source's index within its stream (``seat``), its block count (``blocks``) and its first
    document number (``first``).
    """
    sources, _ = numbered(shares, ["stream", "source"])
    streams = sorted(
        sources.groupBy("stream", "share").agg(F.count("*"), F.min("number")).collect()
    )
    stream_ids, stream_shares, widths, source_offsets = (
        [row[field] for row in streams] for field in range(4)
    )
    stream_index = (
        F.array_position(array_literal(stream_ids), F.col("stream")) - 1
    ).cast("int")
    indexed_sources = sources.select(
        F.col("source").alias("name"),
        "share",
        stream_index.alias("stream"),
        array_literal(widths)[stream_index].alias("width"),
        (F.col("number") - array_literal(source_offsets)[stream_index]).alias("seat"),
        F.lit(math.sumprod(stream_shares, widths)).alias("period"),
    )
    num_blocks = F.ceil(F.count("*") / block_docs).alias("blocks")
    source_sizes = numbered_docs.groupBy("row.source").agg(
        num_blocks, F.min("number").alias("first")
    )
    plans = (
        indexed_sources.join(source_sizes, F.expr("source <=> name"), "left")
        .drop("source")
        .fillna({"blocks": 0})
    )
    return stage(plans, "plans"), build_period_schedule(
        shares.sparkSession, stream_shares, widths
    )


def _with_slot(blocks: DataFrame, schedule: DataFrame) -> DataFrame:
    turns = blocks.withColumn("turn", F.expr("block % share * width + seat")).join(
        schedule, ["stream", "turn"], "left"
    )
    return turns.withColumn("slot", F.expr("block div share * period + offset"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    block_docs: int = BLOCK_DOCS,
    seed: int = 0,
) -> DataFrame:
    """Schedule every document. Weights apply to document counts and default to ``tempered_shares``.

    Adds the source's ``weight``, the document's ``block`` with its ``release``, ``deadline`` and ``slot``, the
    document's ``position`` (increasing, with gaps after partial final blocks) and ``in_mix``. The mix ends when the
    first source is exhausted, since the weights cannot be maintained after that; later documents keep their slots but
    are not ``in_mix``. Documents are never repeated, and an empty weighted source ends the mix at its first turn.

    Sources without a weight get nulls and are not ``in_mix``. Null or duplicate ids are scheduled normally, with ties
    in arbitrary order. Text is not used. Columns pass through unless their names collide with an added column.
    """
    if block_docs < 1:
        raise SettingsError("block_docs must be at least 1")
    spark = docs.sparkSession
    shares = (
        tempered_shares(docs, block_docs=block_docs)
        if weights is None
        else shares_from_weights(spark, weights)
    )
    packed = docs.select(
        F.struct("*").alias("row"), F.xxhash64(F.lit(seed), "doc_id").alias("draw")
    )
    # Range partitioning on source and the seeded hash spreads large sources across tasks, avoiding skew.
    numbered_docs, _ = numbered(packed, ["row.source", "draw", "row.doc_id"])
    plans, schedule = _plan_sources(numbered_docs, shares, block_docs)
    cutoff_slot = (
        _with_slot(plans.withColumnRenamed("blocks", "block"), schedule)
        .agg(F.min("slot"))
        .first()[0]
        or 0
    )
    ranked = numbered_docs.join(
        plans, F.expr("row.source <=> name"), "left"
    ).withColumn("rank", F.expr("number - first"))
    scheduled = _with_slot(
        ranked.withColumn("block", F.expr(f"rank div {block_docs}")), schedule
    )
    return unpack_struct(
        scheduled,
        "row",
        weight=F.expr("share / period"),
        block=F.col("block"),
        release=F.expr("block * period div share"),
        deadline=F.expr("((block + 1) * period + share - 1) div share"),
        slot=F.col("slot"),
        position=F.col("slot") * block_docs + F.col("rank") % block_docs,
        in_mix=F.coalesce(F.col("slot") < cutoff_slot, F.lit(False)),
    )


def get_mixed_documents(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    block_docs: int = BLOCK_DOCS,
    seed: int = 0,
) -> DataFrame:
    """Return the documents that ``mix_sources`` includes in the mix, in schedule order, with the input schema."""
    packed = docs.select("doc_id", "source", F.struct("*").alias("document"))
    return (
        mix_sources(packed, weights, block_docs, seed)
        .filter("in_mix")
        .orderBy("position")
        .select("document.*")
    )
