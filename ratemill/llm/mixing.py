"""Interleave sources at target weights with Pfair scheduling (Baruah et al., 1996), using only DataFrame operations.

Each source is shuffled and split into blocks. For a source of weight ``w``, block ``j`` (zero-based) is released at
slot ``floor(j / w)`` and due before slot ``ceil((j + 1) / w)``. Each slot is assigned to the released block with the
earliest deadline. This keeps every source less than one block from its exact share after any number of slots.

With rational weights the schedule is periodic, so only one period is computed and blocks look up their slots with a
join instead of a sequential pass. A rare source can make the period as long as the whole mixture, so the period is
split into segments that are computed in parallel.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_min,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    inline_outer,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from ratemill.llm.frames import broadcast_if_small, get_shuffle_partitions, materialize
from ratemill.llm.lots import RandomKeyAssignment, assign_random_keys

Weights = Mapping[str | None, float]

# Limited because assigning each slot requires comparing all sources.
MAX_SOURCES = 2_000

# The maximum period, in slots, is the greater of this value and the input row count.
SHORT_PERIOD = 20_000

# Slots per segment, assigned sequentially. This does not affect the resulting schedule.
STRETCH_SLOTS = 1_024

# Caps the number of buckets per source. Only the bucket totals are gathered in a single task.
_MAX_BUCKET_BITS = 20

# Relative tolerance that keeps floating-point error from rounding a quota up to the next integer.
_FLOAT_TOLERANCE = 1e-12


def temperature_weights(
    documents: DataFrame, exponent: float = 0.5, min_share: float = 0.5
) -> dict[str | None, int]:
    """Weight each ``source`` by its row count raised to ``exponent`` (0 to 1), which downweights large sources.

    A mixture ends as soon as any source is exhausted, so weights are capped at what each source can supply to a mixture
    of ``min_share`` of all rows. Each weight is the source's quota in that mixture, rounded up to whole rows. It lies
    between 1 and the source's row count, so every quota can be filled. Null is treated as a regular source.
    """
    row_counts = dict(
        documents.groupBy(col("source").cast("string"))
        .count()
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(row_counts) > MAX_SOURCES:
        raise ValueError(
            f"There are more than {MAX_SOURCES} sources; group them before mixing"
        )
    remaining_rows = min_share * sum(row_counts.values())
    remaining_weight = math.fsum(count**exponent for count in row_counts.values())
    weights = {}
    for source in sorted(row_counts, key=row_counts.get):
        raw_weight = row_counts[source] ** exponent
        quota = min(row_counts[source], remaining_rows * raw_weight / remaining_weight)
        weights[source] = math.ceil(quota * (1 - _FLOAT_TOLERANCE))
        remaining_rows = remaining_rows - quota
        remaining_weight = remaining_weight - raw_weight
    return weights


def schedule_sources(
    documents: DataFrame,
    weights: Weights,
    size: Column | None = None,
    block_size: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Assign each row a position in the weighted mixture of ``source`` values, adding or replacing these columns:

    ``block``       the row's block index within its source
    ``mix_slot``    the block's zero-based slot; null if its source has no positive weight
    ``in_mixture``  whether the slot precedes the first slot left empty by an exhausted source

    Rows in the mixture follow the target weights; the rest are surplus from sources that are not yet exhausted. Weights
    are relative. Deadline ties are broken by source name, with the null source (key ``None``) last. A block holds
    ``block_size`` rows, or ``block_size`` units of ``size`` (such as tokens) if given. A row belongs to the block in
    which it starts, and sizes that are null or below 1 count as 1.

    The order within a source depends only on row contents and ``seed``. Duplicate rows are placed independently. The
    input is evaluated more than once, so it must be deterministic.
    """
    if block_size < 1:
        raise ValueError("A block must have a size of at least 1")
    period = sum(_reduce_weights(weights).values())
    if period > SHORT_PERIOD and period > documents.count():
        raise ValueError(
            f"Round the weights so that they repeat within {SHORT_PERIOD} blocks, or one for each row"
        )
    schedule_df = materialize(build_pfair_schedule(documents.sparkSession, weights))
    rows_df, keys_df = _assign_random_buckets(
        documents, lit(1) if size is None else size, seed
    )

    # Compute cumulative sizes bucket by bucket so that no single task has to sort an entire source.
    buckets_df = materialize(
        keys_df.groupBy("source", "bucket").agg(F.sum("size").alias("size"))
    )
    bucket_offset = _cumulative_size_before(
        Window.partitionBy("source").orderBy("bucket")
    )
    rows_df = rows_df.join(
        buckets_df.select("source", "bucket", bucket_offset.alias("before")),
        ["source", "bucket"],
    )
    row_offset = col("before") + _cumulative_size_before(
        Window.partitionBy("source", "bucket").orderBy("lot")
    )
    assigned_df = _with_mix_slots(
        rows_df.withColumn("block", _int_div(row_offset, lit(block_size))), schedule_df
    )

    sizes_df = buckets_df.select("source", "size").union(
        schedule_df.filter("turn = 0").select("source", lit(0))
    )
    ends_df = sizes_df.groupBy("source").agg(
        _int_div(F.sum("size") + block_size - 1, lit(block_size)).alias("block")
    )
    first_empty_slot = (
        _with_mix_slots(ends_df, schedule_df).agg(F.min("mix_slot")).first()[0]
    )
    in_mixture = coalesce(col("mix_slot") < lit(first_empty_slot), lit(False))
    return assigned_df.select(
        "row.*", "block", "mix_slot", in_mixture.alias("in_mixture")
    )


def mix_sources(documents: DataFrame, weights: Weights, seed: int = 0) -> DataFrame:
    """Return the rows that :func:`schedule_sources` includes in the mixture, with only their original columns."""
    wrapped_df = documents.select("source", struct("*").alias("document"))
    return (
        schedule_sources(wrapped_df, weights, seed=seed)
        .filter("in_mixture")
        .select("document.*")
    )


def build_pfair_schedule(spark: SparkSession, weights: Weights) -> DataFrame:
    """Build one period of the schedule, with the slot ``offset`` of every ``turn`` of each ``source``.

    ``n_turns`` is the source's number of slots per period, and ``index`` is its ordinal.
    """
    int_weights = _reduce_weights(weights)
    period = lit(sum(int_weights.values())).cast("long")
    source_names = lit(list(int_weights)).cast("array<string>")
    sources = col("sources")

    # Slot and block indices are relative to the segment start so that their products cannot overflow.
    def assign_slot(state: Column, slot: Column) -> Column:
        def get_priority(served: Column, source: Column) -> Column:
            is_released = (
                served * period < source["phase"] + (slot + 1) * source["n_turns"]
            )
            deadline = _ceil_div(
                (served + 1) * period - source["phase"], source["n_turns"]
            )
            return when(
                is_released,
                struct(deadline.alias("deadline"), source["index"].alias("index")),
            )

        def update_state(chosen: Column) -> Column:
            served = transform(
                state["served"], lambda n, index: n + (index == chosen).cast("long")
            )
            entry = struct(
                chosen.alias("index"),
                (sources[chosen]["turn"] + state["served"][chosen]).alias("turn"),
            )
            return struct(
                served.alias("served"),
                array_append(state["order"], entry).alias("order"),
            )

        next_source = array_min(zip_with(state["served"], sources, get_priority))[
            "index"
        ]
        # Bind the expression through a single-element array so that it is evaluated once instead of at every use.
        return transform(array(next_source), update_state)[0]

    initial_state = struct(
        "served", array().cast("array<struct<index: int, turn: long>>").alias("order")
    )
    slots = sequence(lit(0), least(lit(STRETCH_SLOTS), period - col("start")) - 1)
    assignments = aggregate(slots, initial_state, assign_slot)["order"]
    n_turns = lit(list(int_weights.values())).cast("array<long>")
    segments_df = _compute_segment_states(spark, n_turns, sum(int_weights.values()))
    return segments_df.select(
        "start", posexplode(assignments).alias("slot", "given")
    ).select(
        _source_key(source_names[col("given.index")]).alias("source"),
        "given.*",
        n_turns[col("given.index")].alias("n_turns"),
        (col("start") + col("slot")).alias("offset"),
        period.alias("period"),
    )


def _compute_segment_states(
    spark: SparkSession, n_turns: Column, period: int
) -> DataFrame:
    """Compute the scheduler state at the ``start`` of each segment without simulating the preceding slots.

    At that point, the exact share of each entry in ``sources`` is ``turn + phase / period`` blocks. The first ``turn``
    blocks were due, so they are already scheduled. A nonzero ``phase`` means one more block is open: released but not
    yet due. ``served`` is 1 for sources whose open block is also already scheduled, and 0 otherwise.

    Open blocks have the lowest priority so far, so they only take slots for which no other block is pending. The
    backlog (the total number of pending blocks) depends only on the weights. Whenever the open blocks outnumber the
    backlog, the highest-priority ones must therefore already be scheduled.
    """
    n_partitions = max(min(get_shuffle_partitions(spark), period // STRETCH_SLOTS), 1)

    def compute_share(weight: Column, index: Column) -> Column:
        scaled_share = col("start").cast("decimal(19, 0)") * weight
        turn = _int_div(scaled_share, lit(period))
        phase = (scaled_share % period).cast("long")
        return struct(
            index.alias("index"),
            weight.alias("n_turns"),
            turn.alias("turn"),
            phase.alias("phase"),
        )

    def get_backlog(slots_ago: Column) -> Column:
        def add_lead(acc: Column, source: Column) -> Column:
            return acc + pmod(
                slots_ago * source["n_turns"] - source["phase"], lit(period)
            )

        return _int_div(
            aggregate("sources", lit(0).cast("long"), add_lead), lit(period)
        )

    starts_df = spark.range(0, period, STRETCH_SLOTS, n_partitions).toDF("start")
    starts_df = starts_df.withColumn("sources", transform(n_turns, compute_share))
    starts_df = starts_df.withColumn(
        "backlogs", transform(sequence(lit(0), lit(STRETCH_SLOTS - 1)), get_backlog)
    )
    blocks_df = starts_df.select("start", "backlogs", inline_outer("sources"))

    # ``room`` is the minimum backlog since an open block's release, which may be many segments earlier.
    age = _ceil_div(col("phase"), col("n_turns"))
    local_min = array_min(
        F.slice("backlogs", 1, least(age, lit(STRETCH_SLOTS)).cast("int"))
    )
    blocks_df = blocks_df.withColumn(
        "room",
        F.min(local_min).over(Window.partitionBy("index", "turn").orderBy("start")),
    )
    priority = struct(
        _ceil_div(period - col("phase"), col("n_turns")).alias("deadline"), "index"
    )
    open_block = when(
        col("phase") > 0,
        struct((-age).alias("release"), "room", priority.alias("urgency")),
    )
    by_segment = blocks_df.repartition(n_partitions, "start").groupBy("start")
    segments_df = by_segment.agg(
        sort_array(collect_list(struct("index", "n_turns", "turn", "phase"))).alias(
            "sources"
        ),
        sort_array(collect_list(open_block)).alias("open"),
    )

    def enqueue_block(queue: Column, block: Column) -> Column:
        return F.slice(
            sort_array(array_append(queue, block["urgency"]), asc=False),
            1,
            block["room"].cast("int"),
        )

    def flag_served(queue: Column) -> Column:
        def is_served(source: Column) -> Column:
            return (source["phase"] > 0) & ~array_contains(
                queue["index"], source["index"]
            )

        return transform("sources", is_served).cast("array<long>")

    empty = array().cast("array<struct<deadline: long, index: int>>")
    return segments_df.select(
        "start",
        "sources",
        aggregate("open", empty, enqueue_block, flag_served).alias("served"),
    )


def _reduce_weights(weights: Weights) -> dict[str | None, int]:
    """Reduce the positive weights to the smallest integers with the same ratios, in tie-breaking order."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights must not be negative")
    sources = sorted(
        (source for source in weights if weights[source]),
        key=lambda source: (source is None, source),
    )
    rationals = [
        Fraction(weights[source]).limit_denominator(10**9) for source in sources
    ]
    divisor = Fraction(
        math.gcd(*(w.numerator for w in rationals)),
        math.lcm(*(w.denominator for w in rationals)),
    )
    int_weights = {
        source: int(weight / divisor) for source, weight in zip(sources, rationals)
    }
    if len(int_weights) > MAX_SOURCES:
        raise ValueError(f"Give at most {MAX_SOURCES} weights")
    return int_weights


def _source_key(source: Column) -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return struct(source.cast("string").alias("name"))


def _int_div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _ceil_div(dividend: Column, divisor: Column) -> Column:
    return _int_div(dividend + divisor - 1, divisor)


def _cumulative_size_before(window: Window) -> Column:
    return F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        "size"
    )


def _assign_random_buckets(
    documents: DataFrame, size: Column, seed: int
) -> RandomKeyAssignment:
    """Assign each row a random key (``lot``) and a ``bucket``. Buckets are key ranges, so they preserve the order."""
    payload_df = documents.drop("block", "mix_slot", "in_mixture")
    rows_df = documents.select(
        struct(payload_df["*"]).alias("row"),
        _source_key(col("source")).alias("source"),
        greatest(size.cast("long"), lit(1)).alias("size"),
    )
    bucket_bits = min(
        get_shuffle_partitions(documents.sparkSession).bit_length() + 1,
        _MAX_BUCKET_BITS,
    )
    bucket = shiftright("lot", 64 - bucket_bits)
    return RandomKeyAssignment(
        *(
            df.withColumn("bucket", bucket)
            for df in assign_random_keys(rows_df, "mix", seed)
        )
    )


def _with_mix_slots(blocks_df: DataFrame, schedule_df: DataFrame) -> DataFrame:
    rates_df = broadcast(
        schedule_df.filter("turn = 0").select("source", "index", "n_turns", "period")
    )
    offsets_df = broadcast_if_small(schedule_df.select("index", "turn", "offset"))
    # Blocks from sources without a weight match nothing. They keep their block index as the join key to avoid skew.
    turns_df = blocks_df.join(rates_df, "source", "left").withColumn(
        "turn", expr("coalesce(block % n_turns, block)")
    )
    slot = _int_div(col("block"), col("n_turns")) * col("period") + col("offset")
    return turns_df.join(offsets_df, ["index", "turn"], "left").withColumn(
        "mix_slot", slot
    )
