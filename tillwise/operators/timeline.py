"""Skew-tolerant change histories and as-of joins.

A window partitioned by key would sort all rows of a hot key in one task. Both operators therefore
also partition by time slice, and link the slices through a summary of one row per key and slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.joins import HOT_KEY_SAMPLE
from tillwise.operators.ranking import SLICE, even_slices, with_slices
from tillwise.storage import materialize

# Tie-break order for rows with the same timestamp in an as-of join.
_CARRIED_STATE, _NEW_STATE, _EVENT = range(3)


def build_change_history(
    dimension: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Convert an append-only dimension into numbered SCD Type 2 versions with validity periods.

    Rows with the same key and arrival time are deduplicated, keeping the highest ``file_id``.
    A row starts a version if its ``attributes`` differ from those of the previous row.
    ``valid_to`` is exclusive, and null for the current version.
    """
    states = (
        with_slices(dimension, "arrived_at")
        .groupBy(key, SLICE, F.col("arrived_at").alias("valid_from"))
        .agg(F.max_by(F.struct(*attributes), "file_id").alias("state"))
    )
    slice_window = Window.partitionBy(key, SLICE).orderBy("valid_from")
    runs = materialize(
        states.withColumn("previous", F.lag("state").over(slice_window))
        .filter("state IS DISTINCT FROM previous")
        .withColumns(
            {
                "run": F.row_number().over(slice_window),
                "run_end": F.lead("valid_from").over(slice_window),
            }
        )
    )
    return (
        runs.join(_resolve_slice_boundaries(runs, key), [key, SLICE])
        .filter("run > 1 OR NOT continues")
        .selectExpr(
            key,
            "version_offset + run AS version",
            "state.*",
            "valid_from",
            "coalesce(run_end, next_start) AS valid_to",
        )
    )


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    key: str,
    time_column: str,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join each event to its key's latest state at or before the event's time.

    Both tables have ``key`` and ``time_column``, and ``states`` is unique on that pair. Null
    times sort first. Events without a matching state get nulls. The cost is linear:
    no event is ever paired with more than one state.

    Only hot keys are split into slices. To detect them, the events are materialized and sampled,
    unless their ``sample_for_skew`` result is passed as ``sample``. In that case they are scanned
    once, and joins can be chained without materializing intermediate results. The sample affects
    partition balance, never the result.
    """
    if sample is None:
        events = materialize(events)
        sample = sample_for_skew(events, [key, time_column])
    attributes = [name for name in states.columns if name not in (key, time_column)]
    state_structs = materialize(
        states.select(key, time_column, F.struct(*attributes).alias("_state"))
    )
    sample = sample.select(key, time_column).union(
        sample_for_skew(state_structs, [key, time_column])
    )
    events_and_states = events.withColumn("_kind", F.lit(_EVENT)).unionByName(
        state_structs.withColumn("_kind", F.lit(_NEW_STATE)), allowMissingColumns=True
    )
    is_hot = _is_hot_key(sample, key)
    timeline = with_slices(events_and_states, time_column, sample.filter(is_hot))
    timeline = timeline.withColumn(SLICE, F.when(is_hot, F.col(SLICE)))

    carried_states = _carry_forward_states(
        timeline.filter(is_hot & (F.col("_kind") == _NEW_STATE)), key, time_column
    )
    running_window = (
        Window.partitionBy(key, SLICE)
        .orderBy(time_column, "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.unionByName(carried_states, allowMissingColumns=True)
        .withColumn("_state", F.last("_state", ignorenulls=True).over(running_window))
        .filter(F.col("_kind") == _EVENT)
        .select(*events.columns, "_state.*")
    )


def sample_for_skew(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sample the key and time ``columns`` that ``as_of_join`` uses to detect hot keys."""
    return df.select(*columns).sample(HOT_KEY_SAMPLE, seed=0)


def _is_hot_key(sample: DataFrame, key: str) -> Column:
    """Flag keys with more rows than an evenly sized slice, and more than slicing would add.

    There are fewer hot keys than slices. They are matched by hash, which also covers null keys.
    """
    num_slices = even_slices(sample.sparkSession)
    key_hash = F.xxhash64(key)
    counts = sample.select(key_hash.alias("hash")).rollup("hash").count()
    top_counts = dict(counts.orderBy(F.desc("count")).take(num_slices))
    total = top_counts.pop(None, 0)
    threshold = max(total / num_slices, 2 * num_slices * HOT_KEY_SAMPLE)
    return key_hash.isin(
        [value for value, count in top_counts.items() if count > threshold]
    )


def _carry_forward_states(states: DataFrame, key: str, time_column: str) -> DataFrame:
    """Forward-fill each key's latest state to the start of every slice after its first state's."""
    next_change_slice = F.lead(SLICE).over(Window.partitionBy(key).orderBy(SLICE))
    end_slice = F.coalesce(
        next_change_slice, F.lit(2 * even_slices(states.sparkSession))
    )
    return (
        states.groupBy(key, SLICE)
        .agg(F.max_by("_state", F.struct(time_column)).alias("_state"))
        .withColumn("_through", end_slice)
        .withColumn(SLICE, F.explode(F.sequence(F.col(SLICE) + 1, "_through")))
        .select(key, SLICE, "_state", F.lit(_CARRIED_STATE).alias("_kind"))
    )


def _resolve_slice_boundaries(runs: DataFrame, key: str) -> DataFrame:
    """Return one row per key and slice that links its runs of equal states to other slices.

    ``continues`` is true if the first run has the same state as the previous slice's last run.
    ``next_start`` is the start of the first version in any later slice.
    """
    key_window = Window.partitionBy(key).orderBy(SLICE)
    later_slices_window = (
        Window.partitionBy(key)
        .orderBy(F.desc(SLICE))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_version_count = F.expr("run_count - int(continues)")
    first_version_start = F.expr("if(continues, opening.run_end, opening.valid_from)")
    return (
        runs.groupBy(key, SLICE)
        .agg(
            F.count("*").alias("run_count"),
            F.min_by(F.struct("state", "valid_from", "run_end"), "run").alias(
                "opening"
            ),
            F.max_by("state", "run").alias("closing"),
        )
        .withColumn(
            "continues",
            F.col("opening.state").eqNullSafe(F.lag("closing").over(key_window)),
        )
        .select(
            key,
            SLICE,
            "continues",
            (F.sum(new_version_count).over(key_window) - F.col("run_count")).alias(
                "version_offset"
            ),
            F.min(first_version_start).over(later_slices_window).alias("next_start"),
        )
    )
