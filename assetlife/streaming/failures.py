"""Streaming jobs that maintain training labels and failure counts from daily readouts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_date,
    unix_micros,
    weekday,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import DateType

from assetlife.fleets import Fleet
from assetlife.functions.life import days_between, week_start
from assetlife.functions.values import column
from assetlife.operators.labels import (
    DEFAULT_HORIZON_DAYS,
    add_label,
    failure_events,
    filter_within_horizon,
)
from assetlife.operators.sequences import last_row
from assetlife.sources.stored import KeyedTable
from assetlife.streaming.live import LiveTable, checkpointed_writer, upsert_stream
from assetlife.workspace import materialize

# Number of salted state keys across which the readouts of one asset and time bucket are spread.
_SALT_BUCKETS = 8


def live_horizon_samples(
    readouts: DataFrame,
    fleet: Fleet,
    folder: str,
    horizon_days: int = DEFAULT_HORIZON_DAYS,
) -> LiveTable:
    """Maintain the labelled readouts within the horizon before each asset's latest failure.

    A failure labels much earlier readouts, and a later failure relabels or retracts them, so
    readouts are joined to a stream of failure date updates for their asset. The join key includes
    a horizon-sized time bucket, so each update only touches readouts close to it in time.
    """
    samples = KeyedTable(
        readouts.sparkSession, f"{folder}/samples", [fleet.asset, *fleet.order]
    )
    time = column(fleet.time)
    time_type = readouts.schema[fleet.time].dataType
    valid_readouts = readouts.where(column(fleet.asset).isNotNull() & time.isNotNull())

    def time_bucket(timestamp: Column) -> Column:
        return floor(unix_date(timestamp.cast("date")) / (horizon_days + 1))

    failure_dates = [col("failure_date"), col("_former")]
    buckets = array(
        *(time_bucket(date) - offset for date in failure_dates for offset in (0, 1))
    )
    updates = (
        _failure_date_updates(valid_readouts, fleet)
        .withColumn("_period", explode(array_distinct(buckets)))
        .withColumn("_salt", explode(sequence(lit(0), lit(_SALT_BUCKETS - 1))))
    )
    days_left, previous_days_left = (
        days_between(time, date, time_type) for date in failure_dates
    )
    join_on = [
        column(fleet.asset) == col("_asset"),
        time_bucket(time) == col("_period"),
        pmod(F.hash(*map(column, fleet.order)), lit(_SALT_BUCKETS)) == col("_salt"),
        days_left.between(0, horizon_days)
        | previous_days_left.between(0, horizon_days),
    ]
    joined = valid_readouts.join(updates, join_on).drop(
        "_asset", "_former", "_period", "_salt"
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        labelled = materialize(
            add_label(last_row(batch_df, samples.key, ["failure_date"]), fleet)
        )
        retracted = labelled.where(col("days_to_failure") > horizon_days)
        samples.upsert(
            filter_within_horizon(labelled, horizon_days), batch_id, deletes=retracted
        )

    return LiveTable(
        checkpointed_writer(joined, folder).foreachBatch(upsert_batch), samples.read
    )


def live_weekly_failures(
    readouts: DataFrame, fleet: Fleet, group: str, folder: str
) -> LiveTable:
    """Maintain distinct ``asset_days`` and ``failed_assets`` counts per ``group`` and week.

    Each readout emits an event for its asset and weekday, plus a weekly failure event if flagged.
    Events are deduplicated in the state store, so duplicates are dropped however late they arrive.
    """
    totals = KeyedTable(readouts.sparkSession, f"{folder}/weeks", [group, "week_start"])
    day = column(fleet.time)
    failure_sentinel = lit(-1)
    event_codes = array(
        weekday(day), when(column(fleet.outcome.flag) == 1, failure_sentinel)
    )
    events = readouts.where(column(fleet.asset).isNotNull() & day.isNotNull()).select(
        column(group),
        week_start(day).alias("week_start"),
        column(fleet.asset).alias("_asset"),
        explode(array_compact(event_codes)).alias("_fact"),
    )
    grouped = events.dropDuplicates().groupBy(column(group), "week_start")
    weekly_counts = grouped.agg(
        count_if(col("_fact") != failure_sentinel).alias("asset_days"),
        count_if(col("_fact") == failure_sentinel).alias("failed_assets"),
    )
    return upsert_stream(weekly_counts, totals, folder)


def _failure_date_updates(readouts: DataFrame, fleet: Fleet) -> DataFrame:
    """Emit a row whenever the latest ``failure_date`` of an ``_asset`` advances.

    ``_former`` holds the previous failure date, or the same date for an asset's first failure.
    """
    time_type = readouts.schema[fleet.time].dataType
    if time_type == DateType():
        epoch = unix_date(column(fleet.time))
        from_epoch = date_from_unix_date
    else:
        epoch = unix_micros(column(fleet.time).cast("timestamp"))
        from_epoch = timestamp_micros

    def update_state(
        key: tuple, failures: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        latest = pd.concat(pdf.nlargest(1, "tick") for pdf in failures).nlargest(
            1, "tick"
        )
        latest_epoch = int(latest["tick"].iloc[0])
        if not state.exists or latest_epoch > state.get[0]:
            update = latest.assign(
                former=state.get[0] if state.exists else latest_epoch
            )
            state.update((latest_epoch,))
            yield update

    failures = failure_events(readouts, fleet).select(
        column(fleet.asset).alias("_asset"), epoch.cast("long").alias("tick")
    )
    output_schema = failures.withColumn("former", col("tick")).schema
    updates = failures.groupBy("_asset").applyInPandasWithState(
        update_state,
        output_schema,
        "latest long",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return updates.select(
        "_asset",
        from_epoch("tick").cast(time_type).alias("failure_date"),
        from_epoch("former").cast(time_type).alias("_former"),
    )
