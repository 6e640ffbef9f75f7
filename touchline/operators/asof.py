"""Point-in-time lookup: the observation just before and just after a date.

Given event dates and an observation history, both keyed by an entity, this
finds for every (entity, event date) the latest observation strictly before
the date and the earliest one on or after it. It is written without a range
join, which would pair every event with every observation of its entity:

* the history is first reduced to one observation per entity and day (a
  hash aggregation with map-side combine), and the events to their distinct
  (entity, day) pairs;
* both are unioned and one shuffle by entity sorts them by day, events
  ahead of observations of the same day;
* a running ``last(..., ignorenulls)`` from the start of the entity's rows
  gives the observation before, and the same over the reversed order (a
  second sort in the same partitions, no second shuffle) the one after.

Both running frames are incremental, so the work per entity is linear in its
rows. Because both sides are reduced to one row per entity and day first, an
entity's partition holds at most two rows per calendar day of its history,
however many raw rows a hot entity carries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SIDE = "__side"
_OBS = "__obs"


def bracket_by_date(points: DataFrame, history: DataFrame, key: str, day: str,
                    value: str) -> DataFrame:
    """Latest ``history`` value before and earliest on or after each point.

    ``points`` holds ``(key, day)``; ``history`` holds ``(key, day, value)``
    with one row per ``(key, day)`` and no NULL day or value. Returns one row
    per distinct non-null ``(key, day)`` of ``points`` with ``before_day``,
    ``before_value``, ``after_day`` and ``after_value`` (NULL where there is
    no such observation).
    """
    obs_type = F.struct(F.col(day).alias("d"), F.col(value).alias("v"))
    p = (points.where(F.col(key).isNotNull() & F.col(day).isNotNull())
         .select(key, day).distinct()
         .select(key, day, F.lit(0).alias(_SIDE), F.lit(None).cast(
             history.select(obs_type.alias("o")).schema["o"].dataType).alias(_OBS)))
    h = history.select(key, day, F.lit(1).alias(_SIDE), obs_type.alias(_OBS))
    rows = p.unionByName(h)
    forward = (Window.partitionBy(key).orderBy(F.col(day).asc(), F.col(_SIDE).asc())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    backward = (Window.partitionBy(key).orderBy(F.col(day).desc(), F.col(_SIDE).desc())
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = rows.select(
        key, day, _SIDE,
        F.last(_OBS, ignorenulls=True).over(forward).alias("before"),
        F.last(_OBS, ignorenulls=True).over(backward).alias("after"),
    )
    return marked.where(F.col(_SIDE) == 0).select(
        key, day,
        F.col("before.d").alias("before_day"), F.col("before.v").alias("before_value"),
        F.col("after.d").alias("after_day"), F.col("after.v").alias("after_value"),
    )
