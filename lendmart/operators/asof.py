"""Point-in-time lookups in a daily series, such as exchange rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    date_sub,
    explode,
    floor,
    isnull,
    lead,
    least,
    lit,
    sequence,
    struct,
    unix_date,
)

from lendmart.operators.joins import BROADCAST_ROWS
from lendmart.storage.scratch import materialize_with_metrics

_LONG_SLOT_DAYS = 32


class AsOfIndex:
    """Index for as-of joins: finds the latest series entry for a key on or before a given date.

    The usual approach, a window over the union of the series and probe rows, sorts all probe rows for a key
    in one task. Instead, each entry is exploded into the time buckets (slots) its validity interval covers,
    and probe rows join on key and slot. If the measured size allows, slots are one day long and the index is
    broadcast, so each probe row is compared with one entry and isn't shuffled. Otherwise slots are about a
    month long. If that index is still too large to broadcast, the slots spread hot keys across many tasks.
    """

    def __init__(
        self,
        series: DataFrame,
        key: str,
        day: str,
        broadcast_rows: int = BROADCAST_ROWS,
        is_stored: bool = False,
    ):
        """Index ``series``, which must be unique on ``key`` and ``day``. It is materialized unless ``is_stored``."""
        entries = series.select(
            col(key).alias("_key"),
            col(day).alias("_from"),
            lead(day).over(Window.partitionBy(key).orderBy(day)).alias("_next"),
            struct("*").alias("_entry"),
        )
        metric_exprs = (
            count("*").alias("entries"),
            count_if(isnull("_next")).alias("keys"),
            unix_date(F.min("_from")).alias("first_day"),
            unix_date(F.max("_from")).alias("last_day"),
        )
        if is_stored:
            metrics = entries.agg(*metric_exprs).first()
        else:
            entries, metrics = materialize_with_metrics(
                entries, "as-of-index", *metric_exprs
            )
        num_keys = metrics["keys"] or 0
        self._last_day = metrics["last_day"] or 0
        num_days = self._last_day - (metrics["first_day"] or 0) + 1
        self._slot_days, max_rows = 1, num_keys * num_days
        if max_rows > broadcast_rows:
            self._slot_days = _LONG_SLOT_DAYS
            max_rows = metrics["entries"] + num_keys * (num_days // _LONG_SLOT_DAYS + 1)
        slots = sequence(self._slot(col("_from")), self._slot(date_sub("_next", 1)))
        index = entries.withColumn("_slot", explode(slots))
        self._index = (
            broadcast(index) if max_rows <= broadcast_rows else index.hint("merge")
        )

    def look_up(
        self, df: DataFrame, key: str, day: Column, **outputs: str
    ) -> DataFrame:
        """As-of join ``df`` to the series, adding each ``output_name=series_column``; unmatched rows get nulls."""
        join_condition = (
            (col(key) == col("_key"))
            & (self._slot(day) == col("_slot"))
            & (day >= col("_from"))
            & (isnull("_next") | (day < col("_next")))
        )
        output_exprs = [
            f"_entry.{column} AS {output}" for output, column in outputs.items()
        ]
        return df.join(self._index, join_condition, "left").selectExpr(
            *df.columns, *output_exprs
        )

    def _slot(self, day: Column) -> Column:
        """Map a date to its slot. Dates after the series ends and nulls (open-ended intervals) map to the last slot."""
        return floor(least(unix_date(day), lit(self._last_day)) / self._slot_days)
