"""Running aggregates per key that stay parallel on skewed data.

A window partitioned by key sorts each key in one task. Here a hot key is split into slices of
consecutive rows instead. The window runs within each slice, and the carry-over from other
slices (their total, or their last value) is computed as an aggregate and joined back.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from weirhouse.session import get_shuffle_partitions
from weirhouse.sources.scratch import materialize

# Session setting: a key with fewer rows than this is never worth slicing.
MIN_SLICE_ROWS_SETTING = "spark.weirhouse.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000

# There are at most MAX_SLICES split points, and each adds at most two slices of a hot key. This bounds
# the sample size, the split points embedded in the plan and the broadcast of carry-over values.
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 32

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _last_non_null(value: Column | str) -> Column:
    return F.last(value, ignorenulls=True)


def _add_offset(own: Column, carried: Column) -> Column:
    return own + F.coalesce(carried, F.lit(0))


@dataclass(frozen=True)
class RunningAggregate:
    """A window computation over a key's rows, and the logic to combine it across slices.

    Attributes:
        within: computes the value over a window that spans one slice.
        summary: computes a slice's partial aggregate, given the rows' sort key.
        across: merges the partial aggregates of preceding slices into a carry-over value.
        combine: computes the final value from the slice-local value and the carry-over.
        direction: the slice order in which partial aggregates are propagated.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[str], Column] = _last_non_null
    combine: Callable[[Column, Column], Column] = F.coalesce
    direction: Callable[[str], Column] = F.asc


def row_number() -> RunningAggregate:
    """Return the 1-based row number within each key."""
    return RunningAggregate(
        lambda window: F.row_number().over(window).cast("bigint"),
        lambda _: F.count("*"),
        F.sum,
        _add_offset,
    )


def running_sum(value: Column) -> RunningAggregate:
    """Return the cumulative sum of ``value``, which must not be null. Tied rows get the same sum."""
    return RunningAggregate(
        F.sum(value).over, lambda _: F.sum(value), F.sum, _add_offset
    )


def running_max(value: Column) -> RunningAggregate:
    """Return the maximum value up to and including the current row."""
    return RunningAggregate(
        F.max(value).over, lambda _: F.max(value), F.max, F.greatest
    )


def forward_fill(value: Column) -> RunningAggregate:
    """Return the latest non-null value up to and including the current row (an as-of lookup)."""
    return RunningAggregate(
        _last_non_null(value).over,
        lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
    )


def lag_struct(*columns: str) -> RunningAggregate:
    """Return a struct of the previous row's columns, or null on a key's first row."""
    value = F.struct(*columns)
    return RunningAggregate(
        F.lag(value).over, lambda sort_key: F.max_by(value, sort_key)
    )


def lead_struct(*columns: str) -> RunningAggregate:
    """Return a struct of the next row's columns, or null on a key's last row."""
    value = F.struct(*columns)
    return RunningAggregate(
        F.lead(value).over, lambda sort_key: F.min_by(value, sort_key), direction=F.desc
    )


@dataclass(frozen=True)
class KeyOrder:
    """The sort order of rows within each key: ascending ``by`` columns, nulls first.

    When constructed directly it never splits a key, which suits keys of a known bounded size.
    Otherwise use :meth:`sliced`. Results never depend on the choice of split points.
    """

    keys: Sequence[str]
    by: Sequence[str]
    cuts: Column | None = None
    cut_count: int = 0
    is_hot: Column | None = None

    @classmethod
    def sliced(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> KeyOrder:
        """Split each key that exceeds one shuffle partition into roughly partition-sized slices.

        ``df`` is counted and sampled eagerly, so it should be cheap to scan. It only needs the
        same distribution as the data that is ordered later.
        """
        spark = df.sparkSession
        row_count = df.count()
        rows_per_slice = max(
            row_count / min(get_shuffle_partitions(spark), MAX_SLICES),
            int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))),
        )
        if row_count <= rows_per_slice:
            return cls(keys, order_by)
        fraction = min(1.0, SAMPLES_PER_SLICE / rows_per_slice)
        sample = df.select(*keys, *order_by).sample(fraction, seed=0)
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        split_points_df = (
            sample.withColumn(
                "_piece", F.floor((rank - 1) / (rows_per_slice * fraction))
            )
            .filter("_piece > 0")
            .groupBy(*keys, "_piece")
            .agg(
                F.to_json(F.min(F.struct(*keys, *order_by)), _JSON_OPTIONS).alias("cut")
            )
        )
        key_hash = F.xxhash64(F.lit(0), *keys)
        hashes = dict(split_points_df.select("cut", key_hash).collect())
        if not hashes:
            return cls(keys, order_by)
        split_points = F.from_json(
            F.lit(f"[{','.join(hashes)}]"), ArrayType(sample.schema), _JSON_OPTIONS
        )
        return cls(
            keys,
            order_by,
            F.sort_array(split_points),
            len(hashes),
            key_hash.isin(set(hashes.values())),
        )

    def scan(self, df: DataFrame, **values: RunningAggregate) -> DataFrame:
        """Add one column per running aggregate, using a single sort.

        A helper column prefixed with ``_slice`` may remain so that a later scan can reuse the shuffle.
        """
        if self.cuts is None:
            return self._within(df, self.keys, values)
        df = self._with_slice(df)
        partition_cols = [*self.keys, self._slice]
        carry_over = self._carried(df, values)
        join_condition = F.expr(
            " AND ".join(
                f"`{column}` <=> `_carried_{column}`" for column in partition_cols
            )
        )
        combined = {
            name: aggregate.combine(F.col(name), F.col(f"_carried_{name}"))
            for name, aggregate in values.items()
        }
        return (
            self._within(df, partition_cols, values)
            .join(F.broadcast(carry_over), join_condition, "left")
            .withColumns(combined)
            .drop(*carry_over.columns)
        )

    def pinned(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive input if any key is sliced, since each scan then reads it twice."""
        return df if self.cuts is None else materialize(self._with_slice(df), "sliced")

    @property
    def _slice(self) -> str:
        return "_".join(["_slice", *self.keys])

    def _within(
        self,
        df: DataFrame,
        partition_cols: Sequence[str],
        values: Mapping[str, RunningAggregate],
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*self.by)
        return df.withColumns(
            {name: aggregate.within(window) for name, aggregate in values.items()}
        )

    def _carried(
        self, df: DataFrame, values: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Return one row per slice of a hot key, with the carry-over from preceding slices."""

        def get_carry_over(name: str) -> Column:
            window = Window.partitionBy(*self.keys).orderBy(
                values[name].direction(self._slice)
            )
            return (
                values[name]
                .across(name)
                .over(window.rowsBetween(Window.unboundedPreceding, -1))
            )

        partition_cols = [*self.keys, self._slice]
        return (
            df.filter(self.is_hot)
            .groupBy(*partition_cols)
            .agg(
                *(
                    aggregate.summary(F.struct(*self.by)).alias(name)
                    for name, aggregate in values.items()
                )
            )
            .select(*partition_cols, *map(get_carry_over, values))
            .toDF(*(f"_carried_{column}" for column in (*partition_cols, *values)))
        )

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add a slice index to each row of a hot key: the number of split points at or before it.

        The binary search is a single ``aggregate`` expression. With chained columns, the optimizer
        would inline each step into the next, growing the plan exponentially with the number of steps.
        """
        if self._slice in df.columns:
            return df
        sort_key = F.struct(*self.keys, *self.by)
        strides = F.lit(
            [1 << bit for bit in reversed(range(self.cut_count.bit_length()))]
        )

        def advance(index: Column, stride: Column) -> Column:
            return index + F.when(
                F.get(self.cuts, index + stride - 1) <= sort_key, stride
            ).otherwise(0)

        return df.withColumn(
            self._slice, F.when(self.is_hot, F.aggregate(strides, F.lit(0), advance))
        )


def number_runs(
    df: DataFrame,
    order: KeyOrder,
    value: str,
    first_run_no: Column | int = 1,
    **values: RunningAggregate,
) -> DataFrame:
    """Add ``run_no``, which increments whenever ``value`` differs from the key's previous row.

    The comparison is null-safe. A key's first row gets ``first_run_no``, so a stream can resume
    numbering from an earlier batch. Any running aggregates in ``values`` are added as well.
    """
    df = order.scan(df, _before=lag_struct(value), **values)
    increment = (
        F.when(F.col("_before").isNull(), first_run_no)
        .when(F.col("_before")[value].eqNullSafe(F.col(value)), 0)
        .otherwise(1)
    )
    return order.scan(df, run_no=running_sum(increment)).drop("_before")
