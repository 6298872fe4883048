"""Numbering, looking back and carrying values forward within keys, without gathering a key in one task.

A window over a whole key puts all its rows into one task. Here the rows are
cut into ranges of about equal size in the order of (keys, order), so a frequent
key lies in many of them. Windows run inside ranges; what a key brings along from
earlier ranges is one short summary per range, added up over the ranges.
Everything depends on the rows' values alone, so a lost task can run again, and
nothing is written on the way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.ranges import range_of

ROWS_PER_RANGE = 100_000
SAMPLES_PER_RANGE = 50


class Ordered:
    """The rows of ``df`` in ``order`` within ``keys``; every ``with_`` method adds a column and returns itself.

    ``order`` must be a total order within a key, copies of a row aside. There
    are as many ranges as the rows need, but not more than shuffle partitions.
    """

    def __init__(self, df: DataFrame, keys: list[str], order: list[str], ranges: int | None = None):
        types = {f.name: f.dataType for f in df.schema.fields}

        def packed(values: Callable[[str], Column], names: list[str]) -> Column:
            # A constant stands for no key at all, which all rows share.
            return F.struct(F.lit(0).alias("_"), *[values(c).alias(c) for c in names])

        def comparable(c: str) -> Column:
            return F.unix_micros(c) if isinstance(types[c], T.TimestampType) else F.col(c)

        def constant(row) -> Callable[[str], Column]:
            return lambda c: F.lit(row[c]).cast("long" if isinstance(types[c], T.TimestampType) else types[c])

        place = packed(comparable, [*keys, *order])
        bounds = self._bounds(df, place, ranges)
        starts = F.array(*[packed(constant(b), keys) for b in bounds]) if bounds else F.lit(None)
        key = packed(comparable, keys)
        number = range_of(place, [packed(constant(b), [*keys, *order]) for b in bounds])
        self.keys, self.order, self.several = keys, order, bool(bounds)
        self.rows = df.withColumn("_range", number)
        self.window = Window.partitionBy("_range", *keys).orderBy(*order)
        if bounds:
            # Ranges that start within one key carry its values on from one to the next.
            changes = [i > 0 and any(b[c] != bounds[i - 1][c] for c in keys) for i, b in enumerate(bounds)]
            self._stretch = F.array(*[F.lit(sum(changes[:i + 1])) for i in range(len(bounds))])
            self._reaches_on = key.eqNullSafe(F.get(starts, F.col("_range")))
            self._comes_from_before = (F.col("_range") > 0) & key.eqNullSafe(F.get(starts, F.greatest(F.col("_range") - 1, F.lit(0))))

    @staticmethod
    def _bounds(df: DataFrame, place: Column, ranges: int | None) -> list:
        """Rising places that cut the rows into about equal ranges, from a sample."""
        most = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n = df.count()
        wanted = ranges or min(most, 1 + n // ROWS_PER_RANGE)
        if wanted < 2 or not n:
            return []
        sample = df.select(place.alias("place")).sample(min(1.0, SAMPLES_PER_RANGE * wanted / n), seed=1)
        found = sample.agg(F.array_sort(F.collect_list("place"))).first()[0]
        bounds = [found[i * len(found) // wanted] for i in range(1, wanted)] if found else []
        return [b for i, b in enumerate(bounds) if not i or b != bounds[i - 1]]

    def _carried(self, summary: Column, over_ranges: Callable[[Column], Column]) -> Column:
        """Join what each row's key brings along from earlier ranges: ``summary`` of each, put together by ``over_ranges``."""
        if not self.several:
            return F.lit(None)
        tails = (self.rows.where(self._reaches_on).groupBy("_range").agg(summary.alias("_tail"))
                 .select((F.col("_range") + 1).alias("_range"), "_tail"))
        stretch = Window.partitionBy(F.get(self._stretch, F.col("_range") - 1)).orderBy("_range")
        carried = tails.select("_range", over_ranges(F.col("_tail")).over(stretch).alias("_carried"))
        # One row a range; fetched, so that later steps don't work it out again.
        known = self.rows.sparkSession.createDataFrame(carried.collect(), carried.schema)
        self.rows = self.rows.join(F.broadcast(known), "_range", "left")
        return F.when(self._comes_from_before, F.col("_carried"))

    def _add(self, out: str, value: Column) -> Ordered:
        self.rows = self.rows.withColumn(out, value).drop("_carried")
        return self

    def with_position(self, out: str = "position") -> Ordered:
        """1-based position within the key."""
        before = F.coalesce(self._carried(F.count("*"), F.sum), F.lit(0))
        return self._add(out, (before + F.row_number().over(self.window)).cast("bigint"))

    def with_total(self, value: str, out: str) -> Ordered:
        """Running total of the column ``value``, the row itself included."""
        before = F.coalesce(self._carried(F.sum(value), F.sum), F.lit(0))
        return self._add(out, before + F.sum(value).over(self.window.rowsBetween(Window.unboundedPreceding, 0)))

    def with_previous(self, cols: list[str], out: str = "previous") -> Ordered:
        """``cols`` of the row before as a struct, NULL for a key's first row."""
        values, place = F.struct(*cols), F.struct(*self.order)
        before = self._carried(F.max_by(values, place), F.last)
        return self._add(out, F.coalesce(F.lag(values).over(self.window), before))

    def with_last(self, value: Column, out: str) -> Ordered:
        """The latest ``value`` that is not NULL, up to and with the row itself."""
        self.rows = self.rows.withColumn("_value", value)
        place = F.when(F.col("_value").isNotNull(), F.struct(*self.order))
        before = self._carried(F.max_by("_value", place), lambda tail: F.last(tail, True))
        self._add(out, F.coalesce(F.last("_value", True).over(self.window), before))
        self.rows = self.rows.drop("_value")
        return self

    def result(self) -> DataFrame:
        return self.rows.drop("_range")


def ordered_position(df: DataFrame, keys: list[str], order: list[str], out: str = "position",
                     ranges: int | None = None, distinct: bool = False) -> DataFrame:
    """1-based position of every row within its ``keys`` group in ``order`` order.

    With ``distinct``, rows equal in ``keys`` and ``order`` count once. They
    are removed first, by an aggregation that collapses copies map-side, so
    even a row copied a great many times never crowds one range.
    """
    rows = df.dropDuplicates([*keys, *order]) if distinct else df
    return Ordered(rows, keys, order, ranges).with_position(out).result()
