"""Groups of neighbours in time, kept up to date while rows arrive in any order.

A group is a longest series of a key's rows in which each row belongs together
with the one before it: samples of one outage, probes with one result, requests
of one visit. A late row may start, lengthen, join or split groups, but only
next to its own time, so only that part of the key's history is looked at.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

HOUR_US = 3_600_000_000
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class GroupTracker(StatefulProcessor):
    """Emits (key, start, summary, gone) for every group that a batch adds, changes or takes away.

    Rows arrive as (key columns, time in microseconds, id, values ...); rows of
    a key with equal time and id are copies and count once. ``together(a, b)``
    tells whether neighbours (time, id, values ...) belong to one group, and
    ``describe(rows)`` gives its summary, or None for groups of no interest. The
    state holds a key's rows by the hour.
    """

    def __init__(self, keys: int, together: Callable[[list, list], bool], describe: Callable[[list[list]], tuple | None],
                 columns: list[str]):
        self.keys, self.together, self.describe, self.change = keys, together, describe, Row(*columns)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.hours = handle.getMapState("rows_by_hour", "hour long", "rows string")

    def close(self) -> None:
        pass

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        arrived: dict[int, dict] = {}
        for row in rows:
            item = list(row[self.keys:])
            arrived.setdefault(item[0] // HOUR_US, {})[item[0], item[1]] = item
        before: dict[int, list] = {}
        known = sorted({k[0] for k in self.hours.keys()})

        def held(hour: int) -> list:
            if hour not in before:
                before[hour] = json.loads(self.hours.getValue((hour,))[0]) if hour in known_set else []
            return before[hour]

        known_set, after = set(known), {}
        for hour, items in arrived.items():
            merged = items | {(r[0], r[1]): r for r in held(hour)}
            if len(merged) > len(held(hour)):
                after[hour] = [merged[k] for k in sorted(merged)]
        places = sorted(known_set | set(after))
        done = -1
        for hour in sorted(after):
            first = last = places.index(hour)
            if first <= done:
                continue
            while first > 0 and self._meet(places[first - 1], places[first], held, after):
                first -= 1
            while last + 1 < len(places) and self._meet(places[last], places[last + 1], held, after):
                last += 1
            done, part = last, places[first:last + 1]
            old = self._groups([r for h in part for r in held(h)])
            new = self._groups([r for h in part for r in after.get(h, held(h))])
            for start in old.keys() - new.keys():
                yield self.change(*key, start, *old[start], True)
            for start, summary in new.items():
                if old.get(start) != summary:
                    yield self.change(*key, start, *summary, False)
        for hour, items in after.items():
            self.hours.updateValue((hour,), (json.dumps(items),))

    def _meet(self, hour: int, following: int, held: Callable[[int], list], after: dict[int, list]) -> bool:
        """Whether a group reaches from one hour into the next, now or before this batch; new hours always may."""
        if hour in after and following in after:
            return True
        return any(not a or not b or self.together(a[-1], b[0]) for a in (held(hour), after.get(hour, held(hour)))
                   for b in (held(following), after.get(following, held(following))))

    def _groups(self, rows: list[list]) -> dict[int, tuple]:
        groups: list[list[list]] = []
        for row in rows:
            if groups and self.together(groups[-1][-1], row):
                groups[-1].append(row)
            else:
                groups.append([row])
        described = {g[0][0]: self.describe(g) for g in groups}
        return {start: summary for start, summary in described.items() if summary is not None}


def track_groups(rows: DataFrame, keys: list[str], together: Callable[[list, list], bool],
                 describe: Callable[[list[list]], tuple | None], summary: str) -> DataFrame:
    """Changed groups of the stream ``rows`` (``keys``, time, id, values ...): keys, start, ``summary`` columns, gone."""
    types = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in keys)
    schema = T.StructType.fromDDL(f"{types}, start long, {summary}, gone boolean")
    return rows.groupBy(*keys).transformWithState(GroupTracker(len(keys), together, describe, schema.names), schema, "Update", "None")


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Use the state store that keyed map state needs while a query starts and runs."""
    earlier = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, earlier)
