"""Counters, alerts, health states and traffic statistics."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from tessera.operators import events
from tessera.plans import monitoring as mon
from tests.oracle import assert_matches

T0 = dt.datetime(2026, 6, 1, 0, 0, 0)


def _at(sec):
    return T0 + dt.timedelta(seconds=sec)


def test_running_count_global_and_keyed(spark):
    df = spark.createDataFrame([(1, _at(0), "a"), (2, _at(1), "b"), (3, _at(2), "a"), (3, _at(2), "a")],
                               "request_id long, ts timestamp, key string")
    glob = {r.request_id: r.hits for r in events.running_count(df, "request_id", ["ts"]).collect()}
    assert glob == {1: 1, 2: 2, 3: 3}
    keyed = {r.request_id: r.hits for r in events.running_count(df, "request_id", ["ts"], ["key"]).collect()}
    assert keyed == {1: 1, 2: 1, 3: 2}


def test_positions_survive_a_hot_key(spark):
    # One key holds most rows; positions must still be 1..n without gaps.
    rows = [(i, _at(i % 977), "hot" if i % 10 else f"k{i % 7}") for i in range(5000)]
    df = spark.createDataFrame(rows, "request_id long, ts timestamp, key string")
    out = events.running_count(df, "request_id", ["ts"], ["key"], "hits")
    got = {r.request_id: r.hits for r in out.collect()}
    expected = {}
    for key in {k for _, _, k in rows}:
        ordered = sorted((t, i) for i, t, k in rows if k == key)
        expected.update({i: n + 1 for n, (_, i) in enumerate(ordered)})
    assert got == expected


def _samples(spark, ups):
    rows = [("services", "h:1", _at(30 * i), u) for i, u in enumerate(ups)]
    return spark.createDataFrame(rows, "job string, instance string, ts timestamp, up double")


def test_alert_states_hand_series(spark):
    ups = [1.0] + [0.0] * 12 + [1.0]
    states = [r.state for r in events.down_runs(_samples(spark, ups), mon.SERIES).orderBy("ts").collect()]
    assert states == ["inactive"] + ["pending"] * 10 + ["firing"] * 2 + ["inactive"]
    eps = events.alert_episodes(events.down_runs(_samples(spark, ups), mon.SERIES), mon.SERIES).collect()
    assert len(eps) == 1 and eps[0].fired_at == _at(330) and eps[0].down_samples == 12
    short = [0.0] * 10 + [1.0]
    assert events.alert_episodes(events.down_runs(_samples(spark, short), mon.SERIES), mon.SERIES).count() == 0
    nan = [0.0] * 6 + [float("nan")] + [0.0] * 6
    states = [r.state for r in events.down_runs(_samples(spark, nan), mon.SERIES).orderBy("ts").collect()]
    assert "firing" not in states and states[6] == "inactive"


def test_health_states_hand_probes(spark):
    oks = [True, False, True, False, False, False, True]
    df = spark.createDataFrame([("b", "s", _at(10 * i), ok) for i, ok in enumerate(oks)],
                               "backend string, server string, ts timestamp, ok boolean")
    states = [r.state for r in events.health_states(df, ["server"]).orderBy("ts").collect()]
    assert states == ["up", "up", "up", "up", "down", "down", "up"]
    periods = events.down_periods(df, ["server"]).collect()
    assert [(p.down_at, p.up_at, p.failed_probes) for p in periods] == [(_at(40), _at(60), 3)]


def test_traffic_shares(spark):
    df = spark.createDataFrame([(1, "a", "x", 100, 1), (2, "a", "x", 200, 2), (3, "b", None, 100, 5)],
                               "request_id long, backend string, server string, bytes_in long, bytes_out long")
    rep = {r.backend: (r.sessions, r.bytes_in, r.bytes_out, r.share_in)
           for r in events.traffic_stats(df, ["backend"], [], "bytes_in", "share_in").collect()}
    assert rep == {"a": (2, 300, 3, 0.75), "b": (1, 100, 5, 0.25)}


@pytest.mark.parametrize("ranges", [1, 5])
def test_settings_and_capacity_against_a_plain_replay(spark, ranges):
    rng = random.Random(3)
    probes = [(f"b{s % 2}", f"s{s}", _at(7 * s + 10 * i), rng.random() < 0.6) for s in range(5) for i in range([40, 30, 1, 25, 2][s])]
    df = spark.createDataFrame(probes, "backend string, server string, ts timestamp, ok boolean")
    settings, usual = {"b0": (2, 1, "up")}, (3, 2, "down")

    def replay(server, fall, rise, state):
        """(ts, state after the probe) in order."""
        found, row, last = [], 0, None
        for _, _, ts, ok in sorted(p for p in probes if p[1] == server):
            row, last = (row + 1 if ok == last else 1), ok
            state = "up" if ok and row >= rise else "down" if not ok and row >= fall else state
            found.append((ts, state))
        return found

    tried = [(2, 1, "up"), (3, 2, "down"), (1, 1, "up")]
    got = {(r.server, r.fall, r.rise, r.initial): (r.down_changes, r.down_seconds)
           for r in events.replay_health_checks(df, tried, ranges=ranges).collect()}
    for (server, *setting), found in got.items():
        states = replay(server, *setting)
        before = [setting[2]] + [s for _, s in states]
        assert found[0] == sum(a == "up" and b == "down" for a, b in zip(before, before[1:]))
        assert found[1] == sum((b - a).total_seconds() for (a, s), (b, _) in zip(states, states[1:]) if s == "down")
    assert len(got) == 15

    rows = events.backend_capacity(df, settings, usual, ranges).collect()
    for backend in ("b0", "b1"):
        servers = [replay(s, *settings.get(backend, usual)) for s in {p[1] for p in probes if p[0] == backend}]
        wanted, times = [], sorted({ts for s in servers for ts, _ in s})
        for a, b in zip(times, times[1:]):
            watched = [s for s in servers if s[0][0] <= a < s[-1][0]]
            level = (len(watched), sum([state for ts, state in s if ts <= a][-1] == "up" for s in watched))
            if wanted and wanted[-1][1] == a and wanted[-1][2:] == level:
                wanted[-1] = (wanted[-1][0], b, *level)
            elif level[0]:
                wanted.append((a, b, *level))
        assert sorted((r.period_start, r.period_end, r.watched, r.up) for r in rows if r.backend == backend) == wanted


def test_alert_rules_match_sql(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    assert_matches(mon.alert_rules_job(spark, d), d, mon.ALERT_RULES_SQL)


@pytest.mark.parametrize("name", [
    "running_hit_count", "running_hit_count_by_path", "sustained_down_alerts", "alert_episodes",
    "backend_health_states", "server_down_periods", "traffic_stats_by_server", "backend_traffic_report",
])
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_matches_sql(spark, data_root, name, scale):
    d = os.path.join(data_root, scale)
    assert_matches(getattr(mon, name)(spark, d), d, getattr(mon, name.upper() + "_SQL"))
