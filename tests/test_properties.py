"""Property tests: counting laws, merge idempotence, positions and splits independent of partitioning."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators import events, features, text

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
CHARS = st.sampled_from(list("ab ZÉ\t\x0b\x0c\r\n,") + ["é", "  "])
LINES = st.lists(st.lists(CHARS, max_size=12).map("".join), min_size=1, max_size=12)

PY_SPLIT = {
    "whitespace": lambda s: re.findall(r"[^ \t\n\r\f]+", s),
    "ascii": lambda s: re.findall(r"[^ \t\n\x0b\f\r]+", s),
    "space": lambda s: s.split(" "),
}


@SETTINGS
@given(lines=LINES, mode=st.sampled_from(sorted(PY_SPLIT)), parts=st.integers(1, 4))
def test_counts_follow_python_tokenisers(spark, lines, mode, parts):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_id long, value string").repartition(parts)
    got = {r.word: r["count"] for r in text.word_count(df, mode=mode).collect()}
    expected = Counter(t for line in lines for t in PY_SPLIT[mode](line))
    assert got == dict(expected)
    assert sum(got.values()) == text.tokenize(df, mode=mode).count()


COUNT_LINES = st.lists(st.tuples(st.sampled_from(["a", "b", "c d", "é"]),
                                 st.sampled_from(["1", "-2", " 3 ", "+4", "x", "5\t6", "", "99999999999999999999"]),
                                 st.booleans()), max_size=15)


def _py_merge(lines):
    out = {}
    for line in lines:
        s = line.strip(" \t\n\r\x0b\x0c")
        if "\t" not in s:
            continue
        word, count = s.split("\t", 1)
        if not re.fullmatch(r"[ \t\n\r\x0b\x0c]*[+-]?[0-9]+[ \t\n\r\x0b\x0c]*", count):
            continue
        n = int(count)
        if not -(1 << 63) <= n < (1 << 63):
            continue
        out[word] = out.get(word, 0) + n
    return out


@SETTINGS
@given(rows=COUNT_LINES)
def test_merge_matches_plain_python_and_is_idempotent(spark, rows):
    lines = [f"{w}\t{c}" if tab else f"{w}{c}" for w, c, tab in rows]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    merged = text.merge_counts(df)
    assert {r.word: r["count"] for r in merged.collect()} == _py_merge(lines)
    half = len(lines) // 2
    first = text.merge_counts(spark.createDataFrame([(v,) for v in lines[:half]], "value string"))
    second = text.merge_counts(spark.createDataFrame([(v,) for v in lines[half:]], "value string"))
    from tessera.sources.text_files import render_counts
    again = text.merge_counts(render_counts(first.unionByName(second), "tsv"))
    assert {r.word: r["count"] for r in again.collect()} == _py_merge(lines)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["p", "q", "/"]), st.integers(0, 20)), min_size=1, max_size=40),
       parts=st.integers(1, 5))
def test_positions_do_not_depend_on_partitioning(spark, rows, parts):
    data = [(i, key, ts) for i, (key, ts) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, key string, ts long").repartition(parts)
    got = {r.id: r.pos for r in events.ordered_position(df, ["key"], ["ts", "id"], "pos", parts).collect()}
    expected = {}
    for key in {k for _, k, _ in data}:
        ordered = sorted((ts, i) for i, k, ts in data if k == key)
        expected.update({i: n + 1 for n, (_, i) in enumerate(ordered)})
    assert got == expected


@SETTINGS
@given(keys=st.lists(st.integers(-(1 << 62), 1 << 62), min_size=1, max_size=60, unique=True),
       ones=st.integers(0, 60), parts=st.integers(1, 5))
def test_split_is_exact_and_a_function_of_the_key(spark, keys, ones, parts):
    df = spark.createDataFrame([(k, float(i < ones)) for i, k in enumerate(keys)] * 2, "objID long, label double")

    def assigned(rows):
        return {r.objID: (r.label, r.side, r.fold) for r in rows.select(
            "*", features.split_column(rows, "objID").alias("side"), features.fold_column(rows, "objID", 3).alias("fold")).collect()}

    found = assigned(df)
    assert found == assigned(df.repartition(parts)) and set(found) == set(keys)
    both = [n for n in (min(ones, len(keys)), len(keys) - min(ones, len(keys))) if n]
    test = sum(side == "test" for _, side, _ in found.values())
    assert abs(test - 0.2 * len(keys)) <= 0.5 or min(both) < 5
    for label in {label for label, _, _ in found.values()}:
        sides = [side for name, side, _ in found.values() if name == label]
        folds = [fold for name, _, fold in found.values() if name == label]
        assert len(sides) < 2 or set(sides) == {"train", "test"}
        assert len(folds) < 3 or set(folds) == {0, 1, 2} and max(map(folds.count, range(3))) - min(map(folds.count, range(3))) <= 2


def _py_alerts(ups, step_s=30, hold_s=300):
    states, start = [], None
    for i, u in enumerate(ups):
        t = i * step_s
        down = u is not None and u == u and u < 1
        if not down:
            states.append("inactive")
            start = None
            continue
        start = t if start is None else start
        states.append("firing" if t - start >= hold_s else "pending")
    return states


@SETTINGS
@given(ups=st.lists(st.sampled_from([1.0, 0.0, 0.5, float("nan")]), min_size=1, max_size=40),
       parts=st.integers(1, 4))
def test_alert_states_follow_a_plain_state_machine(spark, ups, parts):
    import datetime as dt
    t0 = dt.datetime(2026, 6, 1)
    rows = [("services", "h", t0 + dt.timedelta(seconds=30 * i), u) for i, u in enumerate(ups)]
    df = spark.createDataFrame(rows, "job string, instance string, ts timestamp, up double").repartition(parts)
    got = [r.state for r in events.down_runs(df, ["job", "instance"], ranges=parts).orderBy("ts").collect()]
    assert got == _py_alerts(ups)


@SETTINGS
@given(oks=st.lists(st.booleans(), min_size=1, max_size=40), parts=st.integers(1, 4))
def test_health_states_follow_a_plain_state_machine(spark, oks, parts):
    import datetime as dt
    t0 = dt.datetime(2026, 6, 1)
    df = spark.createDataFrame([("b", "s", t0 + dt.timedelta(seconds=10 * i), ok) for i, ok in enumerate(oks)],
                               "backend string, server string, ts timestamp, ok boolean").repartition(parts)
    got = [r.state for r in events.health_states(df, ["server"], ranges=parts).orderBy("ts").collect()]
    expected, fails = [], 0
    for ok in oks:
        fails = 0 if ok else fails + 1
        expected.append("down" if fails >= 2 else "up")
    assert got == expected
    periods = sorted((p.down_at, p.up_at, p.failed_probes) for p in events.down_periods(df, ["server"], ranges=parts).collect())
    runs, i = [], 0
    while i < len(oks):
        if not oks[i]:
            j = i
            while j < len(oks) and not oks[j]:
                j += 1
            if j - i >= 2:
                up = t0 + dt.timedelta(seconds=10 * j) if j < len(oks) else None
                runs.append((t0 + dt.timedelta(seconds=10 * (i + 1)), up, j - i))
            i = j
        else:
            i += 1
    assert periods == runs


BOX = st.tuples(st.integers(1, 99), st.floats(-0.2, 1.2), st.floats(-0.2, 1.2), st.floats(0.0, 0.6),
                st.floats(0.0, 0.6))
