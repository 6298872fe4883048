"""Event-log operators: running counters, sustained-condition alerts, health states, traffic.

Counters, runs of samples and states are worked out in the order of time within
each key by ``tessera.operators.ordering``, which spreads a key over many tasks:
no series, server or page is ever gathered into one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ordering import Ordered, ordered_position

FIVE_MINUTES_US = 5 * 60 * 1_000_000


def running_count(events: DataFrame, id_col: str, order_by: list[str], keys: list[str] = (),
                  out: str = "hits") -> DataFrame:
    """Counter value each event sees after its own increment (1, 2, ...), per key.

    Rows sharing ``id_col`` are one event and count once; such rows must be
    copies (equal keys and order columns), as in a log shipped twice.
    """
    return ordered_position(events, list(keys), [*order_by, id_col], out, distinct=True)


def page_of(path: Column) -> Column:
    """The path up to, not including, the first '?'."""
    return F.substring_index(path, "?", 1)


def _micros_since(earlier: str, ts: str) -> Column:
    return F.unix_micros(ts) - F.unix_micros(earlier)


def down_runs(samples: DataFrame, series: list[str], ts: str = "ts", down: Column | None = None,
              hold_us: int = FIVE_MINUTES_US, max_gap_us: int | None = None, ranges: int | None = None) -> DataFrame:
    """Per sample of each series (ts order): ``is_down``, ``run_start`` and alert ``state``.

    A down run is a maximal sequence of consecutive down samples, none more
    than ``max_gap_us`` after the one before; ``state`` is 'inactive' when the
    sample is not down, 'pending' while the run has lasted less than
    ``hold_us`` and 'firing' from then on. ``ts`` must be unique within a series.
    """
    cond = down if down is not None else (F.col("up") < F.lit(1.0))
    rows = samples.withColumn("is_down", F.coalesce(cond, F.lit(False)))
    goes_on = F.coalesce(F.col("_previous.is_down"), F.lit(False))
    if max_gap_us is not None:
        goes_on = goes_on & (_micros_since(f"_previous.{ts}", ts) <= max_gap_us)
    found = (Ordered(rows, series, [ts], ranges).with_previous([ts, "is_down"], "_previous")
             .with_last(F.when(F.col("is_down") & ~goes_on, F.col(ts)), "run_start").result())
    state = F.when(~F.col("is_down"), "inactive").when(_micros_since("run_start", ts) >= hold_us, "firing").otherwise("pending")
    return found.drop("_previous").withColumns({"state": state, "run_start": F.when(F.col("is_down"), F.col("run_start"))})


def alert_episodes(states: DataFrame, series: list[str], ts: str = "ts") -> DataFrame:
    """One row per down run that reached 'firing': run_start, fired_at, last_down, down_samples."""
    return (states.where("is_down")
                  .groupBy(*series, "run_start")
                  .agg(F.min(F.when(F.col("state") == "firing", F.col(ts))).alias("fired_at"),
                       F.max(ts).alias("last_down"),
                       F.count(F.lit(1)).alias("down_samples"))
                  .where(F.col("fired_at").isNotNull()))


def alerts_with_end(samples: DataFrame, series: list[str], ts: str = "ts", up: str = "up", hold_us: int = FIVE_MINUTES_US,
                    max_gap_us: int | None = None, ranges: int | None = None) -> DataFrame:
    """``alert_episodes`` with ``ended_by``: what the sample after a run tells.

    'end' if there is none, 'gap' if it comes more than ``max_gap_us`` later,
    otherwise 'stale' if it is NaN and 'recovery' if not.
    """
    episodes = alert_episodes(down_runs(samples, series, ts, F.col(up) < 1, hold_us, max_gap_us, ranges), series, ts)
    gap = F.lit(False) if max_gap_us is None else _micros_since(f"_previous.{ts}", ts) > max_gap_us
    why = F.when(gap, "gap").when(F.isnan(up), "stale").when((F.col(up) >= 1) | F.col(up).isNull(), "recovery")
    after = (Ordered(samples, series, [ts], ranges).with_previous([ts, up], "_previous").result()
             .where(F.col(f"_previous.{up}") < 1)
             .select(*series, F.col(f"_previous.{ts}").alias("last_down"), why.alias("ended_by")).where("ended_by is not null"))
    return episodes.join(after, [*series, "last_down"], "left").withColumn("ended_by", F.coalesce("ended_by", F.lit("end")))


def health_states(probes: DataFrame, key: list[str], ts: str = "ts", ok: str = "ok", fall: Column | int = 2,
                  rise: Column | int = 1, initial: Column | str = "up", ranges: int | None = None) -> DataFrame:
    """State after every probe: 'down' from the ``fall``-th failure in a row on, 'up' from the ``rise``-th success on.

    Before that, a server is in state ``initial``. Also added are the probe's
    ``position`` among its server's, and that of the ``first`` one of its run of
    equal results. The settings may be columns.
    """
    fall, rise, initial = (v if isinstance(v, Column) else F.lit(v) for v in (fall, rise, initial))
    changed = ~F.col(f"_previous.{ok}").eqNullSafe(F.col(ok))
    in_a_row = F.col("position") - F.col("first") + 1
    decided = F.when(F.col(ok) & (in_a_row >= rise), "up").when(~F.col(ok) & (in_a_row >= fall), "down")
    found = (Ordered(probes, key, [ts], ranges).with_position().with_previous([ok], "_previous")
             .with_last(F.when(changed, F.col("position")), "first").with_last(decided, "state").result())
    return found.drop("_previous").withColumn("state", F.coalesce("state", initial))


def down_periods(probes: DataFrame, key: list[str], ts: str = "ts", ok: str = "ok", extra: list[str] = (),
                 ranges: int | None = None) -> DataFrame:
    """One row per up-to-down change: down_at (second failure in a row), up_at (next success, NULL if none), failed_probes."""
    states = health_states(probes, key, ts, ok, ranges=ranges)
    runs = (states.where(~F.col(ok)).groupBy(*key, "first")
            .agg(*[F.first(c).alias(c) for c in extra],
                 F.min(F.when(F.col("position") == F.col("first") + 1, F.col(ts))).alias("down_at"),
                 (F.max("position") + 1).alias("position"), F.count(F.lit(1)).alias("failed_probes"))
            .where(F.col("failed_probes") >= 2))
    recovered = states.where(F.col(ok)).select(*key, "position", F.col(ts).alias("up_at"))
    return runs.join(recovered, [*key, "position"], "left").drop("first", "position")


def traffic_stats(requests: DataFrame, group: list[str], share_within: list[str] = (),
                  share_of: str = "sessions", share_name: str = "share") -> DataFrame:
    """Sessions (distinct request_id), bytes in and out per group, and each group's share.

    The share divides a group's ``share_of`` by its total over ``share_within``
    (over all groups when empty); that window runs over the aggregated rows.
    """
    agg = (requests.dropDuplicates(["request_id"])
                   .groupBy(*group)
                   .agg(F.count(F.lit(1)).alias("sessions"),
                        F.sum("bytes_in").cast("bigint").alias("bytes_in"),
                        F.coalesce(F.sum("bytes_out"), F.lit(0)).cast("bigint").alias("bytes_out")))
    total = F.sum(share_of).over(Window.partitionBy(*share_within)) if share_within else \
        F.sum(share_of).over(Window.partitionBy())
    return agg.withColumn(share_name, F.try_divide(F.col(share_of).cast("double"), total))


def availability(samples: DataFrame, series: list[str], ts: str = "ts", up: str = "up",
                 max_gap_us: int = FIVE_MINUTES_US, hold_us: int = FIVE_MINUTES_US, ranges: int | None = None) -> DataFrame:
    """Seconds up, down and unknown of every series, and its outages.

    A sample's state (up from 1 on, down below, unknown when NaN or NULL) holds
    until the next sample, but for ``max_gap_us`` at most; the rest of a longer
    gap is unknown. An outage is a run of down samples without such a gap whose
    last sample comes ``hold_us`` or more after its first. ``ts`` must be unique
    within a series.
    """
    state = F.when(F.isnan(up) | F.col(up).isNull(), "unknown").when(F.col(up) >= 1, "up").otherwise("down")
    goes_on = F.coalesce((F.col("_previous.state") == "down") & (_micros_since(f"_previous.{ts}", ts) <= max_gap_us), F.lit(False))
    placed = (Ordered(samples.withColumn("state", state), series, [ts], ranges).with_previous([ts, "state"], "_previous")
              .with_last(F.when((F.col("state") == "down") & ~goes_on, F.col(ts)), "_run").result())
    placed = placed.withColumn("_gap", _micros_since(f"_previous.{ts}", ts)).withColumn("_held", F.least("_gap", F.lit(max_gap_us)))

    def seconds(name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_previous.state") == name, F.col("_held"))), F.lit(0))

    times = placed.groupBy(*series).agg(
        F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"), (seconds("up") / 1e6).alias("up_seconds"),
        (seconds("down") / 1e6).alias("down_seconds"),
        ((seconds("unknown") + F.coalesce(F.sum(F.col("_gap") - F.col("_held")), F.lit(0))) / 1e6).alias("unknown_seconds"))
    outages = (placed.where("state = 'down'").groupBy(*series, "_run").agg(F.max(ts).alias("_end"))
               .where(_micros_since("_run", "_end") >= hold_us).groupBy(*series).agg(F.count("*").alias("outages")))
    return times.join(outages, series, "left").select(
        *series, "first_ts", "last_ts", "up_seconds", "down_seconds", "unknown_seconds",
        F.try_divide("up_seconds", F.col("up_seconds") + F.col("down_seconds")).alias("availability"),
        F.coalesce("outages", F.lit(0)).alias("outages"))


def replay_health_checks(probes: DataFrame, settings: list[tuple[int, int, str]], key: str = "server", ts: str = "ts",
                         ok: str = "ok", ranges: int | None = None) -> DataFrame:
    """How often and how long each server is down under several (fall, rise, initial) settings.

    A down spell runs from the probe that began it (the first one for a server
    that starts down) to the probe that ended it, else to the last one.
    """
    tried = F.explode(F.array(*[F.struct(F.lit(f).alias("fall"), F.lit(r).alias("rise"), F.lit(i).alias("initial"))
                                for f, r, i in settings]))
    setting = [key, "fall", "rise", "initial"]
    replayed = probes.select(key, "backend", ts, ok, tried.alias("_s")).select(key, "backend", ts, ok, "_s.*")
    states = health_states(replayed, setting, ts, ok, F.col("fall"), F.col("rise"), F.col("initial"), ranges)
    changes = Ordered(states.select(*setting, "backend", ts, "state"), setting, [ts], ranges).with_previous([ts, "state"], "_previous")
    before = F.coalesce("_previous.state", "initial")
    since = F.when(before == "down", _micros_since(f"_previous.{ts}", ts))
    return changes.result().groupBy(*setting).agg(
        F.max_by("backend", ts).alias("backend"), F.count_if((before == "up") & (F.col("state") == "down")).alias("down_changes"),
        (F.coalesce(F.sum(since), F.lit(0)).cast("double") / 1e6).alias("down_seconds")).select(
            "backend", *setting, "down_changes", "down_seconds")


def backend_capacity(probes: DataFrame, settings: dict[str, tuple[int, int, str]], usual: tuple[int, int, str],
                     ranges: int | None = None) -> DataFrame:
    """Every longest period in which a backend's numbers of watched servers and of those that are up stay the same.

    ``probes`` has backend, server, ts and ok, each ts once a server.
    ``settings`` gives (fall, rise, initial) by backend, ``usual`` those of all
    others. A server belongs to the backend of its last probe and is watched
    from its first probe up to its last.
    """
    homes = probes.groupBy("server").agg(F.max_by("backend", "ts").alias("backend"), F.min("ts").alias("_from"), F.max("ts").alias("_to"))
    chosen = []
    for i in range(3):
        value = F.lit(usual[i])
        for backend, setting in settings.items():
            value = F.when(F.col("backend") == backend, setting[i]).otherwise(value)
        chosen.append(value)
    states = health_states(probes.select("server", "ts", "ok").join(homes, "server"), ["server"], "ts", "ok", *chosen, ranges)
    seen = Ordered(states, ["server"], ["ts"], ranges).with_previous(["state"]).result()
    first, last = F.col("ts") == F.col("_from"), F.col("ts") == F.col("_to")
    was_up = F.coalesce((F.col("previous.state") == "up").cast("int"), F.lit(0))
    is_up = F.when(last, 0).otherwise((F.col("state") == "up").cast("int"))
    changes = (seen.groupBy("backend", "ts").agg(F.sum(first.cast("int") - last.cast("int")).alias("_watched"),
                                                 F.sum(is_up - was_up).alias("_up"))
               .where("_watched != 0 or _up != 0"))
    levels = Ordered(changes, ["backend"], ["ts"], ranges).with_total("_watched", "watched").with_total("_up", "up")
    return levels.with_previous(["ts", "watched", "up"]).result().where("previous.watched > 0").select(
        "backend", F.col("previous.ts").alias("period_start"), F.col("ts").alias("period_end"),
        F.col("previous.watched").cast("int").alias("watched"), F.col("previous.up").cast("int").alias("up"))


def outage_impact(periods: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests and failures of the backend during every down period, and its failure share outside all of them.

    ``periods`` has backend, server, down_at and up_at (NULL: never ended),
    ``requests`` backend, ts and status, one row each. Both meet by backend and
    hour, so a request is compared only with periods that touch its hour.
    """
    periods = periods.select("backend", "server", "down_at", "up_at").checkpoint()
    last = requests.agg(F.max("ts")).first()[0]
    requests = requests.select("backend", "ts", (F.col("status") >= 500).alias("failed"), F.date_trunc("hour", "ts").alias("hour"))
    end = F.greatest("down_at", F.coalesce("up_at", F.lit(last)))
    hours = F.sequence(F.date_trunc("hour", "down_at"), F.date_trunc("hour", end), F.expr("interval 1 hour"))
    spans = periods.select(F.col("backend").alias("_backend"), "server", "down_at", "up_at", F.explode(hours).alias("_hour"))
    during = ((F.col("backend") == F.col("_backend")) & (F.col("hour") == F.col("_hour")) & (F.col("ts") >= F.col("down_at"))
              & (F.col("up_at").isNull() | (F.col("ts") < F.col("up_at"))))
    inside = requests.join(spans, during).groupBy("server", "down_at").agg(
        F.count("*").alias("requests"), F.count_if("failed").alias("failed"))
    usual = requests.join(spans, during, "left_anti").groupBy("backend").agg(
        (F.count_if("failed") / F.count("*")).alias("usual_failed_share"))
    return (periods.join(inside, ["server", "down_at"], "left").join(usual, "backend", "left")
            .select("backend", "server", "down_at", "up_at", F.coalesce("requests", F.lit(0)).alias("requests"),
                    F.coalesce("failed", F.lit(0)).alias("failed"), "usual_failed_share"))
