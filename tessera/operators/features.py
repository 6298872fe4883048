"""Feature preparation: assembly, Pearson correlations, pruning, scaling, splitting.

Statistics (moments, min/max, correlations) are aggregation passes whose
results are d or d x d numbers; they come back to the driver as literals, so
applying a scaler is a plain projection with no join.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.cleaning import SENTINEL, encode_label


def usable(features: list[str], sentinel_cols: tuple[str, ...] = ("rowv", "colv"), sentinel: float = SENTINEL) -> Column:
    """Whether a row's features are neither NULL nor NaN and its sentinel columns differ from ``sentinel``."""
    cond = F.lit(True)
    for c in sentinel_cols:
        cond = cond & (F.col(c) != F.lit(sentinel))
    for c in features:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return F.coalesce(cond, F.lit(False))


def clean_rows(df: DataFrame, features: list[str], sentinel_cols: tuple[str, ...] = ("rowv", "colv"),
               sentinel: float = SENTINEL) -> DataFrame:
    """The ``usable`` rows."""
    return df.where(usable(features, sentinel_cols, sentinel))


def with_label(df: DataFrame, type_col: str = "type", negative: str = "galaxy",
               label: str = "label") -> DataFrame:
    return df.withColumn(label, encode_label(type_col, negative))


def assemble(df: DataFrame, features: list[str], out: str = "features") -> Column:
    """The features of a row packed, in order, into one ``array<double>``."""
    return F.array(*[F.col(c).cast("double") for c in features]).alias(out)


def correlation_values(df: DataFrame, features: list[str]) -> list[list[float | None]]:
    """The d x d Pearson matrix of ``features`` (NULL where a feature is constant).

    Spark ML computes it from the mean-centred Gramian in two aggregation
    passes (numerically safe for large ids); only the d x d result reaches
    the driver. Features are first brought to unit deviation, so that the size
    of their steps doesn't matter, and are constant only when their smallest
    and largest values are equal. Values are clamped to [-1, 1] against
    rounding noise.
    """
    stats = df.agg(*[f(F.col(c).cast("double")).alias(f"{name}{i}") for i, c in enumerate(features)
                     for name, f in (("mean", F.mean), ("deviation", F.stddev_pop), ("low", F.min), ("high", F.max))]).first()
    constant = [stats[f"low{i}"] == stats[f"high{i}"] for i in range(len(features))]
    df = df.select(*[((F.col(c).cast("double") - F.lit(stats[f"mean{i}"])) / F.lit(stats[f"deviation{i}"] or 1.0)).alias(c)
                     for i, c in enumerate(features)])
    vec = df.select(array_to_vector(F.array(*[F.col(c).cast("double") for c in features])).alias("v"))
    matrix = Correlation.corr(vec, "v", "pearson").first()[0].toArray()
    return [[None if constant[i] or constant[j] or math.isnan(x) else max(-1.0, min(1.0, float(x)))
             for j, x in enumerate(row)] for i, row in enumerate(matrix)]


def correlations(df: DataFrame, features: list[str]) -> DataFrame:
    """Pearson correlation of every unordered pair (``feature_a`` before ``feature_b``)."""
    m = correlation_values(df, features)
    rows = [(a, b, m[i][j]) for i, a in enumerate(features) for j, b in enumerate(features) if i < j]
    return df.sparkSession.createDataFrame(rows, "feature_a string, feature_b string, corr double")


def correlation_matrix(df: DataFrame, features: list[str]) -> DataFrame:
    """The full d x d matrix as a long table of ordered pairs, diagonal included.

    The diagonal is 1.0 for a feature that varies and NULL for a constant one.
    """
    m = correlation_values(df, features)
    rows = [(a, b, m[i][j]) for i, a in enumerate(features) for j, b in enumerate(features)]
    return df.sparkSession.createDataFrame(rows, "feature_a string, feature_b string, corr double")


def correlated_pairs(corr: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Pairs with ``abs(corr) >= threshold``; NULL never qualifies."""
    return corr.where(F.abs(F.col("corr")) >= F.lit(threshold))


def prune_correlated(corr_rows: list[tuple[str, str, float | None]], features: list[str],
                     threshold: float = 0.7, policy: str = "keep_first") -> dict[str, bool]:
    """Which features survive correlation pruning (computed on the d*(d-1)/2 pair results).

    ``keep_first``: walk features in order, keep one unless it correlates with
    a feature already kept. ``pairwise``: for each correlated pair in order,
    remove the first feature if present, else the second.
    """
    strong = {(a, b) for a, b, r in corr_rows if r is not None and abs(r) >= threshold}
    strong |= {(b, a) for a, b in strong}
    if policy == "keep_first":
        kept: list[str] = []
        for f in features:
            if not any((f, k) in strong for k in kept):
                kept.append(f)
        return {f: f in kept for f in features}
    if policy == "pairwise":
        pos = {f: i for i, f in enumerate(features)}
        present = {f: True for f in features}
        ordered = sorted(((a, b) for a, b in strong if pos[a] < pos[b]),
                         key=lambda p: (pos[p[0]], pos[p[1]]))
        for a, b in ordered:
            if present[a]:
                present[a] = False
            elif present[b]:
                present[b] = False
        return present
    raise ValueError(f"unknown pruning policy {policy!r}")


def kept_table(df_session, kept: dict[str, bool], features: list[str]) -> DataFrame:
    return df_session.createDataFrame(
        [(f, i + 1, bool(kept[f])) for i, f in enumerate(features)],
        "feature string, position int, kept boolean")


def fit_standard(df: DataFrame, features: list[str]) -> list[tuple[float | None, float | None]]:
    """(mean, sample stddev) of every feature, one pass."""
    row = df.agg(*[F.mean(c).alias(f"m{i}") for i, c in enumerate(features)],
                 *[F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(features)]).first()
    return [(row[f"m{i}"], row[f"s{i}"]) for i in range(len(features))]


def standard_scaled(features: list[str], stats: list[tuple[float | None, float | None]],
                    out: str = "scaled") -> Column:
    """``(x - mean) / stddev`` per feature as an array; a zero (or undefined) stddev gives 0.0."""
    parts = []
    for c, (mean, std) in zip(features, stats):
        if std is None or std == 0.0 or mean is None:
            parts.append(F.lit(0.0))
        else:
            parts.append((F.col(c) - F.lit(mean)) / F.lit(std))
    return F.array(*parts).alias(out)


def fit_minmax(df: DataFrame, features: list[str]) -> list[tuple[float | None, float | None]]:
    """(min, max) of every feature, one pass."""
    row = df.agg(*[F.min(c).alias(f"a{i}") for i, c in enumerate(features)],
                 *[F.max(c).alias(f"b{i}") for i, c in enumerate(features)]).first()
    return [(row[f"a{i}"], row[f"b{i}"]) for i in range(len(features))]


def minmax_scaled(features: list[str], stats: list[tuple[float | None, float | None]],
                  out: str = "scaled") -> Column:
    """``(x - min) / (max - min)`` per feature as an array; a constant feature gives 0.5."""
    parts = []
    for c, (lo, hi) in zip(features, stats):
        if lo is None or hi is None or hi == lo:
            parts.append(F.lit(0.5))
        else:
            parts.append((F.col(c) - F.lit(lo)) / F.lit(hi - lo))
    return F.array(*parts).alias(out)


HASH_BITS = 60
STEP_BITS = 12


def key_hash(key: str, seed: int, salt: str) -> Column:
    """A pseudo-random whole number below ``2 ** HASH_BITS`` that depends only on key, seed and salt."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(salt), F.lit(seed), F.col(key)), 64 - HASH_BITS)


def _wanted_ranks(sizes: dict, shares: tuple[float, ...]) -> dict:
    """For each label, how many of its keys lie below each cut: ``shares`` of all keys, every part with every label if it can be."""
    ranks, before, parts = {}, 0, len(shares) + 1
    for label, size in sizes.items():
        found = []
        for i, share in enumerate(shares):
            rank = round(share * (before + size)) - round(share * before)
            if size >= parts:
                rank = min(max(rank, i + 1, found[-1] + 1 if found else 1), size - (parts - 1 - i))
            found.append(rank)
        ranks[label], before = found, before + size
    return ranks


def stratified_cuts(df: DataFrame, key: str, shares: tuple[float, ...], seed: int, salt: str,
                    label: str = "label") -> dict:
    """Hash values that cut the distinct keys of every label at exactly the ranks that ``shares`` (rising) ask for.

    Keys of a label are put in order of their hash. A histogram over the first
    bits of all hashes tells in which bin a rank lies; the next one looks only
    into those bins, until a cut falls between two keys. Only histograms reach
    the driver, whatever the number of keys. ``label`` must have few values; of
    a key with several the smallest counts.
    """
    keys = df.groupBy(key_hash(key, seed, salt).alias("hash")).agg(F.min(label).alias("label"))
    shift, cuts, open_ = HASH_BITS, {}, None
    while open_ is None or open_:
        shift -= STEP_BITS
        rows = keys
        if open_ is not None:
            rows = keys.filter(F.shiftright("hash", shift + STEP_BITS).isin(*{prefix for prefix, _ in open_.values()}))
        bins: dict = {}
        for r in rows.groupBy("label", F.shiftright("hash", shift).alias("bin")).count().collect():
            bins.setdefault(r["label"], {})[r["bin"]] = r["count"]
        if open_ is None:
            sizes = {name: sum(bins[name].values()) for name in sorted(bins, key=lambda v: (v is not None, v))}
            open_ = {(name, i): (0, rank) for name, found in _wanted_ranks(sizes, shares).items() for i, rank in enumerate(found)}
        left = {}
        for place, (prefix, rank) in open_.items():
            low = prefix << STEP_BITS
            for bin_, count in sorted(bins[place[0]].items()):
                if bin_ < low:
                    continue
                if rank == 0 or shift == 0 and rank < count:
                    cuts[place] = bin_ << shift
                    break
                if rank < count:
                    left[place] = (bin_, rank)
                    break
                rank -= count
            else:
                cuts[place] = (prefix + 1) << (shift + STEP_BITS)
        open_ = left
    return {name: [cuts[name, i] for i in range(len(shares))] for name in dict.fromkeys(name for name, _ in cuts)}


def part_column(key: str, cuts: dict, seed: int, salt: str, label: str = "label") -> Column:
    """Which part (0, 1, ...) of its label's keys, as cut by ``stratified_cuts``, a row belongs to."""
    hashed, part = key_hash(key, seed, salt), F.lit(0)
    for name, found in cuts.items():
        place = sum((hashed >= cut).cast("int") for cut in found)
        part = F.when(F.col(label).eqNullSafe(F.lit(name)), place).otherwise(part)
    return part


def split_column(df: DataFrame, key: str, test_fraction: float = 0.2, seed: int = 1701, label: str = "label") -> Column:
    """'test' for ``test_fraction`` of the keys of ``df``, exact to one key, 'train' for the rest.

    Both sides hold every label that has two keys or more. Rows of one key go
    to one side, on every run and however the table is partitioned.
    """
    cuts = stratified_cuts(df, key, (test_fraction,), seed, "split", label)
    return F.when(part_column(key, cuts, seed, "split", label) == 0, "test").otherwise("train")


def fold_column(df: DataFrame, key: str, folds: int = 3, seed: int = 1701, label: str = "label") -> Column:
    """Cross-validation fold 0..folds-1 of each key of ``df``, independent of the train/test split.

    Folds are equally large to one key and hold every label that has at least one key for each.
    """
    cuts = stratified_cuts(df, key, tuple((i + 1) / folds for i in range(folds - 1)), seed, "fold", label)
    return part_column(key, cuts, seed, "fold", label)
