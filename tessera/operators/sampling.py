"""Repeatable uniform and stratified samples, sized to an error target.

Strata are the distinct value combinations of a query column set (a NULL is a
value of its own). Stratum ``h`` has ``N_h`` rows and population deviation
``σ_h`` of the measure. For a requested size ``n`` the Neyman allocation is

    n_h = min(N_h, max(2, ceil(n · N_h σ_h / Σ N_h σ_h)))

(the quotient rounded to 6 decimals before ``ceil``; ``N_h`` replaces
``N_h σ_h`` when every ``σ_h`` is 0; a request of at least ``N`` rows keeps
everything). Each kept row carries the weight ``N_h / n_h``, so weighted sums
are unbiased totals.

Draws are repeatable: a row's rank is a seeded hash of its content, never its
position, so the same seed picks the same rows on any partitioning. Strata are
never collected to the driver, and a large stratum is pre-filtered by a hash
cut-off so that only about ``n_h`` of its rows reach the per-stratum ranking.
"""

from __future__ import annotations

import math
import statistics
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.exprs import hash_uniform, stored_width
from tessera.sources.storage import cut_lineage, written

STRATUM = "_stratum"
STRATUM_ROWS = "_stratum_rows"
SAMPLE_ROWS = "_sample_rows"
WEIGHT = "_weight"
ROW_ID = "_row"
SEED = "_seed"
HELD_BY = "_seeds"

# Smallest number of rows kept from a stratum that has them, so that every
# sampled stratum has a variance estimate.
MIN_STRATUM_ROWS = 2


def z_value(confidence: float) -> float:
    """Two-sided normal quantile: 1.959964 for 0.95."""
    return statistics.NormalDist().inv_cdf((1.0 + confidence) / 2.0)


def _data_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in (STRATUM, STRATUM_ROWS, SAMPLE_ROWS, WEIGHT, ROW_ID)]


# ---------------------------------------------------------------------------
# Uniform


def uniform_sample(df: DataFrame, fraction: float, seed: int = 100, independent_repeats: bool = True) -> DataFrame:
    """Keep each stored row independently with probability ``fraction``.

    Exact repeats of a row are distinct draws: copy ``j`` of a row is kept when the
    seeded hash of (row, j) falls below ``fraction``. The result depends only on
    the seed and the data. Repeats are found by row hash, eight bytes a row; only
    they are grouped and numbered, and all other rows are filtered in place.
    ``independent_repeats=False`` filters each row on the hash of its content
    alone, which keeps or drops all copies of a repeated row together.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    cols = df.columns
    if not independent_repeats:
        return df.where(hash_uniform(seed, *cols) < F.lit(float(fraction)))
    limit = F.lit(float(fraction))
    hashed = df.withColumn("_hash", F.xxhash64(*cols))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select("_hash")
    once = hashed.where(hash_uniform(seed, *cols, F.lit(1)) < limit).join(repeated, "_hash", "left_anti")
    counted = hashed.join(repeated, "_hash", "left_semi").groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    copies = counted.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy"))
    kept = copies.where(hash_uniform(seed, *cols, "_copy") < limit)
    return once.select(*cols).unionByName(kept.select(*cols))


# ---------------------------------------------------------------------------
# Strata statistics and allocation


def strata_stats(df: DataFrame, strata: Sequence[str], measure: str) -> DataFrame:
    """Per stratum: ``rows``, ``mean``, ``stddev_pop`` and ``var_samp`` of ``measure`` (as double)."""
    m = F.col(measure).cast("double")
    return df.groupBy(*strata).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(m).alias("mean"),
        F.coalesce(F.stddev_pop(m), F.lit(0.0)).alias("stddev_pop"),
        F.var_samp(m).alias("var_samp"),
    )


def strata_stats_for_sets(df: DataFrame, column_sets: Sequence[Sequence[str]], measure: str) -> list[DataFrame]:
    """:func:`strata_stats` for several column sets from one scan, as grouping sets of one aggregation.

    Each row is expanded once per set and partially aggregated before the
    shuffle; the result is split back per set by its grouping id.
    """
    sets = [list(c) for c in column_sets]
    all_cols: list[str] = []
    for cols in sets:
        all_cols.extend(c for c in cols if c not in all_cols)
    m = F.col(measure).cast("double")
    combined = df.groupingSets(sets, *all_cols).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("rows"),
        F.avg(m).alias("mean"),
        F.coalesce(F.stddev_pop(m), F.lit(0.0)).alias("stddev_pop"),
        F.var_samp(m).alias("var_samp"),
    )
    combined = cut_lineage(combined)
    n = len(all_cols)
    out = []
    for cols in sets:
        gid = sum(1 << (n - 1 - i) for i, c in enumerate(all_cols) if c not in cols)
        out.append(
            combined.where(F.col("_gid") == gid).select(*cols, "rows", "mean", "stddev_pop", "var_samp")
        )
    return out


def allocation_rows(n: Column, n_rows: Column, sigma: Column, total_weight: Column, total_rows: Column, all_zero: Column) -> Column:
    """The Neyman allocation ``n_h`` of one stratum as a column expression."""
    share = F.when(all_zero, n_rows).otherwise(n_rows * sigma)
    denom = F.when(all_zero, total_rows).otherwise(total_weight)
    raw = F.ceil(F.round(n * share / denom, 6))
    floor_two = F.greatest(F.lit(MIN_STRATUM_ROWS).cast("bigint"), raw.cast("bigint"))
    return F.when(n >= total_rows, n_rows).otherwise(F.least(n_rows, floor_two)).cast("bigint")


def stratum_totals(stats: DataFrame) -> dict:
    """One row of totals over per-stratum statistics: strata, rows, Σ N_h σ_h, max σ_h, Σ N_h mean_h."""
    row = stats.agg(
        F.count(F.lit(1)).alias("strata"),
        F.sum("rows").alias("rows"),
        F.sum(F.col("rows") * F.col("stddev_pop")).alias("weight"),
        F.max("stddev_pop").alias("max_sigma"),
        F.sum(F.col("rows") * F.col("mean")).alias("total"),
    ).collect()[0]
    return row.asDict()


def _allocation_from_totals(totals: dict, n: Column) -> Column:
    return allocation_rows(
        n,
        F.col("rows"),
        F.col("stddev_pop"),
        F.lit(float(totals["weight"] or 0.0)),
        F.lit(int(totals["rows"] or 0)),
        F.lit(bool((totals["max_sigma"] or 0.0) == 0.0)),
    )


def allocate(stats: DataFrame, n: int) -> DataFrame:
    """Add ``sample_rows`` (n_h) and ``weight`` (N_h / n_h) to per-stratum statistics.

    ``stats`` needs ``rows`` (N_h), ``stddev_pop`` (σ_h) and ``mean``. The
    totals are one aggregate row brought to the driver; the allocation itself
    stays a column expression over the statistics.
    """
    totals = stratum_totals(stats)
    out = stats.withColumn("sample_rows", _allocation_from_totals(totals, F.lit(float(n))))
    return out.withColumn("weight", F.col("rows").cast("double") / F.col("sample_rows"))


# ---------------------------------------------------------------------------
# Stratified sample


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    measure: str,
    n: int,
    seed: int = 100,
    allocation: DataFrame | None = None,
) -> DataFrame:
    """Exactly ``n_h`` rows of every stratum, drawn without replacement.

    Returns the input columns plus ``_stratum`` (the stratum values as a
    struct), ``_stratum_rows`` (N_h), ``_sample_rows`` (n_h) and ``_weight``.
    ``allocation`` may pass a precomputed :func:`allocate` result.
    """
    return stratified_draws(df, strata, measure, n, [seed], allocation).drop(SEED)


def _same_values(left: DataFrame, right: DataFrame, columns: dict[str, str]) -> Column:
    """Equality of column pairs, NULL matching NULL."""
    cond = F.lit(True)
    for a, b in columns.items():
        cond = cond & left[a].eqNullSafe(right[b])
    return cond


def stratified_draws(
    df: DataFrame,
    strata: Sequence[str],
    measure: str,
    n: int,
    seeds: Sequence[int],
    allocation: DataFrame | None = None,
) -> DataFrame:
    """One :func:`stratified_sample` per seed, told apart by ``_seed``, all from one scan after the statistics."""
    drawn = drawn_rows(df, strata, measure, n, seeds, allocation)
    return drawn.select("*", F.explode(HELD_BY).alias(SEED)).drop(HELD_BY)


def drawn_rows(
    df: DataFrame,
    strata: Sequence[str],
    measure: str,
    n: int,
    seeds: Sequence[int],
    allocation: DataFrame | None = None,
) -> DataFrame:
    """:func:`stratified_draws` with every drawn row once, however many samples hold it; ``_seeds`` lists them.

    The rows that may be drawn are written to the shared folder. Strata that are kept
    whole are not ranked. Only if another stratum got too few rows, as with many repeats
    of one row, is the table read again.
    """
    strata, seeds = list(strata), [int(s) for s in seeds]
    cols = _data_columns(df)
    alloc = allocation if allocation is not None else allocate(cut_lineage(strata_stats(df, strata, measure)), n)
    stratum_keys = {s: f"_k_{s}" for s in strata}
    alloc = alloc.select(
        *[F.col(s).alias(k) for s, k in stratum_keys.items()],
        F.col("rows").alias(STRATUM_ROWS),
        F.col("sample_rows").alias(SAMPLE_ROWS),
    )
    # A cut-off on the hash passes about n_h + 6 sqrt(n_h) + 10 rows, so the
    # ranking never sees a whole large stratum.
    n_h = F.col(SAMPLE_ROWS).cast("double")
    cutoff = F.least(F.lit(1.0), (n_h + F.lit(6.0) * F.sqrt(n_h) + F.lit(10.0)) / F.col(STRATUM_ROWS))
    below = [hash_uniform(s, *cols) < cutoff for s in seeds]
    whole = F.col(SAMPLE_ROWS) >= F.col(STRATUM_ROWS)
    near = reduce(Column.__or__, below, whole)
    placed = df.select(*cols).join(alloc, _same_values(df, alloc, stratum_keys)).drop(*stratum_keys.values())
    candidates = written(placed.where(near), "draws")
    ranked = candidates.where(~whole)
    got = ranked.groupBy(*strata).agg(
        F.array_min(F.array(*[F.count_if(b) for b in below])).alias("_got"), F.first(SAMPLE_ROWS).alias("_need")
    )
    enough = got.where(F.col("_got") >= F.col("_need"))
    wanted = alloc.where((F.col(SAMPLE_ROWS) > 0) & ~whole).select(*stratum_keys.values())
    short = wanted.join(enough, _same_values(enough, wanted, stratum_keys), "left_anti")
    if not short.isEmpty():
        others = placed.where(~near)
        ranked = ranked.unionByName(others.join(short, _same_values(others, short, stratum_keys), "left_semi"))
    held = []
    for s in seeds:
        order = Window.partitionBy(*strata).orderBy(hash_uniform(s, *cols), hash_uniform(s + 1, *cols))
        held.append(F.when(F.row_number().over(order) <= F.col(SAMPLE_ROWS), F.lit(s)))
    ranked = ranked.withColumn(HELD_BY, F.array_compact(F.array(*held))).where(F.size(HELD_BY) > 0)
    kept = candidates.where(whole).withColumn(HELD_BY, F.array(*map(F.lit, seeds))).unionByName(ranked)
    return kept.select(
        *cols,
        F.struct(*[F.col(s) for s in strata]).alias(STRATUM),
        STRATUM_ROWS,
        SAMPLE_ROWS,
        (F.col(STRATUM_ROWS).cast("double") / F.col(SAMPLE_ROWS)).alias(WEIGHT),
        HELD_BY,
    )


# ---------------------------------------------------------------------------
# Estimates and predicted errors


def estimate_mean(sample: DataFrame, measure: str, confidence: float = 0.95) -> DataFrame:
    """Stratified mean of ``measure`` with standard and relative error, from a stratified sample.

    One row: ``strata, sample_rows, estimate, std_error, rel_error``.
    """
    z = z_value(confidence)
    y = F.col(measure).cast("double")
    per = sample.groupBy(STRATUM).agg(
        F.first(STRATUM_ROWS).alias("stratum_n"),
        F.count(F.lit(1)).alias("sampled_n"),
        F.avg(y).alias("ybar"),
        F.coalesce(F.var_samp(y), F.lit(0.0)).alias("s2"),
    )
    big_n, small_n = F.col("stratum_n"), F.col("sampled_n")
    total = per.agg(
        F.count(F.lit(1)).alias("strata"),
        F.sum(small_n).alias("sample_rows"),
        F.sum(big_n * F.col("ybar")).alias("_num"),
        F.sum(big_n).alias("_total_rows"),
        F.sum(big_n * big_n * (F.lit(1.0) - small_n / big_n) * F.col("s2") / small_n).alias("_var"),
    )
    est = F.col("_num") / F.col("_total_rows")
    se = F.sqrt(F.col("_var")) / F.col("_total_rows")
    return total.select(
        F.col("strata").cast("bigint"),
        F.col("sample_rows").cast("bigint"),
        est.alias("estimate"),
        se.alias("std_error"),
        F.try_divide(F.lit(z) * se, F.abs(est)).alias("rel_error"),
    )


def _predicted(stats_k: DataFrame, z: float) -> DataFrame:
    """Per candidate ``k``: Σ n_h and the predicted relative error of the mean."""
    s2 = F.when(F.col("rows") > 1, F.col("stddev_pop") ** 2 * F.col("rows") / (F.col("rows") - 1)).otherwise(F.lit(0.0))
    term = F.col("rows") * F.col("rows") * (F.lit(1.0) - F.col("_n_h") / F.col("rows")) * s2 / F.col("_n_h")
    agg = stats_k.groupBy("_k", "_requested").agg(
        F.sum("_n_h").alias("sample_rows"),
        F.sum(term).alias("_var"),
        F.sum(F.col("rows") * F.col("mean")).alias("_sum"),
        F.sum("rows").alias("_total_rows"),
    )
    mean = F.col("_sum") / F.col("_total_rows")
    se = F.sqrt(F.greatest(F.col("_var"), F.lit(0.0))) / F.col("_total_rows")
    err = F.when(mean == 0, F.lit(float("inf"))).otherwise(F.lit(z) * se / F.abs(mean))
    return agg.select("_k", "_requested", "sample_rows", err.alias("predicted_error"))


def size_for_error(
    stats: DataFrame,
    target: float,
    confidence: float = 0.95,
    start: int = 200,
    growth: int = 4,
) -> DataFrame:
    """Smallest candidate size ``max(H, start)·growth^k`` whose predicted relative error meets ``target``.

    ``stats`` is a :func:`strata_stats` result (``rows``, ``mean``,
    ``stddev_pop``). The predicted error of the mean uses
    ``s_h² = σ_h²·N_h/(N_h−1)``. Candidates stop at the first one of at least
    ``N`` rows, which keeps every row (error 0); a zero mean never meets a
    relative target. All candidates are evaluated in one aggregation over the
    statistics; at most ``log_growth(N) + 1`` summary rows reach the driver.
    One row: ``strata, requested_rows, sample_rows, predicted_error, tries``.
    """
    z = z_value(confidence)
    totals = stratum_totals(stats)
    h, n_total = int(totals["strata"]), int(totals["rows"] or 0)
    sizes = [max(h, start)]
    while sizes[-1] < n_total:
        sizes.append(sizes[-1] * growth)
    # Each stratum row is repeated once per candidate size.
    candidates = F.array(
        *[F.struct(F.lit(k).alias("_k"), F.lit(int(v)).cast("bigint").alias("_requested")) for k, v in enumerate(sizes)]
    )
    stats_k = (
        stats.withColumn("_cand", F.explode(candidates))
        .select("*", "_cand._k", "_cand._requested")
        .drop("_cand")
        .withColumn("_n_h", _allocation_from_totals(totals, F.col("_requested").cast("double")))
    )
    schema = "strata bigint, requested_rows bigint, sample_rows bigint, predicted_error double, tries int"
    if h == 0:
        # No rows: the first candidate already keeps everything there is.
        return stats.sparkSession.createDataFrame([(0, sizes[0], 0, 0.0, 1)], schema)
    predicted = sorted(_predicted(stats_k, z).collect(), key=lambda r: r["_k"])
    chosen = next((r for r in predicted if r["predicted_error"] <= target), predicted[-1])
    return stats.sparkSession.createDataFrame(
        [(h, int(chosen["_requested"]), int(chosen["sample_rows"]), float(chosen["predicted_error"]), int(chosen["_k"]) + 1)],
        schema,
    )


def budget_rows(df: DataFrame, budget_bytes: int) -> DataFrame:
    """Turn a storage budget in bytes into a number of rows of ``df``'s average stored width."""
    avg = df.agg(F.avg(stored_width(df).cast("double")).alias("avg_row_bytes"))
    return avg.select(
        "avg_row_bytes",
        F.lit(int(budget_bytes)).cast("bigint").alias("budget_bytes"),
        F.floor(F.lit(float(budget_bytes)) / F.col("avg_row_bytes")).cast("bigint").alias("row_budget"),
    )


def plan_samples(
    df: DataFrame,
    column_sets: Sequence[tuple[int, Sequence[str]]],
    measure: str,
    budget_bytes: int,
    target: float,
    confidence: float = 0.95,
) -> DataFrame:
    """Decide one sample per query column set, in priority order, from a shared row budget.

    For each ``(query, columns)``: the smallest candidate meeting ``target``
    (as :func:`size_for_error`); it is usable when its rows fit what is left of
    the budget, which then shrinks by that amount. Only one summary row per
    column set reaches the driver. Returns ``query, qcs, strata,
    requested_rows, sample_rows, predicted_error, usable``.
    """
    spark = df.sparkSession
    remaining = budget_rows(df, budget_bytes).collect()[0]["row_budget"] or 0
    rows = []
    all_stats = strata_stats_for_sets(df, [cols for _, cols in column_sets], measure)
    for (query, cols), stats in zip(column_sets, all_stats):
        best = size_for_error(stats, target, confidence).collect()[0]
        fits = best["sample_rows"] <= remaining and best["predicted_error"] <= target
        if fits:
            remaining -= best["sample_rows"]
        rows.append(
            (
                int(query),
                ",".join(cols),
                int(best["strata"]),
                int(best["requested_rows"]),
                int(best["sample_rows"]) if fits else 0,
                float(best["predicted_error"]) if not math.isinf(best["predicted_error"]) else float("inf"),
                bool(fits),
            )
        )
    return spark.createDataFrame(
        rows,
        "query int, qcs string, strata bigint, requested_rows bigint, sample_rows bigint, "
        "predicted_error double, usable boolean",
    )
