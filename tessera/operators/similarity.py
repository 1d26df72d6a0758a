"""Edit-distance similarity self-join.

Finds every pair of distinct values whose Levenshtein distance (unit costs, no
transposition, counted in Unicode code points, exactly as stored) is at most
``threshold``. The result is exact and does not depend on partitioning,
seeds or anchor choice.

Comparing all pairs is quadratic, so candidates are values that meet on
signatures that every matching pair is guaranteed to share, and only
candidates are verified with Spark's bounded ``levenshtein``. A value has up to
hundreds of signatures, so values meet after a shuffle by signature: a broadcast would
bring all signatures to the driver, however small the table of values looks.

``deletions`` (short strings)
    Every string obtained by deleting up to ``t`` characters. Two strings
    within distance ``t`` always share one (Bocek et al., "Fast Similarity
    Search in Large Dictionaries", 2007). The number of signatures grows like
    ``length^t``, so this is used only up to a length cut-off.
``segments`` (long strings)
    Cut each indexed string into pieces. ``t`` edits damage at most ``t`` of them,
    so of any ``t + 1`` pieces a string within distance ``t`` contains one
    unchanged, shifted by at most ``t`` places (after Li et al., "Pass-Join",
    PVLDB 2011). Only the ``t + 1`` pieces that occur in the fewest strings are
    indexed: a start or phrase that many strings share makes no candidates. Each
    probe string yields a bounded number of probes, whatever its length.

The default ``auto`` strategy uses deletions for pairs of strings up to the
cut-off and segments for every pair involving a longer string, so both the
signature count and the probe count per value stay bounded. ``anchor``
(assign values to their nearest sampled anchor and compare within anchors) and
``cartesian`` (compare every pair) are kept for comparison and testing; both
give the same pairs but are quadratic in the worst case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRATEGIES = ("auto", "deletions", "segments", "anchor", "cartesian")

# Longest string handled by deletion signatures, per threshold: t + 1 signatures
# per string at t = 1, about length^2 / 2 at t = 2. Below the cut-off a
# signature can only be shared by strings one or two insertions away from it,
# so candidate groups stay small however much data there is; above it,
# Pass-Join pieces are long enough to be selective.
_DELETION_CUTOFF = {0: 1 << 30, 1: 64, 2: 24}


def deletion_cutoff(threshold: int) -> int:
    return _DELETION_CUTOFF.get(threshold, threshold)


def distinct_values(df: DataFrame, column: str, alias: str = "value") -> DataFrame:
    """Distinct non-NULL values of ``column`` (map-side combined before the shuffle)."""
    return df.select(F.col(column).alias(alias)).where(F.col(alias).isNotNull()).distinct()


# ---------------------------------------------------------------------------
# Signatures


def _deletion_variants_sql(value: str, k: int) -> str:
    """SQL for the array of strings obtained by deleting up to ``k`` characters of ``value``."""
    expr = f"array({value})"
    for level in range(k):
        v, i = f"v{level}", f"i{level}"
        one_deletion = (
            f"CASE WHEN char_length({v}) = 0 THEN array() ELSE "
            f"transform(sequence(1, char_length({v})), {i} -> concat(substr({v}, 1, {i} - 1), substr({v}, {i} + 1))) END"
        )
        expr = f"array_distinct(concat({expr}, flatten(transform({expr}, {v} -> {one_deletion}))))"
    return expr


def _delete_at(value: Column, positions: list[Column]) -> Column:
    """``value`` without the characters at the given increasing 1-based positions."""
    parts, start = [], F.lit(1)
    for p in positions:
        parts.append(F.substr(value, start, p - start))
        start = p + F.lit(1)
    parts.append(F.substr(value, start, F.char_length(value) - start + F.lit(1)))
    return F.concat(*parts)


def deletion_signatures(values: DataFrame, threshold: int, max_length: int | None = None) -> DataFrame:
    """``(signature, value)`` rows: each value with every deletion of up to ``threshold`` characters.

    Up to two deletions the variants come from exploding deleted positions
    per value (one row per set of deleted positions) and plain string
    expressions, skipping deletions that would repeat a variant within a run
    of equal letters; larger
    thresholds (used only for strings of at most ``threshold`` characters)
    build the variants as arrays.
    """
    v = values
    if max_length is not None:
        v = v.where(F.char_length("value") <= max_length)
    if threshold > 2:
        variants = F.expr(_deletion_variants_sql("value", threshold))
        return v.select(F.explode(variants).alias("signature"), "value")
    val, n = F.col("value"), F.char_length("value")

    def first_of_run(p: Column) -> Column:
        # Deleting any letter of a run of equal letters gives the same string,
        # so only the first letter of a run (or one right after a deleted
        # position) is deleted: a run of one letter cannot flood a join key.
        return (p == 1) | (F.substr(val, p, F.lit(1)) != F.substr(val, p - F.lit(1), F.lit(1)))

    if threshold == 1:
        rows = v.select("value", F.explode(F.sequence(F.lit(0), n)).alias("_i"))
        rows = rows.where((F.col("_i") == 0) | first_of_run(F.col("_i")))
        sig = F.when(F.col("_i") == 0, val).otherwise(_delete_at(val, [F.col("_i")]))
        return rows.select(sig.alias("signature"), "value")
    # Pairs 0 <= i <= j <= n: (0, 0) deletes nothing, (0, j) deletes position
    # j and 1 <= i < j deletes both; (i, i) for i >= 1 is dropped.
    rows = v.select("value", F.explode(F.sequence(F.lit(0), n)).alias("_i"))
    rows = rows.select("value", "_i", F.explode(F.sequence(F.col("_i"), F.char_length("value"))).alias("_j"))
    i, j = F.col("_i"), F.col("_j")
    none_or_one = (i == 0) & ((j == 0) | first_of_run(j))
    two = (i >= 1) & (i < j) & first_of_run(i) & ((j == i + 1) | first_of_run(j))
    rows = rows.where(none_or_one | two)
    sig = F.when(j == 0, val).when(i == 0, _delete_at(val, [j])).otherwise(_delete_at(val, [i, j]))
    return rows.select(sig.alias("signature"), "value")


def _piece_count(length: Column, threshold: int) -> Column:
    """Pieces of about four characters, at least ``threshold + 1`` and at most five times as many."""
    return F.greatest(F.lit(threshold + 1), F.least(F.floor(length / 4), F.lit(5 * (threshold + 1)))).cast("int")


def _segment_start_len(length: Column, i: Column, pieces: Column) -> tuple[Column, Column]:
    """1-based start and length of piece ``i`` (0-based) when ``length`` chars are cut into ``pieces`` nearly equal parts.

    The first ``pieces - length % pieces`` pieces are one character shorter.
    """
    q = F.floor(length / pieces).cast("int")
    r = (length % pieces).cast("int")
    short_count = pieces - r
    extra_before = F.greatest(F.lit(0), i - short_count)
    start = F.lit(1) + i * q + extra_before
    seg_len = q + F.when(i >= short_count, F.lit(1)).otherwise(F.lit(0))
    return start, seg_len


def segment_index(values: DataFrame, threshold: int, min_length: int) -> DataFrame:
    """``(length, piece, text, value)`` for all pieces of the values longer than ``min_length``."""
    v = values.where(F.char_length("value") > F.lit(max(min_length, threshold)))
    v = v.select("value", F.char_length("value").alias("length"))
    pieces = _piece_count(F.col("length"), threshold)
    v = v.select("*", F.explode(F.sequence(F.lit(0), pieces - 1)).alias("piece"))
    start, seg_len = _segment_start_len(F.col("length"), F.col("piece"), pieces)
    return v.select("length", "piece", F.substr(F.col("value"), start, seg_len).alias("text"), "value")


def segment_probes(values: DataFrame, threshold: int, min_length: int) -> DataFrame:
    """``(length, piece, text, probe)``: substrings of each value where a piece of an indexed string could sit.

    For each indexed length ``l`` within ``threshold`` of the probe's own length
    (and above ``min_length``), each piece, and each shift in ``[-t, t]``. A text
    found at several shifts is one probe.
    """
    t = threshold
    lo_len = max(min_length, threshold) + 1
    m = F.char_length("value")
    v = values.select("value", m.alias("m")).where(F.col("m") + F.lit(t) >= F.lit(lo_len))
    v = v.select(
        "value",
        "m",
        F.explode(F.sequence(F.greatest(F.col("m") - F.lit(t), F.lit(lo_len)), F.col("m") + F.lit(t))).alias("length"),
    )
    pieces = _piece_count(F.col("length"), t)
    v = v.select("*", F.explode(F.sequence(F.lit(0), pieces - 1)).alias("piece"))
    start, seg_len = _segment_start_len(F.col("length"), F.col("piece"), pieces)
    first, last = F.greatest(start - t, F.lit(1)), F.least(start + t, F.col("m") - seg_len + 1)
    places = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
    texts = F.array_distinct(F.transform(places, lambda at: F.substr(F.col("value"), at, seg_len)))
    return v.select("length", "piece", F.explode(texts).alias("text"), F.col("value").alias("probe"))


# ---------------------------------------------------------------------------
# Candidate generation


def _ordered(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("left"), F.greatest(a, b).alias("right")]


def _deletion_candidates(values: DataFrame, threshold: int, max_length: int | None) -> DataFrame:
    # Eight bytes a signature; pairs that only share a hash fail the check of their distance.
    sig = deletion_signatures(values, threshold, max_length).select(F.xxhash64("signature").alias("signature"), F.col("value").alias("left"))
    # Each value is paired with those that follow it under the same signature. A join of the signatures
    # with themselves would read and sort all of them twice.
    following = Window.partitionBy("signature").orderBy("left").rowsBetween(1, Window.unboundedFollowing)
    met = sig.select("left", F.collect_list("left").over(following).alias("later")).where(F.size("later") > 0)
    # explode_outer keeps "right" nullable as "left" is: Spark can't unite a checkpoint of pairs with itself otherwise.
    return met.select("left", F.explode_outer("later").alias("right")).where(F.col("left") < F.col("right"))


def _segment_candidates(values: DataFrame, threshold: int, min_length: int) -> DataFrame:
    piece = ["length", "piece", "text"]
    probes = segment_probes(values, threshold, min_length)
    met = probes.groupBy(*piece).agg(F.count(F.lit(1)).alias("met"))
    index = segment_index(values, threshold, min_length).join(met.hint("merge"), piece)
    rarest = Window.partitionBy("value").orderBy("met", "piece")
    index = index.withColumn("place", F.row_number().over(rarest)).where(F.col("place") <= threshold + 1)
    joined = index.join(probes.hint("merge"), piece).where(F.col("value") != F.col("probe"))
    return joined.select(*_ordered(F.col("value"), F.col("probe")))


def _cartesian_candidates(values: DataFrame) -> DataFrame:
    a = values.select(F.col("value").alias("left"))
    b = values.select(F.col("value").alias("right"))
    return a.crossJoin(b).where(F.col("left") < F.col("right"))


def _anchor_candidates(values: DataFrame, threshold: int, anchors: int, seed: int) -> DataFrame:
    assigned = assign_anchors(values, "value", anchors, threshold, seed)
    home = assigned.where(F.col("role") == "home").select(F.col("anchor"), F.col("name").alias("h"))
    anyrole = assigned.select(F.col("anchor"), F.col("name").alias("x"))
    joined = home.join(anyrole, "anchor").where(F.col("h") != F.col("x"))
    return joined.select(*_ordered(F.col("h"), F.col("x")))


def _verify(candidates: DataFrame, threshold: int) -> DataFrame:
    """Drop repeated candidates, then keep pairs within ``threshold`` with their exact distance."""
    c = candidates.where(F.abs(F.char_length("left") - F.char_length("right")) <= F.lit(threshold)).distinct()
    d = F.levenshtein(F.col("left"), F.col("right"), threshold)
    return c.select("left", "right", d.alias("distance")).where(
        (F.col("distance") >= F.lit(0)) & (F.col("distance") <= F.lit(threshold))
    )


def similar_value_pairs(
    values: DataFrame,
    threshold: int,
    strategy: str = "auto",
    anchors: int = 10,
    seed: int = 100,
) -> DataFrame:
    """Pairs ``(left, right, distance)`` of distinct values within ``threshold``, ``left < right``.

    ``values`` has one column ``value`` of distinct non-NULL strings.
    """
    if threshold < 0 or int(threshold) != threshold:
        raise ValueError("threshold must be a non-negative integer")
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; expected one of {STRATEGIES}")
    t = int(threshold)
    if t == 0:
        return values.select(
            F.col("value").alias("left"), F.col("value").alias("right"), F.lit(0).alias("distance")
        ).where(F.lit(False))
    if strategy == "cartesian":
        cands = _cartesian_candidates(values)
    elif strategy == "anchor":
        cands = _anchor_candidates(values, t, anchors, seed)
    elif strategy == "deletions":
        cands = _deletion_candidates(values, t, None)
    else:
        # Strings of at most t characters cannot be cut into t + 1 pieces, so
        # deletion signatures always cover the short end.
        cutoff = t if strategy == "segments" else deletion_cutoff(t)
        cands = _deletion_candidates(values, t, cutoff).unionByName(_segment_candidates(values, t, cutoff))
    return _verify(cands, t)


def similarity_join(
    df: DataFrame,
    column: str,
    threshold: int,
    strategy: str = "auto",
    symmetric: bool = False,
    left_name: str = "left_name",
    right_name: str = "right_name",
) -> DataFrame:
    """Distinct value pairs of ``column`` within ``threshold`` edits.

    Each unordered pair appears once with ``left < right`` in code-point order;
    ``symmetric=True`` lists both orientations. NULLs never pair, and a value
    never pairs with itself.
    """
    pairs = similar_value_pairs(distinct_values(df, column), threshold, strategy)
    if symmetric:
        pairs = pairs.unionByName(
            pairs.select(F.col("right").alias("left"), F.col("left").alias("right"), "distance")
        )
    return pairs.select(
        F.col("left").alias(left_name), F.col("right").alias(right_name), F.col("distance").cast("int")
    )


def similar_rows(
    df: DataFrame,
    column: str,
    id_column: str,
    threshold: int,
    strategy: str = "auto",
    prefix: tuple[str, str] = ("left_", "right_"),
) -> DataFrame:
    """Pairs of records whose values differ and are within ``threshold``; ``left id < right id``.

    Records with equal values are not paired; each pairs with every record of
    a similar value. Only distinct values travel through the candidate joins;
    records are attached afterwards.
    """
    pairs = similar_value_pairs(distinct_values(df, column), threshold, strategy)
    recs = df.select(F.col(id_column).alias("_id"), F.col(column).alias("_v")).where(F.col("_v").isNotNull())
    ra = recs.select(F.col("_id").alias("_ida"), F.col("_v").alias("left"))
    rb = recs.select(F.col("_id").alias("_idb"), F.col("_v").alias("right"))
    joined = pairs.join(ra, "left").join(rb, "right")
    a_first = F.col("_ida") < F.col("_idb")
    lp, rp = prefix
    return joined.select(
        F.when(a_first, F.col("_ida")).otherwise(F.col("_idb")).alias(f"{lp}{id_column}"),
        F.when(a_first, F.col("_idb")).otherwise(F.col("_ida")).alias(f"{rp}{id_column}"),
        F.when(a_first, F.col("left")).otherwise(F.col("right")).alias(f"{lp}{column}"),
        F.when(a_first, F.col("right")).otherwise(F.col("left")).alias(f"{rp}{column}"),
        F.col("distance").cast("int"),
    )


# ---------------------------------------------------------------------------
# Anchors


def choose_anchors(values: DataFrame, k: int, seed: int = 100) -> list[str]:
    """``min(k, distinct values)`` anchor values, chosen repeatably by a seeded hash.

    Only ``k`` strings reach the driver, so the list is bounded by the caller.
    """
    ranked = values.select("value", F.xxhash64(F.lit(seed), "value").alias("_h"))
    return [r["value"] for r in ranked.orderBy("_h", "value").limit(int(k)).collect()]


def assign_anchors(df: DataFrame, column: str, k: int, threshold: int, seed: int = 100) -> DataFrame:
    """Assign each distinct value to its nearest anchor (``home``) and every anchor within home distance + 2t (``outer``).

    Returns ``name, anchor, role, distance``. Ties for the nearest anchor go
    to the smallest anchor in code-point order. By the triangle inequality any
    two values within ``t`` share an anchor where one is at home.
    """
    values = distinct_values(df, column)
    anchors = choose_anchors(values, k, seed)
    if not anchors:
        return values.select(
            F.col("value").alias("name"),
            F.lit(None).cast("string").alias("anchor"),
            F.lit(None).cast("string").alias("role"),
            F.lit(None).cast("int").alias("distance"),
        ).where(F.lit(False))
    anchor_array = F.array(*[F.lit(a) for a in anchors])
    dists = F.transform(
        anchor_array, lambda a: F.struct(F.levenshtein(F.col("value"), a).alias("d"), a.alias("anchor"))
    )
    with_d = values.select("value", dists.alias("_ds"))
    with_home = with_d.select("value", "_ds", F.array_min("_ds").alias("_home"))
    kept = with_home.select(
        "value",
        "_home",
        F.filter("_ds", lambda s: s["d"] <= F.col("_home")["d"] + F.lit(2 * threshold)).alias("_kept"),
    )
    rows = kept.select("value", "_home", F.explode("_kept").alias("_a"))
    is_home = F.col("_a")["anchor"] == F.col("_home")["anchor"]
    return rows.select(
        F.col("value").alias("name"),
        F.col("_a")["anchor"].alias("anchor"),
        F.when(is_home, F.lit("home")).otherwise(F.lit("outer")).alias("role"),
        F.col("_a")["d"].cast("int").alias("distance"),
    )
