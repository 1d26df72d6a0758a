"""Keep texts whose words look more like trusted text than like the raw corpus.

Words and pairs of neighbouring words are hashed into buckets and counted over
trusted texts and over all texts. A text's mean log-likelihood ratio between the
two tells how far it leans towards either; texts below a fixed level go. A few
counts that need no model reject hopeless texts first. All of it is column
expressions and one aggregation; only the bucket totals, a fixed number, reach
the driver.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

BUCKETS = 10_000
#: Mean log-likelihood ratio per n-gram below which a text is dropped.
LEAST_RATIO = -0.06
WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

_SYMBOLS = r"[#*$%&|<>]"


def _count(text: str, pattern: str) -> Column:
    return F.regexp_count(F.col(text), F.lit(pattern)).cast("long")


def _next_to(hashes: str, distance: int) -> Column:
    """One hash for every two entries of an array at the given distance."""
    left = F.greatest(F.size(hashes) - distance, F.lit(0))
    first, second = F.slice(hashes, F.lit(1), left), F.slice(hashes, F.lit(1 + distance), left)
    return F.zip_with(first, second, lambda a, b: F.xxhash64(a, b))


def _with_ngrams(documents: DataFrame, text_column: str) -> DataFrame:
    """Add ``_text`` (null as empty), ``_words``, and hashes of every word and of every two neighbours."""
    return (
        documents.withColumn("_text", F.coalesce(F.col(text_column), F.lit("")))
        .withColumn("_words", F.array_remove(F.split("_text", r"[\x20\x09-\x0D]+"), ""))
        .withColumn("_single", F.transform("_words", lambda w: F.xxhash64(w)))
        .withColumn("_double", _next_to("_single", 1))
    )


def _looks_trusted() -> Column:
    """Strict marks of running prose: not too short, with hardly any symbols or capitals."""
    letters = F.greatest(F.length("_text"), F.lit(1))
    return (
        (F.size("_single") >= LEAST_WORDS)
        & (_count("_text", _SYMBOLS) * 200 <= letters)
        & (_count("_text", "[A-Z]") * 10 <= letters)
    )


def ngram_ratios(documents: DataFrame, text_column: str = "text", buckets: int = BUCKETS) -> list[float]:
    """Log-likelihood ratio of each n-gram bucket between trusted texts and all texts of the corpus.

    Every bucket counts one more than seen, so that each has a ratio; without
    any text all are 0.
    """
    grams = _with_ngrams(documents.select(F.col(text_column).alias("_raw")), "_raw")
    counted = (
        grams.withColumn("trusted", _looks_trusted())
        .select("trusted", F.explode_outer(F.concat("_single", "_double")).alias("hashed"))
        .where("hashed is not null")
        .groupBy(F.pmod("hashed", F.lit(buckets)).alias("gram"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("trusted").alias("trusted"))
        .collect()
    )
    every, trusted = [1] * buckets, [1] * buckets
    for row in counted:
        every[row["gram"]] += row["n"]
        trusted[row["gram"]] += row["trusted"]
    level = log(sum(every) / sum(trusted))
    return [log(t / n) + level for t, n in zip(trusted, every, strict=True)]


def _with_counts(worded: DataFrame) -> DataFrame:
    """Add the counts that need no corpus: characters, symbols, repeated lines and repeated passages."""
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # Passages of eight words are hashed from passages of four. A text with fewer
    # than five repeated passages of four can't repeat one of eight.
    no_hashes = F.expr("cast(array() as array<bigint>)")
    repeats_fours = F.size("_fours") - F.size(F.array_distinct("_fours")) >= WINDOW_WORDS - 3
    # Equal passages are neighbours once sorted.
    paired = F.sort_array(F.transform("_eights", lambda hashed, at: F.struct(hashed.alias("hashed"), at.alias("at"))))

    def beside(item: Column, at: Column) -> Column:
        near = lambda place: F.coalesce(F.get("_paired", place)["hashed"] == item["hashed"], F.lit(False))
        return near(at - 1) | near(at + 1)

    def covered(total: Column, at: Column) -> Column:
        added = F.least(F.lit(WINDOW_WORDS), at - total["last"])
        return F.struct((total["words"] + added).cast("long").alias("words"), at.alias("last"))

    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(-WINDOW_WORDS).alias("last"))
    return (
        worded.withColumn("_lines", lines)
        .withColumn("_fours", _next_to("_double", 2))
        .withColumn("_eights", F.when(repeats_fours, _next_to("_fours", 4)).otherwise(no_hashes))
        .withColumn("_paired", paired)
        .withColumn("_repeats", F.sort_array(F.transform(F.filter("_paired", beside), lambda x: x["at"])))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", _count("_text", _SYMBOLS))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("n_repeat_words", F.aggregate("_repeats", start, covered)["words"])
    )


def apply_quality_rules(
    documents: DataFrame,
    ratios: list[float],
    least_ratio: float = LEAST_RATIO,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Counts, ``ratio`` and verdict of every document, by its id.

    ``ratios`` comes from :func:`ngram_ratios`. ``base_failed`` marks texts of
    fewer than 20 words and texts with more than 30 % of their words in passages
    of eight words that they hold twice. ``kept`` is true for the others whose
    mean ``ratio`` reaches ``least_ratio``. A null text counts as empty, has a
    ratio of 0 and fails. Other columns are ignored. Store the result before
    filtering it by a count: Spark would compute the count again for the filter.
    """
    # A constant that Spark folds into one array, for look-ups inside the expression.
    table = F.split(F.lit(",".join(f"{r:.6f}" for r in ratios)), ",").cast("array<double>")
    add = lambda total, hashed: total + F.get(table, F.pmod(hashed, F.lit(len(ratios))).cast("int"))
    total = F.aggregate("_double", F.aggregate("_single", F.lit(0.0), add), add)
    grams = F.greatest(F.size("_single") + F.size("_double"), F.lit(1))
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT)
    narrow = documents.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_raw"))
    counted = _with_counts(_with_ngrams(narrow, "_raw"))
    return (
        counted.withColumn("ratio", total / grams)
        .withColumn("base_failed", failed)
        .select(
            F.col("_id").alias(id_column),
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            (~F.col("base_failed") & (F.col("ratio") >= least_ratio)).alias("kept"),
            "ratio",
        )
    )


def quality_rules_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read_table(spark, root, "documents")
    return apply_quality_rules(docs, ngram_ratios(docs))
