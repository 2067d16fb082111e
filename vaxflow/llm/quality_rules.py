"""Quality rules whose cutoffs are certified on labelled documents.

A rule rejects a document when one of its measures (symbols per character,
share of repeated words and so on) is above a cutoff.  Cutoffs are not set by
hand.  Candidate cutoffs are read off the good documents of a tuning half of
the labels, from lenient to strict.  The other half then tests them: a
strictness level is accepted in a stratum only if the exact binomial test
rejects "more than ``max_false_rejection`` of the good documents are lost".
Levels are tested in order and testing stops at the first failure, so the
levels of one stratum need no correction among themselves; the error
probability is divided by the number of strata (Bonferroni).  All rules move
together, so the bound holds for the verdict as a whole.

Everything here is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxflow.llm.tables import read_table, stored
from vaxflow.operators.joins import small_side

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Share of good tuning documents each strictness level may put above a
#: single rule's cutoff, from lenient to strict.
LEVELS = (0.0, 0.0005, 0.001, 0.002, 0.005, 0.01)

#: Measures the rules look at; for each, higher means worse.
RULES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "poor_vocabulary": "-n_distinct_words / sqrt(greatest(n_words, 1))",
    "mean_word": "word_chars / greatest(n_words, 1)",
}


def _bound_once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_window_words(words: Column, k: int = 3) -> Column:
    """Words covered by a run of ``k`` words that occurs twice or more.

    Each run is hashed to 64 bits and sorted with its position; runs equal to
    a neighbour occur again.  Covered words are then counted along the sorted
    positions, overlaps once.
    """
    def hashes(starts: Column) -> Column:
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(k)]))

    def covered(at: Column) -> Column:
        reach = F.transform(at, lambda p, j: F.least(F.lit(k), F.coalesce(F.get(at, j + 1) - p, F.lit(k))))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda total, n: total + n)

    def found_again(runs: Column) -> Column:
        again = F.filter(runs, lambda x, j: (F.get(runs, j - 1)["h"] == x["h"]) | (F.get(runs, j + 1)["h"] == x["h"]))
        return _bound_once(F.array_sort(F.transform(again, lambda x: x["i"])), covered)

    def search(run_hashes: Column) -> Column:
        pairs = F.transform(run_hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(run_hashes)) == F.size(run_hashes), F.lit(0).cast("long")) \
            .otherwise(_bound_once(F.sort_array(pairs), found_again))

    starts = F.sequence(F.lit(0), F.size(words) - k)
    return F.when(F.size(words) <= k, F.lit(0).cast("long")).otherwise(_bound_once(hashes(starts), search))


def measure(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Counts over each whole text, next to the ``keep`` columns.

    A NULL or empty text has no words and counts zero everywhere.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(*keep, body.alias("_text"),
                        F.filter(F.split(body, SPACE), lambda w: w != "").alias("_words"),
                        F.filter(F.split(body, "\n"), lambda s: F.length(F.trim(F.translate(s, "\t\x0b\x0c\r", "    "))) > 0)
                        .alias("_lines"))
    joined = F.array_join("_words", "")
    return split.select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        F.length(joined).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("_words")).alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.size(F.array_distinct("_words")).cast("long").alias("n_distinct_words"),
        F.regexp_count("_text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"))


def binomial_at_most(k: Column, n: Column, p: float) -> Column:
    """Exact probability of at most ``k`` hits in ``n`` trials of chance ``p``."""
    log_p, log_q = F.log(F.lit(p)), F.log(F.lit(1 - p))
    start = F.struct(F.lit(0.0).alias("ways"), F.exp(n * log_q).alias("total"))

    def add(acc: Column, i: Column) -> Column:
        ways = acc["ways"] + F.log((n - i + 1) / i)
        return F.struct(ways.alias("ways"), (acc["total"] + F.exp(ways + i * log_p + (n - i) * log_q)).alias("total"))

    hits = F.when(k >= 1, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    return F.aggregate(hits, start, add, lambda acc: acc["total"])


def certified_cutoffs(measures: DataFrame, labels: DataFrame, max_false_rejection: float = 0.05,
                      error: float = 0.05) -> DataFrame:
    """One row per stratum: the strictest certified cutoff of every rule.

    ``measures`` has ``doc_id``, ``stratum`` and the counts; ``labels`` has
    ``doc_id`` and ``quality`` (1 is good).  A stratum without enough good
    documents to certify even the most lenient level has no row, and its
    documents meet only the fixed rules.
    """
    good = (measures.join(labels.filter("quality = 1").select("doc_id").distinct(), "doc_id")
            .select("stratum", (F.crc32(F.col("doc_id").cast("string")) % 2).alias("half"),
                    *[F.expr(rule).alias(name) for name, rule in RULES.items()]))
    kept_shares = F.array(*[F.lit(1 - share) for share in LEVELS])
    tuned = good.filter("half = 0").groupBy("stratum").agg(
        *[F.percentile_approx(name, kept_shares, F.lit(100_000)).alias(f"{name}_cuts") for name in RULES])
    lost_at = F.array(*[
        F.greatest(*[(F.col(name) > F.col(f"{name}_cuts")[level]).cast("int") for name in RULES])
        for level in range(len(LEVELS))])
    counts = (good.filter("half = 1").join(small_side(tuned), "stratum")
              .select("stratum", lost_at.alias("lost"))
              .groupBy("stratum").agg(F.count(F.lit(1)).alias("n"),
                                      *[F.sum(F.col("lost")[i]).alias(f"lost_{i}") for i in range(len(LEVELS))]))
    strata = counts.agg(F.count(F.lit(1)).alias("strata"))
    passes = [F.when(F.col(f"lost_{i}") >= max_false_rejection * F.col("n"), False)
              .otherwise(binomial_at_most(F.col(f"lost_{i}"), F.col("n"), max_false_rejection)
                         <= error / F.col("strata")) for i in range(len(LEVELS))]
    level = F.coalesce(*[F.when(~ok, F.lit(i - 1)) for i, ok in enumerate(passes)], F.lit(len(LEVELS) - 1))
    return (counts.crossJoin(F.broadcast(strata)).select("stratum", level.alias("level")).filter("level >= 0")
            .join(small_side(tuned), "stratum")
            .select("stratum", "level", *[F.col(f"{name}_cuts")[F.col("level")].alias(f"{name}_cut") for name in RULES]))


def _with_verdict(docs: DataFrame, labels: DataFrame, stratum: str, keep: tuple[str, ...], risk: dict) -> DataFrame:
    """The counts of every document with ``base_failed``, ``kept`` and the ``keep`` columns."""
    named = docs.withColumn("stratum", F.coalesce(F.col(stratum).cast("string"), F.lit("")))
    measures = stored(measure(named, keep=("doc_id", "stratum", *keep)), "quality-measures")
    cutoffs = small_side(certified_cutoffs(measures, labels, **risk))
    base_failed = (F.col("n_words") < MIN_WORDS) | \
        (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    above = F.greatest(*[F.coalesce(F.expr(rule) > F.col(f"{name}_cut"), F.lit(False)) for name, rule in RULES.items()])
    return (measures.join(cutoffs, "stratum", "left")
            .withColumn("base_failed", base_failed).withColumn("kept", ~F.col("base_failed") & ~above))


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", **risk) -> DataFrame:
    """Measure every document and decide whether to keep it.

    Returns one row per input row: ``doc_id``, the counts, ``base_failed``
    (too short, or mostly repeated) and ``kept``.  Documents without a
    stratum value form a stratum of their own.
    """
    return _with_verdict(docs.select("doc_id", "text", stratum), labels, stratum, (), risk).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def good_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang", **risk) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with all their columns.

    Each row is judged by its own text.  The texts are stored with their counts
    and filtered there, so they are not shuffled.
    """
    whole = docs.select("doc_id", "text", stratum, F.struct(*docs.columns).alias("document"))
    return _with_verdict(whole, labels, stratum, ("document",), risk).filter("kept").select("document.*")


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """The rules' verdict on every document, with the counts behind it."""
    return judge(read_table(spark, base, "documents"), read_table(spark, base, "labels"))
