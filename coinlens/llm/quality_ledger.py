"""Quality rules as a ledger of failure bits.

Every rule is evaluated once; a document's failures are kept as the bits of one
number, next to the measurements behind them.  A policy is a mask over the bits:
new policies, and what each rule costs, are worked out from the stored numbers
without reading a text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlens.sources.tables import table_path

#: White space between words, as a character class and as plain characters.
SPACE, SPACE_CHARS = r"[\x20\x09-\x0D]", " \t\n\x0b\x0c\r"

#: What counts as a symbol rather than prose.
SYMBOL = r"[#*$%&|<>]"

#: Rules by bit: a document fails a rule whose condition holds.  Only ever add to the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
}

#: Policies by version: the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "prose-1": ("few_words", "repeated_windows", "many_symbols", "short_words", "long_words", "repeated_lines"),
}


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << i for i, rule in enumerate(RULES) if rule in POLICIES[policy])


def _window_hashes(hashes: Column, n: Column) -> Column:
    """A hash of every window of three words, from the words' hashes."""
    pairs = F.zip_with(hashes, F.slice(hashes, F.lit(2), n), lambda a, b: F.xxhash64(a, b))
    return F.slice(F.zip_with(pairs, F.slice(hashes, F.lit(3), n), lambda a, b: F.xxhash64(a, b)), F.lit(1), F.greatest(n - 2, F.lit(0)))


def measure(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements of a text column: ``n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words``.

    Words are runs without ASCII white space; a null text has none.  Existing columns of
    these names are replaced, all others stay.
    """
    kept = [c for c in df.columns if c not in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")]
    source = F.coalesce(F.col("_row")[text], F.lit(""))
    trimmed = F.btrim(source, F.lit(SPACE_CHARS))
    rows = df.select(F.struct(*kept).alias("_row"))
    rows = rows.select("_row", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE + "+")).alias("_words"))
    rows = rows.select(
        "_row",
        F.size("_words").alias("_n"),
        F.length(F.array_join("_words", "")).alias("_chars"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
        F.length(F.regexp_replace(source, "[^" + SYMBOL[1:-1] + "]+", "")).alias("_symbols"),
        F.filter(F.split(source, "\n"), lambda line: F.btrim(line, F.lit(SPACE_CHARS)) != "").alias("_lines"),
    )
    # Sorted with their places, equal windows come to stand side by side; only those are looked at further.
    rows = rows.withColumn("_windows", _window_hashes(F.col("_hashes"), F.col("_n")))
    rows = rows.withColumn("_sorted", F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.cast("long").alias("place")))))
    same = F.filter(
        F.zip_with(
            "_sorted",
            F.slice("_sorted", F.lit(2), F.greatest(F.col("_n"), F.lit(1))),
            lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["place"], b["place"])),
        ),
        lambda x: x.isNotNull(),
    )
    rows = rows.withColumn("_places", F.sort_array(F.array_distinct(F.flatten(same))))
    # A window covers three words, or as many as lie before the next one.
    covered = F.zip_with("_places", F.slice("_places", F.lit(2), F.greatest(F.col("_n"), F.lit(1))), lambda a, b: F.least(F.lit(3).cast("long"), F.coalesce(b - a, F.lit(3).cast("long"))))
    return rows.select(
        *[F.col("_row")[c].alias(c) for c in kept],
        F.col("_n").cast("long").alias("n_words"),
        F.col("_chars").cast("long").alias("word_chars"),
        F.col("_symbols").cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x).alias("n_repeat_words"),
    )


def ledger(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements and ``failures``, whose bit i is set if the document fails rule i."""
    bits = [F.when(F.expr(condition), F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long")) for i, condition in enumerate(RULES.values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measure(df, text).withColumn("failures", total)


def passes(policy: str, failures: str = "failures") -> Column:
    """Whether a document passes every rule of a policy."""
    return F.col(failures).bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def ablation(scored: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy costs: documents that fail it, and those that only it rejects.

    Works on the ledger alone: equal failure numbers are counted first, so what is left
    has one row for each combination of bits.  Returns ``rule, failed, rejected_alone``.
    """
    mask = policy_mask(policy)
    counts = scored.groupBy(F.col("failures").bitwiseAND(F.lit(mask).cast("long")).alias("failed_bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << i).cast("long").alias("bit")) for i, rule in enumerate(RULES) if rule in POLICIES[policy]]))
    each = counts.select("failed_bits", "count", rules.alias("r")).select("failed_bits", "count", "r.*")
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("failed_bits").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("failed_bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("rejected_alone"),
    )


def keep_good(df: DataFrame, policy: str = "prose-1") -> DataFrame:
    """The rows whose text passes a policy, with their own columns."""
    scored = ledger(df.select(F.struct("*").alias("_input"), F.col("text").alias("_text")), "_text")
    # Spark would copy the measurements' long expressions into the filter, and plan them for very long;
    # it moves no filter below a column that depends on the task.
    failures = F.when(F.spark_partition_id() >= 0, F.col("failures")).alias("failures")
    return scored.select("_input", failures).where(passes(policy)).select("_input.*")


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of all documents, and the verdict of the current policy."""
    scored = ledger(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text"))
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", (~passes("base")).alias("base_failed"), passes("prose-1").alias("kept"), "failures")
