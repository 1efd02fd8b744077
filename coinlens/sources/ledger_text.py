"""Ledger text files: scanning, parsing and quarantining lines that do not parse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlens.functions.parsing import ledger_line_fields, parse_ledger_columns


def read_ledger_files(spark: SparkSession, path: str) -> DataFrame:
    """Scan a folder (or glob) of ledger text files line by line, keeping each line's file name.

    Lines are kept exactly as stored: blank and broken lines, repeats, case and
    white space.  Returns ``source_file, line``.
    """
    return spark.read.text(path).select(
        F.element_at(F.split(F.input_file_name(), "/"), -1).alias("source_file"),
        F.col("value").alias("line"),
    )


def read_ledger(lines: DataFrame) -> DataFrame:
    """The raw line table (``source_file, line``) unchanged, before any parsing."""
    return lines.select("source_file", "line")


def classify_ledger_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and ``reason`` (null when the line is accepted).

    All fields come from one struct evaluated once per line, so each regular
    expression runs once; filters on ``reason`` cannot be pushed beneath that
    evaluation (they would re-run the expressions on the raw lines).
    """
    raw = ledger_line_fields("line")
    staged = lines.select("source_file", "line", *[c.alias("_" + k) for k, c in raw.items()])
    cols = parse_ledger_columns({k: F.col("_" + k) for k in raw})
    reason = F.when(~cols["layout_ok"], F.lit("layout")).when(~cols["value_ok"], F.lit("value"))
    parsed = F.struct(
        reason.alias("reason"),
        cols["direction"].alias("direction"),
        cols["ts"].alias("ts"),
        cols["addresses"].alias("addresses"),
        cols["address"].alias("address"),
        cols["value"].alias("value"),
    )
    return staged.select("source_file", "line", F.inline(F.array(parsed)))


def parse_ledger(lines: DataFrame) -> DataFrame:
    """Typed ledger from raw lines; one row per accepted line, repeats repeated.

    Accepted lines match ``direction, timestamp, [addresses], value`` and carry a
    value that is ``None`` or an integral number (``12``, ``12.0``, ``5E+3``).
    Returns ``source_file, direction, ts, addresses, address, value``.
    """
    return (
        classify_ledger_lines(lines)
        .where(F.col("reason").isNull())
        .select("source_file", "direction", "ts", "addresses", "address", "value")
    )


def ledger_rejects(lines: DataFrame) -> DataFrame:
    """Lines that :func:`parse_ledger` does not accept, with the reason.

    ``reason`` is ``'layout'`` when the line does not match the layout (blank,
    header, missing field, unclosed list) and ``'value'`` when the value text is
    neither ``None`` nor an integral number.  Accepted plus rejected rows equal the
    input rows.
    """
    return classify_ledger_lines(lines).where(F.col("reason").isNotNull()).select("source_file", "line", "reason")


def split_ledger(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both halves at once: ``(parsed, rejects)``."""
    return parse_ledger(lines), ledger_rejects(lines)


#: Name layout of ledger files; the month the file is meant to hold.
LEDGER_FILE_PATTERN = r"^wallets([0-9]{4})_([0-9]{2})\.txt$"


def misfiled_ledger_lines(lines: DataFrame) -> DataFrame:
    """Per ledger file: lines, rejected lines, accepted lines without a date, and accepted
    dated lines whose UTC month differs from the month in the file name.

    A file whose name does not follow ``walletsYYYY_MM.txt`` counts every dated line
    as another month's.  Catches late deliveries and overlapping extracts.
    """
    from coinlens.functions.periods import period_of

    c = classify_ledger_lines(lines)
    name_ok = F.col("source_file").rlike(LEDGER_FILE_PATTERN)
    file_month = F.when(
        name_ok,
        F.concat(
            F.regexp_extract("source_file", LEDGER_FILE_PATTERN, 1),
            F.lit("_"),
            F.regexp_extract("source_file", LEDGER_FILE_PATTERN, 2),
        ),
    )
    accepted = F.col("reason").isNull()
    dated = accepted & F.col("ts").isNotNull()
    other = dated & ~F.coalesce(period_of("ts") == file_month, F.lit(False))
    return c.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~accepted, 1)).alias("rejected"),
        F.count(F.when(accepted & F.col("ts").isNull(), 1)).alias("no_date"),
        F.count(F.when(other, 1)).alias("other_month"),
    )


# -- Reference SQL (DuckDB, over a view ``ledger_lines``) stating what the parsers return ----------

#: Every line classified, as CTEs ``ll_fields`` and ``ll_all`` (``reason`` null when accepted).
PARSED_LINES_CTES = r"""
ll_fields AS (
  SELECT source_file, line,
         coalesce(regexp_matches(line, '^([^,]*), ([^,]*), \[(.*)\], ([^,]*)$'), false) AS ok,
         regexp_extract(line, '^([^,]*), ([^,]*), \[(.*)\], ([^,]*)$', 1) AS g1,
         regexp_extract(line, '^([^,]*), ([^,]*), \[(.*)\], ([^,]*)$', 2) AS g2,
         regexp_extract(line, '^([^,]*), ([^,]*), \[(.*)\], ([^,]*)$', 3) AS g3,
         regexp_extract(line, '^([^,]*), ([^,]*), \[(.*)\], ([^,]*)$', 4) AS g4
  FROM ledger_lines),
ll_typed AS (
  SELECT *, CASE WHEN regexp_matches(g4, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                 THEN try_cast(g4 AS DECIMAL(38,9)) END AS dec
  FROM ll_fields),
ll_all AS (
  SELECT source_file, line, g1 AS direction,
         coalesce(try_strptime(g2, '%Y-%m-%d %H:%M:%S%z'), try_strptime(g2, '%Y-%m-%d %H:%M:%S.%f%z')) AS ts,
         regexp_extract_all(g3, 'u?''([^'']*)''', 1) AS addresses,
         CASE WHEN dec IS NOT NULL AND dec = floor(dec) THEN try_cast(dec AS BIGINT) END AS value,
         CASE WHEN NOT ok THEN 'layout'
              WHEN NOT (g4 = 'None' OR (dec IS NOT NULL AND dec = floor(dec) AND try_cast(dec AS BIGINT) IS NOT NULL)) THEN 'value'
         END AS reason
  FROM ll_typed),
parsed AS (
  SELECT source_file, direction, ts, addresses,
         CASE WHEN len(addresses) > 0 THEN array_to_string(list_sort(addresses), '+') END AS address, value
  FROM ll_all WHERE reason IS NULL)
"""

READ_LEDGER_SQL = "SELECT source_file, line FROM ledger_lines"
PARSE_LEDGER_SQL = f"WITH {PARSED_LINES_CTES} SELECT * FROM parsed"
LEDGER_REJECTS_SQL = f"WITH {PARSED_LINES_CTES} SELECT source_file, line, reason FROM ll_all WHERE reason IS NOT NULL"

MISFILED_LEDGER_LINES_SQL = rf"""
WITH {PARSED_LINES_CTES}
SELECT source_file, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE reason IS NULL AND ts IS NULL) AS no_date,
       count(*) FILTER (WHERE reason IS NULL AND ts IS NOT NULL AND (
           NOT regexp_matches(source_file, '^wallets[0-9]{{4}}_[0-9]{{2}}\.txt$')
           OR strftime(ts AT TIME ZONE 'UTC', '%Y_%m') <> substr(source_file, 8, 7))) AS other_month
FROM ll_all GROUP BY source_file
"""
