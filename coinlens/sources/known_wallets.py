"""Known-wallet list files (exchanges, pools, services, gambling)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlens.functions.parsing import trim_whitespace

#: Category of each known-wallet list file.
LIST_CATEGORIES = {
    "exchanges.txt": "exchange",
    "pool.txt": "pool",
    "services.txt": "service",
    "gambling.txt": "gambling",
}


def read_wallet_list_files(spark: SparkSession, path: str) -> DataFrame:
    """Scan a folder of list files line by line: ``list_file, line``."""
    return spark.read.text(path).select(
        F.element_at(F.split(F.input_file_name(), "/"), -1).alias("list_file"),
        F.col("value").alias("line"),
    )


def _accepted_addresses(lines: DataFrame, field_index: int, comment: str) -> DataFrame:
    trimmed = trim_whitespace(F.col("line"))
    fields = F.split(F.col("line"), ",")
    address = trim_whitespace(F.get(fields, field_index))
    return (
        lines.where((trimmed != "") & ~trimmed.startswith(comment))
        .select("list_file", address.alias("address"))
        .where(F.col("address").isNotNull() & (F.col("address") != "") & (F.col("address") != "address"))
    )


def read_known_wallets(
    lines: DataFrame,
    list_file: str,
    category: str,
    field_index: int = 1,
    comment: str = "#",
) -> DataFrame:
    """Addresses of one list file labelled with its category; repeats kept.

    A line counts when it is not blank after trimming, does not start with the
    comment marker and has the address field; the field is trimmed of white space
    and carriage returns, and a header value ``address`` or an empty field is
    skipped.  Case is kept.  Returns ``address, category``.
    """
    one = lines.where(F.col("list_file") == list_file)
    return _accepted_addresses(one, field_index, comment).select("address", F.lit(category).alias("category"))


def combine_known_wallets(
    lines: DataFrame,
    categories: dict[str, str] | None = None,
    field_index: int = 1,
    comment: str = "#",
) -> DataFrame:
    """One row per distinct ``(address, category)`` over all list files.

    Files outside ``categories`` are ignored; appended re-downloads and repeated
    listings add nothing; an address may carry several categories.
    """
    categories = categories or LIST_CATEGORIES
    mapping = F.create_map(*[F.lit(x) for kv in categories.items() for x in kv])
    labelled = _accepted_addresses(lines.where(F.col("list_file").isin(list(categories))), field_index, comment)
    return labelled.select("address", F.element_at(mapping, F.col("list_file")).alias("category")).distinct()


# -- Reference SQL (DuckDB, over a view ``wallet_lists``) stating what the readers return ----------

#: Accepted list lines as a CTE ``kw_lines`` with ``list_file, address``.
KNOWN_LINES_CTE = r"""
kw_lines AS (
  SELECT list_file, regexp_replace(split_part(line, ',', 2), '^\s+|\s+$', '', 'g') AS address
  FROM wallet_lists
  WHERE regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
    AND NOT starts_with(regexp_replace(line, '^\s+|\s+$', '', 'g'), '#')
    AND len(string_split(line, ',')) >= 2)
"""

#: The combined table as a CTE ``known``.
KNOWN_CTE = f"""{KNOWN_LINES_CTE},
known AS (
  SELECT DISTINCT address,
         CASE list_file WHEN 'exchanges.txt' THEN 'exchange' WHEN 'pool.txt' THEN 'pool'
                        WHEN 'services.txt' THEN 'service' WHEN 'gambling.txt' THEN 'gambling' END AS category
  FROM kw_lines
  WHERE list_file IN ('exchanges.txt', 'pool.txt', 'services.txt', 'gambling.txt')
    AND address <> '' AND address <> 'address')
"""

READ_KNOWN_WALLETS_SQL = f"""WITH {KNOWN_LINES_CTE}
SELECT address, 'exchange' AS category FROM kw_lines
WHERE list_file = 'exchanges.txt' AND address <> '' AND address <> 'address'
"""
COMBINE_KNOWN_WALLETS_SQL = f"WITH {KNOWN_CTE} SELECT address, category FROM known"
MULTI_CATEGORY_WALLETS_SQL = f"""WITH {KNOWN_CTE}
SELECT address, list_sort(list(DISTINCT category)) AS categories FROM known GROUP BY address HAVING count(DISTINCT category) >= 2
"""
