"""Declared schemas of the project's datasets."""

from pyspark.sql import types as T

#: One input or output of a transaction: an address list and a value in satoshis.
LEG = T.StructType(
    [
        T.StructField("addresses", T.ArrayType(T.StringType(), True), True),
        T.StructField("value", T.LongType(), True),
    ]
)

#: Nested transactions as a warehouse extract delivers them.
TRANSACTIONS = T.StructType(
    [
        T.StructField("hash", T.StringType(), True),
        T.StructField("block_number", T.LongType(), True),
        T.StructField("block_timestamp", T.TimestampType(), True),
        T.StructField("input_count", T.LongType(), True),
        T.StructField("output_count", T.LongType(), True),
        T.StructField("input_value", T.LongType(), True),
        T.StructField("output_value", T.LongType(), True),
        T.StructField("fee", T.LongType(), True),
        T.StructField("is_coinbase", T.BooleanType(), True),
        T.StructField("inputs", T.ArrayType(LEG, True), True),
        T.StructField("outputs", T.ArrayType(LEG, True), True),
    ]
)



def transactions_schema(leg_fields: tuple[str, ...] | None = None) -> T.StructType:
    """The transaction schema, optionally with legs narrowed to some of their fields.

    Reading only ``value`` (or only ``addresses``) of the legs skips the other
    nested column in the Parquet files entirely.
    """
    if not leg_fields:
        return TRANSACTIONS
    leg = T.StructType([f for f in LEG.fields if f.name in leg_fields])
    return T.StructType(
        [T.StructField(f.name, T.ArrayType(leg, True), True) if f.name in ("inputs", "outputs") else f for f in TRANSACTIONS.fields]
    )


#: Transactions of a node export, whose inputs name the outputs they spend.
LINKED_TRANSACTIONS = T.StructType(
    [
        T.StructField("hash", T.StringType(), True),
        T.StructField("block_timestamp", T.TimestampType(), True),
        T.StructField("is_coinbase", T.BooleanType(), True),
        T.StructField(
            "inputs",
            T.ArrayType(T.StructType([T.StructField("spent_hash", T.StringType(), True), T.StructField("spent_index", T.LongType(), True)]), True),
            True,
        ),
        T.StructField("outputs", T.ArrayType(LEG, True), True),
    ]
)


#: Raw ledger text, one row per line of a ledger file.
LEDGER_LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

#: Raw known-wallet list text, one row per line of a list file.
WALLET_LISTS = T.StructType(
    [
        T.StructField("list_file", T.StringType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

#: Columns of the flat ledger built from nested transactions.
LEDGER_COLUMNS = ["hash", "leg_index", "direction", "ts", "addresses", "address", "value", "period"]

#: Columns of the per-transaction summary.
SUMMARY_COLUMNS = [
    "hash",
    "block_number",
    "input_count",
    "output_count",
    "input_value",
    "output_value",
    "fee",
    "period",
]

#: Profile features in the order the clustering uses them.
PROFILE_FEATURES = ["input_total", "output_total", "num_legs"]
