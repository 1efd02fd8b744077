"""Runnable jobs over a data folder holding ``chain_tx``, ``ledger_lines`` and ``wallet_lists``.

Every ``run_*`` function takes ``(spark, data_dir)``, reads the tables it needs,
writes whatever the job is meant to store below the session's shared checkpoint
directory, and returns its result as a DataFrame (nothing is collected).
Parameters not given here take the project's defaults: radius 10.0, bandwidth
5.0, tolerance 1e-6, at most 50 passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlens.functions.text import ledger_line, position_line, summary_line
from coinlens.operators import clusters as C
from coinlens.operators import ledger as L
from coinlens.operators import neighbors as N
from coinlens.operators import profiles as P
from coinlens.operators import sketches as S
from coinlens.operators import spending as U
from coinlens.operators import tracing
from coinlens.operators import transactions as T
from coinlens.operators.agreement import cluster_stability
from coinlens.operators.groups import (
    cospend_group_categories,
    cospend_group_profiles,
    cospend_wallet_groups,
    radius_components,
)
from coinlens.operators.learning import classify_wallet_category, kmeans_wallet_clusters
from coinlens.operators.meanshift import MeanShift, MeanShiftSettings
from coinlens.operators.payments import wallet_payment_rank
from coinlens.plans import clustering as K
from coinlens.plans import extract as X
from coinlens.plans.profile_store import ProfileStore
from coinlens.schemas import LEDGER_COLUMNS
from coinlens.session import scratch_path
from coinlens.sources import tables
from coinlens.sources.known_wallets import combine_known_wallets, read_known_wallets
from coinlens.sources.ledger_text import ledger_rejects, misfiled_ledger_lines, parse_ledger, read_ledger
from coinlens.sources.storage import read_partitioned, read_text_lines, write_partitioned, write_table, write_text_lines
from coinlens.streaming import jobs as streams

#: Passes of the fixed-pass runs (the clustering job's ``iterations + 1``).
DEFAULT_PASSES = 3
#: Radius and bandwidth for log-scaled profiles.
LOG_RADIUS, LOG_BANDWIDTH = 0.5, 0.25


# -- shared inputs -------------------------------------------------------------------------
def _tx(spark, data_dir, leg_fields: tuple[str, ...] | None = None) -> DataFrame:
    return tables.transactions(spark, data_dir, leg_fields)


def _ledger(spark, data_dir) -> DataFrame:
    return L.build_ledger(_tx(spark, data_dir))


def _lines(spark, data_dir) -> DataFrame:
    return tables.ledger_lines(spark, data_dir)


def _parsed(spark, data_dir) -> DataFrame:
    return parse_ledger(_lines(spark, data_dir))


def _profiles(spark, data_dir) -> DataFrame:
    return P.wallet_profiles(_parsed(spark, data_dir))


def _points(spark, data_dir) -> DataFrame:
    return P.profile_points(_profiles(spark, data_dir))


def _known(spark, data_dir) -> DataFrame:
    return combine_known_wallets(tables.wallet_lists(spark, data_dir))


def _converged(spark, data_dir, settings: MeanShiftSettings | None = None):
    return MeanShift(settings).converged(_points(spark, data_dir))


def _clustered(spark, data_dir):
    run = _converged(spark, data_dir)
    clustered = C.cluster_points(run.points)
    per_address = run.members.join(clustered.select("pid", "x", "y", "z", "cluster_id"), "pid").drop("pid")
    return run, clustered, per_address


# -- transactions --------------------------------------------------------------------------
def run_scan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested transaction table read with the declared schema, unchanged."""
    return _tx(spark, data_dir)


def run_dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hash with its delivery count; the de-duplicated table is written."""
    out = scratch_path(spark, "dedupe")
    tx = _tx(spark, data_dir)
    others = [c for c in tx.columns if c != "hash"]
    one = tx.groupBy("hash").agg(*[F.first(c).alias(c) for c in others], F.count(F.lit(1)).alias("copies"))
    write_table(one, out)
    return spark.read.parquet(out).select("hash", "block_number", "block_timestamp", "is_coinbase", "copies")


def run_validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed checks per transaction; failures are quarantined and clean rows passed on."""
    out = scratch_path(spark, "validate")
    failures = T.validation_failures(_tx(spark, data_dir, ("value",)))
    write_table(failures, f"{out}/quarantine")
    clean = _tx(spark, data_dir).join(spark.read.parquet(f"{out}/quarantine").select("hash").distinct(), "hash", "left_anti")
    write_table(T.distinct_transactions(clean), f"{out}/clean")
    return spark.read.parquet(f"{out}/quarantine")


def run_filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions from 2017-01-01 00:00:00 to 2018-12-31 23:59:59 UTC, both included."""
    return T.filter_time_range(_tx(spark, data_dir)).select("hash", "block_number", "block_timestamp", "is_coinbase")


def run_drop_coinbase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose coinbase flag is false or missing."""
    return T.drop_coinbase(_tx(spark, data_dir)).select("hash", "is_coinbase", "input_count", "output_count")


def run_tx_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored summary fields of each distinct non-coinbase transaction with its month."""
    return T.tx_summary(_tx(spark, data_dir))


def run_assign_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct transaction with its UTC month label and bounds."""
    return T.assign_month(T.distinct_transactions(_tx(spark, data_dir).select("hash", "block_timestamp")))


def run_monthly_value_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly transactions, coinbase payouts, minted value, moved value and fees."""
    return T.monthly_value_flows(_tx(spark, data_dir))


def run_reconcile_summary_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly stored totals against leg values."""
    return L.reconcile_summary_ledger(_tx(spark, data_dir, ("value",)))


def run_stage_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct transactions stored by month; per-month counts read back."""
    return X.stage_monthly(spark, _tx(spark, data_dir), scratch_path(spark, "staged"))


def run_extract_monthly_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract 2017_01..2018_12: summary and ledger written by month; the manifest."""
    return X.extract_monthly_ledger(spark, tables.table_path(data_dir, "chain_tx"), scratch_path(spark, "extract"))


# -- ledger --------------------------------------------------------------------------------
def run_explode_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per input leg of every distinct non-coinbase transaction."""
    return L.explode_inputs(_tx(spark, data_dir))


def run_explode_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per output leg of every distinct non-coinbase transaction."""
    return L.explode_outputs(_tx(spark, data_dir))


def run_build_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat ledger of all legs with composite address keys."""
    return _ledger(spark, data_dir)


def run_key_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct stored address list with its composite key."""
    return L.key_by_address(_tx(spark, data_dir, ("addresses",)))


def run_write_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger written by month and read back."""
    out = scratch_path(spark, "ledger")
    write_partitioned(_ledger(spark, data_dir), out, spread_by=["hash"])
    return read_partitioned(spark, out).select(*LEDGER_COLUMNS)


def run_write_tx_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction summary written by month and read back."""
    out = scratch_path(spark, "summary")
    write_partitioned(T.tx_summary(_tx(spark, data_dir)), out, spread_by=["hash"])
    cols = ["hash", "block_number", "input_count", "output_count", "input_value", "output_value", "fee", "period"]
    return read_partitioned(spark, out).select(*cols)


def run_format_ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows rendered in the ledger text layout."""
    led = _ledger(spark, data_dir)
    return led.select("hash", "direction", "leg_index", ledger_line("direction", "ts", "addresses", "value").alias("line"))


def run_format_summary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary rows rendered in the summary text layout."""
    s = T.tx_summary(_tx(spark, data_dir))
    fields = ["hash", "block_number", "input_count", "output_count", "input_value", "output_value", "fee"]
    return s.select("hash", "period", summary_line(*fields).alias("line"))


def run_address_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address: first and last activity, active months, legs, spent and received."""
    return L.address_activity_span(_ledger(spark, data_dir))


def run_new_addresses_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: active addresses and first appearances."""
    return L.new_addresses_by_month(_ledger(spark, data_dir))


def run_top_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the ten addresses that received the most."""
    return L.top_receivers(_ledger(spark, data_dir))


def run_chain_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles built from the nested transactions' ledger."""
    return P.chain_profiles(_ledger(spark, data_dir))


def run_approx_distinct_addresses_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of active addresses per month."""
    led = _ledger(spark, data_dir).where(F.col("address").isNotNull())
    return S.approx_distinct_by(led, "period", "address").withColumnRenamed("approx_count", "approx_addresses")


def run_approx_leg_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of leg values per direction."""
    return S.approx_quantiles(_ledger(spark, data_dir), "direction", "value").select(
        "direction", F.col("q").cast("double"), F.col("value").cast("bigint")
    )


def run_approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses in at least one percent of ledger legs, with estimated leg counts."""
    led = _ledger(spark, data_dir).where(F.col("address").isNotNull())
    return S.heavy_hitters(led, "address", 0.01).select(F.col("item").alias("address"), F.col("estimate").alias("legs_estimate"))


def run_category_monthly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly value spent and received by known wallets."""
    return C.category_monthly_flows(_ledger(spark, data_dir), _known(spark, data_dir))


def run_cospend_wallet_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common-input wallet groups."""
    return cospend_wallet_groups(_ledger(spark, data_dir))


def run_cospend_group_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known categories per common-input group, with their share of the group."""
    return cospend_group_categories(cospend_wallet_groups(_ledger(spark, data_dir)), _known(spark, data_dir))


def run_cospend_group_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wallet-level profiles: chain profiles summed over common-input groups."""
    ledger = _ledger(spark, data_dir)
    return cospend_group_profiles(cospend_wallet_groups(ledger), P.chain_profiles(ledger))


def run_category_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly payments between exchange, pool, service, gambling and unknown wallets."""
    return C.category_payments(_ledger(spark, data_dir), _known(spark, data_dir))


# -- coins: outputs and what spends them -------------------------------------------------------
def _coins(spark, data_dir) -> U.Coins:
    return U.link_spends(tables.linked_transactions(spark, data_dir))


def _wallets(spark, coins: U.Coins) -> DataFrame:
    out = scratch_path(spark, "wallets")
    write_table(U.coin_wallets(coins), out)
    return spark.read.parquet(out)


def run_wallet_balances_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end balance of each wallet; the wallet of each address is written."""
    coins = _coins(spark, data_dir)
    return U.wallet_balances_by_month(coins, _wallets(spark, coins))


def run_change_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The output that returns change to the payer, and the payer's wallet."""
    coins = _coins(spark, data_dir)
    return U.change_with_payers(coins, _wallets(spark, coins))


def run_trace_known_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outputs that money from known wallets reaches, with the number of transactions it took."""
    return tracing.trace_known_funds(_coins(spark, data_dir), _known(spark, data_dir))


def run_peeling_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of transactions that each spend the change of the one before."""
    return tracing.peeling_chains(_coins(spark, data_dir))


def run_unspent_value_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value at rest at each month's end by month of creation."""
    return U.unspent_value_by_age(_coins(spark, data_dir))


def run_wallet_payment_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wallets ranked by the money that flows to them through the payment network."""
    coins = _coins(spark, data_dir)
    return wallet_payment_rank(coins, _wallets(spark, coins), _known(spark, data_dir))


def run_extract_node_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node export with resolved inputs; summary and ledger are written by month."""
    return X.extract_node_export(spark, tables.linked_transactions(spark, data_dir), scratch_path(spark, "node-export"))


# -- ledger text and known wallets -----------------------------------------------------------
def run_read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ledger lines with their file, unchanged."""
    return read_ledger(_lines(spark, data_dir))


def run_parse_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ledger from the accepted text lines; the others are written to the rejects table beside it."""
    return K.write_parsed_ledger(spark, _lines(spark, data_dir), scratch_path(spark, "parsed-ledger"))


def run_ledger_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that do not parse, with the reason; the rejects table is written."""
    out = scratch_path(spark, "rejects")
    write_table(ledger_rejects(_lines(spark, data_dir)), out)
    return spark.read.parquet(out)


def run_misfiled_ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ledger file: broken, undated and other-month lines."""
    return misfiled_ledger_lines(_lines(spark, data_dir))


def run_encode_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed legs as spent / received / leg vectors."""
    return P.encode_direction(_parsed(spark, data_dir))


def run_wallet_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-address profiles from ledger text."""
    return _profiles(spark, data_dir)


def run_period_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-address profiles per UTC month."""
    return P.period_profiles(_parsed(spark, data_dir))


def run_log_scaled_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles on a natural-log scale."""
    return P.log_scaled_profiles(_profiles(spark, data_dir))


def run_write_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles saved for a separate clustering job and read back."""
    out = scratch_path(spark, "profiles")
    write_table(_profiles(spark, data_dir), out)
    return spark.read.parquet(out)


def run_read_known_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses of the exchanges list, labelled exchange (repeats kept)."""
    return read_known_wallets(tables.wallet_lists(spark, data_dir), "exchanges.txt", "exchange")


def run_combine_known_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four lists as one table of distinct (address, category)."""
    return combine_known_wallets(tables.wallet_lists(spark, data_dir))


def run_load_known_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known-wallet table, written and read back."""
    out = scratch_path(spark, "known-wallets")
    write_table(combine_known_wallets(tables.wallet_lists(spark, data_dir)), out)
    return spark.read.parquet(out)


def run_multi_category_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses listed under several categories."""
    return C.multi_category_wallets(combine_known_wallets(tables.wallet_lists(spark, data_dir)))


def run_known_wallet_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: listed, seen, and their profile sums."""
    return C.known_wallet_activity(combine_known_wallets(tables.wallet_lists(spark, data_dir)), _profiles(spark, data_dir))


# -- neighbours and kernel ------------------------------------------------------------------------
def run_radius_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered pairs of profiles closer than 10.0."""
    return N.radius_neighbors(_points(spark, data_dir))


def run_approx_radius_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Radius pairs from the pruned grid join (exact, so within any recall bound)."""
    return N.radius_neighbors(_points(spark, data_dir))


def run_pairwise_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs among profiled known wallets."""
    known = combine_known_wallets(tables.wallet_lists(spark, data_dir)).select("address").distinct()
    probe = _points(spark, data_dir).join(known, "address")
    return N.pairwise_distances(probe)


def run_gaussian_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Radius pairs with their kernel weights."""
    return N.gaussian_weights(_points(spark, data_dir))


def run_kernel_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address, the sum of its neighbours' kernel weights."""
    return N.kernel_mass(_points(spark, data_dir))


def run_weighted_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address, kernel-weighted sums of neighbour positions."""
    return N.weighted_sums(_points(spark, data_dir))


def run_weighted_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted sums divided by kernel mass: one shifted position per address."""
    pts = _points(spark, data_dir)
    return N.weighted_means(N.weighted_sums(pts), N.kernel_mass(pts))


def run_neighbor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address: neighbours within the radius and coincident points."""
    return N.neighbor_counts(_points(spark, data_dir))


# -- mean shift ------------------------------------------------------------------------------
def run_mean_shift_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile moved once."""
    return MeanShift().fixed_passes(_points(spark, data_dir), 1).positions()


def run_mean_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed number of blurring passes."""
    return MeanShift().fixed_passes(_points(spark, data_dir), DEFAULT_PASSES).positions()


def run_mean_shift_original_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed number of non-blurring passes towards the original profiles."""
    return MeanShift().original_points(_points(spark, data_dir), DEFAULT_PASSES).positions()


def run_mean_shift_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passes until the largest shift is within tolerance, or the pass limit."""
    run = _converged(spark, data_dir)
    return run.positions().select(
        "address", "x", "y", "z", F.lit(run.passes).cast("int").alias("passes"), F.lit(run.converged).alias("converged")
    )


def run_mean_shift_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pass of the converging run: pairs, largest shift, points still moving."""
    settings = MeanShiftSettings()
    return _converged(spark, data_dir, settings).trace(settings.tol)


def run_mean_shift_frozen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converging run in which settled points stop moving."""
    run = MeanShift().frozen(_points(spark, data_dir))
    return run.positions(["settled_pass"]).select("address", "x", "y", "z", F.col("settled_pass").cast("int"))


def run_position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift of every address in the first pass and whether it has settled."""
    tol = MeanShiftSettings().tol
    run = MeanShift().fixed_passes(_points(spark, data_dir), 1)
    return run.positions(["shift"]).select("address", "shift", (F.col("shift") <= F.lit(tol)).alias("settled"))


def run_write_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions written as text lines and read back to the same doubles."""
    out = scratch_path(spark, "positions")
    pos = MeanShift().fixed_passes(_points(spark, data_dir), DEFAULT_PASSES).positions()
    write_text_lines(pos.select(position_line("address", "x", "y", "z").alias("line")), out, partition_col=None)
    text = read_text_lines(spark, out, partition_col=None)
    parts = [F.regexp_extract("line", r"^\((.*),([^,]*), ([^,]*), ([^,]*)\)$", i) for i in range(1, 5)]
    return text.select(
        parts[0].alias("address"),
        parts[1].cast("double").alias("x"),
        parts[2].cast("double").alias("y"),
        parts[3].cast("double").alias("z"),
    )


def run_format_position_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions after one pass in the clustering job's text layout."""
    pos = MeanShift().fixed_passes(_points(spark, data_dir), 1).positions()
    return pos.select("address", position_line("address", "x", "y", "z").alias("line"))


def run_mean_shift_log_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converged mean shift and clusters on log-scaled profiles (radius 0.5, bandwidth 0.25)."""
    return K.mean_shift_log_scaled(_profiles(spark, data_dir), LOG_RADIUS, LOG_BANDWIDTH).select(
        "address", "x", "y", "z", "cluster_id"
    )


def run_tune_mean_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement with known categories at the radii 0.25, 0.5 and 1.0."""
    return K.tune_mean_shift(spark, _profiles(spark, data_dir), _known(spark, data_dir), scratch_path(spark, "tuning"))


def run_cluster_stability_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of returning addresses whose cluster mates stay the same from month to month."""
    out = scratch_path(spark, "clusters-by-month")
    write_table(run_mean_shift_by_period(spark, data_dir).select("period", "address", "cluster_id"), out)
    return cluster_stability(spark.read.parquet(out))


def run_mean_shift_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converged mean shift and clusters within each month."""
    return K.mean_shift_by_period(_parsed(spark, data_dir))


def run_sampled_mean_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean shift on a 20 % sample; every other address joins the nearest mode."""
    return K.sampled_mean_shift(_profiles(spark, data_dir))


def run_cluster_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clustering job: parse, profile, fixed passes, write positions."""
    return K.cluster_wallets(spark, _lines(spark, data_dir), scratch_path(spark, "cluster-wallets"), DEFAULT_PASSES)


def run_assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every address; assignments are written."""
    out = scratch_path(spark, "assignments")
    _, _, per_address = _clustered(spark, data_dir)
    write_table(per_address.select("address", "cluster_id"), out)
    return spark.read.parquet(out)


def run_cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and centre of every cluster; the cluster table is written."""
    out = scratch_path(spark, "clusters")
    _, clustered, _ = _clustered(spark, data_dir)
    write_table(C.cluster_summary_from_points(clustered), out)
    return spark.read.parquet(out)


def run_cluster_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of clusters of each size."""
    _, clustered, _ = _clustered(spark, data_dir)
    return C.cluster_size_distribution(C.cluster_summary_from_points(clustered))


def run_label_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clustered addresses with their known categories."""
    _, _, per_address = _clustered(spark, data_dir)
    return C.label_wallets(per_address.select("address", "cluster_id"), _known(spark, data_dir))


def run_compare_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster and category: count, share and majority."""
    _, _, per_address = _clustered(spark, data_dir)
    return C.compare_clusters(C.label_wallets(per_address.select("address", "cluster_id"), _known(spark, data_dir)))


def run_cluster_label_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of labelled rows in their cluster's majority category."""
    return C.cluster_label_purity(run_compare_clusters(spark, data_dir))


def run_known_wallet_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and cluster size of every profiled known wallet."""
    _, _, per_address = _clustered(spark, data_dir)
    return C.known_wallet_clusters(_known(spark, data_dir), per_address)


def run_cluster_and_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end from ledger text to the comparison with known wallets."""
    return K.cluster_and_compare(
        spark, _lines(spark, data_dir), tables.wallet_lists(spark, data_dir), scratch_path(spark, "cluster-and-compare")
    )


def run_chain_to_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end from nested transactions to clusters with known categories."""
    return K.chain_to_clusters(
        spark, _tx(spark, data_dir), tables.wallet_lists(spark, data_dir), scratch_path(spark, "chain-to-clusters")
    )


def run_radius_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the radius graph."""
    return radius_components(_points(spark, data_dir))


def run_kmeans_wallet_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means (k = 8) on log-scaled profiles."""
    return kmeans_wallet_clusters(_profiles(spark, data_dir))


def run_classify_wallet_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted category of every unlabelled or held-out profiled address."""
    preds = classify_wallet_category(_profiles(spark, data_dir), combine_known_wallets(tables.wallet_lists(spark, data_dir)))
    return preds.select("address", "predicted", "score")


def run_merge_month_into_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every month into a fresh profile store, one at a time, then merge the first
    month again (a no-op); returns the store."""
    from coinlens.functions.periods import period_of

    parsed = _parsed(spark, data_dir)
    staged_path = scratch_path(spark, "parsed-by-month")
    write_partitioned(parsed.where(F.col("ts").isNotNull()).withColumn("period", period_of("ts")), staged_path)
    staged = read_partitioned(spark, staged_path)
    periods = [r[0] for r in staged.select("period").distinct().orderBy("period").collect()]
    store = ProfileStore(spark, scratch_path(spark, "profile-store"))
    result = store.profiles()
    for p in periods:
        result = store.merge(staged.where(F.col("period") == p), p)
    if periods:
        result = store.merge(staged.where(F.col("period") == periods[0]), periods[0])
    return result


# -- streaming -------------------------------------------------------------------------------
def run_stream_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming ledger over the transaction files."""
    return streams.stream_ledger(spark, tables.table_path(data_dir, "chain_tx"), scratch_path(spark, "stream-ledger"))


def run_stream_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming monthly totals over the transaction files."""
    return streams.stream_period_summary(spark, tables.table_path(data_dir, "chain_tx"), scratch_path(spark, "stream-summary"))


def run_stream_wallet_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming profiles over the ledger line files."""
    return streams.stream_wallet_profiles(spark, tables.table_path(data_dir, "ledger_lines"), scratch_path(spark, "stream-profiles"))


def run_stream_known_wallet_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming legs that touch known wallets."""
    known = combine_known_wallets(tables.wallet_lists(spark, data_dir))
    return streams.stream_known_wallet_legs(
        spark, tables.table_path(data_dir, "chain_tx"), known, scratch_path(spark, "stream-known-legs")
    )
