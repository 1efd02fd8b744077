"""Each job against the DuckDB SQL that states what it returns, on the sf0.01 sample."""

import pytest

from coinlens.operators import clusters, ledger, meanshift, neighbors, profiles, transactions
from coinlens.plans import extract, jobs
from coinlens.sources import known_wallets, ledger_text

from compare import assert_same

CASES = [
    (jobs.run_dedupe_transactions, transactions.DEDUPE_TRANSACTIONS_SQL),
    (jobs.run_validate_transactions, transactions.VALIDATE_TRANSACTIONS_SQL),
    (jobs.run_filter_time_range, transactions.FILTER_TIME_RANGE_SQL),
    (jobs.run_drop_coinbase, transactions.DROP_COINBASE_SQL),
    (jobs.run_tx_summary, transactions.TX_SUMMARY_SQL),
    (jobs.run_write_tx_summary, transactions.TX_SUMMARY_SQL),
    (jobs.run_assign_month, transactions.ASSIGN_MONTH_SQL),
    (jobs.run_monthly_value_flows, transactions.MONTHLY_VALUE_FLOWS_SQL),
    (jobs.run_explode_inputs, ledger.EXPLODE_INPUTS_SQL),
    (jobs.run_explode_outputs, ledger.EXPLODE_OUTPUTS_SQL),
    (jobs.run_build_ledger, ledger.BUILD_LEDGER_SQL),
    (jobs.run_write_ledger, ledger.BUILD_LEDGER_SQL),
    (jobs.run_stream_ledger, ledger.BUILD_LEDGER_SQL),
    (jobs.run_key_by_address, ledger.KEY_BY_ADDRESS_SQL),
    (jobs.run_address_activity_span, ledger.ADDRESS_ACTIVITY_SPAN_SQL),
    (jobs.run_new_addresses_by_month, ledger.NEW_ADDRESSES_BY_MONTH_SQL),
    (jobs.run_top_receivers, ledger.TOP_RECEIVERS_SQL),
    (jobs.run_reconcile_summary_ledger, ledger.RECONCILE_SUMMARY_LEDGER_SQL),
    (jobs.run_chain_profiles, ledger.CHAIN_PROFILES_SQL),
    (jobs.run_extract_monthly_ledger, extract.EXTRACT_MANIFEST_SQL),
    (jobs.run_stage_monthly, extract.STAGED_MONTHS_SQL),
    (jobs.run_read_ledger, ledger_text.READ_LEDGER_SQL),
    (jobs.run_parse_ledger, ledger_text.PARSE_LEDGER_SQL),
    (jobs.run_ledger_rejects, ledger_text.LEDGER_REJECTS_SQL),
    (jobs.run_misfiled_ledger_lines, ledger_text.MISFILED_LEDGER_LINES_SQL),
    (jobs.run_encode_direction, profiles.ENCODE_DIRECTION_SQL),
    (jobs.run_wallet_profiles, profiles.WALLET_PROFILES_SQL),
    (jobs.run_write_profiles, profiles.WALLET_PROFILES_SQL),
    (jobs.run_stream_wallet_profiles, profiles.WALLET_PROFILES_SQL),
    (jobs.run_period_profiles, profiles.PERIOD_PROFILES_SQL),
    (jobs.run_log_scaled_profiles, profiles.LOG_SCALED_PROFILES_SQL),
    (jobs.run_read_known_wallets, known_wallets.READ_KNOWN_WALLETS_SQL),
    (jobs.run_combine_known_wallets, known_wallets.COMBINE_KNOWN_WALLETS_SQL),
    (jobs.run_load_known_wallets, known_wallets.COMBINE_KNOWN_WALLETS_SQL),
    (jobs.run_multi_category_wallets, known_wallets.MULTI_CATEGORY_WALLETS_SQL),
    (jobs.run_known_wallet_activity, clusters.KNOWN_WALLET_ACTIVITY_SQL),
    (jobs.run_category_monthly_flows, clusters.CATEGORY_MONTHLY_FLOWS_SQL),
    (jobs.run_radius_neighbors, neighbors.RADIUS_NEIGHBORS_SQL),
    (jobs.run_gaussian_weights, neighbors.GAUSSIAN_WEIGHTS_SQL),
    (jobs.run_kernel_mass, neighbors.KERNEL_MASS_SQL),
    (jobs.run_weighted_sums, neighbors.WEIGHTED_SUMS_SQL),
    (jobs.run_weighted_means, neighbors.WEIGHTED_MEANS_SQL),
    (jobs.run_neighbor_counts, neighbors.NEIGHBOR_COUNTS_SQL),
    (jobs.run_mean_shift_step, meanshift.MEAN_SHIFT_STEP_SQL),
    (jobs.run_mean_shift, meanshift.MEAN_SHIFT_THREE_PASSES_SQL),
    (jobs.run_cluster_wallets, meanshift.MEAN_SHIFT_THREE_PASSES_SQL),
    (jobs.run_write_positions, meanshift.MEAN_SHIFT_THREE_PASSES_SQL),
    (jobs.run_mean_shift_original_points, meanshift.MEAN_SHIFT_ORIGINAL_THREE_PASSES_SQL),
    (jobs.run_position_changes, meanshift.POSITION_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)
