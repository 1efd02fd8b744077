"""Clustering jobs: ledger text or nested transactions to positions, clusters and labels."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlens.functions.periods import period_of
from coinlens.operators.agreement import pair_agreement
from coinlens.operators.clusters import (
    chain_cluster_categories,
    cluster_points,
    cluster_summary_from_points,
    compare_clusters,
    label_wallets,
)
from coinlens.operators.ledger import build_ledger
from coinlens.operators.meanshift import MeanShift, MeanShiftRun, MeanShiftSettings, PassStore, collapse_points
from coinlens.operators.neighbors import radius_join
from coinlens.operators.profiles import (
    chain_profiles,
    log_scaled_profiles,
    period_profiles,
    profile_points,
    wallet_profiles,
)
from coinlens.session import path_exists, scratch_path
from coinlens.sources.known_wallets import combine_known_wallets
from coinlens.sources.ledger_text import classify_ledger_lines, ledger_rejects, parse_ledger
from coinlens.sources.storage import read_partitioned, write_partitioned, write_table


def _sub(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_parsed_ledger(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Write the typed ledger to ``root/ledger`` and the lines that don't parse to ``root/rejects``; return the ledger."""
    write_table(ledger_rejects(lines), _sub(root, "rejects"))
    write_table(parse_ledger(lines), _sub(root, "ledger"))
    return spark.read.parquet(_sub(root, "ledger"))


def profiles_from_lines(spark: SparkSession, lines: DataFrame, root: str | None = None) -> DataFrame:
    """Parse ledger lines, quarantine rejects and build profiles (written when ``root`` is given).

    The text is parsed once: a compact classified form (the raw line kept only for
    rejected lines) is kept on the executors while both tables are written.
    """
    if root is None:
        return wallet_profiles(parse_ledger(lines))
    compact = classify_ledger_lines(lines).select(
        "source_file",
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
        "reason",
        "direction",
        "address",
        "value",
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(compact.where(F.col("reason").isNotNull()).select("source_file", "line", "reason"), _sub(root, "rejects"))
        write_table(wallet_profiles(compact.where(F.col("reason").isNull())), _sub(root, "profiles"))
    finally:
        compact.unpersist()
    return spark.read.parquet(_sub(root, "profiles"))


def _profiles_of_run(spark: SparkSession, lines: DataFrame, root: str, run: PassStore) -> DataFrame:
    """The profiles below ``root`` if this run has written them, else written now.

    A mark in the run's folder tells its profiles from those that an earlier run left.
    """
    mark = _sub(run.root, "profiled")
    if not path_exists(spark, mark + "/_SUCCESS"):
        profiles_from_lines(spark, lines, root)
        write_table(spark.range(1), mark)
    return spark.read.parquet(_sub(root, "profiles"))


def cluster_wallets(
    spark: SparkSession,
    lines: DataFrame,
    root: str,
    passes: int,
    settings: MeanShiftSettings | None = None,
) -> DataFrame:
    """Parse ledger text, profile addresses, run ``passes`` blurring passes, write positions.

    Rejected lines go to ``root/rejects``, profiles to ``root/profiles``, every pass
    to ``root/passes`` (so a stopped run can resume) and the final positions to
    ``root/positions``.  Returns ``address, x, y, z`` read back from storage.
    """
    # From here on, a stopped run can't be resumed from what an earlier one left.
    own = PassStore.begin(spark, _sub(root, "passes"))
    profiles = _profiles_of_run(spark, lines, root, own)
    run = MeanShift(settings, store=own).fixed_passes(profile_points(profiles), passes)
    write_table(run.positions(), _sub(root, "positions"))
    return spark.read.parquet(_sub(root, "positions"))


def resume_mean_shift(
    spark: SparkSession,
    lines: DataFrame,
    root: str,
    passes: int,
    settings: MeanShiftSettings | None = None,
) -> DataFrame:
    """Finish a stopped :func:`cluster_wallets` run from its last completely saved pass."""
    own = PassStore.latest(spark, _sub(root, "passes")) or PassStore.begin(spark, _sub(root, "passes"))
    profiles = _profiles_of_run(spark, lines, root, own)
    run = MeanShift(settings, store=own).resume(profile_points(profiles), passes)
    write_table(run.positions(), _sub(root, "positions"))
    return spark.read.parquet(_sub(root, "positions"))


def converge_and_cluster(points: DataFrame, settings: MeanShiftSettings | None = None, store: str | None = None,
                         keys: tuple[str, ...] = ()) -> tuple[MeanShiftRun, DataFrame]:
    """Converging run plus clusters: ``(run, clustered distinct positions)``."""
    run = MeanShift(settings, keys=keys, store=store).converged(points)
    return run, cluster_points(run.points, keys)


def _per_address(run: MeanShiftRun, clustered: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    cols = ["pid", *keys, "x", "y", "z", "cluster_id"]
    return run.members.join(clustered.select(*cols), ["pid", *keys]).drop("pid")


def cluster_and_compare(
    spark: SparkSession,
    lines: DataFrame,
    wallet_lines: DataFrame,
    root: str,
    settings: MeanShiftSettings | None = None,
) -> DataFrame:
    """Profiles from ledger text, converged mean shift, clusters and the comparison with
    known wallets.  Writes positions, assignments, the cluster summary and the comparison
    below ``root`` and returns the comparison read back."""
    profiles = profiles_from_lines(spark, lines, root)
    run, clustered = converge_and_cluster(profile_points(profiles), settings, _sub(root, "passes"))
    per_address = _per_address(run, clustered)
    write_table(per_address.select("address", "x", "y", "z"), _sub(root, "positions"))
    write_table(per_address.select("address", "cluster_id"), _sub(root, "assignments"))
    write_table(cluster_summary_from_points(clustered), _sub(root, "clusters"))
    known = combine_known_wallets(wallet_lines)
    assignments = spark.read.parquet(_sub(root, "assignments"))
    write_table(compare_clusters(label_wallets(assignments, known)), _sub(root, "comparison"))
    return spark.read.parquet(_sub(root, "comparison"))


def chain_to_clusters(
    spark: SparkSession,
    tx: DataFrame,
    wallet_lines: DataFrame,
    root: str,
    settings: MeanShiftSettings | None = None,
) -> DataFrame:
    """Nested transactions to clusters with known categories per address.

    Writes the ledger by month, the profiles and the assignments below ``root``;
    returns ``address, cluster_id, cluster_size, categories``.
    """
    write_partitioned(build_ledger(tx), _sub(root, "ledger"), spread_by=["hash"])
    ledger = read_partitioned(spark, _sub(root, "ledger"))
    write_table(chain_profiles(ledger), _sub(root, "profiles"))
    profiles = spark.read.parquet(_sub(root, "profiles"))
    run, clustered = converge_and_cluster(profile_points(profiles), settings, _sub(root, "passes"))
    write_table(_per_address(run, clustered).select("address", "cluster_id"), _sub(root, "assignments"))
    assignments = spark.read.parquet(_sub(root, "assignments"))
    known = combine_known_wallets(wallet_lines)
    return chain_cluster_categories(assignments, known)


def mean_shift_log_scaled(
    profiles: DataFrame, radius: float = 0.5, bandwidth: float = 0.25, store: str | None = None
) -> DataFrame:
    """Converged blurring mean shift on log-scaled profiles, with clusters."""
    settings = MeanShiftSettings(radius=radius, bandwidth=bandwidth)
    run, clustered = converge_and_cluster(log_scaled_profiles(profiles), settings, store)
    return _per_address(run, clustered)


def tune_mean_shift(spark: SparkSession, profiles: DataFrame, known: DataFrame, root: str, radii: tuple[float, ...] = (0.25, 0.5, 1.0)) -> DataFrame:
    """Cluster log-scaled profiles at several radii and compare each with the known categories.

    Each bandwidth is half its radius.  The profiles and every clustering are written below
    ``root``.  Returns one row per radius: the number of ``clusters``, the ``largest``, the
    pair counts of :func:`pair_agreement`, and ``is_best`` for the highest agreement (ties go
    to the smaller radius).
    """
    write_table(profiles, _sub(root, "profiles"))
    profiles = spark.read.parquet(_sub(root, "profiles"))

    def cluster(radius: float) -> None:
        found = mean_shift_log_scaled(profiles, radius, radius / 2)
        write_table(found.select("address", "cluster_id"), _sub(root, f"clusters/radius={radius}"))

    # The runs don't need each other; side by side, one fills the cores that another's last tasks leave idle.
    with ThreadPoolExecutor(max(1, len(radii))) as pool:
        list(pool.map(cluster, radii))
    clusters = spark.read.schema("address string, cluster_id string, radius double").parquet(_sub(root, "clusters"))
    sizes = clusters.groupBy("radius", "cluster_id").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.groupBy("radius").agg(F.count(F.lit(1)).alias("clusters"), F.max("n").alias("largest"))
    rows = sizes.join(pair_agreement(clusters, known, ["radius"]), "radius")
    best = F.row_number().over(Window.orderBy(F.desc_nulls_last("agreement"), "radius")) == 1
    return rows.select("radius", "clusters", "largest", "same_cluster", "same_category", "same_both", "agreement", best.alias("is_best"))


def mean_shift_by_period(parsed: DataFrame, settings: MeanShiftSettings | None = None, store: str | None = None) -> DataFrame:
    """Converged mean shift and clusters within each month, each month stopping on its own."""
    monthly = period_profiles(parsed).where(F.col("period").isNotNull())
    points = monthly.select(
        "address",
        "period",
        F.col("input_total").cast("double").alias("x"),
        F.col("output_total").cast("double").alias("y"),
        F.col("num_legs").cast("double").alias("z"),
    )
    run, clustered = converge_and_cluster(points, settings, store, keys=("period",))
    return _per_address(run, clustered, ("period",)).select("period", "address", "x", "y", "z", "cluster_id")


def nearest_modes(points: DataFrame, modes: DataFrame, radius: float) -> DataFrame:
    """The nearest of ``modes`` (``mode_id, x, y, z``) for each distinct position of ``points``.

    Modes are looked for within ``radius``, then within twice as much for the positions
    still without one, and so on; ties go to the smaller id.  Returns ``x, y, z, b``
    with ``b`` = ``distance, n_mode_id, n_x, n_y, n_z``, stored round by round.
    """
    spark = points.sparkSession
    root = scratch_path(spark, "nearest-modes")
    axes = ["x", "y", "z"]
    both = points.select(*axes).unionByName(modes.select(*axes))
    ends = both.agg(*[(F.max(c) - F.min(c)).alias(c) for c in axes]).first()
    farthest = math.hypot(*[ends[c] or 0.0 for c in axes])
    left, found, reach = points.select(*axes).distinct(), [], radius
    while True:
        near = radius_join(left, modes, axes, reach).groupBy(*axes).agg(F.min(F.struct("distance", "n_mode_id", "n_x", "n_y", "n_z")).alias("b"))
        path = f"{root}/{len(found)}"
        left.join(near, axes, "left").write.parquet(path)
        done = spark.read.parquet(path)
        found.append(done.where("b is not null"))
        left = done.where("b is null").select(*axes)
        if reach > farthest or left.isEmpty():
            return reduce(DataFrame.unionByName, found)
        reach *= 2


def sampled_mean_shift(
    profiles: DataFrame,
    fraction: float = 0.2,
    seed: int = 5,
    settings: MeanShiftSettings | None = None,
    store: str | None = None,
) -> DataFrame:
    """Mean shift on a random sample, then every other address joins the nearest mode.

    The sample converges and is clustered as usual; each cluster's centre is a mode.
    Every address outside the sample takes the nearest mode, however far (ties to the
    smaller cluster id).  Only if the sample is empty, and so without modes, is each
    address its own.  Returns ``address, cluster_id, x, y, z`` (the mode's
    position), ``distance`` to it and ``sampled``.
    """
    settings = settings or MeanShiftSettings()
    points = profile_points(profiles)
    sample = points.sample(withReplacement=False, fraction=fraction, seed=seed)
    run, clustered = converge_and_cluster(sample, settings, store)
    modes = cluster_summary_from_points(clustered).select(
        F.col("cluster_id").alias("mode_id"), F.col("cx").alias("x"), F.col("cy").alias("y"), F.col("cz").alias("z")
    )
    sampled = _per_address(run, clustered).select("address", "cluster_id")
    sampled_pos = sampled.join(modes.withColumnRenamed("mode_id", "cluster_id"), "cluster_id")
    rest = points.join(sampled.select("address"), "address", "left_anti")
    assigned = rest.join(nearest_modes(rest, modes, settings.radius), ["x", "y", "z"], "left").select(
        "address",
        F.coalesce(F.col("b.n_mode_id"), F.col("address")).alias("cluster_id"),
        F.coalesce(F.col("b.n_x"), F.col("x")).alias("x"),
        F.coalesce(F.col("b.n_y"), F.col("y")).alias("y"),
        F.coalesce(F.col("b.n_z"), F.col("z")).alias("z"),
        F.coalesce(F.col("b.distance"), F.lit(0.0)).alias("distance"),
        F.lit(False).alias("sampled"),
    )
    own = sampled_pos.join(points.select("address", *[F.col(c).alias("_o" + c) for c in "xyz"]), "address")
    dist = F.sqrt(sum((F.col(c) - F.col("_o" + c)) ** 2 for c in "xyz"))
    sampled_rows = own.select("address", "cluster_id", "x", "y", "z", dist.alias("distance"), F.lit(True).alias("sampled"))
    return sampled_rows.unionByName(assigned)


def incremental_mean_shift(
    parsed: DataFrame,
    positions: DataFrame,
    new_period: str,
    settings: MeanShiftSettings | None = None,
    store: str | None = None,
) -> DataFrame:
    """Update clusters for a newly arrived month without rerunning every address.

    ``positions`` (``address, x, y, z``) are the stored result of the last run.  The
    addresses untouched by ``new_period`` keep them and act as fixed neighbours; only
    the addresses the new month touches restart from their updated profiles and move
    (a frozen run seeded with the old modes).  Returns ``address, x, y, z, cluster_id,
    updated``.
    """
    settings = settings or MeanShiftSettings()
    in_new = F.coalesce(period_of("ts") == F.lit(new_period), F.lit(False))
    changed = parsed.where(in_new).where(F.col("address").isNotNull()).select("address").distinct()
    profiles = wallet_profiles(parsed)
    moving = profile_points(profiles.join(changed, "address"))
    fixed = positions.select("address", "x", "y", "z").join(changed, "address", "left_anti")
    m_members, m_points = collapse_points(moving)
    f_members, f_points = collapse_points(fixed)

    def start(points: DataFrame, settled) -> DataFrame:
        return points.select(
            "pid", "x", "y", "z", "m",
            F.lit(None).cast("bigint").alias("neighbours"),
            F.lit(None).cast("double").alias("shift"),
            F.lit(0).alias("pass"),
            settled.alias("settled_pass"),
        )

    seeded = start(m_points, F.lit(None).cast("int")).unionByName(start(f_points, F.lit(0)))
    run = MeanShift(settings, store=store).resume_frozen(m_members.unionByName(f_members), seeded)
    clustered = cluster_points(run.points)
    out = _per_address(run, clustered)
    return out.join(changed.select("address", F.lit(True).alias("updated")), "address", "left").select(
        "address", "x", "y", "z", "cluster_id", F.coalesce("updated", F.lit(False)).alias("updated")
    )
