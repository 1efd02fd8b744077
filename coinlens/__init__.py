"""coinlens: address-behaviour analytics for block-chain ledgers on Apache Spark.

The package turns nested block-chain transactions and ledger text into a flat
ledger, builds per-address behaviour profiles, clusters them with blurring mean
shift over an exact grid radius join, and compares the clusters with known
exchange, pool, service and gambling wallets.  Every step is a DataFrame
transformation, so it runs unchanged from a laptop to a large cluster.

Sub-packages:

* ``coinlens.sources``   -- readers and writers (nested transactions, ledger text,
  known-wallet lists, partitioned stores).
* ``coinlens.functions`` -- column expressions (composite address keys, UTC months,
  the Gaussian kernel, text layouts, ledger line parsing).
* ``coinlens.operators`` -- DataFrame-to-DataFrame operators (ledger, profiles,
  radius join, mean shift, clusters, labels, sketches, learning).
* ``coinlens.plans``     -- end-to-end jobs that read tables and write results.
* ``coinlens.streaming`` -- Structured Streaming versions of the extract and profiles.
"""

__version__ = "0.1.0"
