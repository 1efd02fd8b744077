"""Readers and writers: nested transactions, ledger text, known-wallet lists, stores."""
