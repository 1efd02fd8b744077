"""Composite address keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def composite_address(addresses: Column | str) -> Column:
    """One key per address list: members sorted in binary string order, joined by '+'.

    ``['m2', 'm1']`` becomes ``'m1+m2'``; repeated members stay repeated; case and
    white space are kept.  An empty (or missing) list gives null, so a leg without
    an address stays in the ledger but never forms a profile.
    """
    col = F.col(addresses) if isinstance(addresses, str) else addresses
    return F.when(F.size(col) > 0, F.array_join(F.sort_array(col), "+"))
