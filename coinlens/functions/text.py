"""Text layouts of the ledger, the transaction summary and mean-shift positions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coinlens.functions.periods import utc_wall_clock


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def or_none(c: Column | str) -> Column:
    """Decimal text of a value, or ``None`` when it is null (``concat_ws`` would skip it)."""
    return F.coalesce(_col(c).cast("string"), F.lit("None"))


def ledger_timestamp_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.ffffff]+00:00`` in UTC; the fraction only when non-zero."""
    ts = _col(ts)
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(F.date_format(utc_wall_clock(ts), "yyyy-MM-dd HH:mm:ss"), fraction, F.lit("+00:00"))


def address_list_text(addresses: Column | str) -> Column:
    """``['a', 'b']`` with each stored address quoted, in stored order; ``[]`` when empty."""
    quoted = F.transform(F.coalesce(_col(addresses), F.array().cast("array<string>")), lambda a: F.concat(F.lit("'"), a, F.lit("'")))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def ledger_line(direction: Column | str, ts: Column | str, addresses: Column | str, value: Column | str) -> Column:
    """``direction, timestamp, ['addr', ...], value`` joined by ``', '``."""
    return F.concat_ws(
        ", ",
        F.coalesce(_col(direction), F.lit("None")),
        F.coalesce(ledger_timestamp_text(ts), F.lit("None")),
        address_list_text(addresses),
        or_none(value),
    )


def summary_line(*cols: Column | str) -> Column:
    """Summary fields as decimal text joined by ``', '``; a null field is written ``None``."""
    return F.concat_ws(", ", *[or_none(c) for c in cols])


def double_text(v: Column | str) -> Column:
    """A double as the JVM renders it: ``2.0``, ``1.5``, ``1.0E7``, ``1.25E-4``.

    The text reads back to the same double.
    """
    return _col(v).cast("string")


def position_line(address: Column | str, *features: Column | str) -> Column:
    """``(address,x, y, z)``: the layout the clustering job writes positions in."""
    numbers = F.concat_ws(", ", *[double_text(f) for f in features])
    return F.concat(F.lit("("), _col(address), F.lit(","), numbers, F.lit(")"))
