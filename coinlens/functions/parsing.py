"""Parsing of ledger text lines and known-wallet list lines into typed columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coinlens.functions.addresses import composite_address

#: Layout of a ledger line: direction, timestamp, [address list], value.
LEDGER_LINE_PATTERN = r"^([^,]*), ([^,]*), \[(.*)\], ([^,]*)$"
#: One quoted address inside the list, with an optional Python 2 ``u`` prefix.
QUOTED_ADDRESS_PATTERN = r"u?'([^']*)'"
#: A decimal number, optionally with a fraction and an exponent (12, 12.0, 5E+3).
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
#: Timestamp layout of ledger lines: optional fraction of up to six digits, then an offset.
LEDGER_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"


#: A plain integer that fits a 64-bit value without going through a decimal.
PLAIN_INTEGER_PATTERN = r"^[+-]?[0-9]{1,18}$"


def ledger_line_fields(line: Column | str) -> dict[str, Column]:
    """The layout check and the four raw fields of a ledger line.

    The fields before and after the list and the value hold no comma, so once the
    layout matches they are the first two and the last ``', '``-separated pieces;
    the list text is what lies between.  One regular-expression match per line.
    """
    line = F.col(line) if isinstance(line, str) else line
    parts = F.split(line, ", ")
    direction, ts_text, value_text = F.get(parts, 0), F.get(parts, 1), F.element_at(parts, -1)
    start = F.length(direction) + F.length(ts_text) + 6
    length = F.length(line) - F.length(value_text) - 2 - start
    return {
        "layout_ok": F.coalesce(line.rlike(LEDGER_LINE_PATTERN), F.lit(False)),
        "direction": direction,
        "ts_text": ts_text,
        "list_text": F.substring(line, start, length),
        "value_text": value_text,
    }


def parse_ledger_columns(fields: dict[str, Column]) -> dict[str, Column]:
    """Typed columns from the raw fields of :func:`ledger_line_fields`.

    Returns ``layout_ok``, ``value_ok`` (the value text is ``None`` or an integral
    number such as 12, 12.0 or 5E+3) and ``direction``, ``ts``, ``addresses``,
    ``address`` and ``value``.  A bare time of day gives a null ``ts``, never today's
    date.
    """
    value_text = fields["value_text"]
    decimal = F.when(value_text.rlike(NUMBER_PATTERN), value_text.try_cast("decimal(38,18)"))
    number = value_text.try_cast("double")  # keeps fractions too small for the decimal
    from_decimal = F.when((decimal == F.floor(decimal)) & (number == F.floor(number)), decimal.try_cast("bigint"))
    value = F.when(value_text.rlike(PLAIN_INTEGER_PATTERN), value_text.cast("bigint")).otherwise(from_decimal)
    addresses = F.regexp_extract_all(fields["list_text"], F.lit(QUOTED_ADDRESS_PATTERN), 1)
    return {
        "layout_ok": fields["layout_ok"],
        "value_ok": (value_text == F.lit("None")) | value.isNotNull(),
        "direction": fields["direction"],
        "ts": F.try_to_timestamp(fields["ts_text"], F.lit(LEDGER_TIMESTAMP_FORMAT)),
        "addresses": addresses,
        "address": composite_address(addresses),
        "value": value,
    }


def trim_whitespace(c: Column) -> Column:
    """Trim every kind of white space (spaces, tabs, carriage returns) from both ends."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")
