"""Net position expressions. The retail net position is the negative of the institutional net."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crowdside.schemas import NET_COLUMNS


def nets_struct(record: Column | None = None) -> Column:
    """Pack the three nets of ``record``, or of the row, into a struct for null-safe comparison."""
    return F.struct(*(_get_field(record, name).alias(name) for name in NET_COLUMNS))


def inst_net(record: Column | None = None) -> Column:
    """Return the sum of the three nets, or null if any is null or the sum overflows a bigint."""
    return _sum_nets_as_decimal(record).try_cast("bigint")


def retail_net(record: Column | None = None) -> Column:
    """Return the negated sum of the three nets, or null if any is null or on bigint overflow."""
    return (-_sum_nets_as_decimal(record)).try_cast("bigint")


def _sum_nets_as_decimal(record: Column | None) -> Column:
    prop, itf, foreign = (_get_field(record, name) for name in NET_COLUMNS)
    return prop.cast("decimal(20, 0)") + itf + foreign


def _get_field(record: Column | None, name: str) -> Column:
    return F.col(name) if record is None else record[name]
