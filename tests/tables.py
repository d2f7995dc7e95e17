"""Build small marketplace tables from rows, with the declared schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from bazaarlens.sources.schema import TABLE_COLUMNS, schema_of
from bazaarlens.sources.tables import MarketTables

T0 = dt.datetime(2026, 1, 1)


def day(n: float) -> dt.datetime:
    return T0 + dt.timedelta(days=n)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def frames(spark, **rows) -> MarketTables:
    """MarketTables with the given rows per table and every other table empty."""
    out = {}
    for name in TABLE_COLUMNS:
        out[name] = spark.createDataFrame(rows.get(name, []), schema_of(name))
    return MarketTables.of(spark, **out)
