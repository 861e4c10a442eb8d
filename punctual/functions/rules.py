"""The scoring form's input rules as column expressions.

Each field yields at most one reason: ``<field>:missing`` when null, for a
category ``<field>:unknown`` when not exactly an allowed value (case, edge
spaces, no-break spaces and the empty string all count), and for an integer
``<field>:below`` or ``<field>:above`` outside its inclusive range.  Reasons
come out as one array in the form's field order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from punctual.sources.tables import FieldDomain


def field_reason(d: FieldDomain, column: str | None = None) -> Column:
    """The reason code (without the field prefix) a value breaks, or null."""
    c = F.col(column or d.field)
    if d.kind == "category":
        return F.when(c.isNull(), F.lit("missing")).when(~c.isin(*(d.allowed or ())), F.lit("unknown"))
    expr = F.when(c.isNull(), F.lit("missing"))
    if d.min_value is not None:
        expr = expr.when(c < F.lit(d.min_value), F.lit("below"))
    if d.max_value is not None:
        expr = expr.when(c > F.lit(d.max_value), F.lit("above"))
    return expr


def reasons_array(domains: list[FieldDomain], kinds: tuple[str, ...] = ("category", "integer")) -> Column:
    """All reasons a row breaks, as ``field:reason`` strings in field position order."""
    parts = [
        F.concat(F.lit(d.field + ":"), field_reason(d))
        for d in sorted(domains, key=lambda d: d.position)
        if d.kind in kinds
    ]
    return F.array_compact(F.array(*parts))
