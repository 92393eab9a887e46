"""Rules for allocating nets to households and packing them into bales."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from catchwork.functions.numbers import ceil_divide, integer_divide

# One net covers two people, a household gets at most four, and nets ship in bales of fifty.
PEOPLE_PER_NET = 2
NET_CAP = 4
NETS_PER_BALE = 50


def nets_for(members: Column | str, cap: Column | int = NET_CAP) -> Column:
    """Return the number of nets allocated to a household, or 0 if its size is null, zero or negative."""
    covered_members = F.least(
        F.greatest(members, F.lit(0)), F.lit(cap * PEOPLE_PER_NET)
    )
    return ceil_divide(covered_members.cast("bigint"), PEOPLE_PER_NET)


def bale_columns(
    nets: Column | str = "nets", bale_size: int = NETS_PER_BALE
) -> dict[str, Column]:
    """Split a net count into `bales` (full bales) and `loose` (remaining nets) columns."""
    return {
        "bales": integer_divide(nets, bale_size),
        "loose": F.pmod(nets, F.lit(bale_size)),
    }
