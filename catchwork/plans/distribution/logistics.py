"""Distribution logistics: village demand, plan reconciliation, net cap scenarios, stock allocation and packing."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchwork.functions.names import normalize_registration_type
from catchwork.functions.nets import (
    NET_CAP,
    NETS_PER_BALE,
    PEOPLE_PER_NET,
    bale_columns,
    nets_for,
)
from catchwork.functions.numbers import total, ceil_divide, integer_divide
from catchwork.functions.text import fold, or_default, or_empty
from catchwork.operators.ordering import add_row_numbers, add_running_totals
from catchwork.plans.distribution.facility import with_net_demand
from catchwork.plans.distribution.worker import latest_per_worker
from catchwork.storage import materialize


def plan_villages(registrations: DataFrame) -> DataFrame:
    """Aggregate the worker plan's demand by catchment area and village for last-mile delivery."""
    village = or_default(fold("village"), "unspecified")
    return (
        latest_per_worker(registrations)
        .groupBy(
            or_empty("org_unit_name").alias("catchment_area"), village.alias("village")
        )
        .agg(
            F.count("*").alias("households"),
            F.count_distinct("created_by").alias("workers"),
            total("members").alias("population"),
            F.sum("nets").alias("nets"),
        )
        .withColumns(bale_columns())
    )


def reconcile_plans(registrations: DataFrame) -> DataFrame:
    """Break down each facility's nets into those the worker plan keeps and those it drops, by drop reason."""

    def classify_demand(df: DataFrame, is_kept: bool) -> DataFrame:
        drop_reason = (
            F.when(F.isnull("created_by"), "no_creator")
            .when(or_empty("household_id") == "", "blank_id")
            .otherwise("repeat")
        )
        return with_net_demand(df).select(
            "facility", "nets", drop_reason.alias("kind"), F.lit(is_kept).alias("kept")
        )

    # Compute dropped nets as all nets minus kept nets to avoid a row-level join.
    is_kept, nets = F.col("kept"), F.col("nets")
    signed_nets = F.when(is_kept, -nets).otherwise(nets)
    return (
        classify_demand(registrations, False)
        .unionByName(classify_demand(latest_per_worker(registrations), True))
        .groupBy("facility")
        .agg(
            total(nets, ~is_kept).alias("facility_nets"),
            *(
                total(signed_nets, F.col("kind") == drop_reason).alias(
                    f"{drop_reason}_nets"
                )
                for drop_reason in ("no_creator", "blank_id", "repeat")
            ),
            total(nets, is_kept).alias("worker_nets"),
        )
    )


def compare_net_caps(
    registrations: DataFrame, caps: Sequence[int] = (2, 3, 4, 5, 6)
) -> DataFrame:
    """Compute each facility's demand and uncovered population under each per-household net cap."""
    size_counts = (
        with_net_demand(registrations)
        .groupBy("facility", F.greatest("members", F.lit(0)).alias("members"))
        .count()
    )
    cap, row_count = F.col("net_cap"), F.col("count")
    uncovered = F.col("members") - cap * PEOPLE_PER_NET
    nets = F.sum(row_count * nets_for("members", cap))
    return (
        size_counts.withColumn("net_cap", F.explode(F.lit(list(caps))))
        .groupBy("facility", "net_cap")
        .agg(
            nets.alias("nets"),
            *(expr.alias(name) for name, expr in bale_columns(nets).items()),
            total(row_count, uncovered > 0).alias("capped_rows"),
            total(row_count * uncovered, uncovered > 0).alias("people_uncovered"),
            (nets - F.sum(row_count * nets_for("members"))).alias("nets_delta"),
        )
    )


def allocate_stock(
    registrations: DataFrame, supply_ratio: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Allocate `supply_ratio` of national demand to facilities in whole bales by the largest remainder method."""
    demand = materialize(
        with_net_demand(registrations)
        .groupBy("facility")
        .agg(F.sum("nets").alias("nets"))
    )
    (national_demand,) = demand.agg(total("nets")).first()
    stock_bales = supply_ratio * national_demand // NETS_PER_BALE

    numerator = F.col("nets").cast("decimal(19, 0)") * stock_bales
    divisor = max(national_demand, 1)
    quotas = demand.withColumns(
        {
            "whole": integer_divide(numerator, divisor),
            "lacking": divisor - numerator % divisor,
        }
    )
    (allocated_bales,) = quotas.agg(total("whole")).first()
    bales = F.col("whole") + (F.col("position") <= stock_bales - allocated_bales).cast(
        "bigint"
    )
    return add_row_numbers(quotas, ["lacking", "facility"]).select(
        "facility",
        "nets",
        bales.alias("bales_granted"),
        (F.col("nets") - NETS_PER_BALE * bales).alias("shortfall"),
    )


def pack_bales(registrations: DataFrame) -> DataFrame:
    """Assign each household's nets to its facility's bales, sorted by location so neighbours are packed together."""
    sort_cols = ["org_unit_name", "village", "row_order"]
    demand = with_net_demand(registrations.where(F.col("members") > 0)).select(
        "facility", "nets", *sort_cols
    )
    baled_nets = demand.groupBy("facility").agg(
        (integer_divide(F.sum("nets"), NETS_PER_BALE) * NETS_PER_BALE).alias(
            "baled_nets"
        )
    )
    running_totals = add_running_totals(
        demand, {"last_net": F.col("nets")}, sort_cols, ["facility"]
    )

    last_net = F.col("last_net")
    first_net = last_net - F.col("nets") + 1
    return running_totals.join(materialize(baled_nets), "facility", "left").select(
        "row_order",
        "facility",
        "nets",
        first_net.alias("first_net"),
        ceil_divide(first_net, NETS_PER_BALE).alias("first_bale"),
        ceil_divide(last_net, NETS_PER_BALE).alias("last_bale"),
        F.least("nets", F.greatest(last_net - F.col("baled_nets"), F.lit(0))).alias(
            "loose_nets"
        ),
    )


def tabulate_demand(registrations: DataFrame) -> DataFrame:
    """Cross-tabulate demand by facility, registration type and nets per household. Null keys mark subtotals."""
    bucket_counts = {
        f"rows_{nets}": F.count_if(F.col("nets") == nets) for nets in range(NET_CAP + 1)
    }
    measures = {**bucket_counts, "population": total("members"), "nets": F.sum("nets")}
    aggregated = (
        with_net_demand(registrations)
        .groupBy("facility", "registration_type")
        .agg(*(expr.alias(name) for name, expr in measures.items()))
        .withColumn(
            "registration_type", normalize_registration_type("registration_type")
        )
    )
    sum_exprs = [total(name).alias(name) for name in measures]
    group_cols = ["facility", "registration_type"]
    subtotals = aggregated.groupingSets(
        [group_cols, group_cols[:1], group_cols[1:]], *group_cols
    ).agg(*sum_exprs)
    # Compute the grand total separately because a cube would omit it on empty input.
    return subtotals.unionByName(aggregated.agg(*sum_exprs), allowMissingColumns=True)
