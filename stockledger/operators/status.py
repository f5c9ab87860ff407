"""Item statuses from the opening status, the measuring method and the balances.

The first matching rule wins; a comparison with NULL fails, so incomplete rows
fall through to the error status.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.functions.expressions import as_date_literal, ci_equals, pack_date

IN_VAULT = "in-vault"
OUTSIDE_VAULT = "outside-vault"
ERROR_UNIT_WEIGHT = "error_unit/weight"
ERROR_POD = "error_POD"
RETIRE_AFTER_DAYS = 31


def product_status_rule(status: Column, method: Column, units: Column, gross: Column, net: Column) -> Column:
    active = ci_equals(status, "active")
    outside = ci_equals(status, "outsidelp")
    by_net = ci_equals(method, "net")
    by_gross = ci_equals(method, "gross")
    return (
        F.when(active & (units >= 0) & (net > 0), F.lit(IN_VAULT))
        .when(active & (units == 0) & ((by_net & (net == 0)) | (by_gross & (gross == 0))), F.lit(OUTSIDE_VAULT))
        .when(outside & by_net & (net > 0), F.lit("outside-LP available"))
        .when(outside & by_net & (net == 0), F.lit("outside-LP depleted"))
        .when(outside & by_net & (net < 0), F.lit("outside-LP error"))
        .otherwise(F.lit(ERROR_UNIT_WEIGHT))
    )


def flag_future_pack_dates(status_rt: Column, pack_on_date: Column, as_of: dt.date | str) -> Column:
    """An in-vault item packed after the run date is a data-entry error."""
    return F.when(
        (status_rt == IN_VAULT) & (pack_date(pack_on_date) > as_date_literal(as_of)), F.lit(ERROR_POD)
    ).otherwise(status_rt)


def product_status(balances: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Add ``status_rt`` to product balances, with future pack dates flagged."""
    rule = product_status_rule(
        F.col("status"), F.col("calculation_method"), F.col("unit_rt"), F.col("gross_weight_rt"), F.col("net_weight_rt")
    )
    return balances.withColumn("status_rt", flag_future_pack_dates(rule, F.col("pack_on_date"), as_of))


def material_status(balances: DataFrame) -> DataFrame:
    """Add ``status_rt`` to material balances (units are not checked)."""
    net, gross = F.col("net_weight_rt"), F.col("gross_weight_rt")
    active = ci_equals("status", "active")
    rule = (
        F.when(active & (net > 0), F.lit(IN_VAULT))
        .when(active & (net <= 0) & (gross == 0), F.lit(OUTSIDE_VAULT))
        .when(ci_equals("status", "outsidelp") & (net > 0), F.lit("outside-LP"))
        .otherwise(F.lit("error"))
    )
    return balances.withColumn("status_rt", rule)


def is_retired(as_of: dt.date | str, days: int = RETIRE_AFTER_DAYS) -> Column:
    """Empty, idle records: outside-vault with last activity more than ``days`` days ago.

    A NULL last activity is never retired.
    """
    idle = F.datediff(as_date_literal(as_of), F.to_date("real_time"))
    return F.coalesce((F.col("status_rt") == OUTSIDE_VAULT) & (idle > days), F.lit(False))


def retire_depleted(stock: DataFrame, as_of: dt.date | str, days: int = RETIRE_AFTER_DAYS) -> DataFrame:
    return stock.where(~is_retired(as_of, days))
