"""The seven anomaly rules as boolean column expressions.

Each rule reads columns of an order joined to its supplier (``active``,
``ratio``) and product (``price``, a missing price counting as 0).  The
thresholds are parameters whose defaults are the system's constants.
Money comparisons are exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderwell.functions.money import expected_total, money_lit

# Rule names in reporting order.
RULES = (
    "price_mismatch",
    "inactive_supplier",
    "negative_quantity",
    "timestamp_anomaly",
    "price_spike",
    "after_hours",
    "risky_supplier",
)

# Rules that make an order "high" severity, then those that make it "medium";
# any other anomaly is "low".
HIGH_RULES = ("price_mismatch", "negative_quantity", "timestamp_anomaly")
MEDIUM_RULES = ("inactive_supplier", "price_spike")
SEVERITIES = ("high", "medium", "low")


def price_mismatch(tolerance="0.01") -> Column:
    """The stated total differs from quantity x unit price by more than the tolerance."""
    return F.abs(F.col("total_price") - expected_total()) > money_lit(tolerance)


def inactive_supplier() -> Column:
    """The supplier is inactive now, whatever the order date."""
    return ~F.col("active")


def negative_quantity() -> Column:
    """A return: quantity below zero (zero is fine)."""
    return F.col("quantity") < 0


def timestamp_anomaly() -> Column:
    """Last updated strictly before it was created."""
    return F.col("updated_at") < F.col("created_at")


def price_spike(multiple=3) -> Column:
    """Unit price strictly above ``multiple`` times the catalogue price."""
    return F.col("unit_price") > money_lit(multiple) * F.col("price")


def after_hours(start_hour: int = 22, end_hour: int = 6) -> Column:
    """Created from ``start_hour`` up to but not including ``end_hour`` UTC."""
    h = F.hour("created_at")
    return (h >= F.lit(start_hour)) | (h < F.lit(end_hour))


def risky_supplier(threshold: float = 0.5) -> Column:
    """The supplier's bad-order ratio is strictly above the threshold."""
    return F.col("ratio") > F.lit(float(threshold))


def integrity_breach(tolerance="0.01") -> Column:
    """Rules that feed the supplier's bad-order ratio, except inactivity.

    Inactivity marks every order of a supplier, so it is applied per
    supplier rather than per order.
    """
    return price_mismatch(tolerance) | negative_quantity() | timestamp_anomaly()


def rule_columns(
    tolerance="0.01",
    multiple=3,
    start_hour: int = 22,
    end_hour: int = 6,
    threshold: float = 0.5,
) -> dict[str, Column]:
    """Rule name to expression, in reporting order."""
    return {
        "price_mismatch": price_mismatch(tolerance),
        "inactive_supplier": inactive_supplier(),
        "negative_quantity": negative_quantity(),
        "timestamp_anomaly": timestamp_anomaly(),
        "price_spike": price_spike(multiple),
        "after_hours": after_hours(start_hour, end_hour),
        "risky_supplier": risky_supplier(threshold),
    }


def anomaly_types(flags: dict[str, Column]) -> Column:
    """Names of the rules that hold, in reporting order."""
    return F.array_compact(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in flags.items()])
    )


def severity(types: Column) -> Column:
    """'high', 'medium' or 'low' from an array of rule names."""
    high = F.array(*[F.lit(r) for r in HIGH_RULES])
    medium = F.array(*[F.lit(r) for r in MEDIUM_RULES])
    return (
        F.when(F.arrays_overlap(types, high), F.lit("high"))
        .when(F.arrays_overlap(types, medium), F.lit("medium"))
        .otherwise(F.lit("low"))
    )
