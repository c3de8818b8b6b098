"""Order line predicates and sales measures that account for returns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, lit, try_divide, when

from tillmark.functions.ids import is_true

MONEY = "decimal(29,2)"


def is_effective() -> Column:
    """Check that the line's order is flagged as effective (successful). A null flag counts as false."""
    return is_true(col("if_eff_order_tag"))


def is_purchase() -> Column:
    """Check that the sale line is effective, has a date and has a positive quantity (not a return)."""
    return is_effective() & (col("sales_qty") > 0) & col("date_id").isNotNull()


def net_amount() -> Column:
    """Compute a line's net amount. Quantity determines the sign, since returns are stored with either sign."""
    quantity = col("sales_qty")
    amount = col("order_rrp_amt")
    return coalesce(
        when(quantity > 0, amount).when(quantity < 0, -F.abs(amount)), lit(0)
    )


def total(values: Column | str) -> Column:
    """Sum the values, returning 0 for empty or all-null input."""
    return coalesce(F.sum(values), lit(0))


def money_total(amounts: Column | str) -> Column:
    """Sum the amounts and cast to ``MONEY``, returning 0 for empty or all-null input."""
    return total(amounts).cast(MONEY)


def net_sales(condition: Column | None = None) -> Column:
    """Sum sales minus returns over a group's lines, optionally filtered by ``condition``."""
    return money_total(
        net_amount() if condition is None else when(condition, net_amount())
    )


def reported_sales() -> Column:
    """Return net sales, or null if the group has only sales or only returns and all its amounts are null."""
    missing_amount = col("order_rrp_amt").isNull()
    quantity = col("sales_qty")
    is_unknown = bool_and(is_true(missing_amount & (quantity > 0))) | bool_and(
        is_true(missing_amount & (quantity < 0))
    )
    return when(~is_unknown, net_sales())


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is 0 or null."""
    numerator_col, denominator_col = (
        col(arg) if isinstance(arg, str) else arg for arg in (numerator, denominator)
    )
    return try_divide(numerator_col.cast("double"), denominator_col.cast("double"))
