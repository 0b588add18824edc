"""Transform carts into priced order lines."""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import discount_amount
from tillhouse.functions.choices import seeded_choice
from tillhouse.functions.dates import date_key
from tillhouse.operators.constraints import (
    filter_accepted,
    conform,
    init_validation,
    serialize_rejected_records,
)
from tillhouse.operators.groups import join_group_summary
from tillhouse.operators.merge import with_generated_keys
from tillhouse.operators.ordering import EVERY_ROW, number_repeats, number_rows
from tillhouse.schemas import FACT_ORDERS
from tillhouse.scratch import materialize
from tillhouse.session import partitions_for
from tillhouse.transforms.calendar import FIRST_DAY, LAST_DAY

# Order discount percentages, with each entry equally likely, and the seed used to sample them.
DISCOUNTS = (0, 0, 0, 5, 10, 15, 20)
DISCOUNT_SEED = 42

# Records that match on these columns are duplicates of the same cart version.
CART_CONTENT_COLUMNS = ("id", "user_id", "placed_at", "products")

_LINE_COLUMNS = (
    "pos",
    "item_index",
    *(name for name in FACT_ORDERS.columns if name != FACT_ORDERS.key),
)


@dataclass(frozen=True)
class OrderHistory:
    """Settings for replicating carts as orders `cycles` times, with dates spread evenly from `start` towards `end`."""

    start: date = FIRST_DAY
    end: date = LAST_DAY
    cycles: int = 100

    def __post_init__(self) -> None:
        if self.cycles < 1 or self.end < self.start:
            raise ValueError(
                f"An order history needs at least one cycle and one day: {self}"
            )


class NumberedCarts(NamedTuple):
    """`rows` holds the carts of known users, with `user_key`, a 1-based `order_no` and a 0-based date `slot`."""

    rows: DataFrame
    slots: int
    orders: int
    of_unknown_users: DataFrame


class FactLines(NamedTuple):
    """Fact table rows, plus the lines that failed validation and the unsellable items, with rejection reasons."""

    facts: DataFrame
    refused: DataFrame
    unsellable: DataFrame


def explode_cart_items(carts: DataFrame) -> DataFrame:
    """Return one row per item with a 0-based `item_index`. Null items have null fields; quantity defaults to 1."""
    return (
        carts.selectExpr("*", "posexplode(products) AS (item_index, _item)")
        .selectExpr("*", "_item.product_id", "coalesce(_item.quantity, 1) AS quantity")
        .drop("products", "_item")
    )


def look_up_users(carts: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Add `user_key`, which is null for unknown users."""
    return carts.join(dim_user.select("user_id", "user_key"), "user_id", "left")


def look_up_products(items: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Add `product_key` and the current price as `unit_price`, null for an unknown product."""
    return items.join(
        dim_product.selectExpr("product_id", "product_key", "price AS unit_price"),
        "product_id",
        "left",
    )


def resolve_items(
    carts: DataFrame, dim_user: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Return each cart item with its surrogate keys, price and `outcome`: 'kept', or the reason a load drops it."""
    items = look_up_products(
        explode_cart_items(look_up_users(carts, dim_user)), dim_product
    )
    return items.selectExpr(
        "*",
        """CASE WHEN user_key IS NULL THEN 'unknown_user'
                WHEN product_key IS NULL THEN 'unknown_product'
                WHEN unit_price IS NULL THEN 'no_price'
                ELSE 'kept' END AS outcome""",
    )


def number_carts(carts: DataFrame, dim_user: DataFrame) -> NumberedCarts:
    """Number the carts in arrival order.

    Every cart consumes a date slot, but duplicates are assigned the slot of their first occurrence. Every cart
    of a known user gets an order number, even if it has no items.
    """
    carts_with_user_key = look_up_users(
        carts.select("pos", *CART_CONTENT_COLUMNS), dim_user
    )
    numbered = number_rows(
        carts_with_user_key,
        ["pos"],
        {"cart_no": EVERY_ROW, "order_no": "user_key IS NOT NULL"},
    )
    orders = numbered.rows.filter("user_key IS NOT NULL")
    duplicate_groups = (
        orders.groupBy(*CART_CONTENT_COLUMNS)
        .agg(F.expr("min(cart_no) AS original_no"), F.expr("count(*) AS deliveries"))
        .filter("deliveries > 1")
    )
    orders_with_slots = join_group_summary(
        orders, duplicate_groups, CART_CONTENT_COLUMNS, "left"
    ).selectExpr(
        "pos",
        "user_key",
        "products",
        "order_no",
        "coalesce(original_no, cart_no) - 1 AS slot",
    )
    unknown_user_carts = numbered.rows.filter("user_key IS NULL").select(
        "pos", *CART_CONTENT_COLUMNS
    )
    return NumberedCarts(
        orders_with_slots,
        numbered.counts["cart_no"],
        numbered.counts["order_no"],
        unknown_user_carts,
    )


def replicate(df: DataFrame, cycles: int, num_partitions: int) -> DataFrame:
    """Replicate each row once per 0-based `cycle`. Repartition first, since a small input can explode to many rows."""
    if cycles == 1:
        return df.withColumn("cycle", F.lit(0))
    return df.repartition(num_partitions).selectExpr(
        "*", f"explode(sequence(0, {cycles - 1})) AS cycle"
    )


def replicate_over_history(
    df: DataFrame, carts: NumberedCarts, history: OrderHistory
) -> DataFrame:
    """Replicate rows derived from numbered carts for each cycle, adding `order_id`, `order_date` and `date_key`."""
    num_partitions = partitions_for(df.sparkSession, carts.orders * history.cycles)
    return _with_order_columns(
        replicate(df, history.cycles, num_partitions), carts, history
    )


def _with_order_columns(
    replicated: DataFrame, carts: NumberedCarts, history: OrderHistory
) -> DataFrame:
    elapsed_fraction = f"double(cycle * {carts.slots}L + slot) / double({history.cycles * carts.slots}L)"
    dated = replicated.selectExpr(
        "*",
        f"cycle * {carts.orders}L + order_no AS order_id",
        f"date_add(DATE'{history.start}', int(floor({elapsed_fraction} * {(history.end - history.start).days}))) AS order_date",
    )
    return dated.withColumn("date_key", date_key("order_date"))


def with_discounts(df: DataFrame, discounts: DataFrame | None = None) -> DataFrame:
    """Add each order's `discount_pct` from `discounts` if given (0 if unmatched), or sample it deterministically."""
    if discounts is None:
        return df.withColumn(
            "discount_pct", seeded_choice(F.col("order_id"), DISCOUNTS, DISCOUNT_SEED)
        )
    return df.join(
        discounts.select("order_id", "discount_pct"), "order_id", "left"
    ).fillna(0, ["discount_pct"])


def price_lines(lines: DataFrame) -> DataFrame:
    """Add the per-unit discount, net price and revenue. Only the discount is rounded."""
    discounted = lines.withColumn(
        "discount_amt", discount_amount(F.col("unit_price"), F.col("discount_pct"))
    )
    return discounted.selectExpr(
        "*",
        "unit_price - discount_amt AS net_price",
        "(unit_price - discount_amt) * quantity AS revenue",
    )


def build_order_headers(carts: NumberedCarts, history: OrderHistory) -> DataFrame:
    """Return one row per order, including orders with no lines."""
    orders = with_discounts(
        replicate_over_history(carts.rows.drop("products"), carts, history)
    )
    return orders.select(
        "pos", "order_id", "user_key", "order_date", "date_key", "discount_pct"
    )


def _look_up_item_prices(carts: NumberedCarts, dim_product: DataFrame) -> DataFrame:
    """Join cart items to their prices. For unpriced items, `unsellable` holds the rejection reason and record."""
    rejection = F.struct(
        F.expr("IF(product_key IS NULL, 'unknown product', 'no price') AS reason"),
        F.expr("struct(pos, item_index, user_key, product_id, quantity) AS record"),
    )
    items = look_up_products(explode_cart_items(carts.rows), dim_product)
    return items.withColumn("unsellable", F.when(F.isnull("unit_price"), rejection))


def _filter_sellable_items(items: DataFrame) -> DataFrame:
    return items.filter("unsellable IS NULL").drop("unsellable")


def filter_unsellable_items(items: DataFrame) -> DataFrame:
    """Return the `reason` and `record` of each unsellable item, given items or lines with an `unsellable` column."""
    return items.select("unsellable.*").filter("reason IS NOT NULL")


def build_order_lines(
    carts: NumberedCarts,
    dim_product: DataFrame,
    history: OrderHistory,
    discounts: DataFrame | None = None,
    keep_unsellable: bool = False,
) -> DataFrame:
    """Return one row per cycle and priced item, with `pos`, `item_index` and all fact columns except the line ID.

    Products are joined once, before rows are replicated across cycles. Column constraints are not yet enforced.
    With `keep_unsellable`, each unpriced item is included once so that `filter_unsellable_items` can extract it.
    """
    items = replicate_over_history(
        _look_up_item_prices(carts, dim_product), carts, history
    )
    items = items.filter("unsellable IS NULL OR cycle = 0")
    lines = price_lines(with_discounts(items, discounts)).select(
        *_LINE_COLUMNS, "unsellable"
    )
    return lines if keep_unsellable else _filter_sellable_items(lines)


def build_fact_lines(
    carts: NumberedCarts,
    dim_product: DataFrame,
    history: OrderHistory,
    last_line_id: int,
    discounts: DataFrame | None = None,
) -> FactLines:
    """Build and validate order lines, assigning valid ones consecutive IDs after `last_line_id` by order and item.

    The lines are sorted directly when there is a single cycle or when they must be joined to `discounts`.
    """
    if history.cycles > 1 and discounts is None:
        return _build_multi_cycle_lines(carts, dim_product, history, last_line_id)
    lines = build_order_lines(
        carts, dim_product, history, discounts, keep_unsellable=True
    ).withColumns(
        {
            "reason": F.col("unsellable.reason"),
            "record": F.when(F.isnull("unsellable"), F.struct(*_LINE_COLUMNS)),
        }
    )
    lines = with_generated_keys(
        conform(lines.drop("pos"), FACT_ORDERS),
        FACT_ORDERS.key,
        last_line_id,
        order_by=["order_id", "item_index"],
        dense_up_to=carts.orders * history.cycles,
    )
    rejected_lines = _filter_sellable_items(lines).filter("reason IS NOT NULL")
    return FactLines(
        filter_accepted(lines).select(*FACT_ORDERS.columns),
        rejected_lines,
        filter_unsellable_items(lines),
    )


def _build_multi_cycle_lines(
    carts: NumberedCarts,
    dim_product: DataFrame,
    history: OrderHistory,
    last_line_id: int,
) -> FactLines:
    """Sort the items once and derive each cycle's line IDs from that ordering, skipping rejected lines.

    Whether a line passes validation depends on the discount sampled for its order, so items that fail under
    at least one possible discount are validated for every cycle first.
    """
    items_with_prices = _look_up_item_prices(carts, dim_product).drop("product_id")
    numbered = number_rows(
        items_with_prices,
        ["order_no", "item_index"],
        {"item_no": "unsellable IS NULL"},
        carts.orders,
    ).rows
    items = _filter_sellable_items(numbered)
    item_discount_pairs = init_validation(items).withColumn(
        "discount_pct", F.explode(F.lit(sorted(set(DISCOUNTS))))
    )
    at_risk_items = (
        conform(price_lines(item_discount_pairs), FACT_ORDERS)
        .filter("reason IS NOT NULL")
        .select("record.*")
        .distinct()
    )
    at_risk_lines = price_lines(
        with_discounts(replicate_over_history(at_risk_items, carts, history))
    )
    at_risk_lines = conform(
        at_risk_lines.withColumn("record", F.struct(*_LINE_COLUMNS)), FACT_ORDERS
    )
    rejected_lines = serialize_rejected_records(
        at_risk_lines.filter("reason IS NOT NULL")
    )
    rejected_lines = materialize(
        rejected_lines.select("cycle", "item_no", "reason", "record"), "refused"
    )

    accepted_items = number_repeats(
        items.drop("pos", "item_index"), "item_no", history.cycles, rejected_lines
    )
    lines = price_lines(
        with_discounts(_with_order_columns(accepted_items, carts, history))
    )
    lines = conform(
        lines.withColumn(FACT_ORDERS.key, F.expr(f"item_no + {last_line_id}")),
        FACT_ORDERS,
    )
    return FactLines(
        filter_accepted(lines).select(*FACT_ORDERS.columns),
        rejected_lines,
        filter_unsellable_items(numbered),
    )


def compute_daily_order_totals(
    carts: NumberedCarts, dim_product: DataFrame, history: OrderHistory
) -> DataFrame:
    """Return daily totals, before discounts, of the lines that `build_order_lines` would produce.

    Each cart is aggregated before replication, so the cycles multiply orders instead of lines and
    counting orders needs no distinct count.
    """
    cart_totals = (
        _filter_sellable_items(_look_up_item_prices(carts, dim_product))
        .groupBy("order_no", "slot")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("sum(quantity) AS units"),
            F.expr("sum(unit_price * quantity) AS gross_amount"),
        )
    )
    return (
        replicate_over_history(cart_totals, carts, history)
        .groupBy("order_date")
        .agg(
            F.expr("sum(lines) AS lines"),
            F.expr("count(*) AS orders"),
            F.expr("min(order_id) AS first_order_id"),
            F.expr("max(order_id) AS last_order_id"),
            F.expr("sum(units) AS units"),
            F.expr("sum(gross_amount) AS gross_amount"),
        )
    )
