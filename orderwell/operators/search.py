"""Order search: listing rows, filters, sorting, interleaving and paging.

A listing row is an order (one per id, warehouse trimmed with blank as
null) joined to its product, with the product name.  Orders without a known
product are not listed.  Display turns a null warehouse and product name
into ''; sorting and filtering use the stored (null) warehouse.

Filters are ``Column`` predicates; a missing or empty argument switches a
filter off and yields ``None``.  They are plain comparisons on scanned
columns, so Spark pushes them to the Parquet scan where it can.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import ROUND_CEILING, Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwell.functions.joins import sized_broadcast
from orderwell.functions.money import parse_amount
from orderwell.functions.positions import with_positions
from orderwell.functions.text import blank_to_null, like_contains_pattern
from orderwell.sources.feeds import ORDER_COLUMNS, orders_once

LISTING_COLUMNS = (*ORDER_COLUMNS, "product_name")
# Columns the order list may sort by; any other key sorts by created_at.
SORT_KEYS = (
    "id",
    "created_at",
    "updated_at",
    "total_price",
    "quantity",
    "unit_price",
    "status",
    "priority",
    "supplier_id",
    "warehouse",
)
# Largest page the order list returns.
MAX_LIMIT = 10_000


# ---- rows -----------------------------------------------------------------


def stored_orders(raw_orders: DataFrame) -> DataFrame:
    """One row per order id with the twelve order columns; warehouse trimmed, blank as null."""
    once = orders_once(raw_orders, ORDER_COLUMNS)
    return once.withColumn("warehouse", blank_to_null("warehouse"))


def listing_base(raw_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Stored orders joined to their product (orders without one are dropped)."""
    names = sized_broadcast(products.select("product_id", "product_name"), products)
    return stored_orders(raw_orders).join(names, "product_id", "inner").select(*LISTING_COLUMNS)


def display(rows: DataFrame) -> DataFrame:
    """Listing columns as shown: null warehouse and product name as ''."""
    return rows.withColumns(
        {
            "warehouse": F.coalesce(F.col("warehouse"), F.lit("")),
            "product_name": F.coalesce(F.col("product_name"), F.lit("")),
        }
    )


def listing_rows(raw_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Listing rows as shown."""
    return display(listing_base(raw_orders, products))


# ---- filters --------------------------------------------------------------


def status_items(statuses) -> list[str]:
    """A comma list (or list) split, each item trimmed, empty items dropped; repeats kept."""
    if statuses is None:
        return []
    parts = statuses.split(",") if isinstance(statuses, str) else list(statuses)
    items = [p.strip() for p in parts if p is not None]
    return [p for p in items if p]


def filter_status(statuses) -> Column | None:
    """Status is one of the items (exact match); None when no item remains."""
    items = status_items(statuses)
    return F.col("status").isin(list(dict.fromkeys(items))) if items else None


def _equals(column: str, value) -> Column | None:
    if value is None or value == "":
        return None
    return F.col(column) == F.lit(value)


def filter_priority(priority) -> Column | None:
    """Priority equals the argument; None when it is missing or empty."""
    return _equals("priority", priority)


def filter_supplier(supplier_id) -> Column | None:
    """Supplier id equals the argument; None when it is missing or empty."""
    return _equals("supplier_id", supplier_id)


def filter_warehouse(warehouse) -> Column | None:
    """Equality on the stored warehouse; null warehouses never match."""
    return _equals("warehouse", warehouse)


def parse_instant(text) -> dt.datetime | None:
    """An ISO-8601 date or date-time as an aware UTC datetime; no zone means UTC."""
    if text is None:
        return None
    s = str(text).strip()
    if not s:
        return None
    try:
        value = dt.datetime.fromisoformat(s)
    except ValueError:
        return None
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    try:
        return value.astimezone(dt.timezone.utc)
    except OverflowError:  # the offset moves it past the first or last year
        end = dt.datetime.max if value.year == dt.MAXYEAR else dt.datetime.min
        return end.replace(tzinfo=dt.timezone.utc)


def filter_date_range(date_from=None, date_to=None) -> Column | None:
    """created_at >= date_from (time of day kept) and before the UTC midnight after date_to."""
    lo = parse_instant(date_from)
    hi = parse_instant(date_to)
    conds = []
    if lo is not None:
        conds.append(F.col("created_at") >= F.lit(lo))
    if hi is not None and hi.date() < dt.date.max:
        next_midnight = dt.datetime.combine(hi.date() + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        conds.append(F.col("created_at") < F.lit(next_midnight))
    return _all(conds)


# Largest total a decimal(18,2) holds.
MAX_TOTAL = Decimal("9999999999999999.99")


def filter_min_total(amount) -> Column | None:
    """total_price >= amount, exactly.

    Totals have two decimals, so the amount is rounded up to cents first;
    an amount beyond the largest total matches nothing, one below the
    smallest matches every total.
    """
    value = parse_amount(amount)
    if value is None:
        return None
    if value > MAX_TOTAL:
        return F.lit(False)
    if value < -MAX_TOTAL:
        return F.col("total_price").isNotNull()
    cents = value.quantize(Decimal("0.01"), rounding=ROUND_CEILING)
    return F.col("total_price") >= F.lit(cents)


def search_product_name(text) -> Column | None:
    """Case-insensitive containment with ``%`` and ``_`` as wildcards."""
    if text is None or text == "":
        return None
    return F.col("product_name").ilike(like_contains_pattern(str(text)))


def _all(conds: list[Column]) -> Column | None:
    out = None
    for c in conds:
        if c is not None:
            out = c if out is None else (out & c)
    return out


@dataclass(frozen=True)
class OrderFilters:
    """The order list's filters; each is off when its argument is missing or empty."""

    statuses: object = None
    priority: str | None = None
    supplier_id: str | None = None
    warehouse: str | None = None
    date_from: str | None = None
    date_to: str | None = None
    min_total: object = None
    search: str | None = None

    def order_predicate(self) -> Column | None:
        """Filters on order columns only."""
        return _all(
            [
                filter_status(self.statuses),
                filter_priority(self.priority),
                filter_supplier(self.supplier_id),
                filter_warehouse(self.warehouse),
                filter_date_range(self.date_from, self.date_to),
                filter_min_total(self.min_total),
            ]
        )

    def predicate(self) -> Column | None:
        return _all([self.order_predicate(), search_product_name(self.search)])

    @property
    def interleaves(self) -> bool:
        """Two or more status items (repeats count) interleave the statuses."""
        return len(status_items(self.statuses)) >= 2


def apply_filters(rows: DataFrame, filters: OrderFilters) -> DataFrame:
    """``rows`` passing every filter that is on."""
    pred = filters.predicate()
    return rows if pred is None else rows.filter(pred)


def count_orders(raw_orders: DataFrame, products: DataFrame, filters: OrderFilters) -> DataFrame:
    """One row, ``total``: orders passing every filter.

    The product join happens only when searching by product name; without a
    search, orders whose product is unknown count too.  Only the id and the
    filtered columns are read and de-duplicated.
    """
    needed = filter_columns(filters)
    if filters.search:
        rows = apply_filters(narrow_listing(raw_orders, products, needed, True), filters)
    else:
        rows = orders_once(raw_orders, ["id", *sorted(needed)])
        if "warehouse" in needed:
            rows = rows.withColumn("warehouse", blank_to_null("warehouse"))
        pred = filters.order_predicate()
        rows = rows if pred is None else rows.filter(pred)
    return rows.agg(F.count(F.lit(1)).alias("total"))


# ---- sorting and paging ----------------------------------------------------


def sort_order(sort: str = "created_at", order: str = "desc") -> list[Column]:
    """The list's ordering: a whitelisted key (else created_at), nulls last ascending, id breaks ties."""
    key = sort if sort in SORT_KEYS else "created_at"
    ascending = isinstance(order, str) and order.lower() == "asc"
    first = F.col(key).asc_nulls_last() if ascending else F.col(key).desc_nulls_first()
    return [first] if key == "id" else [first, F.col("id").asc()]


def newest_first() -> list[Column]:
    """created_at descending, then id."""
    return [F.col("created_at").desc(), F.col("id").asc()]


def _whole_number(value, default: int) -> int:
    """An integer argument, or ``default`` when it is missing or not a whole number."""
    try:
        return int(str(value).strip())
    except (TypeError, ValueError):
        return default


def clamp_limit(limit, negative: int = 100, default: int = 20) -> int:
    """Page size between 1 and 10,000; a negative size becomes ``negative``, text that is no number ``default``."""
    n = _whole_number(limit, default)
    if n < 0:
        n = negative
    return max(1, min(n, MAX_LIMIT))


def clamp_page_size(limit, default: int = 20) -> int:
    """Page size of the supplier and product lists: below 1 becomes 1, above 10,000 becomes 10,000."""
    return max(1, min(_whole_number(limit, default), MAX_LIMIT))


def clamp_offset(offset) -> int:
    """Rows to skip: at least 0, and 0 for text that is no number."""
    return max(0, _whole_number(offset, 0))


# Rows up to the end of a page beyond which the page is deep.
DEEP_PAGE = 100_000


def page(rows: DataFrame, order: list[Column], limit: int, offset: int) -> DataFrame:
    """Rows at positions offset+1 .. offset+limit of ``order``, with ``position``.

    Planned as a per-task top-(offset+limit) merged once; the position is
    numbered over the page only.  For deep pages, whose merge would not fit a
    task, all rows are placed by task offsets instead.
    """
    if offset + limit > DEEP_PAGE:
        placed = with_positions(rows, order).filter(F.col("position").between(offset + 1, offset + limit))
        return placed.select(F.col("position").cast("bigint").alias("position"), *rows.columns)
    taken = rows.orderBy(*order).offset(offset).limit(limit)
    numbered = taken.withColumn("_k", F.row_number().over(Window.orderBy(*order)))
    return numbered.select(
        (F.col("_k") + F.lit(offset)).cast("bigint").alias("position"), *rows.columns
    )


def status_rank(rows: DataFrame, depth: int | None = None) -> DataFrame:
    """Add ``_rank``: newest-first place of the row within its status.

    With ``depth`` only ranks up to ``depth`` are kept, which Spark applies
    per task before the shuffle unless ``depth`` is large.
    """
    w = Window.partitionBy("status").orderBy(F.desc("created_at"), F.asc("id"))
    ranked = rows.withColumn("_rank", F.row_number().over(w))
    return ranked if depth is None else ranked.filter(F.col("_rank") <= depth)


def sort_orders(rows: DataFrame, sort: str = "created_at", order: str = "desc") -> DataFrame:
    """Every row with its dense 1-based ``position`` in the list's order."""
    positioned = with_positions(rows, sort_order(sort, order))
    return positioned.select(F.col("position").cast("bigint").alias("position"), *rows.columns)


def interleave_by_status(
    rows: DataFrame, statuses, sort: str = "created_at", order: str = "desc"
) -> DataFrame:
    """Rows of the given statuses ordered by newest-first rank within status, then by the sort.

    Ranks are positions within each status computed across tasks, so a
    status holding most orders is not gathered in one task.
    """
    kept = rows.filter(filter_status(statuses)) if status_items(statuses) else rows
    ranked = with_positions(kept, newest_first(), name="_rank", group=["status"])
    positioned = with_positions(ranked, [F.col("_rank").asc(), *sort_order(sort, order)])
    return positioned.select(F.col("position").cast("bigint").alias("position"), *rows.columns)


def sort_key(sort: str = "created_at") -> str:
    """The column the list sorts by."""
    return sort if sort in SORT_KEYS else "created_at"


def filter_columns(filters: OrderFilters) -> set[str]:
    """Order columns the given filters read."""
    used = {
        "status": bool(status_items(filters.statuses)),
        "priority": bool(filters.priority),
        "supplier_id": bool(filters.supplier_id),
        "warehouse": bool(filters.warehouse),
        "created_at": parse_instant(filters.date_from) is not None or parse_instant(filters.date_to) is not None,
        "total_price": parse_amount(filters.min_total) is not None,
    }
    return {c for c, on in used.items() if on}


def narrow_listing(raw_orders: DataFrame, products: DataFrame, columns: set[str], names: bool) -> DataFrame:
    """Listed orders (known product) with only ``id``, ``product_id`` and ``columns``.

    Pages are chosen on these narrow rows, so the de-duplication shuffle
    carries a few columns instead of whole orders.  ``names`` adds the
    product name (for searching).
    """
    cols = ["id", "product_id", *sorted(columns - {"id", "product_id"})]
    once = orders_once(raw_orders, cols)
    if "warehouse" in cols:
        once = once.withColumn("warehouse", blank_to_null("warehouse"))
    if names:
        known = sized_broadcast(products.select("product_id", "product_name"), products)
        return once.join(known, "product_id", "inner")
    known = sized_broadcast(products.select("product_id"), products)
    return once.join(known, "product_id", "left_semi")


def fetch_page(raw_orders: DataFrame, products: DataFrame, keys: DataFrame) -> DataFrame:
    """Full listing rows for a page: ``keys`` has ``position`` and ``id`` (at most a page of rows).

    The page is broadcast and joined with the order feed, so only the page's
    orders are de-duplicated and widened.
    """
    # A page holds at most 10,000 rows.
    picked = raw_orders.join(F.broadcast(keys.select("id", "position")), "id", "inner")
    once = orders_once(picked, (*ORDER_COLUMNS, "position")).withColumn("warehouse", blank_to_null("warehouse"))
    names = sized_broadcast(products.select("product_id", "product_name"), products)
    return display(once.join(names, "product_id", "inner").select("position", *LISTING_COLUMNS))


@dataclass(frozen=True)
class Page:
    """One page of the order list: ``data`` (position and listing columns) and ``total`` (one row).

    Both are lazy, but for the ranks of deep interleaved pages; ``total`` is
    right even when the page is past the end.
    """

    data: DataFrame
    total: DataFrame


def order_page(
    raw_orders: DataFrame,
    products: DataFrame,
    filters: OrderFilters = OrderFilters(),
    sort: str = "created_at",
    order: str = "desc",
    limit: int = 20,
    offset: int = 0,
) -> Page:
    """The filtered, sorted (or interleaved) page and the number of matches.

    The page is chosen on narrow rows (id, sort key, filtered columns) and
    only its orders are read in full; the total counts the same narrow rows.
    """
    n = clamp_limit(limit)
    o = clamp_offset(offset)
    needed = filter_columns(filters) | {sort_key(sort)}
    if filters.interleaves:
        needed |= {"status", "created_at"}
    matches = apply_filters(narrow_listing(raw_orders, products, needed, bool(filters.search)), filters)
    ordering = sort_order(sort, order)
    if filters.interleaves:
        depth = o + n
        if depth <= int(raw_orders.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
            ranked = status_rank(matches, depth)
        else:
            # Spark no longer cuts ranks per task, and would rank a whole status in one.
            ranked = with_positions(matches, newest_first(), name="_rank", group=["status"]).filter(F.col("_rank") <= depth)
        keys = page(ranked, [F.col("_rank").asc(), *ordering], n, o)
    else:
        keys = page(matches, ordering, n, o)
    total = matches.agg(F.count(F.lit(1)).alias("total"))
    return Page(fetch_page(raw_orders, products, keys), total)


def list_orders(
    raw_orders: DataFrame,
    products: DataFrame,
    filters: OrderFilters = OrderFilters(),
    sort: str = "created_at",
    order: str = "desc",
    limit: int = 20,
    offset: int = 0,
) -> DataFrame:
    """One page of the list as flat rows, each carrying ``total``, the number of matches."""
    result = order_page(raw_orders, products, filters, sort, order, limit, offset)
    return result.data.withColumn("total", result.total.select(F.col("total")).scalar().cast("bigint"))


# Most rows that the newest page looks at on its quick way.
NEWEST_ROWS = 25_000


def newest_orders_page(raw_orders: DataFrame, products: DataFrame, limit: int = 20, offset: int = 0) -> DataFrame:
    """The default list page: newest first, limit and offset clamped.

    Redelivered copies sort next to each other, so the newest rows of the feed
    hold the newest orders, and no order has to be shuffled to find them.  Only
    where copies fill these rows, or for deep pages, all orders are collapsed
    first.
    """
    n, o = clamp_limit(limit), clamp_offset(offset)
    taken = 2 * (o + n) + 100
    if taken <= NEWEST_ROWS:
        known = sized_broadcast(products.select("product_id"), products)
        rows = raw_orders.select("id", "product_id", "created_at").join(known, "product_id", "left_semi")
        newest = rows.select("id", "created_at").orderBy(*newest_first()).limit(taken).collect()
        times = {r.id: r.created_at for r in newest}
        if len(times) >= o + n or len(newest) < taken:
            picked = list(times)[o : o + n]
            keys = raw_orders.sparkSession.createDataFrame([(i, o + k + 1) for k, i in enumerate(picked)], "id string, position bigint")
            if picked:
                span = F.col("created_at").between(F.lit(times[picked[-1]]), F.lit(times[picked[0]]))
                raw_orders = raw_orders.filter(span)
            return fetch_page(raw_orders, products, keys)
    keys = page(narrow_listing(raw_orders, products, {"created_at"}, False), newest_first(), n, o)
    return fetch_page(raw_orders, products, keys)


def order_detail(raw_orders: DataFrame, products: DataFrame, suppliers: DataFrame, ids=None) -> DataFrame:
    """Each order with product and supplier names; unknown or unmatched ids give no row."""
    base = stored_orders(raw_orders)
    if ids is not None:
        base = base.filter(F.col("id").isin(list(ids)))
    names = sized_broadcast(products.select("product_id", "product_name"), products)
    sups = sized_broadcast(suppliers.select("supplier_id", "supplier_name"), suppliers)
    joined = base.join(names, "product_id", "inner").join(sups, "supplier_id", "inner")
    return display(joined.select(*LISTING_COLUMNS, "supplier_name")).withColumn(
        "supplier_name", F.coalesce(F.col("supplier_name"), F.lit(""))
    )
