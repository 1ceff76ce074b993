"""All sales reports from a few shared totals.

One scan of the order lines gives their totals for a few groupings (``GROUPINGS``), each fine enough
for several reports; the reports then read only totals. Totals add up: those of two
sets of lines are the sums of both, and a line is taken out again by a weight of -1. So they can
also be kept current as lines arrive or are replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersight.functions.clock import hour_of_day
from ordersight.functions.money import STATUS, failed, line_amount, money, paid, round_money
from ordersight.operators.relational import top_k
from ordersight.plans import reports
from ordersight.schema import ORDER_SCHEMA, YEARLY_SCHEMA

PRICE_BAND = "price_band"
FREE, CHEAP = "free", "under a dollar"

#: Columns of each grouping besides the payment status. The last two are those of the yearly export.
GROUPINGS: dict[str, tuple[str, ...]] = {
    "market": ("country", "payment_type", "product_category", "website", PRICE_BAND),
    "products": ("country", "product_name"),
    "times": ("country", "order_time"),
    "customers": ("customer_id", "customer_name", "country"),
    "days": ("order_date",),
    "years": ("order_year", "product_category", "product_name"),
    "hours": ("order_hour",),
}
YEARLY_GROUPINGS = ("years", "hours")
DATED_GROUPINGS = tuple(g for g in GROUPINGS if g not in YEARLY_GROUPINGS)

_FIELDS = {f.name: f.dataType for f in [*ORDER_SCHEMA.fields, *YEARLY_SCHEMA.fields]} | {PRICE_BAND: T.StringType()}
_KEYS = (STATUS, *dict.fromkeys(c for columns in GROUPINGS.values() for c in columns))
_SUMS = {
    "lines": "bigint", "named_lines": "bigint", "known_units": "bigint", "units": "bigint", "known_amounts": "bigint", "amount": "decimal(38,2)",
}
TOTALS_SCHEMA = T.StructType([
    T.StructField("grouping", T.StringType()), *[T.StructField(k, _FIELDS[k]) for k in _KEYS],
    *[T.StructField(name, T.LongType() if kind == "bigint" else T.DecimalType(38, 2)) for name, kind in _SUMS.items()],
])


def with_year_and_hour(sales: DataFrame) -> DataFrame:
    """Order lines with the columns of the yearly export."""
    return sales.withColumns({"order_year": F.year("order_date"), "order_hour": hour_of_day("order_time")})


def sales_totals(sales: DataFrame, groupings: Iterable[str], weight: Column | None = None) -> DataFrame:
    """Totals of the lines for each of the groupings, as ``TOTALS_SCHEMA``, in one pass over ``sales``.

    Statuses other than paid and failed count as one. ``weight`` multiplies every line.
    """
    names = list(groupings)
    used = [k for k in _KEYS if k == STATUS or any(k in GROUPINGS[g] for g in names)]
    weight = F.lit(1) if weight is None else weight
    band = F.when(F.col("price") == 0, FREE).when((F.col("price") > 0) & (F.col("price") < 1), CHEAP)
    rows = sales.select(
        F.when(paid() | failed(), F.col(STATUS)).alias(STATUS), *[(band if k == PRICE_BAND else F.col(k)).alias(k) for k in used[1:]],
        weight.alias("lines"), F.when(F.col("product_name").isNotNull(), weight).alias("named_lines"),
        F.when(F.col("qty").isNotNull(), weight).alias("known_units"), (F.col("qty") * weight).alias("units"),
        F.when(line_amount().isNotNull(), weight).alias("known_amounts"), (line_amount() * weight).alias("amount"),
    )
    # The bits of GROUPING_ID mark the columns that a grouping leaves out.
    number = {sum(1 << (len(used) - 1 - i) for i, k in enumerate(used) if k != STATUS and k not in GROUPINGS[g]): g for g in names}
    sets = [[F.col(STATUS), *[F.col(k) for k in GROUPINGS[g]]] for g in names]
    sums = [F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) for name, kind in _SUMS.items()]
    totals = rows.groupingSets(sets, *[F.col(k) for k in used]).agg(F.grouping_id().alias("_set"), *sums)
    name = F.create_map(*[F.lit(x) for pair in number.items() for x in pair])[F.col("_set").cast("int")]
    missing = {k: F.lit(None).cast(_FIELDS[k]) for k in _KEYS if k not in used}
    return totals.withColumns({"grouping": name, **missing}).select(TOTALS_SCHEMA.names)


def add_totals(totals: DataFrame) -> DataFrame:
    """Totals of the same group as one row."""
    sums = [F.sum(name).cast(kind).alias(name) for name, kind in _SUMS.items()]
    return totals.groupBy("grouping", *_KEYS).agg(*sums).select(TOTALS_SCHEMA.names)


def _units(where: Column | None = None) -> Column:
    def total(name: str) -> Column:
        return F.sum(F.when(where, F.col(name)) if where is not None else F.col(name))

    return F.when(total("known_units") > 0, total("units"))


def _revenue() -> Column:
    return round_money(F.when(F.sum("known_amounts") > 0, F.sum("amount")))


def _grouped(totals: DataFrame, grouping: str, where: Column, keys: list[str], **measures: Column) -> DataFrame:
    """Measures per group of ``keys`` that has lines."""
    rows = totals.where((F.col("grouping") == grouping) & where)
    found = rows.groupBy(*keys).agg(F.sum("lines").alias("_lines"), *[m.alias(name) for name, m in measures.items()])
    return found.where("_lines > 0").drop("_lines")


def _top_groups(totals: DataFrame, grouping: str, where: Column, keys: list[str], k: int) -> DataFrame:
    return top_k(_grouped(totals, grouping, where, keys, transactions=F.sum("lines")), "transactions", k, tie_keys=keys)


def _products(totals: DataFrame) -> DataFrame:
    return _grouped(totals, "products", paid(), ["country", "product_name"], qty=_units())


def _time_sales(totals: DataFrame) -> DataFrame:
    return _grouped(totals, "times", paid(), ["country", "order_time"], sales=money(F.when(F.sum("known_amounts") > 0, F.sum("amount"))))


def _free_and_cheap(totals: DataFrame) -> DataFrame:
    cheap, free = (paid() & (F.col(PRICE_BAND) == band) for band in (CHEAP, FREE))

    def lines(where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, F.col("lines"))), F.lit(0))

    found = _grouped(
        totals, "market", F.col("website").isNotNull(), ["website"],
        total_sales=_revenue(), under_dollar_qty=_units(cheap), free_qty=_units(free), _cheap=lines(cheap), _free=lines(free),
    )
    return found.where("_cheap > 0 AND _free > 0").drop("_cheap", "_free")


_CUSTOMER = ["customer_id", "customer_name", "country"]

#: How each report follows from the totals; the same rows and columns as ``reports.REPORTS``.
FROM_TOTALS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "sales_by_country": lambda t: _grouped(t, "market", paid(), ["country"], sales=_revenue()),
    "top_countries_by_sales": lambda t: top_k(FROM_TOTALS["sales_by_country"](t), "sales", 10, tie_keys=["country"]),
    "category_units_in_country": lambda t: _grouped(t, "market", paid() & (F.col("country") == "China"), ["product_category"], qty=_units()),
    "payment_types_by_country": lambda t: _grouped(t, "market", paid(), ["country", "payment_type"], transactions=F.sum("lines")),
    "top_product_by_country": lambda t: reports.best_products_by_country(_products(t)),
    "top_product_by_country_literal": lambda t: reports.best_products_of_any_country(_products(t)),
    "units_by_time": lambda t: _grouped(t, "times", paid(), ["order_time"], qty=_units()),
    "units_by_year": lambda t: _grouped(t, "years", paid(), ["order_year"], qty=_units()),
    "category_units_by_year": lambda t: _grouped(t, "years", paid(), ["product_category", "order_year"], qty=_units()),
    "top_products_by_year": lambda t: reports.best_products_of_years(_grouped(t, "years", paid(), ["order_year", "product_name"], qty=_units())),
    "busiest_hours": lambda t: _grouped(t, "hours", paid(), ["order_hour"], transactions=F.sum("named_lines")),
    "busiest_dates": lambda t: _grouped(t, "days", paid(), ["order_date"], transactions=F.sum("named_lines")),
    "category_transactions": lambda t: top_k(
        _grouped(t, "market", paid(), ["product_category"], transactions=F.sum("lines")), "transactions", 10, descending=False, tie_keys=["product_category"]
    ),
    "top_customers_successful": lambda t: _top_groups(t, "customers", paid(), _CUSTOMER, 10),
    "top_customers_failed": lambda t: _top_groups(t, "customers", failed(), _CUSTOMER, 10),
    "website_country_successes": lambda t: _top_groups(t, "market", paid(), ["country", "website"], 15),
    "website_country_failures": lambda t: _top_groups(t, "market", failed(), ["country", "website"], 15),
    "website_successes": lambda t: _top_groups(t, "market", paid(), ["website"], 15),
    "am_pm_sales": lambda t: reports.am_pm_sales(_time_sales(t)),
    "website_free_and_cheap_units": _free_and_cheap,
}

_GROUPING_OF = {
    **dict.fromkeys(("top_product_by_country", "top_product_by_country_literal"), "products"),
    **dict.fromkeys(("units_by_time", "am_pm_sales"), "times"),
    **dict.fromkeys(("units_by_year", "category_units_by_year", "top_products_by_year"), "years"),
    **dict.fromkeys(("top_customers_successful", "top_customers_failed"), "customers"),
    "busiest_hours": "hours", "busiest_dates": "days",
}


def groupings_for(names: Iterable[str]) -> list[str]:
    """The groupings that these reports read."""
    used = {_GROUPING_OF.get(name, "market") for name in names}
    return [g for g in GROUPINGS if g in used]
