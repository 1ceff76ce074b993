"""Ready-to-run jobs: each takes a session and the folder holding the tables
(``order_lines.parquet``, ``order_lines_yearly.parquet``, ``order_messages.parquet``)
and returns the result DataFrame, still lazy where the job allows it.

Jobs that must write (sinks, streams, partitioned tables) do so under a fresh
folder of the session's shared checkpoint root (see ``ordersight.session``)
and return what they wrote, read back.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ordersight.operators import baskets, clean, derive, parse, sequence
from ordersight.plans import (
    affinity, audience, customers, feed, history, journeys, models, payments, publish, rankings, reports, sharing, sketches, trends, views,
)
from ordersight.schema import ORDER_SCHEMA
from ordersight.session import run_dir
from ordersight.sources import messages
from ordersight.sources.csv_files import csv_overwrite_sink
from ordersight.sources.messages import file_message_stream
from ordersight.sources.tables import ORDER_MESSAGES, read_order_lines, read_order_messages, read_yearly_order_lines
from ordersight.streaming import dedupe, landing, live_reports, recoveries, running, sales_stream, upsert_stream
from ordersight.streaming.common import BACKFILL_TRIGGER, run_to_completion

STORED_SALES_SCHEMA = T.StructType([*ORDER_SCHEMA.fields, T.StructField("order_year", T.IntegerType(), True)])


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_order_lines(spark, tables_dir)


def _yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_yearly_order_lines(spark, tables_dir)


# ---------------------------------------------------------------- derivations

def derive_order_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with their calendar year."""
    return derive.derive_order_year(_sales(spark, tables_dir))


def derive_order_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with the hour of day parsed from the order time."""
    return derive.derive_order_hour(_sales(spark, tables_dir))


def derive_time_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded paid revenue per country and raw order time."""
    return reports.derive_time_sales(_sales(spark, tables_dir))


# -------------------------------------------------------------------- reports

def top_countries_by_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten countries with the highest paid revenue."""
    return reports.top_countries_by_sales(_sales(spark, tables_dir))


def category_units_in_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid units per category in China."""
    return reports.category_units_in_country(_sales(spark, tables_dir), "China")


def payment_types_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid lines per country and payment type."""
    return reports.payment_types_by_country(_sales(spark, tables_dir))


def top_product_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's best-selling product names, ties kept."""
    return reports.top_product_by_country(_sales(spark, tables_dir))


def top_product_by_country_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best-product report as first written, matching maxima across countries."""
    return reports.top_product_by_country_literal(_sales(spark, tables_dir))


def units_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid units per raw order time."""
    return reports.units_by_time(_sales(spark, tables_dir))


def units_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid units per year of the yearly export."""
    return reports.units_by_year(_yearly(spark, tables_dir))


def category_units_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid units per category and year of the yearly export."""
    return reports.category_units_by_year(_yearly(spark, tables_dir))


def top_products_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five best product names per year, 2018 to 2021."""
    return reports.top_products_by_year(_yearly(spark, tables_dir))


def busiest_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid lines per hour of the yearly export, busiest first."""
    return reports.busiest_hours(_yearly(spark, tables_dir))


def busiest_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid lines per calendar day, busiest first."""
    return reports.busiest_dates(_sales(spark, tables_dir))


def category_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten categories with the fewest paid lines."""
    return reports.category_transactions(_sales(spark, tables_dir))


def top_customers_successful(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customers with the most paid lines."""
    return reports.top_customers_successful(_sales(spark, tables_dir))


def top_customers_failed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customers with the most failed payments."""
    return reports.top_customers_failed(_sales(spark, tables_dir))


def website_country_successes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen (country, website) pairs with the most paid lines."""
    return reports.website_country_successes(_sales(spark, tables_dir))


def website_country_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen (country, website) pairs with the most failed payments."""
    return reports.website_country_failures(_sales(spark, tables_dir))


def website_successes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen websites with the most paid lines."""
    return reports.website_successes(_sales(spark, tables_dir))


def sales_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid revenue per country."""
    return reports.sales_by_country(_sales(spark, tables_dir))


def am_pm_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PM and AM paid revenue per country that sold in both halves of the day."""
    return reports.am_pm_sales(reports.derive_time_sales(_sales(spark, tables_dir)))


def website_free_and_cheap_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per website: total revenue, paid sub-dollar units and paid free units."""
    return reports.website_free_and_cheap_units(_sales(spark, tables_dir))


# ------------------------------------------------------------- more analyses

def daily_sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid revenue, units and lines per day."""
    return trends.daily_sales_trend(_sales(spark, tables_dir))


def monthly_category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid revenue and units per category and month."""
    return trends.monthly_category_sales(_sales(spark, tables_dir))


def category_units_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid units per category and year with the change from the year before."""
    return trends.category_units_year_over_year(_yearly(spark, tables_dir))


def hourly_sales_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid units and revenue per parsed hour of day."""
    return trends.hourly_sales_profile(_sales(spark, tables_dir))


def payment_failure_rate_by_website(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure rate per website and payment type."""
    return payments.payment_failure_rate_by_website(_sales(spark, tables_dir))


def failure_reasons_by_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed payments per payment type and reason."""
    return payments.failure_reasons_by_payment_type(_sales(spark, tables_dir))


def payment_type_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment type's share of a country's paid revenue."""
    return payments.payment_type_revenue_share(_sales(spark, tables_dir))


def partially_failed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with both paid and failed lines, with each outcome's lines and amounts."""
    return payments.partially_failed_orders(_sales(spark, tables_dir))


def website_failure_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Website days whose failure rate is at least twice the website's usual rate."""
    return payments.website_failure_spikes(_sales(spark, tables_dir))


def hourly_failure_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure rate per parsed hour of day."""
    return payments.hourly_failure_profile(_sales(spark, tables_dir))


def category_price_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid lines, units and revenue per category and price band."""
    return trends.category_price_bands(_sales(spark, tables_dir))


def payment_retry_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed payments per customer and day, and how many were followed by a paid line."""
    return payments.payment_retry_outcomes(_sales(spark, tables_dir))


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid sales for every combination of year, country, category and website, with all
    subtotals, exported as headerless CSV; returns the stored cube."""
    out = run_dir(spark, "sales_cube")
    trends.sales_cube(_sales(spark, tables_dir)).write.parquet(f"{out}/cube")
    cube = spark.read.parquet(f"{out}/cube")
    csv_overwrite_sink(cube, f"{out}/csv")
    return cube


def unified_sales_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both exports and the merged message feed as one table stored by year, each line once."""
    out = run_dir(spark, "unified_sales_history")
    feed_lines = merge_orders_into_sales(spark, tables_dir)
    history.store_sales_history(_sales(spark, tables_dir), _yearly(spark, tables_dir), feed_lines, out)
    return history.read_sales_history(spark, out)


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per customer."""
    return customers.customer_order_summary(_sales(spark, tables_dir))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of each first-purchase month active in later months."""
    return customers.customer_cohort_retention(_sales(spark, tables_dir))


def customers_in_many_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids seen with several countries or names."""
    return customers.customers_in_many_countries(_sales(spark, tables_dir))


def repeat_customer_rate_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each country's paying customers with two or more paid orders."""
    return customers.repeat_customer_rate_by_country(_sales(spark, tables_dir))


def category_revenue_rank_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's categories ranked by paid revenue."""
    return rankings.category_revenue_rank_by_country(_sales(spark, tables_dir))


def city_sales_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's top city by paid revenue and its share of the country's."""
    return rankings.city_sales_concentration(_sales(spark, tables_dir))


def country_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country texts that differ only by case or surrounding spaces."""
    return customers.country_name_variants(_sales(spark, tables_dir))


def product_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least and greatest paid unit price per product and month."""
    return trends.product_price_history(_sales(spark, tables_dir))


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative paid revenue per cohort and customer by months since first purchase."""
    return customers.customer_lifetime_value(_sales(spark, tables_dir))


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid orders by number of distinct products, with total and average revenue."""
    return baskets.basket_size_distribution(_sales(spark, tables_dir))


def customer_churn_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers without a paid order in the 90 days before the latest paid day."""
    return customers.customer_churn_flags(_sales(spark, tables_dir))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers clustered into spending segments."""
    return customers.customer_segments(_sales(spark, tables_dir))


def approx_distinct_customers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct paying customers per country."""
    return sketches.approx_distinct_customers_by_country(_sales(spark, tables_dir))


def approx_line_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of paid line amounts per country."""
    return sketches.approx_line_amount_quantiles(_sales(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product names holding at least one percent of paid units."""
    return sketches.approx_top_products(_sales(spark, tables_dir))


def product_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders containing both products, per co-occurring product pair."""
    return baskets.product_pair_counts(_sales(spark, tables_dir))


def category_cross_sell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid orders holding both categories, per pair of categories."""
    return baskets.category_cross_sell(_sales(spark, tables_dir))


def website_customer_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who paid on both websites, per pair of websites."""
    return baskets.website_customer_overlap(_sales(spark, tables_dir))


def frequent_product_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product sets bought together in at least half a percent of paid orders."""
    return baskets.frequent_product_sets(_sales(spark, tables_dir))


def payment_failure_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure probability of each 2021 payment transaction, from a model of earlier years."""
    return models.payment_failure_model(_sales(spark, tables_dir))


def category_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next month's paid units per category."""
    return models.category_demand_forecast(_sales(spark, tables_dir))


def repeat_purchase_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each earlier customer's chance of buying in 2021, from a model of who bought again in 2020."""
    return models.repeat_purchase_model(_sales(spark, tables_dir))


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five products for each customer that often share orders with what the customer bought."""
    return affinity.product_recommendations(_sales(spark, tables_dir))


def product_substitutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products of a category whose monthly units mostly move in opposite directions."""
    return affinity.product_substitutes(_sales(spark, tables_dir))


def shareable_sales_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order lines without personal data, with tokens of a new random secret.

    Extracts whose tokens must match over time need one kept secret: see ``plans.sharing``.
    """
    return sharing.shareable_sales_extract(_sales(spark, tables_dir), secrets.token_hex(32))


def audience_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct, yearly and returning customers per month, from daily sketches stored once."""
    out = run_dir(spark, "audience")
    audience.daily_customer_sketches(_sales(spark, tables_dir)).write.parquet(out)
    return audience.audience_by_month(spark.read.parquet(out))


def category_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories that customers buy one after another, and how often the last one follows."""
    return journeys.category_sequences(_sales(spark, tables_dir))


def limit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Any fifteen order lines, unordered."""
    return _sales(spark, tables_dir).limit(15)


def sql_over_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An example of an ad-hoc question, over the export-named views."""
    return views.sql_over_views(spark, _sales(spark, tables_dir), _yearly(spark, tables_dir), views.EXAMPLE_SQL)


# ------------------------------------------------------------------ messages

def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_order_messages(spark, tables_dir)


def _message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages table as a stream, whether it is one file or a folder of part files.

    A streaming source reads folders or patterns; the braces make the single name a pattern.
    """
    return file_message_stream(spark, f"{tables_dir.rstrip('/')}/{{{ORDER_MESSAGES}.parquet}}", file_glob="*")


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker records as key and value text."""
    return messages.decode_messages(_messages(spark, tables_dir))


def parse_order_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message split into the 17 order-line text fields."""
    return parse.parse_order_messages(_messages(spark, tables_dir))


def lenient_numeric_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity and price text of each message and their lenient casts."""
    return clean.lenient_numeric_cast(_messages(spark, tables_dir))


def clean_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every message once, writing the sales table (accepted lines) and the
    quarantine (rejected messages with a reason) as one outcome-partitioned
    folder; returns the accepted lines read back."""
    out = run_dir(spark, "clean_orders")
    cleaned = sales_stream.cleaned_for_storage(clean.clean_messages(_messages(spark, tables_dir)))
    cleaned.write.mode("overwrite").partitionBy("outcome").parquet(out)
    return sales_stream.read_sales(spark, out)


def reject_reasons_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages counted by the first reason they fail."""
    return clean.reject_reasons_summary(clean.clean_messages(_messages(spark, tables_dir)))


def message_lateness_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages per UTC broker day and how many arrived late."""
    return feed.message_lateness_by_day(_messages(spark, tables_dir))


def partition_offsets_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: counts, offset and time ranges, out-of-order arrivals."""
    return sequence.partition_offsets_summary(_messages(spark, tables_dir))


def merge_orders_into_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the accepted lines, one micro-batch at a time, into a table keyed by
    payment transaction; returns it read back."""
    out = run_dir(spark, "merge_orders_into_sales")
    query = upsert_stream.merge_order_stream(
        _message_stream(spark, tables_dir), f"{out}/sales", f"{out}/checkpoint", trigger=BACKFILL_TRIGGER
    )
    run_to_completion(query)
    return upsert_stream.read_merged(spark, f"{out}/sales")


def dedupe_order_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages with re-sent copies dropped, keeping each set's earliest copy."""
    out = run_dir(spark, "dedupe_order_messages")
    query = dedupe.dedupe_order_stream(
        _message_stream(spark, tables_dir), f"{out}/messages", f"{out}/checkpoint", trigger=BACKFILL_TRIGGER
    )
    run_to_completion(query)
    return dedupe.read_deduplicated(spark, f"{out}/messages")


def land_order_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every message as raw key and value text in a CSV folder; returns the folder read back."""
    out = run_dir(spark, "land_order_stream")
    query = landing.land_order_stream(
        _message_stream(spark, tables_dir), f"{out}/landed", f"{out}/checkpoint", trigger=BACKFILL_TRIGGER
    )
    run_to_completion(query)
    return landing.read_landed(spark, f"{out}/landed")


def stream_orders_to_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the message stream into the sales table and quarantine; returns the sales table."""
    out = run_dir(spark, "stream_orders_to_sales")
    query = sales_stream.stream_orders_to_sales(
        _message_stream(spark, tables_dir), f"{out}/cleaned", f"{out}/checkpoint", trigger=BACKFILL_TRIGGER
    )
    run_to_completion(query)
    return sales_stream.read_sales(spark, f"{out}/cleaned")


def live_sales_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the sales table and all reports current from the message stream; returns every report's rows as text."""
    out = run_dir(spark, "live_sales_reports")
    query = live_reports.live_sales_reports(_message_stream(spark, tables_dir), out, f"{out}/checkpoint", trigger=BACKFILL_TRIGGER)
    run_to_completion(query)
    return live_reports.read_live_reports(spark, out)


def recovered_payments_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed payments on the order feed whose buyer paid within a day."""
    out = run_dir(spark, "recovered_payments_live")
    stream = _message_stream(spark, tables_dir)
    run_to_completion(recoveries.watch_recoveries(stream, f"{out}/table", f"{out}/checkpoint", BACKFILL_TRIGGER))
    return recoveries.read_recoveries(spark, f"{out}/table")


def _running(spark: SparkSession, tables_dir: str, name: str, build) -> DataFrame:
    out = run_dir(spark, name)
    totals = build(_message_stream(running.few_keys_session(spark), tables_dir))
    run_to_completion(running.write_result_table(totals, f"{out}/result", f"{out}/checkpoint", trigger=BACKFILL_TRIGGER))
    return running.read_result_table(spark, f"{out}/result", totals.schema)


def streaming_sales_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running paid revenue per country from the message stream."""
    return _running(spark, tables_dir, "streaming_sales_by_country", running.sales_by_country_running)


def streaming_website_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running paid, failed and other counts per website from the message stream."""
    return _running(spark, tables_dir, "streaming_website_outcomes", running.website_outcomes_running)


def message_counts_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and value bytes per hour of broker time."""
    return _running(spark, tables_dir, "message_counts_by_hour", running.message_counts_by_hour_running)


# ------------------------------------------------------------ files and tables

def store_sales_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the order lines partitioned by order year; returns the table read back."""
    out = run_dir(spark, "store_sales_partitioned")
    publish.store_sales_partitioned(_sales(spark, tables_dir), out)
    return spark.read.schema(STORED_SALES_SCHEMA).parquet(out).select(*publish.stored_sales_columns())


def publish_sales_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export all nineteen reports, one single-file CSV folder each; returns the
    number of lines written per report folder."""
    out = run_dir(spark, "publish_sales_reports")
    publish.publish_sales_reports(_sales(spark, tables_dir), _yearly(spark, tables_dir), out)
    return publish.exported_line_counts(spark, out)
