"""Price history: which price of an item held when, from price lists that repeat and correct each other."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropzone.plans.current import latest_rows
from dropzone.sources.feeds import FeedSettings

LIST_COLUMNS = "sku string, price double, currency string, valid_from string, active string"
TERMS = ("price", "currency", "active")


def price_versions(spark: SparkSession, settings: FeedSettings, paths: str | list[str], arrivals: DataFrame) -> DataFrame:
    """One row for each ``sku`` and day ``valid_from``: the one delivered last (see :func:`latest_rows`).

    Columns have fixed types, so no pass over the files is needed to infer them.
    Rows without a sku or a valid day are left out. ``currency`` is trimmed and in
    capitals, and ``active`` is null unless the list says true, yes, false or no.
    """
    typed = replace(settings, schema_ddl=LIST_COLUMNS, options={**settings.options, "inferSchema": ""})
    rows = latest_rows(spark, typed, paths, arrivals, ["sku", "valid_from"])
    currency, active = F.upper(F.trim("currency")), F.lower("active")
    day = F.when(F.col("valid_from").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date("valid_from", "yyyy-MM-dd"))
    return rows.select(
        "sku",
        day.alias("valid_from"),
        "price",
        F.nullif(currency, F.lit("")).alias("currency"),
        F.when(active.isin("true", "yes"), True).when(active.isin("false", "no"), False).alias("active"),
    ).where("sku <> '' and valid_from is not null")


def price_periods(versions: DataFrame) -> DataFrame:
    """Periods in which all terms of an item stay the same, with their first and last day.

    A version holds until the day before the item's next one. The last period of an
    item is open, so its ``valid_to`` is null. Both steps use one shuffle by item.
    """
    item = Window.partitionBy("sku").orderBy("valid_from")
    terms = F.struct(*TERMS)
    changed = ~terms.eqNullSafe(F.lag(terms).over(item))
    starts = versions.select("*", changed.alias("changed")).where("changed")
    return starts.select("sku", "valid_from", F.date_sub(F.lead("valid_from").over(item), 1).alias("valid_to"), *TERMS)


def write_price_history(
    spark: SparkSession, settings: FeedSettings, paths: str | list[str], arrivals: DataFrame, output_dir: str
) -> DataFrame:
    """Write the price history of all deliveries as Parquet to a new folder; return it read back.

    ``arrivals`` has a ``name`` and ``landed_at`` for each file.
    """
    price_periods(price_versions(spark, settings, paths, arrivals)).write.parquet(output_dir)
    return spark.read.parquet(output_dir)
