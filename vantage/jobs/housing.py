"""Property-sale cleaning queries over tables stored under one folder, one function per query.

Each takes ``(spark, root)``, where ``root`` holds ``housing_sales.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vantage.plans import housing as plan
from vantage.session import new_work_dir
from vantage.sources.sinks import write_table
from vantage.sources.tables import read_table


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "housing_sales")


def housing_fill_address(spark: SparkSession, root: str) -> DataFrame:
    """Fills missing property addresses from another sale of the same parcel."""
    return plan.fill_address(_sales(spark, root))


def housing_fill_audit(spark: SparkSession, root: str) -> DataFrame:
    """The sales the fill repairs, with the address each gets and its donor sale."""
    return plan.fill_audit(_sales(spark, root))


def housing_address_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Parcels whose sales carry more than one distinct address."""
    return plan.address_conflicts(_sales(spark, root))


def housing_split_property(spark: SparkSession, root: str) -> DataFrame:
    """Splits property addresses at the first comma into street and city."""
    return plan.split_property_address(_sales(spark, root))


def housing_split_property_trimmed(spark: SparkSession, root: str) -> DataFrame:
    """Splits property addresses at the first comma, trimming both parts."""
    return plan.split_property_address(_sales(spark, root), trim=True)


def housing_split_owner(spark: SparkSession, root: str) -> DataFrame:
    """Splits owner addresses into street, city and state, periods counting as separators."""
    return plan.split_owner_address(_sales(spark, root), mode="compat")


def housing_split_owner_comma(spark: SparkSession, root: str) -> DataFrame:
    """Splits owner addresses into street, city and state at commas only."""
    return plan.split_owner_address(_sales(spark, root), mode="comma")


def housing_label_vacant(spark: SparkSession, root: str) -> DataFrame:
    """Adds a Yes/No label for the sold-as-vacant flag."""
    return plan.label_vacant(_sales(spark, root))


def housing_vacant_values(spark: SparkSession, root: str) -> DataFrame:
    """The distinct values of the sold-as-vacant flag."""
    return plan.vacant_values(_sales(spark, root))


def housing_duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    """The surplus copies of repeated sales, numbered within their sale."""
    return plan.duplicate_audit(_sales(spark, root))


def housing_deduplicate(spark: SparkSession, root: str) -> DataFrame:
    """Keeps the earliest-recorded row of each sale."""
    return plan.deduplicate(_sales(spark, root))


def run_housing_clean(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """The cleaning job as one entry point: read the register, clean it, write it to a new location.

    Refuses an output location that overlaps the input, and returns the
    written table.
    """
    sales = spark.read.parquet(input_path)
    write_table(plan.clean(sales), output_path)
    return spark.read.parquet(output_path)


def housing_clean(spark: SparkSession, root: str) -> DataFrame:
    """The whole cleaning job, written to a new location and read back."""
    return run_housing_clean(spark, f"{root.rstrip('/')}/housing_sales.parquet", new_work_dir(spark, "housing_clean"))


def housing_owner_split_differences(spark: SparkSession, root: str) -> DataFrame:
    """Sales whose owner address splits differently at commas than at periods."""
    return plan.owner_split_differences(_sales(spark, root))


def housing_fill_candidates(spark: SparkSession, root: str) -> DataFrame:
    """For parcels with sales lacking an address: the candidate addresses, their support and the fill's pick."""
    return plan.fill_candidates(_sales(spark, root))


def housing_parcel_sale_history(spark: SparkSession, root: str) -> DataFrame:
    """Each sale with the previous sale of its parcel and the price change since it."""
    return plan.parcel_sale_history(_sales(spark, root))


def housing_nominal_prices(spark: SparkSession, root: str, max_nominal: int = 100) -> DataFrame:
    """Sales at a token price with the parcel's nearest earlier and later real prices."""
    return plan.nominal_prices(_sales(spark, root), max_nominal)


def housing_city_prices(spark: SparkSession, root: str) -> DataFrame:
    """Yearly sales, median price and price-to-assessment ratio per city."""
    return plan.city_prices(_sales(spark, root))


def housing_missed_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Repeated sales that survive cleaning because their address text differs."""
    return plan.missed_duplicates(_sales(spark, root))


def housing_price_outliers(spark: SparkSession, root: str, factor: float = 10) -> DataFrame:
    """Sales priced far from the parcel's other sales or from what is typical for city and land use."""
    return plan.price_outliers(_sales(spark, root), factor)


def housing_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly price index from properties that were sold more than once."""
    return plan.price_index(_sales(spark, root))


def housing_properties(spark: SparkSession, root: str) -> DataFrame:
    """The property table, written to a fresh folder: one row per parcel with its latest known facts."""
    return spark.read.parquet(write_table(plan.properties(_sales(spark, root)), new_work_dir(spark, "housing_properties")))
