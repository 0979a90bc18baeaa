"""Declared schemas of the four input tables and the vaccination staging table."""

from __future__ import annotations

from pyspark.sql import types as T

COVID_DEATHS = T.StructType(
    [
        T.StructField("continent", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("population", T.LongType()),
        T.StructField("total_cases", T.LongType()),
        T.StructField("new_cases", T.LongType()),
        T.StructField("total_deaths", T.LongType()),
        T.StructField("new_deaths", T.LongType()),
        T.StructField("reported_at", T.TimestampNTZType()),
    ]
)

COVID_VACCINATIONS = T.StructType(
    [
        T.StructField("continent", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("total_vaccinations", T.LongType()),
        T.StructField("people_vaccinated", T.LongType()),
        T.StructField("new_vaccinations", T.LongType()),
        T.StructField("reported_at", T.TimestampNTZType()),
    ]
)

HOUSING_SALES = T.StructType(
    [
        T.StructField("UniqueID", T.LongType()),
        T.StructField("ParcelID", T.StringType()),
        T.StructField("LandUse", T.StringType()),
        T.StructField("PropertyAddress", T.StringType()),
        T.StructField("SaleDate", T.DateType()),
        T.StructField("SalePrice", T.LongType()),
        T.StructField("LegalReference", T.StringType()),
        T.StructField("SoldAsVacant", T.BooleanType()),
        T.StructField("OwnerName", T.StringType()),
        T.StructField("OwnerAddress", T.StringType()),
        T.StructField("Acreage", T.DoubleType()),
        T.StructField("TaxDistrict", T.StringType()),
        T.StructField("LandValue", T.LongType()),
        T.StructField("BuildingValue", T.LongType()),
        T.StructField("TotalValue", T.LongType()),
        T.StructField("YearBuilt", T.LongType()),
        T.StructField("Bedrooms", T.LongType()),
        T.StructField("FullBath", T.LongType()),
        T.StructField("HalfBath", T.LongType()),
    ]
)

MOVIES = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("rating", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("year", T.LongType()),
        T.StructField("released", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("votes", T.DoubleType()),
        T.StructField("director", T.StringType()),
        T.StructField("writer", T.StringType()),
        T.StructField("star", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("budget", T.DoubleType()),
        T.StructField("gross", T.DoubleType()),
        T.StructField("company", T.StringType()),
        T.StructField("runtime", T.DoubleType()),
    ]
)

# The typed staging table of running vaccinations.  Bare ``numeric`` in the
# SQL declaration means decimal(18, 0); the precision is written out
# because Spark's default decimal precision is 10.
PERCENT_POPULATION_VACCINATED = T.StructType(
    [
        T.StructField("Continent", T.StringType()),
        T.StructField("Location", T.StringType()),
        T.StructField("Date", T.TimestampNTZType()),
        T.StructField("Population", T.DecimalType(18, 0)),
        T.StructField("New_vaccinations", T.DecimalType(18, 0)),
        T.StructField("RollingPeopleVaccinated", T.DecimalType(18, 0)),
    ]
)

TABLE_SCHEMAS = {
    "covid_deaths": COVID_DEATHS,
    "covid_vaccinations": COVID_VACCINATIONS,
    "housing_sales": HOUSING_SALES,
    "movies": MOVIES,
}
