"""Property-sale cleaning against reference SQL, hand-sized cases and laws."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql, assert_rows_equal, rows_of
from conftest import duck_for
from vantage.jobs import housing as jobs
from vantage.operators.slices import median_in_slices
from vantage.plans import housing as plan
from vantage.plans import housing_sql as sql
from vantage.schemas import HOUSING_SALES
from vantage.sources.sinks import write_table
from vantage.sources.tables import read_table

CASES = [
    (jobs.housing_fill_address, sql.HOUSING_FILL_ADDRESS_SQL, []),
    (jobs.housing_fill_audit, sql.HOUSING_FILL_AUDIT_SQL, []),
    (jobs.housing_address_conflicts, sql.HOUSING_ADDRESS_CONFLICTS_SQL, []),
    (jobs.housing_split_property, sql.HOUSING_SPLIT_PROPERTY_SQL, []),
    (jobs.housing_split_property_trimmed, sql.HOUSING_SPLIT_PROPERTY_TRIMMED_SQL, []),
    (jobs.housing_split_owner, sql.HOUSING_SPLIT_OWNER_SQL, []),
    (jobs.housing_split_owner_comma, sql.HOUSING_SPLIT_OWNER_COMMA_SQL, []),
    (jobs.housing_label_vacant, sql.HOUSING_LABEL_VACANT_SQL, []),
    (jobs.housing_vacant_values, sql.HOUSING_VACANT_VALUES_SQL, []),
    (jobs.housing_duplicate_audit, sql.HOUSING_DUPLICATE_AUDIT_SQL, ["ParcelID", "PropertyAddress"]),
    (jobs.housing_deduplicate, sql.HOUSING_DEDUPLICATE_SQL, []),
    (jobs.housing_clean, sql.HOUSING_CLEAN_SQL, []),
    (jobs.housing_owner_split_differences, sql.HOUSING_OWNER_SPLIT_DIFFERENCES_SQL, []),
    (jobs.housing_fill_candidates, sql.HOUSING_FILL_CANDIDATES_SQL, []),
    (jobs.housing_parcel_sale_history, sql.HOUSING_PARCEL_SALE_HISTORY_SQL, []),
    (jobs.housing_nominal_prices, sql.HOUSING_NOMINAL_PRICES_SQL, []),
    (jobs.housing_city_prices, sql.HOUSING_CITY_PRICES_SQL, []),
    (jobs.housing_price_outliers, sql.HOUSING_PRICE_OUTLIERS_SQL, []),
    (jobs.housing_properties, sql.HOUSING_PROPERTIES_SQL, []),
    (jobs.housing_missed_duplicates, sql.HOUSING_MISSED_DUPLICATES_SQL, []),
]


@pytest.mark.parametrize("query,reference,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_root, duck_small, query, reference, ordered):
    assert_matches_sql(query(spark, small_root), duck_small, reference, ordered)


@pytest.mark.parametrize("query,reference,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_root, duck_odd, query, reference, ordered):
    assert_matches_sql(query(spark, odd_root), duck_odd, reference, ordered)


def _addresses(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, a string")


def test_split_property_examples(spark):
    df = _addresses(spark, ["1 ELM ST, X", "1 ELM ST, APT 2, X", "1 ELM ST", None, ",", "1 ELM ST, X  "])
    out = rows_of(plan.split_property_address(df.withColumnRenamed("a", "PropertyAddress")).orderBy("id"))
    assert [r[2:] for r in out] == [
        ("1 ELM ST", " X"),
        ("1 ELM ST", " APT 2, X"),
        (None, "1 ELM ST"),
        (None, None),
        ("", ""),
        ("1 ELM ST", " X  "),
    ]
    trimmed = rows_of(plan.split_property_address(df.withColumnRenamed("a", "PropertyAddress"), trim=True).orderBy("id"))
    assert trimmed[5][2:] == ("1 ELM ST", "X")
    assert trimmed[2][2:] == (None, "1 ELM ST")


def test_split_owner_examples(spark):
    values = ["1 OAK, X, TN", "X, TN", "1 N. OAK, X, TN", "P.O. BOX 1, X, TN", None, "1 OAK,, TN", "A, B, C, D, E"]
    df = _addresses(spark, values).withColumnRenamed("a", "OwnerAddress")
    compat = [r[2:] for r in rows_of(plan.split_owner_address(df).orderBy("id"))]
    assert compat == [
        ("1 OAK", " X", " TN"),
        (None, "X", " TN"),
        (" OAK", " X", " TN"),
        (None, None, None),
        (None, None, None),
        ("1 OAK", None, " TN"),
        (None, None, None),
    ]
    comma = [r[2:] for r in rows_of(plan.split_owner_address(df, mode="comma").orderBy("id"))]
    assert comma[2] == ("1 N. OAK", " X", " TN")
    assert comma[3] == ("P.O. BOX 1", " X", " TN")
    assert comma[1] == (None, "X", " TN")
    assert comma[6] == (" C", " D", " E")


def test_fill_keeps_rows_values_and_is_idempotent(spark, odd_root):
    sales = read_table(spark, odd_root, "housing_sales")
    once = plan.fill_address(sales)
    assert once.count() == sales.count()
    kept = sales.filter(F.col("PropertyAddress").isNotNull()).select("UniqueID", "PropertyAddress")
    assert kept.subtract(once.select("UniqueID", "PropertyAddress")).count() == 0
    assert_rows_equal(rows_of(plan.fill_address(once)), rows_of(once))


def test_fill_ignores_null_parcels_and_null_donors(spark):
    rows = [
        (1, "P", None),
        (2, "P", None),
        (3, "P", "B, X"),
        (4, "P", "A, X"),
        (5, None, "C, X"),
        (6, None, None),
        (7, "Q", None),
    ]
    df = spark.createDataFrame(rows, "UniqueID long, ParcelID string, PropertyAddress string")
    out = dict((r.UniqueID, r.PropertyAddress) for r in plan.fill_address(df).collect())
    assert out == {1: "B, X", 2: "B, X", 3: "B, X", 4: "A, X", 5: "C, X", 6: None, 7: None}
    audit = {r.UniqueID: (r.filled_address, r.donor_UniqueID) for r in plan.fill_audit(df).collect()}
    assert audit == {1: ("B, X", 3), 2: ("B, X", 3), 7: (None, None)}


def test_audit_and_deduplicate_partition_the_input(spark, odd_root):
    sales = read_table(spark, odd_root, "housing_sales")
    kept = plan.deduplicate(sales)
    surplus = plan.duplicate_audit(sales).drop("row_num")
    assert kept.count() + surplus.count() == sales.count()
    assert kept.select("UniqueID").intersect(surplus.select("UniqueID")).count() == 0
    assert plan.deduplicate(kept).count() == kept.count()


def test_clean_writer_refuses_to_overwrite_its_input(spark, small_root):
    path = f"{small_root}/housing_sales.parquet"
    with pytest.raises(ValueError):
        write_table(plan.clean(spark.read.schema(HOUSING_SALES).parquet(path)), path)


def test_audit_numbering_splits_large_sales_exactly(spark, odd_root):
    sales = read_table(spark, odd_root, "housing_sales")
    # Copies of one sale, as if it were entered a great many times (made up for the test).
    many = sales.limit(1).crossJoin(spark.range(1, 41).withColumnRenamed("id", "k")).select(
        *[(F.col("UniqueID") * 1000 + F.col("k")).alias("UniqueID") if c == "UniqueID" else F.col(c) for c in sales.columns]
    )
    data = sales.unionByName(many)
    whole = rows_of(plan.duplicate_audit(data, slices=1))
    split = rows_of(plan.duplicate_audit(data, slices=60))
    assert_rows_equal(split, whole)
    assert len(whole) >= 40


def test_sale_history_splits_large_parcels_exactly(spark, odd_root):
    sales = read_table(spark, odd_root, "housing_sales")
    whole = rows_of(plan.parcel_sale_history(sales, slices=1))
    split = rows_of(plan.parcel_sale_history(sales, slices=60))
    assert_rows_equal(split, whole)


def test_nominal_prices_split_large_parcels_exactly(spark, odd_root):
    sales = read_table(spark, odd_root, "housing_sales")
    whole = rows_of(plan.nominal_prices(sales, slices=1))
    split = rows_of(plan.nominal_prices(sales, slices=60))
    assert whole
    assert_rows_equal(split, whole)


@pytest.mark.parametrize("slices", [1, 3, 16])
def test_median_of_keys_that_span_slices(spark, slices):
    rng = random.Random(slices)
    rows = [(rng.choice(["a", "a", "a", "b", None]), rng.choice([None, rng.random(), 1.0, 2.0])) for _ in range(500)]
    rows += [("single", 3.0), ("empty", None)]
    expected = []
    for key in {k for k, _ in rows}:
        values = [v for k, v in rows if k == key]
        known = [v for v in values if v is not None]
        expected.append((key, len(values), statistics.median(known) if known else None))
    found = median_in_slices(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", slices)
    assert_rows_equal(rows_of(found), expected)


def _made_up_sales(spark, rows):
    """Sales of (parcel, date, price), invented for the tests; all other columns are alike or NULL."""
    sales = [(i, parcel, dt.date.fromisoformat(date), price) for i, (parcel, date, price) in enumerate(rows)]
    df = spark.createDataFrame(sales, "UniqueID long, ParcelID string, SaleDate date, SalePrice long")
    df = df.withColumns({"PropertyAddress": F.lit("1 ELM ST, X"), "LegalReference": F.lit("r")})
    missing = {f.name: F.lit(None).cast(f.dataType) for f in HOUSING_SALES if f.name not in df.columns}
    return df.withColumns(missing)


def test_price_index_follows_repeated_sales(spark):
    rows = [
        ("a", "2013-01-05", 1000), ("a", "2013-04-05", 2000), ("a", "2013-05-01", 9000),  # the last two share a quarter
        ("b", "2013-02-01", 1000), ("b", "2013-07-01", 4000),
        ("c", "2013-04-01", 1000), ("c", "2013-08-01", 2000),
        ("d", "2014-01-01", 500), ("d", "2014-04-01", 700),  # not linked with the others
        ("e", "2013-01-01", 50), ("e", "2015-01-01", 5000),  # a token price is no sale
    ]
    found = plan.price_index(_made_up_sales(spark, rows), slices=3).orderBy("quarter").collect()
    assert [(str(r.quarter), r.pairs) for r in found] == [
        ("2013-01-01", 2), ("2013-04-01", 2), ("2013-07-01", 2), ("2014-01-01", 1), ("2014-04-01", 1)
    ]
    assert [r.price_index and round(r.price_index, 6) for r in found] == [100, 200, 400, None, None]
    assert plan.price_index(_made_up_sales(spark, rows[:1])).count() == 0


@pytest.mark.parametrize("scale", ["small_root", "odd_root"])
def test_price_index_equals_least_squares_over_all_pairs(spark, request, scale):
    root = request.getfixturevalue(scale)
    kept = duck_for(root).sql(sql.HOUSING_KEPT_SALES_SQL).df()
    kept = kept[(kept.SalePrice > 100) & kept.SaleDate.notna() & kept.ParcelID.notna() & kept.PropertyAddress.notna()]
    kept = kept.sort_values(["SaleDate", "UniqueID"])
    kept["quarter"] = kept.SaleDate.dt.to_period("Q")
    kept[["q0", "p0"]] = kept.groupby(["ParcelID", "PropertyAddress"])[["quarter", "SalePrice"]].shift()
    pairs = kept[kept.q0.notna() & (kept.q0 != kept.quarter)]
    quarters = sorted({*pairs.q0, *pairs.quarter})
    design = np.zeros((len(pairs), len(quarters)))
    design[range(len(pairs)), [quarters.index(q) for q in pairs.quarter]] = 1
    design[range(len(pairs)), [quarters.index(q) for q in pairs.q0]] -= 1
    levels = np.linalg.lstsq(design[:, 1:], np.log((pairs.SalePrice / pairs.p0).astype(float)), rcond=None)[0]
    expected = [(q.start_time.date(), int(np.abs(design[:, i]).sum()), v) for i, (q, v) in enumerate(zip(quarters, 100 * np.exp([0, *levels])))]
    assert_rows_equal(rows_of(jobs.housing_price_index(spark, root)), expected)
