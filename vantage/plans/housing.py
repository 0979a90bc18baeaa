"""Cleaning the property-sale register.

``sales`` is the register (``housing_sales``): ``UniqueID`` identifies a row
and ``ParcelID`` a property that repeats across sales.  One master parcel can
hold a large share of all sales, so per-parcel work is done with aggregates
that combine map-side rather than self joins on the parcel, and the windows
over a parcel's sales (previous sale, nearest real price) run on slices of
the register, of which a large parcel spans several.  Every step returns
a new DataFrame; the input is never edited.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vantage.functions import flag_label, part_from_right, replace_text, split_first
from vantage.operators.cleaning import fill_audit as _fill_audit
from vantage.operators.cleaning import fill_from_siblings, keep_lowest_id
from vantage.operators.slices import (
    PLACE,
    SLICE,
    carried_over,
    in_slices,
    median_in_slices,
    null_safe_join,
    number_rows_in_slices,
    previous_in_slices,
)

# The columns that together identify one sale.
SALE_KEY = ["ParcelID", "PropertyAddress", "SalePrice", "SaleDate", "LegalReference"]

# The columns the full clean drops once their split or relabelled forms exist.
REPLACED_COLUMNS = ["OwnerAddress", "TaxDistrict", "PropertyAddress", "SaleDate"]


def fill_address(sales: DataFrame) -> DataFrame:
    """Fills a missing PropertyAddress from the lowest-UniqueID sale of the same parcel that has one."""
    return fill_from_siblings(sales, "PropertyAddress", "ParcelID", "UniqueID")


def fill_audit(sales: DataFrame) -> DataFrame:
    """The sales :func:`fill_address` repairs, with the address each gets and the sale it comes from."""
    return _fill_audit(sales, "PropertyAddress", "ParcelID", "UniqueID").select(
        "UniqueID",
        "ParcelID",
        F.col("filled_PropertyAddress").alias("filled_address"),
        "donor_UniqueID",
    )


def address_conflicts(sales: DataFrame) -> DataFrame:
    """Parcels whose sales carry two or more distinct addresses, where the choice of donor matters."""
    return (
        sales.filter(F.col("ParcelID").isNotNull())
        .groupBy("ParcelID")
        .agg(
            F.count_distinct("PropertyAddress").alias("distinct_addresses"),
            F.count(F.lit(1)).alias("sales"),
        )
        .filter(F.col("distinct_addresses") >= 2)
    )


def split_property_address(sales: DataFrame, trim: bool = False) -> DataFrame:
    """Adds PropertySplitAddress and PropertySplitCity: the text before and after the first comma.

    Nothing is trimmed unless ``trim`` is set; with no comma the street is
    NULL and the city is the whole address.
    """
    street, city = split_first("PropertyAddress", ",", trim=trim)
    return sales.withColumns({"PropertySplitAddress": street, "PropertySplitCity": city})


def split_owner_address(sales: DataFrame, mode: str = "compat") -> DataFrame:
    """Adds OwnerSplitAddress, OwnerSplitCity and OwnerSplitState.

    ``mode='compat'`` is the object-name style split: commas become periods
    and the text splits at periods, so a period inside the street splits it
    too, and more than four parts give three NULLs.  ``mode='comma'`` splits
    at commas only, whatever the number of parts.  A missing or empty part is
    NULL; nothing is trimmed.
    """
    if mode == "compat":
        text = replace_text("OwnerAddress", ",", ".")
        parts = {n: part_from_right(text, n, sep=".", max_parts=4) for n in (1, 2, 3)}
    elif mode == "comma":
        parts = {n: part_from_right("OwnerAddress", n, sep=",", max_parts=None) for n in (1, 2, 3)}
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return sales.withColumns(
        {"OwnerSplitAddress": parts[3], "OwnerSplitCity": parts[2], "OwnerSplitState": parts[1]}
    )


def label_vacant(sales: DataFrame) -> DataFrame:
    """Adds SoldAsVacantText: 'Yes' for true, 'No' for false, NULL for NULL; the flag stays."""
    return sales.withColumn("SoldAsVacantText", flag_label("SoldAsVacant"))


def vacant_values(sales: DataFrame) -> DataFrame:
    """The distinct values of the sold-as-vacant flag, NULL included."""
    return sales.select("SoldAsVacant").distinct()


def duplicate_audit(sales: DataFrame, slices: int | None = None) -> DataFrame:
    """The surplus copies of repeated sales, numbered within their sale, ordered by the sale key."""
    numbered = number_rows_in_slices(sales, SALE_KEY, "UniqueID", "row_num", slices)
    return numbered.filter(F.col("row_num") > 1).orderBy(*SALE_KEY)


def deduplicate(sales: DataFrame) -> DataFrame:
    """Keeps the lowest-UniqueID row of each sale; NULL key values count as equal."""
    return keep_lowest_id(sales, SALE_KEY, "UniqueID")


def clean(sales: DataFrame, drop: Sequence[str] = REPLACED_COLUMNS) -> DataFrame:
    """The whole cleaning: fill, deduplicate, split both addresses, label the flag, drop.

    Order matters: the fill changes a column of the sale key, so a sale can
    become a repeat only after it, and the split reads the filled address.
    """
    return sales.transform(fill_address).transform(deduplicate).transform(split_and_label, drop)


def split_and_label(sales: DataFrame, drop: Sequence[str] = REPLACED_COLUMNS) -> DataFrame:
    """The steps of :func:`clean` that look at one sale alone: split both addresses, label the flag, drop."""
    return sales.transform(split_property_address).transform(split_owner_address).transform(label_vacant).drop(*drop)


def owner_split_differences(sales: DataFrame) -> DataFrame:
    """Sales whose owner address splits differently at commas only than with periods as separators.

    These are the addresses the period-style split damages (periods inside a
    street, ``P.O. BOX``, more than four parts): a list to review before
    choosing a split.
    """
    parts = ["OwnerSplitAddress", "OwnerSplitCity", "OwnerSplitState"]
    both = sales.select("UniqueID", "OwnerAddress")
    for mode, prefix in (("compat", "period"), ("comma", "comma")):
        both = split_owner_address(both, mode=mode).withColumnsRenamed({p: f"{prefix}_{p}" for p in parts})
    differs = None
    for p in parts:
        cond = ~F.col(f"period_{p}").eqNullSafe(F.col(f"comma_{p}"))
        differs = cond if differs is None else differs | cond
    return both.filter(differs)


def fill_candidates(sales: DataFrame) -> DataFrame:
    """For parcels with sales lacking an address: each distinct candidate address and its support.

    → ``(ParcelID, candidate_address, sales, first_UniqueID, chosen)``: how many
    of the parcel's sales carry the address, the lowest of their UniqueIDs,
    and whether the fill picks it (it belongs to the parcel's lowest-UniqueID
    sale with an address).  This shows what a fill chooses among with one row
    per distinct address, not one per pair of sales.
    """
    # One row per parcel and address, NULL included: it marks the parcels with gaps.
    addresses = (
        sales.filter(F.col("ParcelID").isNotNull())
        .groupBy("ParcelID", F.col("PropertyAddress").alias("candidate_address"))
        .agg(F.count(F.lit(1)).alias("sales"), F.min("UniqueID").alias("first_UniqueID"))
    )
    with_gaps = addresses.filter(F.col("candidate_address").isNull()).select("ParcelID")
    candidates = addresses.filter(F.col("candidate_address").isNotNull()).join(with_gaps, on="ParcelID", how="left_semi")
    # The parcel's lowest id comes from a grouped minimum (combined map-side)
    # joined back, not a window: a parcel with very many addresses would fill
    # one window partition, while the join's skewed side can be split.
    first_of_parcel = candidates.groupBy("ParcelID").agg(F.min("first_UniqueID").alias("__first"))
    return (
        candidates.join(first_of_parcel, on="ParcelID")
        .withColumn("chosen", F.col("first_UniqueID") == F.col("__first"))
        .drop("__first")
    )


def parcel_sale_history(sales: DataFrame, slices: int | None = None) -> DataFrame:
    """Each sale with the previous sale of the same parcel and the price change since it.

    → ``(ParcelID, UniqueID, SaleDate, SalePrice, previous_UniqueID,
    previous_SalePrice, price_change)``.  Sales are ordered within a parcel by
    SaleDate (missing dates first), then UniqueID; rows without a ParcelID are
    left out.
    """
    rows = sales.filter(F.col("ParcelID").isNotNull()).select("ParcelID", "UniqueID", "SaleDate", "SalePrice")
    sale = F.struct("UniqueID", "SalePrice")
    linked = previous_in_slices(rows, ["ParcelID"], ["SaleDate", "UniqueID"], sale, slices=slices)
    return linked.select(
        "ParcelID",
        "UniqueID",
        "SaleDate",
        "SalePrice",
        F.col("previous.UniqueID").alias("previous_UniqueID"),
        F.col("previous.SalePrice").alias("previous_SalePrice"),
        (F.col("SalePrice") - F.col("previous.SalePrice")).alias("price_change"),
    )


def with_real_prices(sales: DataFrame, max_nominal: int = 100, slices: int | None = None) -> DataFrame:
    """Adds ``previous_real_price`` and ``next_real_price``: the parcel's nearest prices above ``max_nominal``.

    Sales are ordered as in :func:`parcel_sale_history`; every row needs a ParcelID.
    """
    sliced = in_slices(sales, ["ParcelID"], ["SaleDate", "UniqueID"], slices)
    real = F.when(F.col("SalePrice") > max_nominal, F.col("SalePrice"))
    by_sale = F.struct("SaleDate", "UniqueID")
    nearest = lambda c: F.last(c, ignorenulls=True)
    earlier = carried_over(sliced, ["ParcelID"], F.max_by("SalePrice", F.when(real.isNotNull(), by_sale)), nearest)
    later = carried_over(sliced, ["ParcelID"], F.min_by("SalePrice", F.when(real.isNotNull(), by_sale)), nearest, later=True)
    rows = sliced.unionByName(
        earlier.unionByName(later).withColumnRenamed("carried", "SalePrice"), allowMissingColumns=True
    )
    # Both frames grow from the start of the partition, which Spark updates row by row.
    of_slice = Window.partitionBy("ParcelID", SLICE)
    forward = of_slice.orderBy(PLACE, "SaleDate", "UniqueID")
    backward = of_slice.orderBy(*[F.col(c).desc() for c in (PLACE, "SaleDate", "UniqueID")])
    found = rows.withColumns(
        {
            "previous_real_price": nearest(real).over(forward.rowsBetween(Window.unboundedPreceding, -1)),
            "next_real_price": nearest(real).over(backward.rowsBetween(Window.unboundedPreceding, -1)),
        }
    )
    return found.filter(F.col(PLACE) == 0).drop(SLICE, PLACE)


def nominal_prices(sales: DataFrame, max_nominal: int = 100, slices: int | None = None) -> DataFrame:
    """Sales at a token price (at most ``max_nominal``) with the parcel's nearest real prices.

    → ``(ParcelID, UniqueID, SaleDate, SalePrice, previous_real_price,
    next_real_price)``: the closest earlier and later sale of the same parcel
    whose price is above ``max_nominal``; NULL where there is none.  Rows
    without a ParcelID or price are left out.
    """
    rows = sales.filter(F.col("ParcelID").isNotNull() & F.col("SalePrice").isNotNull())
    rows = rows.select("ParcelID", "UniqueID", "SaleDate", "SalePrice")
    return with_real_prices(rows, max_nominal, slices).filter(F.col("SalePrice") <= max_nominal)


def _kept_sales(sales: DataFrame) -> DataFrame:
    """The sales that :func:`clean` keeps, with their filled addresses and all columns."""
    return sales.transform(fill_address).transform(deduplicate)


def _city(address: str) -> Column:
    """The text after the last comma, trimmed and in upper case; NULL without a comma."""
    return F.when(F.contains(address, F.lit(",")), F.upper(F.trim(F.substring_index(address, ",", -1))))


def city_prices(sales: DataFrame) -> DataFrame:
    """Sales, median price and median price-to-assessment ratio per city and year, over the cleaned register.

    The ratio uses sales with a price and an assessed value above 0.
    """
    ratio = F.when(F.col("TotalValue") > 0, F.col("SalePrice") / F.col("TotalValue"))
    measure = lambda name, value: F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value"))
    values = _kept_sales(sales).select(
        _city("PropertyAddress").alias("city"),
        F.year("SaleDate").alias("year"),
        F.inline(F.array(measure("price", F.col("SalePrice")), measure("ratio", ratio))),
    )
    medians = median_in_slices(values, ["city", "year", "measure"], "value")
    of = lambda name: F.max(F.when(F.col("measure") == name, F.col("median")))
    return medians.groupBy("city", "year").agg(
        F.max("rows").alias("sales"), of("price").alias("median_price"), of("ratio").alias("median_assessment_ratio")
    )


def _far_apart(p: Column, q: Column, factor: float) -> Column:
    return (p > factor * q) | (q > factor * p)


def price_outliers(sales: DataFrame, factor: float = 10, max_nominal: int = 100, slices: int | None = None) -> DataFrame:
    """Sales priced more than ``factor`` times above or below their neighbours, or the typical price.

    Neighbours are the parcel's nearest earlier and later sales above ``max_nominal``; a sale is
    far from its parcel if it is far from each of them. The typical price is the median of the
    city's sales with the same land use. This runs over the cleaned register.
    """
    plain = lambda text: F.lower(F.trim(text))
    kept = _kept_sales(sales).filter(F.col("SalePrice").isNotNull()).select(
        "UniqueID", "ParcelID", "SaleDate", "SalePrice", plain(_city("PropertyAddress")).alias("city"), plain(F.col("LandUse")).alias("use")
    ).checkpoint()
    placed = F.col("ParcelID").isNotNull() & F.col("SaleDate").isNotNull()
    with_neighbours = with_real_prices(kept.filter(placed), max_nominal, slices)
    rows = with_neighbours.unionByName(kept.filter(~placed), allowMissingColumns=True)
    typical = median_in_slices(kept.filter(F.col("city").isNotNull()), ["city", "use"], "SalePrice", slices)
    rows = null_safe_join(rows, typical.drop("rows"), ["city", "use"], "left")

    price, earlier, later = F.col("SalePrice"), F.col("previous_real_price"), F.col("next_real_price")
    far = lambda other: _far_apart(price, other, factor)
    from_parcel = F.coalesce(far(earlier), F.lit(True)) & F.coalesce(far(later), F.lit(True))
    return rows.select(
        "UniqueID",
        "ParcelID",
        "SaleDate",
        "SalePrice",
        earlier.alias("previous_price"),
        later.alias("next_price"),
        F.col("median").alias("typical_price"),
        (from_parcel & F.coalesce(earlier, later).isNotNull()).alias("far_from_parcel"),
        F.coalesce(far(F.col("median")), F.lit(False)).alias("far_from_typical"),
    ).filter("far_from_parcel or far_from_typical")


def price_index(sales: DataFrame, max_nominal: int = 100, slices: int | None = None) -> DataFrame:
    """``quarter, pairs, price_index``: how prices moved, from properties that were sold more than once.

    A property is a parcel and address. Each sale and the property's next one form a pair if they
    fall in different quarters. The index fits the price changes of all pairs by least squares and
    is 100 in the first quarter of any pair; it is NULL for quarters that no chain of pairs links
    with that one. Pairs are summed up by their two quarters, so what is solved grows with the
    years covered, not with the sales.
    """
    key = ["ParcelID", "PropertyAddress"]
    real = _kept_sales(sales).filter(F.col("SalePrice") > max_nominal).dropna(subset=[*key, "SaleDate"])
    sale = F.struct("SaleDate", "SalePrice")
    linked = previous_in_slices(real.select(*key, "UniqueID", "SaleDate", "SalePrice"), key, ["SaleDate", "UniqueID"], sale, slices=slices)
    quarter = lambda date: F.trunc(date, "quarter")
    moves = (
        linked.filter(quarter("previous.SaleDate") != quarter("SaleDate"))
        .groupBy(quarter("previous.SaleDate").alias("earlier"), quarter("SaleDate").alias("later"))
        .agg(F.count("*").alias("n"), F.sum(F.log("SalePrice") - F.log("previous.SalePrice")).alias("rise"))
        .collect()
    )
    quarters = sorted({q for m in moves for q in (m.earlier, m.later)})
    at = {q: i for i, q in enumerate(quarters)}
    weights, rises, linked_to = np.zeros((len(at), len(at))), np.zeros(len(at)), {0}
    for m in moves:
        a, b = at[m.earlier], at[m.later]
        weights[a, b] += m.n
        weights[b, a] += m.n
        rises[a] -= m.rise
        rises[b] += m.rise
    while len(more := linked_to | {int(j) for i in linked_to & set(at.values()) for j in np.flatnonzero(weights[i])}) > len(linked_to):
        linked_to = more
    free = sorted(linked_to - {0})
    levels = {0: 0.0}
    if free:
        system = np.diag(weights.sum(axis=1)) - weights
        levels |= dict(zip(free, np.linalg.solve(system[np.ix_(free, free)], rises[free]).tolist(), strict=True))
    index = [(q, int(weights[i].sum()), 100 * math.exp(levels[i]) if i in levels else None) for q, i in at.items()]
    return sales.sparkSession.createDataFrame(index, "quarter date, pairs bigint, price_index double")


def properties(sales: DataFrame, max_nominal: int = 100) -> DataFrame:
    """One row per parcel: its sales, last real price, owner, address and building facts, from the cleaned register.

    Each value comes from the latest sale that has it; owner name and address from the same one.
    """
    order = F.struct("SaleDate", "UniqueID")
    latest = lambda value, when: F.max_by(value, F.when(when, order))
    facts = ["PropertyAddress", "LandUse", "Acreage", "TotalValue", "YearBuilt", "Bedrooms", "FullBath", "HalfBath"]
    return (
        _kept_sales(sales)
        .filter(F.col("ParcelID").isNotNull())
        .groupBy("ParcelID")
        .agg(
            F.count("*").alias("sales"),
            F.min("SaleDate").alias("first_sale_date"),
            F.max("SaleDate").alias("last_sale_date"),
            latest("SalePrice", F.col("SalePrice") > max_nominal).alias("last_price"),
            *[latest(c, F.col("OwnerName").isNotNull()).alias(c) for c in ("OwnerName", "OwnerAddress")],
            *[latest(c, F.col(c).isNotNull()).alias(c) for c in facts],
        )
    )


def missed_duplicates(sales: DataFrame) -> DataFrame:
    """Sales that repeat another one in all but the address text, each with the lowest-UniqueID sale it repeats.

    ``spelling_only`` tells whether the two addresses differ only in spaces and case.
    The cleaned register keeps these sales; the list is for review.
    """
    key = [c for c in SALE_KEY if c != "PropertyAddress"]
    kept = _kept_sales(sales).select("UniqueID", *SALE_KEY)
    first = F.min(F.struct("UniqueID", "PropertyAddress")).alias("first")
    firsts = kept.groupBy(*key).agg(first, F.count("*").alias("n")).filter("n > 1")
    firsts = firsts.select(*[F.col(k).alias(f"first_{k}") for k in key], "first")
    same_sale = F.lit(True)
    for k in key:
        same_sale &= F.col(k).eqNullSafe(F.col(f"first_{k}"))
    plain = lambda c: F.lower(F.replace(c, F.lit(" ")))
    return (
        kept.join(firsts, same_sale)
        .filter(F.col("UniqueID") != F.col("first.UniqueID"))
        .select(
            "UniqueID",
            "ParcelID",
            "PropertyAddress",
            F.col("first.UniqueID").alias("first_UniqueID"),
            F.col("first.PropertyAddress").alias("first_PropertyAddress"),
            F.coalesce(
                plain(F.col("PropertyAddress")) == plain(F.col("first.PropertyAddress")), F.lit(False)
            ).alias("spelling_only"),
        )
    )
