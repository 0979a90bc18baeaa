"""Reference SQL for the property-sale cleaning, as a check of the DataFrame plans.

Written in DuckDB's dialect over a view named ``housing_sales``: list
splitting (``string_split``), negative list indexes and ``SELECT * EXCLUDE``
keep the address rules short.  Each constant states what one query of
:mod:`vantage.jobs.housing` returns.
"""

_DONORS = """
SELECT d.ParcelID, d.donor_id, x.PropertyAddress AS donor_address
FROM (
  SELECT ParcelID, min(UniqueID) AS donor_id
  FROM housing_sales
  WHERE ParcelID IS NOT NULL AND PropertyAddress IS NOT NULL
  GROUP BY ParcelID
) d
JOIN housing_sales x ON x.UniqueID = d.donor_id
"""

HOUSING_FILL_ADDRESS_SQL = f"""
SELECT h.* REPLACE (CASE WHEN h.PropertyAddress IS NULL THEN dn.donor_address ELSE h.PropertyAddress END
                    AS PropertyAddress)
FROM housing_sales h
LEFT JOIN ({_DONORS}) dn ON h.ParcelID = dn.ParcelID
"""

HOUSING_FILL_AUDIT_SQL = f"""
SELECT h.UniqueID, h.ParcelID, dn.donor_address AS filled_address, dn.donor_id AS donor_UniqueID
FROM housing_sales h
LEFT JOIN ({_DONORS}) dn ON h.ParcelID = dn.ParcelID
WHERE h.PropertyAddress IS NULL AND h.ParcelID IS NOT NULL
"""

HOUSING_ADDRESS_CONFLICTS_SQL = """
SELECT ParcelID, count(DISTINCT PropertyAddress) AS distinct_addresses, count(*) AS sales
FROM housing_sales
WHERE ParcelID IS NOT NULL
GROUP BY ParcelID
HAVING count(DISTINCT PropertyAddress) >= 2
"""

_SPLIT_PROPERTY = """
CASE WHEN instr(PropertyAddress, ',') > 0
     THEN substr(PropertyAddress, 1, instr(PropertyAddress, ',') - 1) END AS PropertySplitAddress,
CASE WHEN instr(PropertyAddress, ',') > 0
     THEN substr(PropertyAddress, instr(PropertyAddress, ',') + 1) ELSE PropertyAddress END AS PropertySplitCity
"""

HOUSING_SPLIT_PROPERTY_SQL = f"SELECT *, {_SPLIT_PROPERTY} FROM housing_sales"

HOUSING_SPLIT_PROPERTY_TRIMMED_SQL = """
SELECT *,
  trim(CASE WHEN instr(PropertyAddress, ',') > 0
            THEN substr(PropertyAddress, 1, instr(PropertyAddress, ',') - 1) END, ' ') AS PropertySplitAddress,
  trim(CASE WHEN instr(PropertyAddress, ',') > 0
            THEN substr(PropertyAddress, instr(PropertyAddress, ',') + 1) ELSE PropertyAddress END, ' ')
    AS PropertySplitCity
FROM housing_sales
"""

_OWNER_PARTS_COMPAT = """
CASE WHEN len(_p) <= 4 THEN nullif(_p[-3], '') END AS OwnerSplitAddress,
CASE WHEN len(_p) <= 4 THEN nullif(_p[-2], '') END AS OwnerSplitCity,
CASE WHEN len(_p) <= 4 THEN nullif(_p[-1], '') END AS OwnerSplitState
"""

HOUSING_SPLIT_OWNER_SQL = f"""
SELECT * EXCLUDE (_p), {_OWNER_PARTS_COMPAT}
FROM (SELECT *, string_split(replace(OwnerAddress, ',', '.'), '.') AS _p FROM housing_sales) t
"""

HOUSING_SPLIT_OWNER_COMMA_SQL = """
SELECT * EXCLUDE (_p),
  nullif(_p[-3], '') AS OwnerSplitAddress,
  nullif(_p[-2], '') AS OwnerSplitCity,
  nullif(_p[-1], '') AS OwnerSplitState
FROM (SELECT *, string_split(OwnerAddress, ',') AS _p FROM housing_sales) t
"""

_LABEL = "CASE WHEN SoldAsVacant THEN 'Yes' WHEN NOT SoldAsVacant THEN 'No' END AS SoldAsVacantText"

HOUSING_LABEL_VACANT_SQL = f"SELECT *, {_LABEL} FROM housing_sales"

HOUSING_VACANT_VALUES_SQL = "SELECT DISTINCT SoldAsVacant FROM housing_sales"

_NUMBERED = """
SELECT *, row_number() OVER (
  PARTITION BY ParcelID, PropertyAddress, SalePrice, SaleDate, LegalReference ORDER BY UniqueID) AS row_num
FROM housing_sales
"""

HOUSING_DUPLICATE_AUDIT_SQL = f"""
SELECT * FROM ({_NUMBERED}) t
WHERE row_num > 1
ORDER BY ParcelID NULLS FIRST, PropertyAddress NULLS FIRST, SalePrice NULLS FIRST,
         SaleDate NULLS FIRST, LegalReference NULLS FIRST
"""

HOUSING_DEDUPLICATE_SQL = f"SELECT * EXCLUDE (row_num) FROM ({_NUMBERED}) t WHERE row_num = 1"

HOUSING_CLEAN_SQL = f"""
WITH filled AS ({HOUSING_FILL_ADDRESS_SQL}),
shaped AS (
  SELECT * EXCLUDE (_p), {_SPLIT_PROPERTY}, {_OWNER_PARTS_COMPAT}, {_LABEL}
  FROM (SELECT *, string_split(replace(OwnerAddress, ',', '.'), '.') AS _p FROM filled) t
),
numbered AS (
  SELECT *, row_number() OVER (
    PARTITION BY ParcelID, PropertyAddress, SalePrice, SaleDate, LegalReference ORDER BY UniqueID) AS row_num
  FROM shaped
)
SELECT UniqueID, ParcelID, LandUse, SalePrice, LegalReference, SoldAsVacant, OwnerName, Acreage,
       LandValue, BuildingValue, TotalValue, YearBuilt, Bedrooms, FullBath, HalfBath,
       PropertySplitAddress, PropertySplitCity, OwnerSplitAddress, OwnerSplitCity, OwnerSplitState,
       SoldAsVacantText
FROM numbered
WHERE row_num = 1
"""

HOUSING_SALES_ROWS_SQL = "SELECT * FROM housing_sales"

HOUSING_OWNER_SPLIT_DIFFERENCES_SQL = """
WITH s AS (
  SELECT UniqueID, OwnerAddress,
         string_split(replace(OwnerAddress, ',', '.'), '.') AS p,
         string_split(OwnerAddress, ',') AS c
  FROM housing_sales
),
parts AS (
  SELECT UniqueID, OwnerAddress,
         CASE WHEN len(p) <= 4 THEN nullif(p[-3], '') END AS period_OwnerSplitAddress,
         CASE WHEN len(p) <= 4 THEN nullif(p[-2], '') END AS period_OwnerSplitCity,
         CASE WHEN len(p) <= 4 THEN nullif(p[-1], '') END AS period_OwnerSplitState,
         nullif(c[-3], '') AS comma_OwnerSplitAddress,
         nullif(c[-2], '') AS comma_OwnerSplitCity,
         nullif(c[-1], '') AS comma_OwnerSplitState
  FROM s
)
SELECT * FROM parts
WHERE period_OwnerSplitAddress IS DISTINCT FROM comma_OwnerSplitAddress
   OR period_OwnerSplitCity IS DISTINCT FROM comma_OwnerSplitCity
   OR period_OwnerSplitState IS DISTINCT FROM comma_OwnerSplitState
"""

HOUSING_FILL_CANDIDATES_SQL = """
WITH gaps AS (
  SELECT DISTINCT ParcelID FROM housing_sales WHERE PropertyAddress IS NULL AND ParcelID IS NOT NULL
),
c AS (
  SELECT h.ParcelID, h.PropertyAddress AS candidate_address, count(*) AS sales, min(h.UniqueID) AS first_UniqueID
  FROM housing_sales h JOIN gaps g ON h.ParcelID = g.ParcelID
  WHERE h.PropertyAddress IS NOT NULL
  GROUP BY h.ParcelID, h.PropertyAddress
)
SELECT ParcelID, candidate_address, sales, first_UniqueID,
       first_UniqueID = min(first_UniqueID) OVER (PARTITION BY ParcelID) AS chosen
FROM c
"""

HOUSING_PARCEL_SALE_HISTORY_SQL = """
SELECT ParcelID, UniqueID, SaleDate, SalePrice,
       lag(UniqueID) OVER w AS previous_UniqueID,
       lag(SalePrice) OVER w AS previous_SalePrice,
       SalePrice - lag(SalePrice) OVER w AS price_change
FROM housing_sales
WHERE ParcelID IS NOT NULL
WINDOW w AS (PARTITION BY ParcelID ORDER BY SaleDate NULLS FIRST, UniqueID)
"""

HOUSING_NOMINAL_PRICES_SQL = """
SELECT ParcelID, UniqueID, SaleDate, SalePrice, previous_real_price, next_real_price
FROM (
  SELECT ParcelID, UniqueID, SaleDate, SalePrice,
         last(CASE WHEN SalePrice > 100 THEN SalePrice END IGNORE NULLS) OVER (
           PARTITION BY ParcelID ORDER BY SaleDate NULLS FIRST, UniqueID
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_real_price,
         first(CASE WHEN SalePrice > 100 THEN SalePrice END IGNORE NULLS) OVER (
           PARTITION BY ParcelID ORDER BY SaleDate NULLS FIRST, UniqueID
           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_real_price
  FROM housing_sales
  WHERE ParcelID IS NOT NULL AND SalePrice IS NOT NULL
) t
WHERE SalePrice <= 100
"""

HOUSING_KEPT_SALES_SQL = f"""
SELECT * FROM ({HOUSING_FILL_ADDRESS_SQL}) f
QUALIFY row_number() OVER (
  PARTITION BY ParcelID, PropertyAddress, SalePrice, SaleDate, LegalReference ORDER BY UniqueID) = 1
"""

HOUSING_CITY_PRICES_SQL = f"""
SELECT CASE WHEN contains(PropertyAddress, ',') THEN upper(trim(string_split(PropertyAddress, ',')[-1])) END AS city,
       year(SaleDate)::INT AS year,
       count(*) AS sales,
       median(SalePrice)::DOUBLE AS median_price,
       median(CASE WHEN TotalValue > 0 THEN SalePrice::DOUBLE / TotalValue END) AS median_assessment_ratio
FROM ({HOUSING_KEPT_SALES_SQL}) k
GROUP BY ALL
"""

HOUSING_MISSED_DUPLICATES_SQL = f"""
WITH placed AS (
  SELECT *, first_value(UniqueID) OVER w AS first_UniqueID, first_value(PropertyAddress) OVER w AS first_PropertyAddress
  FROM ({HOUSING_KEPT_SALES_SQL}) k
  WINDOW w AS (PARTITION BY ParcelID, SalePrice, SaleDate, LegalReference ORDER BY UniqueID)
)
SELECT UniqueID, ParcelID, PropertyAddress, first_UniqueID, first_PropertyAddress,
       coalesce(lower(replace(PropertyAddress, ' ', '')) = lower(replace(first_PropertyAddress, ' ', '')), false)
         AS spelling_only
FROM placed WHERE UniqueID <> first_UniqueID
"""

HOUSING_PRICE_OUTLIERS_SQL = f"""
WITH k AS (
  SELECT UniqueID, ParcelID, SaleDate, SalePrice, lower(trim(LandUse)) AS land_use,
         CASE WHEN contains(PropertyAddress, ',') THEN lower(trim(string_split(PropertyAddress, ',')[-1])) END AS city
  FROM ({HOUSING_KEPT_SALES_SQL}) s WHERE SalePrice IS NOT NULL
),
near AS (
  SELECT UniqueID,
         last(CASE WHEN SalePrice > 100 THEN SalePrice END IGNORE NULLS) OVER (
           w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_price,
         first(CASE WHEN SalePrice > 100 THEN SalePrice END IGNORE NULLS) OVER (
           w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_price
  FROM k WHERE ParcelID IS NOT NULL AND SaleDate IS NOT NULL
  WINDOW w AS (PARTITION BY ParcelID ORDER BY SaleDate, UniqueID)
),
typical AS (SELECT city, land_use, median(SalePrice)::DOUBLE AS typical_price FROM k WHERE city IS NOT NULL GROUP BY ALL),
r AS (
  SELECT k.UniqueID, ParcelID, SaleDate, SalePrice, previous_price, next_price, typical_price
  FROM k LEFT JOIN near USING (UniqueID)
  LEFT JOIN typical t ON k.city = t.city AND k.land_use IS NOT DISTINCT FROM t.land_use
),
judged AS (
  SELECT *,
         coalesce(previous_price, next_price) IS NOT NULL
           AND coalesce(SalePrice > 10 * previous_price OR previous_price > 10 * SalePrice, true)
           AND coalesce(SalePrice > 10 * next_price OR next_price > 10 * SalePrice, true) AS far_from_parcel,
         coalesce(SalePrice > 10 * typical_price OR typical_price > 10 * SalePrice, false) AS far_from_typical
  FROM r
)
SELECT * FROM judged WHERE far_from_parcel OR far_from_typical
"""

_OF_LATEST = "arg_max({c}, ROW(SaleDate IS NOT NULL, coalesce(SaleDate, DATE '0001-01-01'), UniqueID)) FILTER ({when})"
_PROPERTY_FACTS = ["PropertyAddress", "LandUse", "Acreage", "TotalValue", "YearBuilt", "Bedrooms", "FullBath", "HalfBath"]

HOUSING_PROPERTIES_SQL = f"""
SELECT ParcelID, count(*) AS sales, min(SaleDate) AS first_sale_date, max(SaleDate) AS last_sale_date,
       {_OF_LATEST.format(c="SalePrice", when="SalePrice > 100")} AS last_price,
       any_value(o.name) AS OwnerName, any_value(o.address) AS OwnerAddress,
       {", ".join(f'{_OF_LATEST.format(c=c, when=f"{c} IS NOT NULL")} AS {c}' for c in _PROPERTY_FACTS)}
FROM ({HOUSING_KEPT_SALES_SQL}) k LEFT JOIN (
  SELECT ParcelID, OwnerName AS name, OwnerAddress AS address FROM ({HOUSING_KEPT_SALES_SQL}) k2 WHERE OwnerName IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ParcelID ORDER BY SaleDate DESC NULLS LAST, UniqueID DESC) = 1
) o USING (ParcelID)
WHERE ParcelID IS NOT NULL GROUP BY ParcelID
"""
