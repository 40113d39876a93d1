"""Reference SQL (DuckDB) for the cleaning jobs.

DuckDB has no compatibility normalization.  The English listings need it only
for no-break spaces, which the queries replace.
"""

#: Prices and weights off by a factor of ten against the median of listings
#: with equal categories, or with equal material and shape where those are few.
OUTLYING_PRICES_AND_WEIGHTS_SQL = """
WITH folded AS (
  SELECT DISTINCT id, listed_at, ingested_at, price, weight,
    lower(trim(replace(material, chr(160), ' '))) AS material, lower(trim(replace(shape, chr(160), ' '))) AS shape,
    lower(trim(replace(brand, chr(160), ' '))) AS brand, lower(trim(replace(shop, chr(160), ' '))) AS shop
  FROM gem_prices
), long AS (
  SELECT * EXCLUDE (price, weight), 'price' AS column_name, price AS value FROM folded
  UNION ALL SELECT * EXCLUDE (price, weight), 'weight', weight FROM folded
), close AS (
  SELECT column_name, material, shape, brand, shop, median(value) AS typical FROM long WHERE value > 0 GROUP BY ALL HAVING count(*) >= 10
), broad AS (
  SELECT column_name, material, shape, median(value) AS typical FROM long WHERE value > 0 GROUP BY ALL
)
SELECT id, listed_at, ingested_at, column_name, value, coalesce(close.typical, broad.typical) AS found
FROM long LEFT JOIN close USING (column_name, material, shape, brand, shop) LEFT JOIN broad USING (column_name, material, shape)
WHERE value >= 10 * found OR 10 * value <= found
"""

#: For each unknown category value the known one at most one edit away.
PROBABLE_MISSPELLINGS_SQL = """
WITH usable AS (
  SELECT * FROM gem_prices
  WHERE material IS NOT NULL AND shape IS NOT NULL AND brand IS NOT NULL AND shop IS NOT NULL AND weight IS NOT NULL AND price IS NOT NULL
), known AS (
  SELECT column_name, value, count(*) AS n, lower(trim(replace(value, chr(160), ' '))) AS form
  FROM (UNPIVOT usable ON material, shape, brand, shop INTO NAME column_name VALUE value) GROUP BY column_name, value
), new AS (
  SELECT column_name, value, count(*) AS n, lower(trim(replace(value, chr(160), ' '))) AS form
  FROM (UNPIVOT gem_unpriced ON material, shape, brand, shop INTO NAME column_name VALUE value) GROUP BY column_name, value
), pairs AS (
  SELECT new.column_name, new.value, new.n AS rows, known.value AS suggestion, known.n AS known_rows, damerau_levenshtein(new.form, known.form) AS edits
  FROM new JOIN known USING (column_name)
  WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.column_name = new.column_name AND k.value = new.value)
)
SELECT column_name, value, rows, suggestion, edits FROM pairs WHERE edits <= 1
QUALIFY row_number() OVER (PARTITION BY column_name, value ORDER BY edits, known_rows DESC, suggestion) = 1
"""
