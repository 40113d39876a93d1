"""Reference SQL (DuckDB dialect) for the listing jobs whose result can be
stated exactly.  Each constant reads the tables as views under their own
names and returns the job's columns; tests compare the jobs with them."""

# h: the first 8 hex digits of md5('0:' || id), as a non-negative integer.
_H = "CAST(concat('0x', substr(md5(concat('0:', CAST(id AS VARCHAR))), 1, 8)) AS BIGINT)"

_USABLE = (
    "material IS NOT NULL AND shape IS NOT NULL AND brand IS NOT NULL AND shop IS NOT NULL "
    "AND weight IS NOT NULL AND price IS NOT NULL"
)


def _vocab(table: str, column: str, where: str = "TRUE") -> str:
    return f"""
    SELECT '{column}' AS column_name, label, cnt,
           CAST(row_number() OVER (ORDER BY cnt DESC, label) - 1 AS DOUBLE) AS code
    FROM (SELECT {column} AS label, count(*) AS cnt FROM {table}
          WHERE {column} IS NOT NULL AND ({where}) GROUP BY 1)"""


PREVIEW_FIRST_LISTINGS_SQL = """
SELECT id, material, shape, weight, brand, shop, price FROM gem_prices
ORDER BY id, listed_at, ingested_at, material, shape, weight, brand, shop, price
LIMIT 20
"""

KEYED_SIDES_SQL = f"""
SELECT id, h, CASE WHEN h % 10000 < 7000 THEN 'train' ELSE 'test' END AS side
FROM (SELECT DISTINCT id, {_H} AS h FROM gem_prices)
"""

KEYED_FOLD_SIZES_SQL = f"""
SELECT CAST(h % 3 AS INTEGER) AS fold, count(DISTINCT id) AS ids, count(*) AS rows
FROM (SELECT id, {_H} AS h FROM gem_prices) GROUP BY 1
"""

MATERIAL_VOCABULARY_SQL = f"""
SELECT label, cnt, code FROM ({_vocab('gem_prices', 'material')})
"""

_ALL_VOCABS = " UNION ALL ".join(_vocab("gem_prices", c) for c in ("material", "shape", "brand", "shop"))

CATEGORY_CODES_SQL = f"""
WITH v AS ({_ALL_VOCABS})
SELECT g.id, g.material, g.shape, g.brand, g.shop,
       vm.code AS material_code, vs.code AS shape_code, vb.code AS brand_code, vh.code AS shop_code
FROM gem_prices g
JOIN v vm ON vm.column_name = 'material' AND vm.label = g.material
JOIN v vs ON vs.column_name = 'shape' AND vs.label = g.shape
JOIN v vb ON vb.column_name = 'brand' AND vb.label = g.brand
JOIN v vh ON vh.column_name = 'shop' AND vh.label = g.shop
"""

FEATURE_VECTORS_SQL = f"""
WITH v AS ({_ALL_VOCABS})
SELECT g.id, g.price,
       [vm.code, vs.code, vb.code, vh.code, CAST(g.weight AS DOUBLE)] AS features
FROM gem_prices g
JOIN v vm ON vm.column_name = 'material' AND vm.label = g.material
JOIN v vs ON vs.column_name = 'shape' AND vs.label = g.shape
JOIN v vb ON vb.column_name = 'brand' AND vb.label = g.brand
JOIN v vh ON vh.column_name = 'shop' AND vh.label = g.shop
WHERE g.weight IS NOT NULL
"""

_TRAIN_VOCABS = " UNION ALL ".join(
    _vocab("gem_prices", c, f"{_USABLE} AND {_H} % 10000 < 7000") for c in ("material", "shape", "brand", "shop")
)

ENCODER_ON_NEW_LISTINGS_SQL = f"""
WITH v AS ({_TRAIN_VOCABS}),
n AS (SELECT column_name, count(*) AS levels FROM v GROUP BY 1),
coded AS (
  SELECT u.id, u.weight,
    coalesce(vm.code, (SELECT levels FROM n WHERE column_name = 'material')) AS m,
    coalesce(vs.code, (SELECT levels FROM n WHERE column_name = 'shape')) AS s,
    coalesce(vb.code, (SELECT levels FROM n WHERE column_name = 'brand')) AS b,
    coalesce(vh.code, (SELECT levels FROM n WHERE column_name = 'shop')) AS h,
    (vm.code IS NULL)::INT + (vs.code IS NULL)::INT + (vb.code IS NULL)::INT + (vh.code IS NULL)::INT AS unseen
  FROM gem_unpriced u
  LEFT JOIN v vm ON vm.column_name = 'material' AND vm.label = u.material
  LEFT JOIN v vs ON vs.column_name = 'shape' AND vs.label = u.shape
  LEFT JOIN v vb ON vb.column_name = 'brand' AND vb.label = u.brand
  LEFT JOIN v vh ON vh.column_name = 'shop' AND vh.label = u.shop
  WHERE u.weight IS NOT NULL)
SELECT id, [CAST(m AS DOUBLE), CAST(s AS DOUBLE), CAST(b AS DOUBLE), CAST(h AS DOUBLE), CAST(weight AS DOUBLE)] AS features,
       CAST(unseen AS INTEGER) AS unseen
FROM coded
"""

LISTING_QUARANTINE_SQL = """
SELECT id, listed_at,
       concat_ws(',', CASE WHEN material IS NULL THEN 'material' END, CASE WHEN shape IS NULL THEN 'shape' END,
                 CASE WHEN weight IS NULL THEN 'weight' END, CASE WHEN brand IS NULL THEN 'brand' END,
                 CASE WHEN shop IS NULL THEN 'shop' END, CASE WHEN price IS NULL THEN 'price' END) AS reason
FROM gem_prices
WHERE material IS NULL OR shape IS NULL OR weight IS NULL OR brand IS NULL OR shop IS NULL OR price IS NULL
"""

MEAN_PRICE_BASELINE_SQL = f"""
WITH u AS (SELECT CAST(price AS DOUBLE) AS y, {_H} % 10000 < 7000 AS train FROM gem_prices WHERE {_USABLE}),
m AS (SELECT avg(y) AS train_mean FROM u WHERE train),
t AS (SELECT y, y - (SELECT train_mean FROM m) AS e FROM u WHERE NOT train)
SELECT count(*) AS n, (SELECT train_mean FROM m) AS train_mean, sqrt(avg(e * e)) AS rmse, avg(e * e) AS mse,
       avg(abs(e)) AS mae, CASE WHEN var_pop(y) > 0 THEN 1 - avg(e * e) / var_pop(y) END AS r2
FROM t
"""


def _nulls(table: str, cols: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS total_rows, "
        f"count(*) - count({c}) AS null_rows FROM {table}"
        for c in cols
    )


_PRICED = ("id", "material", "shape", "weight", "brand", "shop", "price", "listed_at", "ingested_at")
_UNPRICED = ("id", "material", "shape", "weight", "brand", "shop", "listed_at", "ingested_at")

NULLS_PER_COLUMN_SQL = " UNION ALL ".join(
    [_nulls("gem_prices", _PRICED), _nulls("gem_prices_ja", _PRICED), _nulls("gem_unpriced", _UNPRICED)]
)

PRICE_BY_CATEGORY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows, min(price) AS min_price, max(price) AS max_price,
        avg(CAST(price AS DOUBLE)) AS mean_price, stddev_pop(CAST(price AS DOUBLE)) AS std_price
        FROM gem_prices WHERE price IS NOT NULL AND {c} IS NOT NULL GROUP BY {c}"""
    for c in ("material", "shape", "brand", "shop")
)

REPEATED_IDS_SQL = """
WITH g AS (
  SELECT id, material, shape, weight, brand, shop, price, listed_at, ingested_at, count(*) AS copies
  FROM gem_prices GROUP BY ALL),
latest AS (
  SELECT id, price FROM (
    SELECT id, price, row_number() OVER (PARTITION BY id ORDER BY listed_at DESC, ingested_at DESC,
                                         price DESC NULLS LAST) AS rn
    FROM gem_prices) WHERE rn = 1)
SELECT g.id, sum(copies) AS rows, count(*) AS distinct_rows, min(listed_at) AS first_listed,
       max(listed_at) AS last_listed, any_value(l.price) AS latest_price
FROM g JOIN latest l ON l.id = g.id
GROUP BY g.id HAVING sum(copies) > 1
"""

ARRIVAL_DELAY_BY_MONTH_SQL = """
WITH r AS (
  SELECT 'gem_prices' AS table_name, listed_at, ingested_at FROM gem_prices
  UNION ALL SELECT 'gem_unpriced', listed_at, ingested_at FROM gem_unpriced),
d AS (
  SELECT table_name, CAST(date_trunc('month', timezone('UTC', listed_at)) AS DATE) AS month,
         (epoch_us(ingested_at) - epoch_us(listed_at)) / 1e6 AS delay FROM r)
SELECT table_name, month, count(*) AS rows, count(*) FILTER (WHERE delay > 86400) AS late_rows,
       CAST(floor(max(delay)) AS BIGINT) AS max_delay_s
FROM d GROUP BY 1, 2
"""


def _levels(table: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(DISTINCT {c}) AS levels "
        f"FROM {table} WHERE {_USABLE}"
        for c in ("material", "shape", "brand", "shop")
    )


BINS_NEEDED_SQL = f"""
SELECT table_name, column_name, levels, levels AS bins_needed, levels + 1 AS bins_needed_keep, levels <= 32 AS fits
FROM ({_levels('gem_prices')} UNION ALL {_levels('gem_prices_ja')})
"""

UNSEEN_NEW_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows, min(listed_at) AS first_listed
        FROM gem_unpriced
        WHERE {c} IS NOT NULL AND {c} NOT IN (
          SELECT {c} FROM gem_prices WHERE {_USABLE} AND {_H} % 10000 < 7000)
        GROUP BY {c}"""
    for c in ("material", "shape", "brand", "shop")
)

SINGLE_FOLD_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, {c} AS value, CAST(min({_H} % 3) AS INTEGER) AS fold, count(*) AS rows
        FROM gem_prices WHERE {_USABLE}
        GROUP BY {c} HAVING count(DISTINCT {_H} % 3) = 1"""
    for c in ("material", "shape", "brand", "shop")
)

JA_VOCABULARIES_SQL = " UNION ALL ".join(_vocab("gem_prices_ja", c) for c in ("material", "shape", "brand", "shop"))

_NEWEST_FIRST = "listed_at DESC, ingested_at DESC"
_HIGHEST_FIRST = ", ".join(f"{c} DESC NULLS LAST" for c in ("weight", "material", "shape", "brand", "shop"))

CURRENT_LISTINGS_SQL = f"""
SELECT id, material, shape, weight, brand, shop, price, listed_at, ingested_at FROM gem_prices
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_NEWEST_FIRST}, price DESC NULLS LAST, {_HIGHEST_FIRST}) = 1
"""

#: Current listings whose last listing time lies 90 days or more before the latest of all.
LISTINGS_IDLE_FOR_90_DAYS_SQL = f"""
WITH current_rows AS ({CURRENT_LISTINGS_SQL}), latest AS (SELECT max(listed_at) AS now FROM gem_prices)
SELECT shop, id, listed_at, CAST((epoch_us(now) - epoch_us(listed_at)) // 86400000000 AS INTEGER) AS idle_days
FROM current_rows, latest WHERE epoch_us(now) - epoch_us(listed_at) >= 90 * 86400000000
"""

#: Every price that a listing had, with the time it held.
PRICE_VERSIONS_SQL = f"""
WITH versions AS (
  SELECT * FROM gem_prices
  QUALIFY row_number() OVER (PARTITION BY id, listed_at ORDER BY {_NEWEST_FIRST}, price DESC NULLS LAST, {_HIGHEST_FIRST}) = 1
)
SELECT id, listed_at, lead(listed_at) OVER (PARTITION BY id ORDER BY listed_at), material, shape, weight, brand, shop, price FROM versions
"""

COMPARABLE_LISTINGS_SQL = f"""
WITH priced AS ({CURRENT_LISTINGS_SQL}),
new AS (
  SELECT * FROM gem_unpriced
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_NEWEST_FIRST}, {_HIGHEST_FIRST}) = 1
)
SELECT n.id,
       CAST(row_number() OVER (PARTITION BY n.id ORDER BY abs(p.weight - n.weight), p.listed_at DESC, p.id) AS INTEGER) AS rank,
       p.id AS priced_id, abs(p.weight - n.weight) AS weight_diff, p.price, p.listed_at
FROM new n JOIN priced p USING (material, shape, brand, shop)
WHERE p.price IS NOT NULL AND p.weight IS NOT NULL AND n.weight IS NOT NULL
QUALIFY rank <= 5
"""
