"""Reference SQL (DuckDB) for what the pricing jobs can state exactly."""

#: Every held-out listing with its categories' mean prices, learned from the
#: training side and drawn towards the overall mean by ten average rows.
HELD_OUT_CATEGORY_MEANS_SQL = """
WITH usable AS (
  SELECT *, CAST('0x' || substr(md5('0:' || id), 1, 8) AS BIGINT) % 10000 < 7000 AS train
  FROM gem_prices
  WHERE material IS NOT NULL AND shape IS NOT NULL AND brand IS NOT NULL AND shop IS NOT NULL AND weight IS NOT NULL AND price IS NOT NULL
), m AS (SELECT avg(price) AS m FROM usable WHERE train),
material_means AS (SELECT material, (sum(price) + 10 * any_value(m)) / (count(*) + 10) AS material_mean FROM usable, m WHERE train GROUP BY material),
shape_means AS (SELECT shape, (sum(price) + 10 * any_value(m)) / (count(*) + 10) AS shape_mean FROM usable, m WHERE train GROUP BY shape),
brand_means AS (SELECT brand, (sum(price) + 10 * any_value(m)) / (count(*) + 10) AS brand_mean FROM usable, m WHERE train GROUP BY brand),
shop_means AS (SELECT shop, (sum(price) + 10 * any_value(m)) / (count(*) + 10) AS shop_mean FROM usable, m WHERE train GROUP BY shop)
SELECT id, price, weight, coalesce(material_mean, m), coalesce(shape_mean, m), coalesce(brand_mean, m), coalesce(shop_mean, m)
FROM usable CROSS JOIN m
LEFT JOIN material_means USING (material) LEFT JOIN shape_means USING (shape) LEFT JOIN brand_means USING (brand) LEFT JOIN shop_means USING (shop)
WHERE NOT train
"""
