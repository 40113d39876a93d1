"""Reference SQL (DuckDB dialect) for the items jobs."""

ITEMS_FROM_PART_SQL = """
SELECT id, material, shape, weight, brand, shop,
       CAST((20 + weight) * (1 + ascii(material) % 5) * (1 + CAST(substr(brand, 7) AS INT) % 4)
            + 15 * length(shop) + 10 * length(shape) + (id * 37) % 11 AS INT) AS price
FROM (SELECT p_partkey AS id, split_part(p_name, ' ', 1) AS material,
             split_part(p_name, ' ', 2) AS shape, p_size AS weight,
             p_brand AS brand, p_type AS shop
      FROM part) p
"""

ITEMS_CSV_ROUNDTRIP_SQL = f"""
SELECT CAST(id AS INTEGER) AS id, material, shape, weight, brand, shop, price FROM ({ITEMS_FROM_PART_SQL})
"""

_H = "CAST(concat('0x', substr(md5(concat('0:', CAST(id AS VARCHAR))), 1, 8)) AS BIGINT)"

ITEMS_SPLIT_SIZES_SQL = f"""
WITH i AS (SELECT {_H} AS h FROM ({ITEMS_FROM_PART_SQL}))
SELECT 'side' AS kind, CASE WHEN h % 10000 < 7000 THEN 'train' ELSE 'test' END AS name, count(*) AS rows
FROM i GROUP BY 2
UNION ALL
SELECT 'fold', CAST(h % 3 AS VARCHAR), count(*) FROM i GROUP BY 2
"""

ITEMS_VOCABULARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, label, cnt,
               CAST(row_number() OVER (ORDER BY cnt DESC, label) - 1 AS DOUBLE) AS code
        FROM (SELECT {c} AS label, count(*) AS cnt FROM ({ITEMS_FROM_PART_SQL})
              WHERE {c} IS NOT NULL AND {_H} % 10000 < 7000 GROUP BY 1)"""
    for c in ("material", "shape", "brand", "shop")
)


# ---------------------------------------------------------------------------
# Boosted trees retrained in SQL.
#
# With at least as many bins as distinct values per feature, a tree fit tries
# every threshold, so the fit can be restated exactly: at each node, numeric
# values are ordered by value and categories by their mean target (ties by
# code); running sums give each prefix's left side; the split with the highest
# variance gain above 1e-9 wins (ties: lower feature slot, then lower
# position).  The first tree fits the label, each later tree 2 * (label - F)
# with weight ``step``.  Rows go left when their category is in the winning
# prefix or their number is at most the prefix's last value.

_FEATURES = ("material", "shape", "brand", "shop")


def _tree_fit_ctes(rows: str, trees: int, depth: int) -> list[str]:
    """CTEs fitting one ensemble per fit key ``g``.

    ``rows`` has g, rid, y, fit (training row of that fit), the four
    category columns, w, and the fit's depth and step.  The result
    ``F{t}`` holds each fit's prediction after ``t`` trees for every row
    whose categories all occur in that fit's training rows.
    """
    union = " UNION ALL ".join(f"SELECT g, {i} AS f, {c} AS label FROM {rows} WHERE fit" for i, c in enumerate(_FEATURES))
    codes = " UNION ALL ".join(
        f"SELECT r.g, r.rid, {i} AS f, CAST(v.code AS DOUBLE) AS v FROM {rows} r "
        f"JOIN voc v ON v.g = r.g AND v.f = {i} AND v.label = r.{c}"
        for i, c in enumerate(_FEATURES)
    )
    ctes = [
        f"""voc AS MATERIALIZED (
            SELECT g, f, label, row_number() OVER (PARTITION BY g, f ORDER BY cnt DESC, label) - 1 AS code
            FROM (SELECT g, f, label, count(*) AS cnt FROM ({union}) GROUP BY 1, 2, 3))""",
        f"""x AS MATERIALIZED ({codes} UNION ALL SELECT g, rid, 4 AS f, w AS v FROM {rows})""",
        f"""F0 AS MATERIALIZED (
            SELECT r.g, r.rid, r.y, r.fit, r.depth, r.step, 0.0 AS F FROM {rows} r
            JOIN (SELECT g, rid FROM x GROUP BY g, rid HAVING count(*) = 5) k ON k.g = r.g AND k.rid = r.rid)""",
    ]
    for t in range(trees):
        tp = f"t{t}"
        target = "y" if t == 0 else "2 * (y - F)"
        ctes.append(f"{tp}_r AS MATERIALIZED (SELECT g, rid, {target} AS r, fit, depth FROM F{t})")
        ctes.append(f"{tp}_n0 AS MATERIALIZED (SELECT g, rid, 1 AS node, FALSE AS done FROM F{t})")
        for d in range(depth):
            n = f"{tp}_n{d}"
            ctes.append(
                f"""{tp}_s{d} AS MATERIALIZED (
                SELECT n.g, n.node, x.f, x.v, sum(r.r) AS s, count(*) AS c
                FROM {n} n JOIN {tp}_r r ON r.g = n.g AND r.rid = n.rid JOIN x ON x.g = n.g AND x.rid = n.rid
                WHERE r.fit AND NOT n.done AND {d} < r.depth GROUP BY 1, 2, 3, 4)"""
            )
            ctes.append(
                f"""{tp}_o{d} AS MATERIALIZED (
                SELECT g, node, f, v, pos,
                       CASE WHEN nl < nt THEN (sl * sl / nl + (st - sl) * (st - sl) / (nt - nl) - st * st / nt) / nt END AS gain
                FROM (SELECT g, node, f, v,
                             row_number() OVER w AS pos, sum(s) OVER w AS sl, sum(c) OVER w AS nl,
                             sum(s) OVER (PARTITION BY g, node, f) AS st, sum(c) OVER (PARTITION BY g, node, f) AS nt
                      FROM {tp}_s{d}
                      WINDOW w AS (PARTITION BY g, node, f ORDER BY CASE WHEN f < 4 THEN s / c ELSE v END, v
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)))"""
            )
            ctes.append(
                f"""{tp}_b{d} AS MATERIALIZED (
                SELECT g, node, f, pos, v AS cut FROM (
                  SELECT *, row_number() OVER (PARTITION BY g, node ORDER BY gain DESC, f, pos) AS rk
                  FROM {tp}_o{d} WHERE gain > 1e-9) WHERE rk = 1)"""
            )
            ctes.append(
                f"""{tp}_l{d} AS MATERIALIZED (
                SELECT o.g, o.node, o.v FROM {tp}_o{d} o
                JOIN {tp}_b{d} b ON o.g = b.g AND o.node = b.node AND o.f = b.f AND o.pos <= b.pos AND b.f < 4)"""
            )
            ctes.append(
                f"""{tp}_n{d + 1} AS MATERIALIZED (
                SELECT n.g, n.rid,
                       CASE WHEN n.done OR b.node IS NULL THEN n.node
                            WHEN (b.f = 4 AND x.v <= b.cut) OR (b.f < 4 AND l.v IS NOT NULL) THEN 2 * n.node
                            ELSE 2 * n.node + 1 END AS node,
                       n.done OR b.node IS NULL AS done
                FROM {n} n LEFT JOIN {tp}_b{d} b ON b.g = n.g AND b.node = n.node
                LEFT JOIN x ON x.g = n.g AND x.rid = n.rid AND x.f = b.f
                LEFT JOIN {tp}_l{d} l ON l.g = n.g AND l.node = n.node AND l.v = x.v)"""
            )
        ctes.append(
            f"""{tp}_leaf AS MATERIALIZED (
            SELECT n.g, n.node, avg(r.r) AS val FROM {tp}_n{depth} n JOIN {tp}_r r ON r.g = n.g AND r.rid = n.rid
            WHERE r.fit GROUP BY 1, 2)"""
        )
        weight = "1.0" if t == 0 else "f.step"
        ctes.append(
            f"""F{t + 1} AS MATERIALIZED (
            SELECT f.g, f.rid, f.y, f.fit, f.depth, f.step, f.F + {weight} * lf.val AS F
            FROM F{t} f JOIN {tp}_n{depth} n ON n.g = f.g AND n.rid = f.rid
            JOIN {tp}_leaf lf ON lf.g = n.g AND lf.node = n.node)"""
        )
    return ctes


_ITEMS_ROWS = f"""items_rows AS MATERIALIZED (
    SELECT id AS rid, CAST(price AS DOUBLE) AS y, material, shape, brand, shop, CAST(weight AS DOUBLE) AS w,
           {_H} AS h
    FROM ({ITEMS_FROM_PART_SQL})
    WHERE material IS NOT NULL AND shape IS NOT NULL AND brand IS NOT NULL AND shop IS NOT NULL
      AND weight IS NOT NULL AND price IS NOT NULL)"""


def _boosted_holdout_sql(trees: int, depth: int, step: float) -> str:
    ctes = [
        _ITEMS_ROWS,
        f"""fit_rows AS MATERIALIZED (
            SELECT 0 AS g, rid, y, h % 10000 < 7000 AS fit, material, shape, brand, shop, w,
                   {depth} AS depth, CAST({step!r} AS DOUBLE) AS step FROM items_rows)""",
    ] + _tree_fit_ctes("fit_rows", trees, depth)
    return (
        "WITH " + ",\n".join(ctes) + f"""
SELECT count(*) AS n, sqrt(avg((y - F) * (y - F))) AS rmse, avg((y - F) * (y - F)) AS mse,
       CASE WHEN var_pop(y) > 0 THEN 1 - avg((y - F) * (y - F)) / var_pop(y) END AS r2, avg(abs(y - F)) AS mae
FROM F{trees} WHERE NOT fit"""
    )


# 10 trees of depth 5, step 0.1, fitted on the training side; held-out metrics.
ITEMS_HOLDOUT_METRICS_SQL = _boosted_holdout_sql(trees=10, depth=5, step=0.1)
