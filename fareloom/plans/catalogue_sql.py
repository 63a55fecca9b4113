"""DuckDB reference SQL for the price report, using integer arithmetic for rounding."""

AVERAGE_PRICE_BY_BRAND_SQL = """
WITH products AS (
         SELECT unnest(json_extract(page_json, '$.products[*]')) AS product
         FROM product_pages WHERE json_valid(page_json)),
     priced AS (
         SELECT CASE WHEN json_exists(product, '$.brand') THEN product->>'brand' ELSE 'N/A' END AS brand,
                CASE WHEN json_type(product, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                     THEN ((product->>'price')::DECIMAL(24, 8) * 100000000)::HUGEINT END AS microcents
         FROM products WHERE json_type(product) = 'OBJECT'),
     totals AS (SELECT brand, sum(microcents) AS total, 1000000 * count(microcents) AS divisor FROM priced GROUP BY 1)
SELECT brand, sign(total) * ((2 * abs(total) + divisor) // (2 * nullif(divisor, 0))) / 100 AS avg_price
FROM totals ORDER BY 2 DESC NULLS LAST
"""
