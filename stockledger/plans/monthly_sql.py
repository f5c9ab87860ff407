"""The month-end jobs as plain SQL, worked out from their definitions instead of by running sums."""

MONTHLY_STOCK_ROLLFORWARD = """
WITH records AS (
    SELECT inventory_id, time, max(number_of_unit) AS units, max(gross_weight) AS gross
    FROM product_log WHERE inventory_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL
), items AS (
    SELECT inventory_id, max(internal_sku) AS sku, min(time) AS first
    FROM product_log WHERE inventory_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL
), months AS (
    SELECT CAST(m AS DATE) AS month, m + INTERVAL 1 MONTH AS ends
    FROM generate_series((SELECT date_trunc('month', min(time))::TIMESTAMP FROM records), TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) AS g(m)
), latest AS (
    SELECT i.inventory_id, i.sku, m.month, m.ends, max(r.time) AS time, arg_max(coalesce(r.units, 0), r.time) AS units, arg_max(coalesce(r.gross, 0), r.time) AS gross
    FROM items i JOIN records r USING (inventory_id) JOIN months m ON r.time < m.ends GROUP BY ALL
), stock AS (
    SELECT l.sku, l.month, l.inventory_id, any_value(l.units) + coalesce(sum(c.quantity_change_unit), 0) AS units,
        any_value(l.gross) + coalesce(sum(c.quantity_change_gross_weight), 0) AS gross
    FROM latest l LEFT JOIN product_changes c ON c.inventory_id = l.inventory_id AND c.time > l.time AND c.time < l.ends GROUP BY ALL
), closings AS (
    SELECT sku, month, sum(units) AS units, sum(gross) AS gross FROM stock GROUP BY ALL
), flows AS (
    SELECT i.sku, CAST(date_trunc('month', c.time) AS DATE) AS month,
        sum(greatest(quantity_change_unit, 0)) AS ru, sum(least(quantity_change_unit, 0)) AS du,
        sum(greatest(quantity_change_gross_weight, 0)) AS rg, sum(least(quantity_change_gross_weight, 0)) AS dg
    FROM product_changes c JOIN items i ON c.inventory_id = i.inventory_id AND c.time > i.first GROUP BY ALL
), joined AS (
    SELECT c.*, coalesce(ru, 0) AS ru, coalesce(du, 0) AS du, coalesce(rg, 0) AS rg, coalesce(dg, 0) AS dg,
        coalesce(lag(units) OVER w, 0) AS ou, coalesce(lag(gross) OVER w, 0) AS og
    FROM closings c LEFT JOIN flows f ON c.sku IS NOT DISTINCT FROM f.sku AND c.month = f.month
    WINDOW w AS (PARTITION BY c.sku ORDER BY c.month)
)
SELECT sku AS internal_sku, month, ou AS opening_units, ru AS received_units, du AS drawn_units, units - ou - ru - du AS adjusted_units, units AS closing_units,
    og AS opening_gross, rg AS received_gross, dg AS drawn_gross, gross - og - rg - dg AS adjusted_gross, gross AS closing_gross
FROM joined
"""

CLOSED_MONTH_RESTATEMENT = """
SELECT CAST(m AS DATE) AS month, inventory_id, count(*) AS late_entries, coalesce(sum(quantity_change_unit), 0) AS unit_restatement,
    coalesce(sum(quantity_change_gross_weight), 0) AS gross_restatement, max(entered_at) AS last_entered
FROM movement_entries
JOIN generate_series(TIMESTAMP '2024-09-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) AS g(m)
    ON time < m + INTERVAL 1 MONTH AND entered_at >= m + INTERVAL 1 MONTH
WHERE inventory_id IS NOT NULL AND entered_at < TIMESTAMP '2025-01-02'
GROUP BY ALL
"""

TIER_CONVERSION_HISTORY = """
WITH product_moves AS (SELECT row_number() OVER () AS row, *, lower(trim(stage_change)) AS target FROM product_changes),
material_moves AS (SELECT row_number() OVER () AS row, *, lower(trim(stage_change)) AS target FROM material_changes),
moves AS (
    SELECT DISTINCT g.gtin, s.source, c.target, c.row, c.time, c.quantity_change_unit AS u, c.quantity_change_gross_weight AS w
    FROM product_moves c JOIN product_log p ON p.inventory_id = c.inventory_id AND p.time < c.time
    CROSS JOIN (VALUES ('bulk'), ('packaged')) AS s(source)
    JOIN gtin_skus g ON p.internal_sku = CASE s.source WHEN 'bulk' THEN g.sku_bulk ELSE g.sku_packaged END
    WHERE c.target IN ('packaged', 'labelled') AND c.target <> s.source
    UNION ALL
    SELECT DISTINCT m.gtin, 'material', c.target, c.row, c.time, c.quantity_change_unit, c.quantity_change_gross_weight
    FROM material_moves c JOIN material_log p ON p.nc_inventory_id = c.ncinventory_id AND p.time < c.time JOIN product_materials m USING (nc_sku)
    WHERE c.target IN ('packaged', 'labelled')
)
SELECT gtin, CAST(date_trunc('month', time) AS DATE) AS month, source, target, count(*) AS movements, -coalesce(sum(u), 0) AS units, -coalesce(sum(w), 0) AS gross
FROM moves WHERE gtin IS NOT NULL GROUP BY ALL
"""
