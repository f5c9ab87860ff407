"""The core reports written as plain SQL (DuckDB dialect) over the raw tables.

These queries state the same rules as the DataFrame jobs in a second, independent
form; the test suite runs both over the same tables and compares the rows.
They assume the raw tables are registered as views under their own names and
the run date is 2025-01-01.
"""

from __future__ import annotations

AS_OF = "DATE '2025-01-01'"


def _pack_date(col: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') "
        f"OR regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN CAST(try_strptime(replace({col}, '/', '-'), '%Y-%m-%d') AS DATE) END)"
    )


def _ship_date(col: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END)"
    )


_PRODUCT_SUMS = """
product_sums AS (
  SELECT c.inventory_id,
         CAST(SUM(c.quantity_change_unit) AS DECIMAL(10,2)) AS unit_change,
         CAST(SUM(c.quantity_change_gross_weight) AS DECIMAL(10,2)) AS gross_weight_change,
         CAST(SUM(c.quantity_change_net_weight) AS DECIMAL(10,2)) AS net_weight_sum,
         MIN(l.time) AS start_time,
         GREATEST(MIN(l.time), MAX(c.time)) AS real_time
  FROM product_changes c
  JOIN product_log l ON c.inventory_id = l.inventory_id AND c.time > l.time
  GROUP BY c.inventory_id
)"""

_PRODUCT_BALANCES = """
product_bal AS (
  SELECT l.*,
    CAST(l.number_of_unit + COALESCE(s.unit_change, 0) AS DECIMAL(10,1)) AS unit_rt,
    CAST(l.gross_weight + COALESCE(s.gross_weight_change, 0) AS DECIMAL(10,2)) AS gross_weight_rt,
    CAST(CASE
      WHEN lower(l.calculation_method) = 'net' THEN l.quantity_gram + COALESCE(s.net_weight_sum, 0)
      WHEN lower(l.calculation_method) = 'gross'
           AND l.quantity_gram + COALESCE(s.gross_weight_change, 0) + l.tare_weight = 0 THEN 0
      WHEN lower(l.calculation_method) = 'gross'
           AND l.quantity_gram + COALESCE(s.gross_weight_change, 0) >= 0
           THEN l.quantity_gram + COALESCE(s.gross_weight_change, 0)
    END AS DECIMAL(10,2)) AS net_weight_rt,
    CASE WHEN s.inventory_id IS NULL THEN l.time
         WHEN l.time IS NULL OR s.real_time IS NULL THEN NULL
         ELSE GREATEST(l.time, s.real_time) END AS real_time
  FROM product_log l LEFT JOIN product_sums s ON l.inventory_id = s.inventory_id
  WHERE lower(l.status) IS DISTINCT FROM 'closed'
)"""

_PRODUCT_STATUS = f"""
product_stat AS (
  SELECT * EXCLUDE (st, pd),
         CASE WHEN st = 'in-vault' AND pd > {AS_OF} THEN 'error_POD' ELSE st END AS status_rt
  FROM (
    SELECT *,
      CASE
        WHEN lower(status) = 'active' AND unit_rt >= 0 AND net_weight_rt > 0 THEN 'in-vault'
        WHEN lower(status) = 'active' AND unit_rt = 0
             AND ((lower(calculation_method) = 'net' AND net_weight_rt = 0)
               OR (lower(calculation_method) = 'gross' AND gross_weight_rt = 0)) THEN 'outside-vault'
        WHEN lower(status) = 'outsidelp' AND lower(calculation_method) = 'net' AND net_weight_rt > 0
             THEN 'outside-LP available'
        WHEN lower(status) = 'outsidelp' AND lower(calculation_method) = 'net' AND net_weight_rt = 0
             THEN 'outside-LP depleted'
        WHEN lower(status) = 'outsidelp' AND lower(calculation_method) = 'net' AND net_weight_rt < 0
             THEN 'outside-LP error'
        ELSE 'error_unit/weight'
      END AS st,
      {_pack_date('pack_on_date')} AS pd
    FROM product_bal
  ) x
)"""

_PRODUCT_INVENTORY = f"""
product_inv AS (
  SELECT inventory_id, status_rt AS product_status, location, stage, internal_sku, product_description,
         lot_number, pack_on_date, unit_rt AS quantity_unit, unit AS unit_name,
         gross_weight_rt AS gross_weight, net_weight_rt AS net_weight, real_time AS check_time, note
  FROM product_stat
  WHERE NOT COALESCE(status_rt = 'outside-vault'
                     AND date_diff('day', CAST(real_time AS DATE), {AS_OF}) > 31, FALSE)
)"""

_PRODUCT_CHAIN = f"WITH {_PRODUCT_SUMS},{_PRODUCT_BALANCES},{_PRODUCT_STATUS},{_PRODUCT_INVENTORY}"

PRODUCT_CHANGE_SUMS = f"WITH {_PRODUCT_SUMS} SELECT * FROM product_sums"

PRODUCT_BALANCES = f"""WITH {_PRODUCT_SUMS},{_PRODUCT_BALANCES}
SELECT inventory_id, time, status, calculation_method, unit_rt, gross_weight_rt, net_weight_rt, real_time
FROM product_bal"""

PRODUCT_ITEM_STATUS = f"""WITH {_PRODUCT_SUMS},{_PRODUCT_BALANCES},{_PRODUCT_STATUS}
SELECT inventory_id, time, status, unit_rt, net_weight_rt, status_rt FROM product_stat"""

PRODUCT_INVENTORY_REPORT = f"{_PRODUCT_CHAIN} SELECT * FROM product_inv"

PRODUCT_ERROR_REPORT = f"""{_PRODUCT_CHAIN}
SELECT inventory_id, product_status, location, stage, product_description, lot_number, pack_on_date,
       quantity_unit, unit_name, net_weight, check_time
FROM product_inv WHERE starts_with(product_status, 'error_')"""


def _details(tier: str) -> str:
    age = (
        f"CAST(date_diff('day', {_pack_date('i.pack_on_date')}, {AS_OF}) AS INTEGER)"
        if tier == "labelled"
        else "CAST(NULL AS INTEGER)"
    )
    sku_text = "CAST(g.sku_bulk AS VARCHAR) AS sku_bulk, " if tier == "bulk" else ""
    return f"""{_PRODUCT_CHAIN}
SELECT i.inventory_id, i.location, g.gtin AS product_gtin, i.product_status, {sku_text}i.stage,
       i.product_description, i.lot_number, i.pack_on_date, {age} AS days_since_produced,
       i.quantity_unit, i.unit_name, i.net_weight, i.check_time, i.note
FROM product_inv i JOIN gtin_skus g ON i.internal_sku = g.sku_{tier}
ORDER BY g.sku_{tier}"""


def _in_vault_summary(tier: str) -> str:
    return f"""{_PRODUCT_CHAIN}
SELECT g.sku_{tier}, max(i.product_description) AS product_description,
       CAST(sum(i.quantity_unit) AS DECIMAL(18,1)) AS quantity_unit, max(i.unit_name) AS unit_name,
       CAST(sum(i.net_weight) AS DECIMAL(18,2)) AS net_weight
FROM product_inv i JOIN gtin_skus g ON i.internal_sku = g.sku_{tier}
WHERE i.product_status = 'in-vault'
GROUP BY g.sku_{tier} ORDER BY g.sku_{tier}"""


LABELLED_STOCK_DETAILS = _details("labelled")
PACKAGED_STOCK_DETAILS = _details("packaged")
BULK_STOCK_DETAILS = _details("bulk")
LABELLED_STOCK_SUMMARY = _in_vault_summary("labelled")
PACKAGED_STOCK_SUMMARY = _in_vault_summary("packaged")

_BULK_SUMMARY = """
bulk_sum AS (
  SELECT CAST(g.sku_bulk AS VARCHAR) AS sku_bulk, max(i.product_description) AS product_description,
         max(i.stage) AS stage, CAST(sum(i.quantity_unit) AS DECIMAL(18,1)) AS quantity_unit,
         max(i.unit_name) AS unit_name, CAST(sum(i.net_weight) AS DECIMAL(18,2)) AS net_weight
  FROM product_inv i JOIN gtin_skus g ON i.internal_sku = g.sku_bulk
  GROUP BY g.sku_bulk
)"""

BULK_STOCK_SUMMARY = f"{_PRODUCT_CHAIN},{_BULK_SUMMARY} SELECT * FROM bulk_sum"

_MATERIAL_SUMS = """
material_sums AS (
  SELECT c.ncinventory_id,
         CAST(SUM(c.quantity_change_unit) AS DECIMAL(10,2)) AS unit_change,
         CAST(SUM(c.quantity_change_gross_weight) AS DECIMAL(10,2)) AS gross_weight_change,
         CAST(SUM(c.quantity_change_net_weight) AS DECIMAL(10,2)) AS net_weight_sum,
         MIN(l.time) AS start_time,
         GREATEST(MIN(l.time), MAX(c.time)) AS real_time,
         MAX(c.stage_change) AS stage_change
  FROM material_changes c
  JOIN material_log l ON c.ncinventory_id = l.nc_inventory_id AND c.time > l.time
  GROUP BY c.ncinventory_id
)"""

_MATERIAL_BALANCES = """
material_bal AS (
  SELECT *,
    CASE WHEN lower(status) = 'active' AND net_weight_rt > 0 THEN 'in-vault'
         WHEN lower(status) = 'active' AND net_weight_rt <= 0 AND gross_weight_rt = 0 THEN 'outside-vault'
         WHEN lower(status) = 'outsidelp' AND net_weight_rt > 0 THEN 'outside-LP'
         ELSE 'error' END AS status_rt
  FROM (
    SELECT l.*,
      CAST(l.number_of_unit + COALESCE(s.unit_change, 0) AS DECIMAL(10,1)) AS unit_rt,
      CAST(l.gross_weight + COALESCE(s.gross_weight_change, 0) AS DECIMAL(10,2)) AS gross_weight_rt,
      CAST(CASE WHEN lower(l.calculation_method) = 'net' THEN l.quantity_gram_or_unit + COALESCE(s.net_weight_sum, 0)
                ELSE l.quantity_gram_or_unit + COALESCE(s.gross_weight_change, 0) END AS DECIMAL(10,2)) AS net_weight_rt,
      CASE WHEN s.ncinventory_id IS NULL THEN l.time
           WHEN l.time IS NULL OR s.real_time IS NULL THEN NULL
           ELSE GREATEST(l.time, s.real_time) END AS real_time
    FROM material_log l LEFT JOIN material_sums s ON l.nc_inventory_id = s.ncinventory_id
    WHERE lower(l.status) IS DISTINCT FROM 'closed'
  ) x
)"""

_MATERIAL_CHAIN = f"WITH {_MATERIAL_SUMS},{_MATERIAL_BALANCES}"

MATERIAL_CHANGE_SUMS = f"WITH {_MATERIAL_SUMS} SELECT * FROM material_sums"

MATERIAL_BALANCES = f"""{_MATERIAL_CHAIN}
SELECT nc_inventory_id, time, status, calculation_method, unit_rt, gross_weight_rt, net_weight_rt, real_time, status_rt
FROM material_bal"""

MATERIAL_INVENTORY_REPORT = f"""{_MATERIAL_CHAIN}
SELECT nc_inventory_id, status_rt AS product_status, location, stage, product_description, lot_number,
       pack_on_date, unit_rt AS quantity_unit, unit AS unit_name, gross_weight_rt AS gross_weight,
       net_weight_rt AS net_weight, real_time AS check_time, note
FROM material_bal"""

MATERIAL_STOCK_SUMMARY = f"""{_MATERIAL_CHAIN}
SELECT nc_sku, max(location) AS location, max(stage) AS stage, max(category) AS category,
       max(product_description) AS product_description,
       CAST(sum(unit_rt) AS DECIMAL(18,1)) AS number_of_unit, max(unit) AS unit,
       CAST(sign(sum(net_qty_per_unit)) * ((2 * abs(CAST(sum(net_qty_per_unit) * 100 AS BIGINT)) + count(net_qty_per_unit))
            // (2 * count(net_qty_per_unit))) / 100 AS DECIMAL(10,2)) AS avg_netqty_per_unit,
       CAST(sum(quantity_gram_or_unit) AS DECIMAL(18,2)) AS quantity_gram_or_unit
FROM material_bal GROUP BY nc_sku ORDER BY category NULLS FIRST"""

MATERIAL_ERROR_ITEMS = f"""{_MATERIAL_CHAIN}
SELECT nc_inventory_id, location, product_description, unit_rt AS quantity_unit,
       gross_weight_rt AS gross_weight, net_weight_rt AS net_weight, real_time AS check_time
FROM material_bal WHERE status_rt = 'error'"""

SHIPMENTS_TYPED = f"""
SELECT status, {_ship_date('po_shipdate')} AS po_shipdate, sales_stream, distributor_stream, po_number,
       customer_sku, product_name, quantity_unit, excised_for, unitpercase, cases, ship_to
FROM planned_shipments"""

_OPEN_LINES = f"""
open_lines AS (
  SELECT status, {_ship_date('po_shipdate')} AS po_shipdate, sales_stream, distributor_stream, po_number,
         customer_sku, product_name, quantity_unit, excised_for AS cra, unitpercase, cases, ship_to AS receiver
  FROM planned_shipments WHERE lower(status) = 'not started'
)"""

_ORDER_SUMMARY = """
order_summary AS (
  SELECT DISTINCT * FROM (
    SELECT min(o.po_shipdate) AS earliest_shipdate, max(o.po_shipdate) AS latest_shipdate,
           max(c.product_gtin) AS product_gtin, '''' || max(c.case_gtin) AS case_gtin,
           max(o.product_name) AS product_name, CAST(sum(o.quantity_unit) AS DECIMAL(18,1)) AS quantity_unit,
           max(c.case_size) AS case_size, CAST(sum(o.cases) AS DECIMAL(18,1)) AS cases
    FROM open_lines o JOIN customer_skus c ON o.customer_sku = c.customer_sku
    GROUP BY o.product_name || c.case_gtin
  ) g
)"""

_DEMAND = """
demand AS (
  SELECT max(product_gtin) AS product_gtin, max(product_name) AS product_name,
         CAST(sum(ordered) AS DECIMAL(18,1)) AS po_qty_unit, CAST(sum(forecast) AS DECIMAL(18,1)) AS threshold_qty_unit
  FROM (
    SELECT product_gtin, product_name, CAST(round(quantity_unit, 1) AS DECIMAL(18,1)) AS ordered,
           CAST(NULL AS DECIMAL(18,1)) AS forecast
    FROM order_summary
    UNION ALL
    SELECT product_gtin, product_name, CAST(NULL AS DECIMAL(18,1)), CAST(round(qty, 1) AS DECIMAL(18,1))
    FROM production_forecast
  ) s
  GROUP BY CAST(CAST(product_gtin IS NULL AS INTEGER) AS VARCHAR) || product_name
)"""

OPEN_ORDER_LINES = f"WITH {_OPEN_LINES} SELECT * FROM open_lines"

OPEN_ORDER_SUMMARY = f"WITH {_OPEN_LINES},{_ORDER_SUMMARY} SELECT * FROM order_summary"

OPEN_ORDER_PICK_LIST = f"""WITH {_OPEN_LINES}
SELECT status, po_shipdate, po_number, product_name, quantity_unit, cra, unitpercase, cases, receiver
FROM open_lines ORDER BY product_name || cra DESC NULLS LAST"""

DEMAND_BY_PRODUCT = f"WITH {_OPEN_LINES},{_ORDER_SUMMARY},{_DEMAND} SELECT * FROM demand"


def _tier_lookup(tier: str, summary: str, units: str, net: str | None = None) -> str:
    net_col = f", arg_min(CAST(round({net}, 1) AS DECIMAL(18,1)), g.sku_{tier}) AS net" if net else ""
    return f"""
{tier}_lookup AS (
  SELECT g.gtin, arg_min({units}, g.sku_{tier}) AS units{net_col}
  FROM gtin_skus g JOIN {summary} s ON CAST(g.sku_{tier} AS VARCHAR) = CAST(s.sku_{tier} AS VARCHAR)
  WHERE g.gtin IS NOT NULL AND g.sku_{tier} IS NOT NULL
  GROUP BY g.gtin
)"""


_LABELLED_SUM = """
labelled_sum AS (
  SELECT g.sku_labelled, CAST(sum(i.quantity_unit) AS DECIMAL(18,1)) AS quantity_unit
  FROM product_inv i JOIN gtin_skus g ON i.internal_sku = g.sku_labelled
  WHERE i.product_status = 'in-vault' GROUP BY g.sku_labelled
)"""

_PACKAGED_SUM = """
packaged_sum AS (
  SELECT g.sku_packaged, CAST(sum(i.quantity_unit) AS DECIMAL(18,1)) AS quantity_unit
  FROM product_inv i JOIN gtin_skus g ON i.internal_sku = g.sku_packaged
  WHERE i.product_status = 'in-vault' GROUP BY g.sku_packaged
)"""

DEMAND_PLAN_REFRESH = f"""{_PRODUCT_CHAIN},{_BULK_SUMMARY},{_LABELLED_SUM},{_PACKAGED_SUM},
{_OPEN_LINES},{_ORDER_SUMMARY},{_DEMAND},
{_tier_lookup('labelled', 'labelled_sum', 's.quantity_unit')},
{_tier_lookup('packaged', 'packaged_sum', 's.quantity_unit')},
{_tier_lookup('bulk', 'bulk_sum', 's.quantity_unit', 's.net_weight')}
SELECT d.product_gtin, d.product_name, d.po_qty_unit, d.threshold_qty_unit,
       CAST(NULL AS DECIMAL(5,1)) AS netweight_per_unit,
       l.units AS inventory_labelled_unit, p.units AS inventory_packaged_unit,
       b.units AS inventory_bulk_unit, b.net AS inventory_bulk_netweight
FROM demand d
LEFT JOIN labelled_lookup l ON d.product_gtin = l.gtin
LEFT JOIN packaged_lookup p ON d.product_gtin = p.gtin
LEFT JOIN bulk_lookup b ON d.product_gtin = b.gtin"""

PRODUCT_LEDGER_REFRESH = PRODUCT_INVENTORY_REPORT
MATERIAL_LEDGER_REFRESH = MATERIAL_STOCK_SUMMARY


# Audits of the raw sheets.

ORPHAN_MOVEMENTS = """
SELECT c.* FROM product_changes c
WHERE c.inventory_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_log l WHERE l.inventory_id = c.inventory_id)"""

IGNORED_EARLY_MOVEMENTS = """
SELECT c.inventory_id, c.time, c.quantity_change_unit, c.quantity_change_net_weight,
       c.quantity_change_gross_weight,
       (SELECT min(l.time) FROM product_log l WHERE l.inventory_id = c.inventory_id) AS earliest_record_time
FROM product_changes c
WHERE EXISTS (SELECT 1 FROM product_log l WHERE l.inventory_id = c.inventory_id)
  AND (c.time IS NULL
       OR NOT EXISTS (SELECT 1 FROM product_log l WHERE l.inventory_id = c.inventory_id AND l.time < c.time))"""

DUPLICATE_MOVEMENT_ENTRIES = """
SELECT inventory_id, time, quantity_change_unit, quantity_change_net_weight, quantity_change_gross_weight,
       stage_change, count(*) AS copies
FROM product_changes GROUP BY ALL HAVING count(*) >= 2"""

REPEATED_OPENING_RECORDS = """
SELECT inventory_id, count(*) AS records,
       count(*) FILTER (WHERE lower(status) IS DISTINCT FROM 'closed') AS open_records,
       count(DISTINCT time) AS distinct_times
FROM product_log WHERE inventory_id IS NOT NULL
GROUP BY inventory_id HAVING count(*) > 1"""

PACK_DATE_ISSUES = f"""
SELECT inventory_id, pack_on_date, issue FROM (
  SELECT inventory_id, pack_on_date,
         CASE WHEN pack_on_date IS NULL OR pack_on_date = '' OR pack_on_date = 'NA' THEN 'missing'
              WHEN pd IS NULL THEN 'unparsable'
              WHEN pd > {AS_OF} THEN 'future' END AS issue
  FROM (SELECT *, {_pack_date('pack_on_date')} AS pd FROM product_log) p
) x WHERE issue IS NOT NULL"""

UNMAPPED_STOCK_ITEMS = f"""{_PRODUCT_CHAIN}
SELECT inventory_id, internal_sku, product_status, quantity_unit, net_weight FROM product_inv i
WHERE i.internal_sku IS NULL OR NOT EXISTS (
  SELECT 1 FROM gtin_skus g
  WHERE g.sku_labelled = i.internal_sku OR g.sku_packaged = i.internal_sku OR g.sku_bulk = i.internal_sku)"""

SKU_MAP_FANOUT = """
SELECT tier, sku, count(*) AS map_rows,
       COALESCE(list(DISTINCT gtin ORDER BY gtin) FILTER (WHERE gtin IS NOT NULL), CAST([] AS VARCHAR[])) AS gtins
FROM (SELECT 'labelled' AS tier, sku_labelled AS sku, gtin FROM gtin_skus
      UNION ALL SELECT 'packaged', sku_packaged, gtin FROM gtin_skus
      UNION ALL SELECT 'bulk', sku_bulk, gtin FROM gtin_skus) s
WHERE sku IS NOT NULL GROUP BY tier, sku HAVING count(*) > 1"""

CUSTOMER_SKU_CONFLICTS = f"""WITH {_OPEN_LINES}
SELECT c.customer_sku, c.map_rows, c.gtins,
       (SELECT count(*) FROM open_lines o WHERE o.customer_sku = c.customer_sku) AS open_lines
FROM (SELECT customer_sku, count(*) AS map_rows,
             COALESCE(list(DISTINCT product_gtin ORDER BY product_gtin) FILTER (WHERE product_gtin IS NOT NULL),
                      CAST([] AS VARCHAR[])) AS gtins
      FROM customer_skus WHERE customer_sku IS NOT NULL GROUP BY customer_sku HAVING count(*) > 1) c"""

UNMAPPED_ORDER_LINES = f"""WITH {_OPEN_LINES}
SELECT po_number, customer_sku, product_name, po_shipdate, quantity_unit FROM open_lines o
WHERE o.customer_sku IS NULL
   OR NOT EXISTS (SELECT 1 FROM customer_skus c WHERE c.customer_sku = o.customer_sku)"""

SHIP_DATE_ISSUES = f"""
SELECT po_shipdate, count(*) AS lines, count(*) FILTER (WHERE lower(status) = 'not started') AS open_lines
FROM planned_shipments WHERE {_ship_date('po_shipdate')} IS NULL GROUP BY po_shipdate"""

WEIGHT_ENTRY_MISMATCH = """
SELECT inventory_id, gross_weight, quantity_gram, tare_weight,
       CAST(gross_weight - quantity_gram - tare_weight AS DECIMAL(12,2)) AS difference
FROM product_log
WHERE gross_weight IS NOT NULL AND quantity_gram IS NOT NULL AND tare_weight IS NOT NULL
  AND gross_weight <> quantity_gram + tare_weight"""

FUTURE_DATED_MOVEMENTS = f"""
SELECT *, CAST(date_diff('day', {AS_OF}, CAST(time AS DATE)) AS INTEGER) AS days_ahead
FROM product_changes WHERE CAST(time AS DATE) > {AS_OF}"""

CLOSED_WITH_STOCK = f"""WITH {_PRODUCT_SUMS},
{_PRODUCT_BALANCES.replace("product_bal AS", "closed_bal AS").replace(
    "WHERE lower(l.status) IS DISTINCT FROM 'closed'", "WHERE lower(l.status) = 'closed'")}
SELECT inventory_id, time, unit_rt, net_weight_rt FROM closed_bal
WHERE COALESCE(unit_rt <> 0, FALSE) OR COALESCE(net_weight_rt <> 0, FALSE)"""

NAME_VARIANT_GROUPS = """
WITH names AS (
  SELECT product_name, 1 AS line, 0 AS fc FROM planned_shipments WHERE product_name IS NOT NULL
  UNION ALL SELECT product_name, 0, 1 FROM production_forecast WHERE product_name IS NOT NULL
)
SELECT norm_name, list(DISTINCT product_name ORDER BY product_name) AS spellings,
       CAST(sum(line) AS BIGINT) AS lines, CAST(sum(fc) AS BIGINT) AS forecast_rows
FROM (SELECT *, regexp_replace(regexp_replace(lower(product_name), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')
             AS norm_name FROM names) n
GROUP BY norm_name HAVING count(DISTINCT product_name) > 1"""


def _quality(table: str, first: str, timed: bool) -> str:
    checks = [
        f"SELECT '{table}' AS table_name, 'null_key' AS check_name, "
        f"(SELECT count(*) FROM {table} WHERE {first} IS NULL) AS failing",
        f"SELECT '{table}', 'repeated_rows', "
        f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) d)",
    ]
    if timed:
        checks.append(f"SELECT '{table}', 'null_time', (SELECT count(*) FROM {table} WHERE time IS NULL)")
    return " UNION ALL ".join(checks)


INPUT_QUALITY_SUMMARY = " UNION ALL ".join(
    _quality(t, first, timed)
    for t, first, timed in [
        ("product_log", "inventory_id", True),
        ("product_changes", "inventory_id", True),
        ("material_log", "nc_inventory_id", True),
        ("material_changes", "ncinventory_id", True),
        ("gtin_skus", "gtin", False),
        ("customer_skus", "customer_sku", False),
        ("production_forecast", "product_gtin", False),
        ("planned_shipments", "status", False),
    ]
)

# Open-order reports.

OVERDUE_OPEN_ORDERS = f"""WITH {_OPEN_LINES}
SELECT po_number, customer_sku, product_name, po_shipdate, quantity_unit, receiver,
       CAST(date_diff('day', po_shipdate, {AS_OF}) AS INTEGER) AS days_overdue
FROM open_lines WHERE po_shipdate < {AS_OF}"""

WEEKLY_OPEN_DEMAND = f"""WITH {_OPEN_LINES}
SELECT CAST(date_trunc('week', po_shipdate) AS DATE) AS week, product_name, count(*) AS lines,
       CAST(sum(quantity_unit) AS DECIMAL(18,1)) AS quantity_unit
FROM open_lines GROUP BY ALL"""

OPEN_DEMAND_BY_REGION = f"""WITH {_OPEN_LINES}
SELECT cra, CAST(date_trunc('month', po_shipdate) AS DATE) AS month, count(*) AS lines,
       CAST(sum(quantity_unit) AS DECIMAL(18,1)) AS quantity_unit, CAST(sum(cases) AS DECIMAL(18,1)) AS cases
FROM open_lines GROUP BY ALL"""

OPEN_DEMAND_BY_CHANNEL = f"""WITH {_OPEN_LINES}
SELECT sales_stream, distributor_stream, count(DISTINCT po_number) AS orders, count(*) AS lines,
       CAST(sum(quantity_unit) AS DECIMAL(18,1)) AS quantity_unit
FROM open_lines GROUP BY ALL"""

RECEIVER_OPEN_DEMAND = f"""WITH {_OPEN_LINES}
SELECT receiver, count(DISTINCT po_number) AS orders, count(*) AS lines,
       CAST(sum(quantity_unit) AS DECIMAL(18,1)) AS quantity_unit,
       min(po_shipdate) AS first_shipdate, max(po_shipdate) AS last_shipdate
FROM open_lines GROUP BY receiver"""

FORECAST_WITHOUT_ORDERS = f"""WITH {_OPEN_LINES},{_ORDER_SUMMARY},{_DEMAND}
SELECT CASE WHEN po_qty_unit IS NULL THEN 'forecast_only' ELSE 'orders_only' END AS side,
       product_gtin, product_name,
       CASE WHEN po_qty_unit IS NULL THEN threshold_qty_unit ELSE po_qty_unit END AS quantity
FROM demand WHERE po_qty_unit IS NULL OR threshold_qty_unit IS NULL"""

# Movement analytics with exact answers.

_PRODUCT_PAIRS = """
pairs AS (
  SELECT c.inventory_id, l.time AS record_time, l.internal_sku, c.time, c.quantity_change_unit,
         c.quantity_change_gross_weight
  FROM product_changes c JOIN product_log l ON c.inventory_id = l.inventory_id AND c.time > l.time
)"""

HEAVY_HITTER_ITEMS = """
SELECT inventory_id, count(*) / (SELECT count(*) FROM product_changes WHERE inventory_id IS NOT NULL) AS share
FROM product_changes WHERE inventory_id IS NOT NULL GROUP BY inventory_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM product_changes WHERE inventory_id IS NOT NULL)"""

TOP_MOVING_ITEMS = """
SELECT CAST(row_number() OVER (ORDER BY gross_moved DESC, inventory_id ASC) AS INTEGER) AS rank,
       inventory_id, movements, gross_moved
FROM (SELECT inventory_id, count(*) AS movements,
             CAST(COALESCE(sum(abs(quantity_change_gross_weight)), 0) AS DECIMAL(18,2)) AS gross_moved
      FROM product_changes WHERE inventory_id IS NOT NULL GROUP BY inventory_id) t
QUALIFY rank <= 100"""

DAILY_MOVEMENT_VOLUME = """
SELECT CAST(time AS DATE) AS day, count(*) AS movements, count(DISTINCT inventory_id) AS items,
       CAST(COALESCE(sum(quantity_change_gross_weight) FILTER (WHERE quantity_change_gross_weight < 0), 0)
            AS DECIMAL(18,2)) AS gross_out,
       CAST(COALESCE(sum(quantity_change_gross_weight) FILTER (WHERE quantity_change_gross_weight > 0), 0)
            AS DECIMAL(18,2)) AS gross_in
FROM product_changes WHERE time IS NOT NULL GROUP BY 1"""

MONTHLY_SKU_FLOW = f"""WITH {_PRODUCT_PAIRS}
SELECT CAST(date_trunc('month', time) AS DATE) AS month, internal_sku, count(*) AS pairs,
       CAST(COALESCE(sum(quantity_change_unit) FILTER (WHERE quantity_change_unit > 0), 0) AS DECIMAL(18,1)) AS units_in,
       CAST(COALESCE(sum(quantity_change_unit) FILTER (WHERE quantity_change_unit < 0), 0) AS DECIMAL(18,1)) AS units_out,
       CAST(COALESCE(sum(quantity_change_gross_weight), 0) AS DECIMAL(18,2)) AS gross_change
FROM pairs GROUP BY 1, 2"""

LOCATION_STOCK_SUMMARY = f"""{_PRODUCT_CHAIN}
SELECT location, product_status, count(*) AS items, CAST(sum(quantity_unit) AS DECIMAL(18,1)) AS quantity_unit,
       CAST(sum(net_weight) AS DECIMAL(18,2)) AS net_weight
FROM product_inv GROUP BY ALL"""

SHELF_AGE_BUCKETS = f"""{_PRODUCT_CHAIN},
aged AS (
  SELECT i.quantity_unit, i.net_weight,
         date_diff('day', {_pack_date('i.pack_on_date')}, {AS_OF}) AS age
  FROM product_inv i JOIN gtin_skus g ON i.internal_sku = g.sku_labelled
  WHERE i.product_status = 'in-vault'
),
bucketed AS (
  SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 0 THEN 'future' WHEN age <= 30 THEN '0-30'
              WHEN age <= 90 THEN '31-90' WHEN age <= 180 THEN '91-180' WHEN age <= 365 THEN '181-365'
              ELSE 'over_365' END AS bucket, quantity_unit, net_weight
  FROM aged
)
SELECT b.bucket, count(x.bucket) AS rows,
       CAST(COALESCE(sum(x.quantity_unit), 0) AS DECIMAL(18,1)) AS quantity_unit,
       CAST(COALESCE(sum(x.net_weight), 0) AS DECIMAL(18,2)) AS net_weight
FROM (VALUES ('unknown'), ('future'), ('0-30'), ('31-90'), ('91-180'), ('181-365'), ('over_365')) b(bucket)
LEFT JOIN bucketed x ON x.bucket = b.bucket GROUP BY b.bucket"""

LOT_TRACE = f"""{_PRODUCT_CHAIN},
cur AS (
  SELECT lot_number, CAST(sum(quantity_unit) AS DECIMAL(18,1)) AS current_units,
         CAST(sum(net_weight) AS DECIMAL(18,2)) AS current_net,
         list(DISTINCT location ORDER BY location) FILTER (WHERE location IS NOT NULL) AS locations
  FROM product_inv WHERE lot_number IS NOT NULL GROUP BY lot_number
)
SELECT l.lot_number, l.records, l.items, l.first_opened, c.current_units, c.current_net,
       COALESCE(c.locations, CAST([] AS VARCHAR[])) AS locations
FROM (SELECT lot_number, count(*) AS records, count(DISTINCT inventory_id) AS items, min(time) AS first_opened
      FROM product_log WHERE lot_number IS NOT NULL GROUP BY lot_number) l
LEFT JOIN cur c ON l.lot_number = c.lot_number"""

RETIRED_DEPLETED_ITEMS = f"""WITH {_PRODUCT_SUMS},{_PRODUCT_BALANCES},{_PRODUCT_STATUS}
SELECT inventory_id, time, real_time,
       CAST(date_diff('day', CAST(real_time AS DATE), {AS_OF}) AS INTEGER) AS days_idle
FROM product_stat
WHERE status_rt = 'outside-vault' AND date_diff('day', CAST(real_time AS DATE), {AS_OF}) > 31"""

SKU_TURNOVER = f"""{_PRODUCT_CHAIN},{_PRODUCT_PAIRS},
hand AS (
  SELECT internal_sku,
         CAST(sum(quantity_unit) FILTER (WHERE product_status = 'in-vault') AS DECIMAL(18,1)) AS on_hand
  FROM product_inv WHERE internal_sku IS NOT NULL GROUP BY internal_sku
),
drawn AS (
  SELECT internal_sku, -sum(quantity_change_unit) FILTER (WHERE quantity_change_unit < 0) AS drawn
  FROM pairs
  WHERE internal_sku IS NOT NULL AND CAST(time AS DATE) >= {AS_OF} - INTERVAL 365 DAY AND CAST(time AS DATE) < {AS_OF}
  GROUP BY internal_sku
)
SELECT h.internal_sku, h.on_hand, CAST(COALESCE(d.drawn, 0) AS DECIMAL(18,1)) AS drawn_365,
       CASE WHEN h.on_hand > 0 THEN CAST(COALESCE(d.drawn, 0) AS DOUBLE) / CAST(h.on_hand AS DOUBLE) END AS turnover
FROM hand h LEFT JOIN drawn d ON h.internal_sku = d.internal_sku"""

MATERIAL_USAGE_BY_CATEGORY = """
SELECT lower(regexp_replace(l.category, '^\\s+|\\s+$', '', 'g')) AS category,
       CAST(date_trunc('month', c.time) AS DATE) AS month, count(*) AS pairs,
       CAST(COALESCE(-sum(c.quantity_change_unit) FILTER (WHERE c.quantity_change_unit < 0), 0) AS DECIMAL(18,1))
         AS units_used
FROM material_changes c JOIN material_log l ON c.ncinventory_id = l.nc_inventory_id AND c.time > l.time
GROUP BY 1, 2"""

GTIN_SKU_GROUPS = """
WITH RECURSIVE edges AS (
  SELECT gtin, 'labelled:' || sku_labelled AS node FROM gtin_skus WHERE gtin IS NOT NULL AND sku_labelled IS NOT NULL
  UNION SELECT gtin, 'packaged:' || sku_packaged FROM gtin_skus WHERE gtin IS NOT NULL AND sku_packaged IS NOT NULL
  UNION SELECT gtin, 'bulk:' || sku_bulk FROM gtin_skus WHERE gtin IS NOT NULL AND sku_bulk IS NOT NULL
),
near AS (SELECT DISTINCT a.gtin AS g1, b.gtin AS g2 FROM edges a JOIN edges b ON a.node = b.node),
reach(start, g) AS (
  SELECT DISTINCT gtin, gtin FROM gtin_skus WHERE gtin IS NOT NULL
  UNION SELECT r.start, n.g2 FROM reach r JOIN near n ON r.g = n.g1
)
SELECT start AS gtin, min(g) AS group_gtin, count(DISTINCT g) AS group_size FROM reach GROUP BY start"""

# Movement history.

STOCK_AS_OF = f"""
WITH sums AS (
  SELECT c.inventory_id, sum(c.quantity_change_unit) AS du, sum(c.quantity_change_gross_weight) AS dg,
         sum(c.quantity_change_net_weight) AS dn
  FROM product_changes c JOIN product_log l
    ON c.inventory_id = l.inventory_id AND c.time > l.time AND c.time <= CAST({AS_OF} AS TIMESTAMP)
       AND l.time <= CAST({AS_OF} AS TIMESTAMP)
  GROUP BY c.inventory_id
)
SELECT l.inventory_id, l.time,
  CAST(l.number_of_unit + COALESCE(s.du, 0) AS DECIMAL(10,1)) AS unit_rt,
  CAST(l.gross_weight + COALESCE(s.dg, 0) AS DECIMAL(10,2)) AS gross_weight_rt,
  CAST(CASE WHEN lower(l.calculation_method) = 'net' THEN l.quantity_gram + COALESCE(s.dn, 0)
            WHEN lower(l.calculation_method) = 'gross' AND l.quantity_gram + COALESCE(s.dg, 0) + l.tare_weight = 0 THEN 0
            WHEN lower(l.calculation_method) = 'gross' AND l.quantity_gram + COALESCE(s.dg, 0) >= 0
                 THEN l.quantity_gram + COALESCE(s.dg, 0) END AS DECIMAL(10,2)) AS net_weight_rt
FROM product_log l LEFT JOIN sums s ON l.inventory_id = s.inventory_id
WHERE l.time <= CAST({AS_OF} AS TIMESTAMP) AND lower(l.status) IS DISTINCT FROM 'closed'"""

ITEM_MOVEMENT_STATEMENT = f"""WITH {_PRODUCT_PAIRS}
SELECT inventory_id, record_time, time, quantity_change_unit, quantity_change_gross_weight,
       CAST(COALESCE(sum(quantity_change_unit) OVER w, 0) AS DECIMAL(18,1)) AS running_unit_change,
       CAST(COALESCE(sum(quantity_change_gross_weight) OVER w, 0) AS DECIMAL(18,2)) AS running_gross_change
FROM pairs
WINDOW w AS (PARTITION BY inventory_id ORDER BY time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

DAILY_ITEM_BALANCES = f"""WITH {_PRODUCT_PAIRS},
days AS (
  SELECT inventory_id, CAST(time AS DATE) AS day, COALESCE(sum(quantity_change_unit), 0) AS u,
         COALESCE(sum(quantity_change_gross_weight), 0) AS g
  FROM pairs GROUP BY 1, 2
)
SELECT inventory_id, day, CAST(u AS DECIMAL(18,1)) AS units_moved, CAST(g AS DECIMAL(18,2)) AS gross_moved,
       CAST(sum(u) OVER w AS DECIMAL(18,1)) AS end_unit_change, CAST(sum(g) OVER w AS DECIMAL(18,2)) AS end_gross_change
FROM days WINDOW w AS (PARTITION BY inventory_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

NEGATIVE_BALANCE_EPISODES = f"""WITH {_PRODUCT_PAIRS},
running AS (
  SELECT DISTINCT inventory_id, time,
         COALESCE(sum(quantity_change_unit) OVER (PARTITION BY inventory_id ORDER BY time
                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS run
  FROM pairs
),
recs AS (
  SELECT row_number() OVER () AS rid, inventory_id, time AS record_time, number_of_unit FROM product_log
  WHERE lower(status) IS DISTINCT FROM 'closed' AND number_of_unit IS NOT NULL
)
SELECT r.inventory_id, r.record_time,
       min(x.time) FILTER (WHERE r.number_of_unit + x.run < 0) AS first_negative_time,
       CAST(min(r.number_of_unit + x.run) AS DECIMAL(18,1)) AS lowest_unit_balance
FROM recs r JOIN running x ON r.inventory_id = x.inventory_id
GROUP BY r.rid, r.inventory_id, r.record_time, r.number_of_unit
HAVING min(r.number_of_unit + x.run) < 0"""

# Stored and streamed tables, as the batch rules define their final contents.

STOCK_SNAPSHOT_HISTORY = f"{_PRODUCT_CHAIN} SELECT {AS_OF} AS snapshot_date, * FROM product_inv"

STORED_MOVEMENTS = "SELECT * FROM product_changes"

PRODUCT_BALANCES_WITH_STATUS = f"""WITH {_PRODUCT_SUMS},{_PRODUCT_BALANCES},{_PRODUCT_STATUS}
SELECT inventory_id, time, unit_rt, gross_weight_rt, net_weight_rt, real_time, status_rt FROM product_stat"""

PRODUCT_ERROR_ALERTS = f"""WITH {_PRODUCT_SUMS},{_PRODUCT_BALANCES},{_PRODUCT_STATUS}
SELECT inventory_id, time, unit_rt, net_weight_rt, status_rt FROM product_stat
WHERE starts_with(status_rt, 'error_')"""

OPEN_ORDER_TOTALS = f"""WITH {_OPEN_LINES}
SELECT product_name, count(*) AS lines, CAST(sum(quantity_unit) AS DECIMAL(18,1)) AS quantity_unit
FROM open_lines GROUP BY product_name"""


def _count(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql}) q) AS row_count"


NIGHTLY_TABLE_COUNTS = " UNION ALL ".join(
    _count(name, sql)
    for name, sql in [
        ("product_change_sums", PRODUCT_CHANGE_SUMS),
        ("product_inventory_report", PRODUCT_INVENTORY_REPORT),
        ("product_error_report", PRODUCT_ERROR_REPORT),
        ("labelled_stock_details", LABELLED_STOCK_DETAILS),
        ("packaged_stock_details", PACKAGED_STOCK_DETAILS),
        ("bulk_stock_details", BULK_STOCK_DETAILS),
        ("labelled_stock_summary", LABELLED_STOCK_SUMMARY),
        ("packaged_stock_summary", PACKAGED_STOCK_SUMMARY),
        ("bulk_stock_summary", BULK_STOCK_SUMMARY),
        ("material_change_sums", MATERIAL_CHANGE_SUMS),
        ("material_inventory_report", MATERIAL_INVENTORY_REPORT),
        ("material_stock_summary", MATERIAL_STOCK_SUMMARY),
        ("open_order_lines", OPEN_ORDER_LINES),
        ("open_order_summary", OPEN_ORDER_SUMMARY),
        ("open_order_pick_list", OPEN_ORDER_PICK_LIST),
        ("demand_plan_refresh", DEMAND_PLAN_REFRESH),
    ]
)

SHEET_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows"
    for name in (
        "product_log",
        "product_changes",
        "material_log",
        "material_changes",
        "gtin_skus",
        "customer_skus",
        "production_forecast",
        "planned_shipments",
    )
)

STOCK_BY_GTIN = f"""{_PRODUCT_CHAIN},{_BULK_SUMMARY},{_LABELLED_SUM},{_PACKAGED_SUM},
{_tier_lookup('labelled', 'labelled_sum', 's.quantity_unit')},
{_tier_lookup('packaged', 'packaged_sum', 's.quantity_unit')},
{_tier_lookup('bulk', 'bulk_sum', 's.quantity_unit', 's.net_weight')}
SELECT g.gtin, l.units AS labelled_units, p.units AS packaged_units, b.units AS bulk_units, b.net AS bulk_net_weight
FROM (SELECT DISTINCT gtin FROM gtin_skus WHERE gtin IS NOT NULL) g
LEFT JOIN labelled_lookup l ON g.gtin = l.gtin
LEFT JOIN packaged_lookup p ON g.gtin = p.gtin
LEFT JOIN bulk_lookup b ON g.gtin = b.gtin"""

MATERIAL_STAGE_DRIFT = """
WITH moved AS (
  SELECT r.id, r.time, r.stage, max(c.stage_change) AS moved_stage, max(c.time) AS last_activity
  FROM (SELECT DISTINCT nc_inventory_id AS id, time, stage FROM material_log
        WHERE lower(status) IS DISTINCT FROM 'closed') r
  JOIN material_changes c ON c.ncinventory_id = r.id AND c.time > r.time
  WHERE c.stage_change IS NOT NULL AND c.stage_change IS DISTINCT FROM r.stage
  GROUP BY ALL
)
SELECT l.nc_inventory_id, l.time, l.location, l.stage AS recorded_stage, m.moved_stage, m.last_activity
FROM material_log l JOIN moved m ON l.nc_inventory_id = m.id AND l.time = m.time AND l.stage IS NOT DISTINCT FROM m.stage
WHERE lower(l.status) IS DISTINCT FROM 'closed'"""

LOT_RECALL_EXPOSURE = f"""WITH {_OPEN_LINES},
links AS (
  SELECT DISTINCT sku_labelled AS internal_sku, gtin FROM gtin_skus WHERE gtin IS NOT NULL AND sku_labelled IS NOT NULL
  UNION SELECT sku_packaged, gtin FROM gtin_skus WHERE gtin IS NOT NULL AND sku_packaged IS NOT NULL
  UNION SELECT sku_bulk, gtin FROM gtin_skus WHERE gtin IS NOT NULL AND sku_bulk IS NOT NULL
),
lot_gtins AS (
  SELECT DISTINCT p.lot_number, k.gtin FROM product_log p JOIN links k ON p.internal_sku = k.internal_sku
  WHERE p.lot_number IS NOT NULL
),
per_gtin AS (
  SELECT c.product_gtin AS gtin, count(*) AS lines, sum(o.quantity_unit) AS units
  FROM open_lines o JOIN (SELECT DISTINCT customer_sku, product_gtin FROM customer_skus) c ON o.customer_sku = c.customer_sku
  WHERE c.product_gtin IS NOT NULL GROUP BY c.product_gtin
)
SELECT l.lot_number, count(*) AS gtins, CAST(COALESCE(sum(g.lines), 0) AS BIGINT) AS open_lines,
       CAST(COALESCE(sum(g.units), 0) AS DECIMAL(18,1)) AS open_units
FROM lot_gtins l LEFT JOIN per_gtin g ON l.gtin = g.gtin GROUP BY l.lot_number"""

_NORMAL_NAME = "regexp_replace(regexp_replace(lower(product_name), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')"

RECOUNT_VARIANCE = """
WITH counts AS (
  SELECT inventory_id, time, max(number_of_unit) AS units, max(gross_weight) AS gross
  FROM product_log WHERE inventory_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL
),
recounts AS (
  SELECT n.*, p.time AS previous_time, p.units AS previous_units, p.gross AS previous_gross
  FROM counts n ASOF JOIN counts p ON n.inventory_id = p.inventory_id AND n.time > p.time
)
SELECT inventory_id, r.time, previous_time, CAST(previous_units + moved_units AS DECIMAL(18,1)), units,
       CAST(units - previous_units - moved_units AS DECIMAL(18,1)), CAST(previous_gross + moved_gross AS DECIMAL(18,2)),
       gross, CAST(gross - previous_gross - moved_gross AS DECIMAL(18,2))
FROM recounts r, LATERAL (
  SELECT COALESCE(sum(quantity_change_unit), 0) AS moved_units, COALESCE(sum(quantity_change_gross_weight), 0) AS moved_gross
  FROM product_changes c WHERE c.inventory_id = r.inventory_id AND c.time > r.previous_time AND c.time <= r.time
)"""

FORECAST_ACCURACY = f"""
WITH plans AS (SELECT * FROM forecast_history WHERE planned_on + 28 <= DATE '2025-01-01'),
parts AS (
  SELECT planned_on, {_NORMAL_NAME} AS product, qty AS planned, NULL AS ordered FROM plans WHERE product_name IS NOT NULL
  UNION ALL
  SELECT planned_on, {_NORMAL_NAME}, NULL, quantity_unit
  FROM (SELECT DISTINCT planned_on FROM plans) p
  JOIN (SELECT *, {_ship_date('po_shipdate')} AS day FROM planned_shipments) s ON day >= planned_on AND day < planned_on + 28
  WHERE product_name IS NOT NULL AND lower(trim(status)) IS DISTINCT FROM 'cancelled'
)
SELECT planned_on, product, CAST(COALESCE(sum(planned), 0) AS DECIMAL(18,1)), CAST(COALESCE(sum(ordered), 0) AS DECIMAL(18,1)),
       CAST(COALESCE(sum(ordered), 0) - COALESCE(sum(planned), 0) AS DECIMAL(18,1))
FROM parts GROUP BY ALL"""

_SKU_ORDERS = f"""{_PRODUCT_CHAIN},{_OPEN_LINES},
gtins AS (SELECT customer_sku, max(product_gtin) AS gtin FROM customer_skus WHERE product_gtin IS NOT NULL GROUP BY 1),
skus AS (SELECT gtin, min(sku_labelled) AS sku FROM gtin_skus WHERE sku_labelled IS NOT NULL GROUP BY 1),
on_hand AS (
  SELECT internal_sku AS sku, sum(quantity_unit) AS stock FROM product_inv WHERE product_status = 'in-vault' GROUP BY 1
)"""

LABELLED_STOCKOUT_DATES = f"""{_SKU_ORDERS},
asked AS (
  SELECT sku, po_shipdate AS day, COALESCE(quantity_unit, 0) AS units
  FROM open_lines JOIN gtins USING (customer_sku) JOIN skus USING (gtin)
),
days AS (
  SELECT DISTINCT a.sku, a.day, (SELECT sum(units) FROM asked b WHERE b.sku = a.sku AND b.day <= a.day) AS so_far
  FROM asked a WHERE a.day IS NOT NULL
)
SELECT a.sku, CAST(COALESCE(any_value(stock), 0) AS DECIMAL(18,1)), CAST(sum(units) AS DECIMAL(18,1)),
       CAST(COALESCE(sum(units) FILTER (day IS NULL), 0) AS DECIMAL(18,1)),
       (SELECT min(day) FROM days d WHERE d.sku = a.sku AND so_far > COALESCE((SELECT stock FROM on_hand h WHERE h.sku = a.sku), 0)),
       CAST(GREATEST(sum(units) - COALESCE(any_value(stock), 0), 0) AS DECIMAL(18,1))
FROM asked a LEFT JOIN on_hand h ON a.sku = h.sku GROUP BY a.sku"""

MATERIAL_REQUIREMENTS_PLAN = f"""{_SKU_ORDERS},{_MATERIAL_SUMS},{_MATERIAL_BALANCES},
opened AS (SELECT gtin, COALESCE(sum(quantity_unit), 0)::DOUBLE AS units FROM open_lines JOIN gtins USING (customer_sku) GROUP BY 1),
shared AS (
  SELECT gtin, units, sku, CASE WHEN sku IS NOT NULL THEN sum(units) OVER (PARTITION BY sku) END AS everyone
  FROM opened LEFT JOIN skus USING (gtin)
),
make AS (
  SELECT gtin, CASE WHEN units = 0 THEN 0 WHEN everyone > 0 THEN units * GREATEST(1 - COALESCE(stock, 0)::DOUBLE / everyone, 0) ELSE units END AS make
  FROM shared LEFT JOIN on_hand USING (sku)
),
needed AS (
  SELECT nc_sku, COALESCE(sum(make * qty_per_unit::DOUBLE), 0) AS needed
  FROM (SELECT DISTINCT * FROM product_materials WHERE nc_sku IS NOT NULL) LEFT JOIN make USING (gtin) GROUP BY 1
),
held AS (SELECT nc_sku, sum(unit_rt) AS held FROM material_bal WHERE status_rt = 'in-vault' GROUP BY 1)
SELECT nc_sku, needed, CAST(COALESCE(held, 0) AS DECIMAL(18,1)), GREATEST(needed - COALESCE(held, 0)::DOUBLE, 0)
FROM needed LEFT JOIN held USING (nc_sku)"""
