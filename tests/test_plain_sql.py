"""The DataFrame jobs agree with the same reports written as plain SQL."""

import pytest

from stockledger.plans import analytics, audits, demand, history, material, orders, plain_sql, product
from tests.conftest import data_dir, diff_rows, duckdb_rows, rows_of, same_rows

JOBS = {
    "product_change_sums": (product.product_change_sums, plain_sql.PRODUCT_CHANGE_SUMS),
    "product_balances": (product.product_balances, plain_sql.PRODUCT_BALANCES),
    "product_item_status": (product.product_item_status, plain_sql.PRODUCT_ITEM_STATUS),
    "product_inventory_report": (product.product_inventory_report, plain_sql.PRODUCT_INVENTORY_REPORT),
    "product_error_report": (product.product_error_report, plain_sql.PRODUCT_ERROR_REPORT),
    "labelled_stock_details": (product.labelled_stock_details, plain_sql.LABELLED_STOCK_DETAILS),
    "packaged_stock_details": (product.packaged_stock_details, plain_sql.PACKAGED_STOCK_DETAILS),
    "bulk_stock_details": (product.bulk_stock_details, plain_sql.BULK_STOCK_DETAILS),
    "labelled_stock_summary": (product.labelled_stock_summary, plain_sql.LABELLED_STOCK_SUMMARY),
    "packaged_stock_summary": (product.packaged_stock_summary, plain_sql.PACKAGED_STOCK_SUMMARY),
    "bulk_stock_summary": (product.bulk_stock_summary, plain_sql.BULK_STOCK_SUMMARY),
    "material_change_sums": (material.material_change_sums, plain_sql.MATERIAL_CHANGE_SUMS),
    "material_balances": (material.material_balances, plain_sql.MATERIAL_BALANCES),
    "material_inventory_report": (material.material_inventory_report, plain_sql.MATERIAL_INVENTORY_REPORT),
    "material_stock_summary": (material.material_stock_summary, plain_sql.MATERIAL_STOCK_SUMMARY),
    "material_error_items": (material.material_error_items, plain_sql.MATERIAL_ERROR_ITEMS),
    "shipments_typed": (demand.shipments_typed, plain_sql.SHIPMENTS_TYPED),
    "open_order_lines": (demand.open_order_lines, plain_sql.OPEN_ORDER_LINES),
    "open_order_summary": (demand.open_order_summary, plain_sql.OPEN_ORDER_SUMMARY),
    "open_order_pick_list": (demand.open_order_pick_list, plain_sql.OPEN_ORDER_PICK_LIST),
    "demand_by_product": (demand.demand_by_product, plain_sql.DEMAND_BY_PRODUCT),
    "demand_plan_refresh": (demand.demand_versus_stock, plain_sql.DEMAND_PLAN_REFRESH),
    "orphan_movements": (audits.orphan_movements, plain_sql.ORPHAN_MOVEMENTS),
    "ignored_early_movements": (audits.ignored_early_movements, plain_sql.IGNORED_EARLY_MOVEMENTS),
    "duplicate_movement_entries": (audits.duplicate_movement_entries, plain_sql.DUPLICATE_MOVEMENT_ENTRIES),
    "repeated_opening_records": (audits.repeated_opening_records, plain_sql.REPEATED_OPENING_RECORDS),
    "pack_date_issues": (audits.pack_date_issues, plain_sql.PACK_DATE_ISSUES),
    "unmapped_stock_items": (audits.unmapped_stock_items, plain_sql.UNMAPPED_STOCK_ITEMS),
    "sku_map_fanout": (audits.sku_map_fanout, plain_sql.SKU_MAP_FANOUT),
    "customer_sku_conflicts": (audits.customer_sku_conflicts, plain_sql.CUSTOMER_SKU_CONFLICTS),
    "unmapped_order_lines": (audits.unmapped_order_lines, plain_sql.UNMAPPED_ORDER_LINES),
    "ship_date_issues": (audits.ship_date_issues, plain_sql.SHIP_DATE_ISSUES),
    "weight_entry_mismatch": (audits.weight_entry_mismatch, plain_sql.WEIGHT_ENTRY_MISMATCH),
    "future_dated_movements": (audits.future_dated_movements, plain_sql.FUTURE_DATED_MOVEMENTS),
    "closed_with_stock": (audits.closed_with_stock, plain_sql.CLOSED_WITH_STOCK),
    "name_variant_groups": (audits.name_variant_groups, plain_sql.NAME_VARIANT_GROUPS),
    "input_quality_summary": (audits.input_quality_summary, plain_sql.INPUT_QUALITY_SUMMARY),
    "overdue_open_orders": (orders.overdue_open_orders, plain_sql.OVERDUE_OPEN_ORDERS),
    "weekly_open_demand": (orders.weekly_open_demand, plain_sql.WEEKLY_OPEN_DEMAND),
    "open_demand_by_region": (orders.open_demand_by_region, plain_sql.OPEN_DEMAND_BY_REGION),
    "open_demand_by_channel": (orders.open_demand_by_channel, plain_sql.OPEN_DEMAND_BY_CHANNEL),
    "receiver_open_demand": (orders.receiver_open_demand, plain_sql.RECEIVER_OPEN_DEMAND),
    "forecast_without_orders": (orders.forecast_without_orders, plain_sql.FORECAST_WITHOUT_ORDERS),
    "heavy_hitter_items": (analytics.heavy_hitter_items, plain_sql.HEAVY_HITTER_ITEMS),
    "top_moving_items": (analytics.top_moving_items, plain_sql.TOP_MOVING_ITEMS),
    "daily_movement_volume": (analytics.daily_movement_volume, plain_sql.DAILY_MOVEMENT_VOLUME),
    "monthly_sku_flow": (analytics.monthly_sku_flow, plain_sql.MONTHLY_SKU_FLOW),
    "location_stock_summary": (analytics.location_stock_summary, plain_sql.LOCATION_STOCK_SUMMARY),
    "shelf_age_buckets": (analytics.shelf_age_buckets, plain_sql.SHELF_AGE_BUCKETS),
    "lot_trace": (analytics.lot_trace, plain_sql.LOT_TRACE),
    "retired_depleted_items": (analytics.retired_depleted_items, plain_sql.RETIRED_DEPLETED_ITEMS),
    "sku_turnover": (analytics.sku_turnover, plain_sql.SKU_TURNOVER),
    "material_usage_by_category": (analytics.material_usage_by_category, plain_sql.MATERIAL_USAGE_BY_CATEGORY),
    "gtin_sku_groups": (analytics.gtin_sku_groups, plain_sql.GTIN_SKU_GROUPS),
    "stock_as_of": (history.stock_as_of, plain_sql.STOCK_AS_OF),
    "item_movement_statement": (history.item_movement_statement, plain_sql.ITEM_MOVEMENT_STATEMENT),
    "daily_item_balances": (history.daily_item_balances, plain_sql.DAILY_ITEM_BALANCES),
    "negative_balance_episodes": (history.negative_balance_episodes, plain_sql.NEGATIVE_BALANCE_EPISODES),
    "stock_by_gtin": (demand.stock_by_gtin, plain_sql.STOCK_BY_GTIN),
    "material_stage_drift": (material.material_stage_drift, plain_sql.MATERIAL_STAGE_DRIFT),
    "lot_recall_exposure": (analytics.lot_recall_exposure, plain_sql.LOT_RECALL_EXPOSURE),
}


# Sheets without such defects legitimately give no rows.
ALLOWED_EMPTY = {"customer_sku_conflicts", "duplicate_movement_entries"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_plain_sql(spark, name, folder):
    job, sql = JOBS[name]
    root = data_dir(folder)
    ours = rows_of(job(spark, root))
    theirs = duckdb_rows(root, sql)
    assert len(ours) > 0 or name in ALLOWED_EMPTY
    assert same_rows(ours, theirs), diff_rows(ours, theirs)
