"""Declared schemas of the eight raw ledger sheets and of the published reports.

Every column is nullable: the sheets are typed by hand and nothing is keyed.
Quantities are exact decimals so that the zero tests of the status rules are
exact; times carry no zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
DATE = T.DateType()
LONG = T.LongType()
D10_1 = T.DecimalType(10, 1)
D10_2 = T.DecimalType(10, 2)
D18_1 = T.DecimalType(18, 1)
D18_2 = T.DecimalType(18, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PRODUCT_LOG = _struct(
    ("inventory_id", S),
    ("time", TS),
    ("number_of_unit", D10_1),
    ("quantity_gram", D10_2),
    ("gross_weight", D10_2),
    ("tare_weight", D10_2),
    ("calculation_method", S),
    ("status", S),
    ("internal_sku", LONG),
    ("pack_on_date", S),
    ("stage", S),
    ("location", S),
    ("product_description", S),
    ("lot_number", S),
    ("unit", S),
    ("note", S),
    ("bag_number", S),
    ("tote_number", S),
)

PRODUCT_CHANGES = _struct(
    ("inventory_id", S),
    ("time", TS),
    ("quantity_change_unit", D10_1),
    ("quantity_change_net_weight", D10_2),
    ("quantity_change_gross_weight", D10_2),
    ("stage_change", S),
)

MATERIAL_LOG = _struct(
    ("nc_inventory_id", S),
    ("time", TS),
    ("number_of_unit", D10_1),
    ("quantity_gram_or_unit", D10_2),
    ("gross_weight", D10_2),
    ("net_qty_per_unit", D10_2),
    ("calculation_method", S),
    ("status", S),
    ("nc_sku", S),
    ("category", S),
    ("stage", S),
    ("location", S),
    ("product_description", S),
    ("lot_number", S),
    ("pack_on_date", S),
    ("unit", S),
    ("note", S),
)

MATERIAL_CHANGES = _struct(
    ("ncinventory_id", S),
    ("time", TS),
    ("quantity_change_unit", D10_1),
    ("quantity_change_net_weight", D10_2),
    ("quantity_change_gross_weight", D10_2),
    ("stage_change", S),
)

GTIN_SKUS = _struct(
    ("gtin", S),
    ("sku_labelled", LONG),
    ("sku_packaged", LONG),
    ("sku_bulk", LONG),
)

CUSTOMER_SKUS = _struct(
    ("customer_sku", S),
    ("product_gtin", S),
    ("case_gtin", S),
    ("case_size", T.ShortType()),
)

PRODUCTION_FORECAST = _struct(
    ("product_gtin", S),
    ("product_name", S),
    ("qty", T.DecimalType(8, 1)),
)

PLANNED_SHIPMENTS = _struct(
    ("status", S),
    ("po_shipdate", S),
    ("sales_stream", S),
    ("distributor_stream", S),
    ("po_number", S),
    ("customer_sku", S),
    ("product_name", S),
    ("quantity_unit", D10_1),
    ("excised_for", S),
    ("unitpercase", D10_1),
    ("cases", D10_1),
    ("ship_to", S),
)

# Movements with who typed them in and when; kept beside the ledger's own sheets.
MOVEMENT_ENTRIES = _struct(
    ("inventory_id", S),
    ("time", TS),
    ("quantity_change_unit", D10_1),
    ("quantity_change_gross_weight", D10_2),
    ("entered_at", TS),
    ("entered_by", S),
)

RAW_TABLES: dict[str, T.StructType] = {
    "product_log": PRODUCT_LOG,
    "product_changes": PRODUCT_CHANGES,
    "material_log": MATERIAL_LOG,
    "material_changes": MATERIAL_CHANGES,
    "gtin_skus": GTIN_SKUS,
    "customer_skus": CUSTOMER_SKUS,
    "production_forecast": PRODUCTION_FORECAST,
    "planned_shipments": PLANNED_SHIPMENTS,
}

# Published reports: column names and order are the public interface.

PRODUCT_CHANGE_SUMS = _struct(
    ("inventory_id", S),
    ("unit_change", D10_2),
    ("gross_weight_change", D10_2),
    ("net_weight_sum", D10_2),
    ("start_time", TS),
    ("real_time", TS),
)

MATERIAL_CHANGE_SUMS = _struct(
    ("ncinventory_id", S),
    ("unit_change", D10_2),
    ("gross_weight_change", D10_2),
    ("net_weight_sum", D10_2),
    ("start_time", TS),
    ("real_time", TS),
    ("stage_change", S),
)

PRODUCT_INVENTORY = _struct(
    ("inventory_id", S),
    ("product_status", S),
    ("location", S),
    ("stage", S),
    ("internal_sku", LONG),
    ("product_description", S),
    ("lot_number", S),
    ("pack_on_date", S),
    ("quantity_unit", D10_1),
    ("unit_name", S),
    ("gross_weight", D10_2),
    ("net_weight", D10_2),
    ("check_time", TS),
    ("note", S),
)

PRODUCT_ERRORS = _struct(
    ("inventory_id", S),
    ("product_status", S),
    ("location", S),
    ("stage", S),
    ("product_description", S),
    ("lot_number", S),
    ("pack_on_date", S),
    ("quantity_unit", D10_1),
    ("unit_name", S),
    ("net_weight", D10_2),
    ("check_time", TS),
)

_DETAIL_HEAD = [("inventory_id", S), ("location", S), ("product_gtin", S), ("product_status", S)]
_DETAIL_TAIL = [
    ("stage", S),
    ("product_description", S),
    ("lot_number", S),
    ("pack_on_date", S),
    ("days_since_produced", T.IntegerType()),
    ("quantity_unit", D10_1),
    ("unit_name", S),
    ("net_weight", D10_2),
    ("check_time", TS),
    ("note", S),
]
LABELLED_DETAILS = _struct(*_DETAIL_HEAD, *_DETAIL_TAIL)
PACKAGED_DETAILS = LABELLED_DETAILS
BULK_DETAILS = _struct(*_DETAIL_HEAD, ("sku_bulk", S), *_DETAIL_TAIL)

LABELLED_SUMMARY = _struct(
    ("sku_labelled", LONG),
    ("product_description", S),
    ("quantity_unit", D18_1),
    ("unit_name", S),
    ("net_weight", D18_2),
)
PACKAGED_SUMMARY = _struct(
    ("sku_packaged", LONG),
    ("product_description", S),
    ("quantity_unit", D18_1),
    ("unit_name", S),
    ("net_weight", D18_2),
)
BULK_SUMMARY = _struct(
    ("sku_bulk", S),
    ("product_description", S),
    ("stage", S),
    ("quantity_unit", D18_1),
    ("unit_name", S),
    ("net_weight", D18_2),
)

MATERIAL_INVENTORY = _struct(
    ("nc_inventory_id", S),
    ("product_status", S),
    ("location", S),
    ("stage", S),
    ("product_description", S),
    ("lot_number", S),
    ("pack_on_date", S),
    ("quantity_unit", D10_1),
    ("unit_name", S),
    ("gross_weight", D10_2),
    ("net_weight", D10_2),
    ("check_time", TS),
    ("note", S),
)

MATERIAL_SUMMARY = _struct(
    ("nc_sku", S),
    ("location", S),
    ("stage", S),
    ("category", S),
    ("product_description", S),
    ("number_of_unit", D18_1),
    ("unit", S),
    ("avg_netqty_per_unit", D10_2),
    ("quantity_gram_or_unit", D18_2),
)

OPEN_ORDER_LINES = _struct(
    ("status", S),
    ("po_shipdate", DATE),
    ("sales_stream", S),
    ("distributor_stream", S),
    ("po_number", S),
    ("customer_sku", S),
    ("product_name", S),
    ("quantity_unit", D10_1),
    ("cra", S),
    ("unitpercase", D10_1),
    ("cases", D10_1),
    ("receiver", S),
)

OPEN_ORDER_SUMMARY = _struct(
    ("earliest_shipdate", DATE),
    ("latest_shipdate", DATE),
    ("product_gtin", S),
    ("case_gtin", S),
    ("product_name", S),
    ("quantity_unit", D18_1),
    ("case_size", T.ShortType()),
    ("cases", D18_1),
)

OPEN_ORDER_PICK_LIST = _struct(
    ("status", S),
    ("po_shipdate", DATE),
    ("po_number", S),
    ("product_name", S),
    ("quantity_unit", D10_1),
    ("cra", S),
    ("unitpercase", D10_1),
    ("cases", D10_1),
    ("receiver", S),
)

DEMAND_BY_PRODUCT = _struct(
    ("product_gtin", S),
    ("product_name", S),
    ("po_qty_unit", D18_1),
    ("threshold_qty_unit", D18_1),
)

DEMAND_PLAN = _struct(
    ("product_gtin", S),
    ("product_name", S),
    ("po_qty_unit", D18_1),
    ("threshold_qty_unit", D18_1),
    ("netweight_per_unit", T.DecimalType(5, 1)),
    ("inventory_labelled_unit", D18_1),
    ("inventory_packaged_unit", D18_1),
    ("inventory_bulk_unit", D18_1),
    ("inventory_bulk_netweight", D18_1),
)
