"""Declared schemas of the input tables.

Manually maintained sheets use string columns, plus a unique ``row_id`` for the row's position in the sheet.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_LONG = LongType()
_INT = IntegerType()
_TIME = TimestampNTZType()
_DATE = DateType()
_MONEY = DecimalType(15, 2)
_QUANTITY = DecimalType(10, 2)


def _build_schema(names: str, **column_types: DataType) -> StructType:
    """Build a schema from whitespace-separated column names, in order. Types default to string."""
    return StructType(
        [
            StructField(name, column_types.get(name, StringType()))
            for name in names.split()
        ]
    )


def _build_sheet_schema(names: str, **column_types: DataType) -> StructType:
    return _build_schema(f"row_id {names}", row_id=_LONG, **column_types)


FORM_SCHEMAS = {
    "s1": _build_schema(
        "timestamp lokasi_pool bike_model nama_driver_1 nama_driver driver_category odo_km plate_number_1 "
        "plate_number tanggal_service mechanic_name mechanic_action_category keluhan_driver "
        "tindakan_dari_mekanik total_biaya_perbaikan nama_part part_lain_1 part_lain_2 part_lain_3 "
        "part_lain_4 part_lain_5"
    ),
    "s2": _build_schema(
        "timestamp tanggal nama_mekanik tipe_motor plat_nomor odo_kilometer status_unit kendala_unit "
        "consummable_part sparepart_lain part_lain_2 part_lain_3 part_lain_4 part_lain_5 lokasi_service "
        "sparepart"
    ),
    "s3": _build_schema(
        "timestamp lokasi_pool nama_driver driver_category tanggal_service plate_number odo_km "
        "mechanic_action_category mechanic_name keluhan_driver tindakan_dari_mekanik bike_model "
        "fast_moving_h5 medium_moving_h5 slow_moving_h5 fast_moving_h3 medium_moving_h3 slow_moving_h3 "
        "fast_moving_h1 medium_moving_h1 slow_moving_h1"
    ),
    "s4": _build_schema(
        "tanggal_laporan nama_driver tipe_motor plat_nomor odo_kilometer kendala_unit nama_sparepart "
        "bengkel_tujuan tanggal_service_di_bengkel status"
    ),
    "s5": _build_schema(
        "tanggal plat_kendaraan_vin sparepart_h3 nama_mekanik type_motor sparepart_h5 sparepart_h1"
    ),
    "s6": _build_schema(
        "timestamp checker_repair bike_type plate_number date_bike_repair problem repair_action "
        "sparepart_changes sparepart_name"
    ),
    "s7": _build_schema(
        "nama_driver driver_category odo_km plat_number date mechanic_name mechanic_action_category "
        "keluhan_dari_driver tindakan_perbaikan consumable_h3 consumable_h5 consumable_all part_lain_1 "
        "part_lain_2 part_lain_3 part_lain_4 part_lain_5"
    ),
    "s8": _build_schema(
        "timestamp tanggal type_motor plat_kendaraan_vin sparepart_h3 sparepart_h5 nama_mekani status_unit "
        "perbaikan_rpc all_sparepart bahan_baku"
    ),
}

_ORDER_LINE_COLUMNS = (
    "order_number vehicle_license_plate sku item_name erp_product_id item_type service_type "
    "service_location_name warranty status base_price final_price subtotal_price odometer bike_type "
    "customer_type delivery_date created_at"
)

SCHEMAS = {
    "intake_forms": _build_sheet_schema(
        f"source {' '.join(FORM_SCHEMAS)}", **FORM_SCHEMAS
    ),
    "work_orders": _build_sheet_schema(
        "order_id created_at updated_at completed_at prize_finalized_at data_source vehicle_license_plate "
        "vehicle_vin color bike_type customer_type customer_name driver_category odometer service_type "
        "service_location_name completed_by customer_problems action_description item_name total_price",
        created_at=_TIME,
        updated_at=_TIME,
        completed_at=_TIME,
        prize_finalized_at=_TIME,
        odometer=_LONG,
        total_price=_LONG,
    ),
    "part_usage": _build_sheet_schema(
        f"export_date {_ORDER_LINE_COLUMNS} quantity final_quantity price_finalized_by_name",
        export_date=_DATE,
    ),
    "service_items": _build_sheet_schema(
        f"{_ORDER_LINE_COLUMNS} qty old_price completed_by"
    ),
    "part_logs": _build_schema(
        "log_id source_system created_at order_number vehicle_plate sku item_name erp_product_id item_type "
        "service_type service_location_name completed_by customer_type quantity unit_price final_price "
        "subtotal_price old_price warranty_status status odometer bike_type delivery_date ingested_at",
        log_id=_LONG,
        created_at=_TIME,
        quantity=_QUANTITY,
        unit_price=_MONEY,
        final_price=_MONEY,
        subtotal_price=_MONEY,
        old_price=_MONEY,
        odometer=_LONG,
        delivery_date=_DATE,
        ingested_at=_TIME,
    ),
    "assets": _build_sheet_schema(
        "plate vin engine_no bike_type color customer_type delivery_date owner alt_customer_type "
        "alt_bike_type vehicle_age status"
    ),
    "part_catalog": _build_sheet_schema(
        "pattern colors bike_type part_name product_name sku erp_product_id warranty_type covered_for "
        "cost_price base_price landed_price limit_per_year warranty_months warranty_km"
    ),
    "mechanics": _build_sheet_schema("mechanic_id name pattern"),
    "workshops": _build_sheet_schema("location_id name pattern"),
    "complaint_phrases": _build_sheet_schema("phrase component fault label section"),
    "tracking_edits": _build_schema(
        "edit_id edited_at order_number sku vehicle_plate is_primed primed_by notes",
        edit_id=_LONG,
        edited_at=_TIME,
        is_primed=BooleanType(),
    ),
    "roadside_calls": _build_schema(
        "call_id called_at vehicle_plate response_minutes customer_rating",
        call_id=_LONG,
        called_at=_TIME,
        response_minutes=_INT,
        customer_rating=_INT,
    ),
}
