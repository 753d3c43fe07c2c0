"""Jobs that process folders of CSV exports whose headers vary by file."""

from gridtide.plans.exports.inspection import (
    export_folder_status,
    export_header_catalog,
    infer_export_schemas,
    required_columns_check,
)
from gridtide.plans.exports.large import refine_large_export, transform_large_export
from gridtide.plans.exports.readings import load_decimal_comma_files, load_raw_readings
from gridtide.plans.exports.series import border_flows_from_files, mean_price_by_unit

__all__ = [
    "border_flows_from_files",
    "export_folder_status",
    "export_header_catalog",
    "infer_export_schemas",
    "load_decimal_comma_files",
    "load_raw_readings",
    "mean_price_by_unit",
    "refine_large_export",
    "required_columns_check",
    "transform_large_export",
]
