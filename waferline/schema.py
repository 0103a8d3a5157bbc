"""Column names and schemas shared by all jobs.

Operators exchange DataFrames at three levels of granularity:

* *points*: one row per reading, with the map key, ``x``, ``y`` and ``rh_measurement``;
* *dies*: points deduplicated to one row per map position;
* *maps*: one row per map, with its dies in the ``wafer_map`` column.

The number of readings per position is unbounded, but the number of positions per wafer is not.
Points are therefore always reduced to dies before a map is aggregated into a single row.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

MAP_KEY = (
    "wafer_nr",
    "measurement_session",
    "measurement_series",
    "measurement_name",
    "chip",
)
LIMIT_COLUMNS = ("xmin", "xmax", "ymin", "ymax")
START_TIME_COL = "measurement_series_start_time"
VALUE_COL = "rh_measurement"

WAFER_MAP_TYPE = "array<struct<x:int,y:int,rh:double>>"

# Measurement table columns required to build maps.
MAP_SOURCE: Schema = {
    "input_substrate_name": "string",
    "serial_number": "string",
    "measurement_session": "string",
    "measurement_series": "string",
    "series_suffix": "string",
    "measurement_name": "string",
    "product": "string",
    "process": "string",
    "x_input_substrate": "int",
    "y_input_substrate": "int",
    "value_real": "double",
    START_TIME_COL: "timestamp",
}

MEASUREMENTS: Schema = {**MAP_SOURCE, "ingested_at": "timestamp"}

PRODUCT_RULES_SCHEMA: Schema = {"product": "string", "measurement_name": "string"}

CHIP_LIMITS_SCHEMA: Schema = {"chip": "string", **dict.fromkeys(LIMIT_COLUMNS, "int")}

STORED_MAPS_SCHEMA: Schema = {
    "map_id": "bigint",
    **dict.fromkeys(MAP_KEY, "string"),
    "wafer_map": WAFER_MAP_TYPE,
    "measurement_count": "bigint",
    START_TIME_COL: "timestamp",
    "generated_at": "timestamp",
    "layer": "string",
}

WAFER_FEATURES_SCHEMA: Schema = {
    "record_id": "bigint",
    "substrate_id": "string",
    "serial_number": "string",
    "measurement_session": "string",
    "series_suffix": "string",
    "measurement_name": "string",
    "wafer_map": WAFER_MAP_TYPE,
    "wafer_map_normalized": WAFER_MAP_TYPE,
    "mean_value": "double",
    "min_value": "double",
    "max_value": "double",
    "measurement_count": "bigint",
    START_TIME_COL: "timestamp",
}

DEFECT_LABELS_SCHEMA: Schema = {
    "label_id": "bigint",
    "wafer_nr": "string",
    "defect_class": "string",
    "labeled_at": "timestamp",
}
