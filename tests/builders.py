"""Builders for small test input tables. All products, wafers and values are synthetic."""

import math
import os
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from waferline.operators.maps import clean_wafermaps
from waferline.operators.selection import project_points
from waferline.queries.inputs import SCHEMAS
from waferline.schema import (
    MEASUREMENTS,
    START_TIME_COL,
    STORED_MAPS_SCHEMA,
    WAFER_MAP_TYPE,
)
from waferline.sources.readers import scan_stream, scan_table

NAN, INF = math.nan, math.inf

RULES = [
    {"product": "Alder", "measurement_name": "ALD_RH"},
    {"product": "Birch", "measurement_name": "BIR_RH"},
    {"product": "Cedar", "measurement_name": "CED_RH"},
]
# Cedar has a rule but no limits.
LIMITS = [
    {"chip": "Alder", "xmin": 0, "xmax": 19, "ymin": -2, "ymax": 13},
    {"chip": "Birch", "xmin": 1, "xmax": 30, "ymin": 0, "ymax": 299},
]
BIRCH, CEDAR = RULES[1:]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    WAFER_MAP_TYPE: pa.list_(
        pa.struct({"x": pa.int32(), "y": pa.int32(), "rh": pa.float64()})
    ),
}


def day_offset(days, **kwargs):
    """Return the timestamp ``days`` days after the default earliest start time."""
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(days=days, **kwargs)


def make_reading(wafer, x, y, value, start=day_offset(0), **overrides):
    """Build a measurement row that passes the default selection filters."""
    return {
        "input_substrate_name": wafer,
        "serial_number": f"{wafer}/{x}/{y}",
        "measurement_session": "S1",
        "measurement_series": "R1",
        "series_suffix": "L3",
        **RULES[0],
        "process": "Prober",
        "x_input_substrate": x,
        "y_input_substrate": y,
        "value_real": value,
        START_TIME_COL: start,
        "ingested_at": (start or day_offset(0)) + timedelta(minutes=10),
        **overrides,
    }


def make_triangle_readings(wafer, values=(40, 44, 48), **overrides):
    """Build three readings that form the smallest renderable wafer map."""
    vertices = zip(((10, 0), (14, 0), (10, 4)), values, strict=True)
    return [make_reading(wafer, x, y, value, **overrides) for (x, y), value in vertices]


def make_stored_map(map_id, entries, chip="Alder", **overrides):
    return {
        "map_id": map_id,
        "wafer_nr": f"W{map_id}",
        "measurement_session": "S1",
        "measurement_series": "R1",
        "measurement_name": "ALD_RH",
        "chip": chip,
        "wafer_map": entries,
        "measurement_count": len(entries or ()),
        START_TIME_COL: day_offset(0),
        "generated_at": day_offset(1),
        "layer": "silver",
        **overrides,
    }


def make_feature(record_id, low=40.0, high=44.0, **overrides):
    return {
        "record_id": record_id,
        "substrate_id": f"W{record_id}",
        "wafer_map": [(0, 0, low), (1, 0, high)],
        "wafer_map_normalized": [(0, 0, 0.0), (1, 0, 1.0)],
        "mean_value": None if None in (low, high) else (low + high) / 2,
        "min_value": low,
        "max_value": high,
        "measurement_count": 2,
        START_TIME_COL: day_offset(0),
        **overrides,
    }


def make_arrow_table(rows, schema):
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}
    )
    return pa.Table.from_pylist(list(rows), arrow_schema)


def make_df(spark, rows, schema=MEASUREMENTS):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def points(spark, rows):
    return project_points(make_df(spark, rows))


def archive(spark, rows):
    return clean_wafermaps(make_df(spark, rows, STORED_MAPS_SCHEMA))


def collect_sorted_rows(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC."""
    rows = (df.select(*columns) if columns else df).toArrow().to_pylist()
    tuples = (tuple(row.values()) for row in rows)
    return sorted(tuples, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value):
    return value is None, (
        repr(value) if isinstance(value, list | dict | None) else value
    )


def write_inputs(output_dir, tables, on_top_of=None):
    """Write all input tables from row lists, optionally unioned with the tables in ``on_top_of``."""
    for name, schema in SCHEMAS.items():
        table = make_arrow_table(tables.get(name, ()), schema)
        if on_top_of:
            base = pq.read_table(on_top_of / f"{name}.parquet", columns=list(schema))
            table = pa.concat_tables([base.cast(table.schema), table])
        pq.write_table(table, Path(output_dir) / f"{name}.parquet")


class LandingDirectory:
    """A landing directory that receives Parquet files one at a time."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.path = str(folder)
        folder.mkdir()

    def deliver(self, rows, schema=MEASUREMENTS):
        file_index = len(list(self.folder.iterdir()))
        path = self.folder / f"{file_index}.parquet"
        pq.write_table(make_arrow_table(rows, schema), path)
        # The streaming file source orders files by modification time, so each needs a distinct mtime.
        os.utime(path, (path.stat().st_mtime + file_index,) * 2)

    def stream(self, schema=MEASUREMENTS):
        return scan_stream(self.spark, self.path, schema)

    def snapshot(self, schema=MEASUREMENTS):
        return scan_table(self.spark, self.path, schema)


def make_edge_case_rows():
    """Build edge-case rows for every input table."""
    return {
        "measurements": _make_edge_case_measurements(),
        "product_rules": RULES,
        "chip_limits": LIMITS,
        "stored_maps": _make_edge_case_stored_maps(),
        "wafer_features": _make_edge_case_features(),
        "defect_labels": [
            {
                "label_id": -1,
                "wafer_nr": "A-1",
                "defect_class": "spot",
                "labeled_at": day_offset(5),
            },
            {
                "label_id": -2,
                "wafer_nr": "A-1",
                "defect_class": "none",
                "labeled_at": day_offset(5),
            },
            {
                "label_id": -3,
                "wafer_nr": "A-1",
                "defect_class": None,
                "labeled_at": day_offset(9),
            },
            {
                "label_id": -4,
                "wafer_nr": "A-2",
                "defect_class": "none",
                "labeled_at": day_offset(95),
            },
            {
                "label_id": -5,
                "wafer_nr": None,
                "defect_class": "spot",
                "labeled_at": day_offset(5),
            },
        ],
    }


def _make_edge_case_measurements():
    rng = random.Random(1)

    def noisy_value():
        return 40 + rng.randrange(256) / 256

    dense_rows = [
        make_reading(
            "DENSE", x, y, noisy_value() + 5 * (x == y or x + y == 12), day_offset(20)
        )
        for x in range(-1, 13)
        for y in range(13)
        if rng.random() < 0.93
    ]
    check_run_rows = [
        row
        for run in range(30)
        for row in make_triangle_readings(
            "CHECK-01",
            (
                noisy_value(),
                noisy_value() + 6 * (run == 25),
                noisy_value() + 6 * (run == 25),
            ),
            start=day_offset(run // 3),
            measurement_session=(None, "", "é")[run % 3],
            measurement_series=f"R{run}" if run else None,
        )
    ]
    dirty_points = [
        (None, 1, 40),
        (1, None, 41),
        (None, None, 42),
        (None, None, 43),
        (2, 2, NAN),
    ]
    dirty_points += [(2, 2, 44), (3, 3, INF), (4, 4, -INF), (5, 5, None), (2, 2, NAN)]
    return [
        *dense_rows,
        *check_run_rows,
        make_reading("DENSE", 15, 5, -999, day_offset(20)),
        *make_triangle_readings("A-1"),
        *make_triangle_readings("A-1", ingested_at=day_offset(95)),
        *make_triangle_readings(
            "A-1", (39, 44, 60), process="FinalTest", start=day_offset(30)
        ),
        *make_triangle_readings(
            "A-1", (39, 44, 61), process="FinalTest", start=day_offset(30, seconds=1)
        ),
        *make_triangle_readings("A-1", (1, 2, 4), measurement_name="ALD_T"),
        *make_triangle_readings("A-1", (7, 7, 7), measurement_name="ALD_V"),
        *make_triangle_readings("A-2", (20, 25, 30), **BIRCH),
        *make_triangle_readings("A-2-b", **CEDAR),
        *make_triangle_readings("", (7, 7, 7)),
        *make_triangle_readings("-", (-5, -1, 0), ingested_at=day_offset(30)),
        *make_triangle_readings(
            "trailing-1\n", (-2, 0, 4), ingested_at=day_offset(30, seconds=1)
        ),
        *make_triangle_readings(
            None, measurement_session=None, measurement_series=None, serial_number=None
        ),
        *make_triangle_readings("early", ingested_at=day_offset(0, seconds=-1)),
        *make_triangle_readings("undated", start=None),
        *make_triangle_readings("case", process="PROBER"),
        *make_triangle_readings("resumed", start=day_offset(0, seconds=-1)),
        make_reading("resumed", 10, 0, 55, day_offset(2), ingested_at=day_offset(70)),
        make_reading("resumed", 11, 1, 41, day_offset(3)),
        make_reading("single", 1, 1, 40, day_offset(40)),
        *(make_reading("line", n, 2 * n, 40 + n, day_offset(41)) for n in range(5)),
        *(make_reading("level", n, 3, 40 + n, day_offset(41)) for n in range(5)),
        *(
            make_reading("off", x, y, 40 + x % 3, day_offset(42))
            for x, y in ((50, 0), (61, 3), (55, 40))
        ),
        *(
            make_reading("around", x, y, 40, day_offset(42))
            for x, y in ((-90, -50), (90, -50), (3, 700))
        ),
        *(make_reading("broken", *row, day_offset(43)) for row in dirty_points),
        make_reading("all-nan", 1, 1, NAN, day_offset(44)),
    ]


def _make_edge_case_stored_maps():
    vertices = [(10, 0, 40.0), (14, 0, 44.0), (10, 4, 48.0)]
    grid = [(x, y, 40 + x * y / 8) for x in range(-1, 9) for y in range(9)]
    return [
        make_stored_map(-1, None),
        make_stored_map(-2, []),
        make_stored_map(
            -3,
            [None, (None, 99, 1.0), (1, 1, NAN), (2, 2, None), (3, 3, INF), *vertices],
        ),
        make_stored_map(-4, [*vertices, (10, 0, 41.0), (10, 0, NAN), (40, 30, 20.0)]),
        make_stored_map(-5, vertices, "alder"),
        make_stored_map(-6, vertices, None),
        make_stored_map(-7, [(n, n, 40.0 + n) for n in range(4)]),
        make_stored_map(-8, [(x, y, 7.0) for x, y, _ in vertices], "Birch"),
        make_stored_map(
            -9, [(x, y, v) for x, y, v in grid if not (1 < x < 7 and 1 < y < 7)]
        ),
        make_stored_map(-10, [(x + 100, y, v) for x, y, v in vertices]),
        make_stored_map(-11, [(0, -2, 1.0), (19, 13, 2.0), (19, 4, 4.0), (0, 5, 3.5)]),
        make_stored_map(-12, vertices, "Birch", wafer_nr=None),
        make_stored_map(-13, vertices[:2], "Birch", wafer_nr=None),
        make_stored_map(-14, vertices[:1], wafer_nr="A-1"),
    ]


def _make_edge_case_features():
    bounds = [
        (None, 5),
        (None, None),
        (5, None),
        (-2, 4),
        (-5, 0),
        (30, 40),
        (32, 40),
        (NAN, 1),
    ]
    bounds += [(1, NAN), (-INF, 1), (1, INF), (1.005, 100)]
    return [
        *(
            make_feature(-n, *pair, **{START_TIME_COL: day_offset(200 + n // 2)})
            for n, pair in enumerate(bounds, 1)
        ),
        make_feature(-20),
        make_feature(-20),
        make_feature(-21, substrate_id=None, **{START_TIME_COL: None}),
        make_feature(
            -22, wafer_map=None, wafer_map_normalized=None, measurement_count=None
        ),
        make_feature(-23, wafer_map=[], wafer_map_normalized=[], measurement_count=0),
        make_feature(
            -24, wafer_map=[None, (None, 0, 40.0)], wafer_map_normalized=[None]
        ),
        make_feature(-25, wafer_map_normalized=[(0, 0, NAN)], mean_value=42.002),
    ]
