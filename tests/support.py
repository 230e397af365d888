"""Helpers for writing small test tables and comparing Spark results with DuckDB."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from curbline.operators.joins import BROADCAST_BYTES_CONF

NO_BROADCAST_CONFIG = {
    BROADCAST_BYTES_CONF: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
RULES_SCHEMA = (
    "rule_id long, step_no int, guard_kind string, guard_text string, find_text string, "
    "new_text string"
)

_FEED_COLUMNS = "file_name received_at:time pickup_date pickup_time"
_COLUMNS = {
    "pickups_fielded": f"{_FEED_COLUMNS} state pu_from address street",
    "pickups_freetext": f"{_FEED_COLUMNS} pick_up_address",
    "pickups_citystate": f"{_FEED_COLUMNS} street_address city_state",
    "pickups_changing": f"{_FEED_COLUMNS} street_address city_state",
    "landing_files": "delivery_id:long file_name received_at:time csv_text",
    "pickup_archive": "datetime:time street_address city state source",
    "reviewed_pairs": "pair_id:long text_a text_b same_place:bool",
    "street_segments": (
        "segment_id:long street_name city state house_from:int house_to:int "
        "x_from:int y_from:int x_to:int y_to:int"
    ),
    "street_renames": "old_name new_name",
    "place_codes": "code place_name street_address city state",
    "rewrite_rules": "rule_id:long step_no:int guard_kind guard_text find_text new_text",
}
_ARROW_TYPES = {
    "": pa.string(),
    "time": pa.timestamp("us"),
    "long": pa.int64(),
    "int": pa.int32(),
    "bool": pa.bool_(),
}
_SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz", "INTEGER": "int"}


def write_rows(path, table, rows):
    """Write tuples to a single Parquet file using the schema of the given input table."""
    columns = [column.partition(":") for column in _COLUMNS[table].split()]
    schema = pa.schema(
        [(name, _ARROW_TYPES[type_name]) for name, _, type_name in columns]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_data_dir(data_dir, **tables):
    """Write the given rows to a data directory. Omitted tables are written empty."""
    for table in _COLUMNS:
        write_rows(Path(data_dir) / f"{table}.parquet", table, tables.pop(table, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def run_sql(sql, data_dir):
    """Run DuckDB SQL on a data directory and return the (column, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for table in _COLUMNS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def to_multiset(rows):
    """Convert rows or a DataFrame to a multiset, rounding floats to nine decimal places."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_same_rows(actual, expected):
    """Assert that two multisets of rows are equal, reporting a few differences on failure."""
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert not (
        unexpected or missing
    ), f"unexpected: {unexpected[:5]}\nmissing: {missing[:5]}"


def assert_matches_sql(result_df, sql, data_dir):
    """Assert that a DataFrame has the same columns, types and rows as the SQL result."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert result_df.dtypes == expected_dtypes
    assert_same_rows(result_df, expected_rows)
