"""Write small hand-built tables as single Parquet files, in the given row order."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from marketlens.sources.tables import SCHEMAS

_ARROW = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "boolean": pa.bool_(),
          "timestamp_ntz": pa.timestamp("us"), "decimal(12,2)": pa.decimal128(12, 2),
          "array<float>": pa.list_(pa.float32())}


def write_tables(folder: str, tables: dict[str, list[tuple]]) -> str:
    """``tables`` maps a table name to rows in its declared column order."""
    os.makedirs(folder, exist_ok=True)
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        fields = [pa.field(f.name, _ARROW[f.dataType.simpleString()]) for f in schema.fields]
        cols = list(zip(*rows)) if rows else [[] for _ in fields]
        arrays = [pa.array(list(c), type=f.type) for c, f in zip(cols, fields)]
        pq.write_table(pa.Table.from_arrays(arrays, schema=pa.schema(fields)),
                       os.path.join(folder, f"{name}.parquet"))
    return folder


def ts(text: str) -> pd.Timestamp:
    return pd.Timestamp(text).to_pydatetime()
