"""Readers for the raw exports and writers for result tables."""

from churnscope.sources.csv_files import differing_rows, read_csv, write_csv
from churnscope.sources.tables import RawInputs, load_inputs, path_exists, read_table
from churnscope.sources.sinks import materialize, table_manifest, work_dir, write_table

__all__ = [
    "RawInputs", "differing_rows", "load_inputs", "materialize", "path_exists", "read_csv", "read_table",
    "table_manifest", "work_dir", "write_csv", "write_table",
]
