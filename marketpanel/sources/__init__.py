"""Readers and writers for stored tables and landed source records."""

from marketpanel.sources.store import folder_names, new_location, path_exists, work_dir, write_new_version, write_table
from marketpanel.sources.tables import Tables, read_parquet, table_path

__all__ = [
    "Tables", "folder_names", "new_location", "path_exists", "read_parquet", "table_path", "work_dir",
    "write_new_version", "write_table",
]
