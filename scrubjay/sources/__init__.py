"""Table schemas, readers and writers."""

from scrubjay.sources.tables import (
    SCHEMAS, read_table, read_csv, table_path,
)
