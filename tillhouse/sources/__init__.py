"""Data I/O: invoice files, input tables, table storage and publishing."""
