"""A PySpark retail sales warehouse that builds a star schema, marts, reports and models from invoice files."""

__version__ = "0.1.0"
