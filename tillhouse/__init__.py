"""A PySpark retail sales lakehouse that builds daily marts and analytics from till (POS) files."""

__version__ = "0.1.0"
