"""Customer, usage and revenue analytics as PySpark jobs."""

__version__ = "0.1.0"
