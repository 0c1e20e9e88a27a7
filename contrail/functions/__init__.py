"""Column expressions shared by the jobs; all are Spark built-ins."""

from contrail.functions import measures, parse, weather

__all__ = ["measures", "parse", "weather"]
