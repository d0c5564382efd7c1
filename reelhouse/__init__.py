"""A Spark-native movie-catalogue warehouse: load landed API responses, merge them
by key into dimension, bridge and daily-snapshot tables, and answer the dashboard's
KPI, roll-up and top-k questions as DataFrame jobs."""

__version__ = "0.1.0"
