"""Complete jobs: each takes ``(spark, data_dir)``, reads the warehouse tables
from ``data_dir`` and returns the result of one analysis."""
