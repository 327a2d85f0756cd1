"""Air-traffic analytics on Spark: from raw position reports to flights, alerts and marts."""

__version__ = "0.1.0"
