"""Statistical models fitted from Spark aggregates. Results are independent of partitioning."""
