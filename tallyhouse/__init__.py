"""Clean raw retail feeds with Spark, load a star schema and reconcile it against the source."""
