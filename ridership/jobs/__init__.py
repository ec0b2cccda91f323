"""Jobs over a data folder of the project's tables; each takes ``(spark, data_dir)``."""
