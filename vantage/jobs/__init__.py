"""One function per query over tables stored as Parquet under one folder, taking ``(spark, root)``."""
