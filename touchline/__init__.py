"""Fantasy football analytics on Spark, from raw feed ingestion to points prediction."""
