"""Input sources: the Parquet archive, streaming archive replay, Kafka and JSON Lines."""
