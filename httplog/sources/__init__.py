"""Fixed-schema table scans and log sources (files, Kafka, topic archives)."""
