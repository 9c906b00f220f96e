"""Column expressions: line grammar, IP typing, agent words, time buckets."""
