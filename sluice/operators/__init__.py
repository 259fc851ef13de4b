"""DataFrame-to-DataFrame operators: diagnosis, cleaning, routing, constraints,
defect injection, keys, enrichment, logs and payload conversion."""
