"""DataFrame operators: parsing, detection, aggregation, quality, sketches, behaviour."""
