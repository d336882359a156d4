"""DataFrame operators: filters, aggregates, keys, lookups, merges and dimensions."""
