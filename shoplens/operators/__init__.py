"""DataFrame-to-DataFrame operators: filters, joins, aggregates, profiling, regression."""
