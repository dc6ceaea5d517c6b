"""DataFrame operators: joins, searches, matching rules, windows, aggregates and graph steps."""
