"""DataFrame operators: dedup, scoring, keys, star schema, daily stats, reports, feeds."""
