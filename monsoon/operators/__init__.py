"""DataFrame operators: quality rules, cleaning, roll-ups, fills, joins, audits, charts and models."""
