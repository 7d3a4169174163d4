"""Table operators: filters, joins and lookups, ranking, audits."""
