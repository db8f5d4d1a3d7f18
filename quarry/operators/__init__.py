"""Relational building blocks shared by the reports: fingerprints,
user-defined aggregates built from mergeable partials, and the small
operator catalogue of projections, filters, joins, aggregations, windows,
sorts and set operations."""
