"""Column expressions: spend totals, value-domain rules and seeded generators."""
