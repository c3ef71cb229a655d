"""Column expressions: parsing and derivations that stay inside codegen."""
