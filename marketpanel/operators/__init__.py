"""Domain-agnostic DataFrame operators for panel (entity-by-period) data."""
