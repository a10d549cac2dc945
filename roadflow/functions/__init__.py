"""Column expressions for the time grid, traffic metrics and deterministic random sampling."""
