"""Column expressions that never raise on invalid data or depend on the session time zone."""
