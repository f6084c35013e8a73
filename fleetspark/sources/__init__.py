"""Data sources and sinks: schema definitions, versioned tables, CSV exports and databases."""
