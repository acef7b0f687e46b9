"""Sources and sinks: input tables, CSV, the warehouse catalog and batch tables."""
