"""Sources and sinks: input tables, topics, result tables and SQL databases."""
