"""Publication of tables: new location first, then a load-log entry."""
