"""Sources and sinks: raw tables, the committed table store, JDBC."""
