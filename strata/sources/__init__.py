"""Sources and sinks: declared-schema readers, JDBC extracts, text feeds and the Lake."""
