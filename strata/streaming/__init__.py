"""Silver kept current from a streaming source."""
