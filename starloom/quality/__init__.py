"""Data quality checks that report what a load would drop, default or override, and errors in stored tables."""
