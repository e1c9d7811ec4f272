"""Document-level filters: quality checks and licence detection."""
