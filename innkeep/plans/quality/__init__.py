"""Data quality reports on records and desk log entries that violate the declared constraints."""
