"""Jobs that each apply one type of desk log entry to the tables."""
