"""Reading landed tables and payloads, and keeping job output."""
