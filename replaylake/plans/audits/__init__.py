"""Data quality audits of stored tables against their declared constraints. Valid tables produce no rows."""
