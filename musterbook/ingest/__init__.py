"""Ingestion of member exports and raw polls into the stored tables, with data quality audits."""
