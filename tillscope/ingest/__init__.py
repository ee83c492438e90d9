"""Data ingestion (validation, import, upserts and refreshes) and export."""
