"""Readers for the raw tables, the column catalog and the keyed output-table store."""
