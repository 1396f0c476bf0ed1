"""Incremental jobs over landing CRM pages."""
