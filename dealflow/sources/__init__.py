"""Readers of the landed CRM tables and spreadsheets, and writers of exports."""
