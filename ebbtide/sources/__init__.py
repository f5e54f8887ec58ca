"""Readers and writers for raw deliveries, stored tables, models and reports."""
