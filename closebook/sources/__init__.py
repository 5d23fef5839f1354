"""Readers and writers for external systems and formats: object stores, CSV, workbooks, JSON and JDBC."""
