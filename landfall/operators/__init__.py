"""Relational building blocks composed from Spark DataFrame operations."""
