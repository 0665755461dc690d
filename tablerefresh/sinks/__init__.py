"""Targets: Spark catalog tables and JDBC tables, with row counts taken while writing."""
