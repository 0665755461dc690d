"""Sources: Parquet tables in a folder and relational tables over JDBC."""
