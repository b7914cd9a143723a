"""Reading and writing tables: plain Parquet folders, versioned Parquet tables, the cursor
control table and JDBC databases."""
