"""Input tables, CSV drop files and JDBC tables."""
