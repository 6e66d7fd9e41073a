"""Data profiling for arbitrary schemas: folders of CSV files, stored tables and landed rate files."""
