"""Read and write CSV files, stored tables and scratch space on any Hadoop file system."""
