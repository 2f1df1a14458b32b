"""Sources and sinks: typed feed reads, CSV feed files, and the warehouse's
tables (overwrite, partitioned, published and versioned)."""
