"""Reading tables and CSV files, and writing results and checkpoints."""
