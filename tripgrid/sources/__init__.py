"""Reading and writing: landed CSV files, trip tables and the status event log."""
