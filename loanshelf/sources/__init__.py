"""I/O for input directories, versioned database storage, CSV files and scratch space."""
