"""Read-only reports. Each takes a ``Database`` and report parameters, and returns a DataFrame."""
