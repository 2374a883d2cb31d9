"""Table-level operators: latest versions, table utilities and data checks."""
