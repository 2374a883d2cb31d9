"""Scans, loads and sinks: typed table readers, incremental loaders, the
versioned table store and CSV export."""
