"""Writers for full-table overwrites, file layouts and restartable merges."""
