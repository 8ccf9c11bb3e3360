"""Models trained on lake data. Each is saved to a path and can score new rows later."""
