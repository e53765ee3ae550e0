"""Table readers and the CSV / JSON file formats of the collector."""
