"""Column functions: postcodes, page URLs and text cleaning."""
