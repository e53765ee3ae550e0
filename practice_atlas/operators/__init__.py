"""DataFrame -> DataFrame building blocks: fetch resolution, page extraction,
summaries and data-quality checks."""
