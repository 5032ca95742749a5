"""Reports on baskets, browsing behaviour and input data quality."""
