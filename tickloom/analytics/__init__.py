"""Reports built from the operators: data quality, market behaviour and forecast quality."""
