"""DataFrame -> DataFrame jobs. Nothing here collects table data."""
