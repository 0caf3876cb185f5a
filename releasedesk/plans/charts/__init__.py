"""Chart data preparation, the common chart point schema, and rendering."""
