"""Storage for results. Writes never overwrite or delete existing files, so an interruption cannot lose stored rows."""
