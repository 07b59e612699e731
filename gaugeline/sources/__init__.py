"""Readers and writers for data lake zones, the catalog, exports and temporary storage."""
