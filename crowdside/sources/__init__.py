"""Storage I/O for input tables, the landing folder, the store and exports."""
