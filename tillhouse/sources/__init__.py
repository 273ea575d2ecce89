"""Storage I/O for source files, warehouse tables and exports."""
