"""Jobs that load files and source changes into the warehouse."""
