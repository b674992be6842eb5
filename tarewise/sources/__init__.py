"""Reading the base tables and streams, and writing settings snapshots."""
