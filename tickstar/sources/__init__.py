"""Data sources and sinks: tables, topics, warehouses, archives and receivers."""
