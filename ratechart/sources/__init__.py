"""Data sources and sinks: declared inputs, persisted tables and shared temporary storage."""
