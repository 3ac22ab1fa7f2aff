"""Output sinks: tables with idempotent batch writes, topics and the console."""
