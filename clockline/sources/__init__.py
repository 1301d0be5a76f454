"""Reading and writing the event store, the raw feed and the ingest manifest."""
