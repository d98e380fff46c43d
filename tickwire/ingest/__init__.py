"""Ingestion pipeline: landed payloads to documents, then raw envelopes, then typed rows."""
