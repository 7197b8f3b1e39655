"""Readers that turn raw lookup payloads into typed tables, and table sinks."""
