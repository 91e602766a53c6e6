"""Readers, parsers and sinks. Parsers split their input into typed records and a quarantine."""
