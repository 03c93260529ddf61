"""Detect and redact PII using regex patterns and a semi-Markov conditional random field."""
