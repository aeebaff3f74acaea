"""Structured Streaming: fitted feature and model stages applied to rows as they arrive."""
