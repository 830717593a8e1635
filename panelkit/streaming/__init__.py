"""Tables kept current from feeds read as streams (Structured Streaming)."""
