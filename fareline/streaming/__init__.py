"""Structured Streaming jobs: monthly trip files merged as they land, requests scored as
they arrive. Progress lives in a checkpoint, so a stopped job resumes where it left off."""
