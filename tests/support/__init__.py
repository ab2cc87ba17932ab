"""Test helpers: synthetic hotel data, a sequential reference implementation, and assertions."""
