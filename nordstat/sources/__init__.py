"""Table sources (landed files, raw tables) and transactional sinks."""
