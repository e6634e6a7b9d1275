"""Text-corpus operators: privacy, quality, de-duplication, tokens, language and scoring."""
