"""Filter documents by quality using heuristics and learned rules."""
