"""Document-level filters for toxicity, quality and benchmark contamination."""
