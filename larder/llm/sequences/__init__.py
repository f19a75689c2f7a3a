"""Convert documents to training sequences: tokenization, packing and shuffled binary shards."""
