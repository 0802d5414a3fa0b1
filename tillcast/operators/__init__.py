"""DataFrame-to-DataFrame building blocks: keys, cleaning, rollups, audits and statistics."""
