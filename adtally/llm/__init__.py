"""Jobs that prepare training text: deduplication, quality, scoring, mixing, packing and token files."""
