"""Jobs that prepare training text: dedup, tokens, packing, chat formatting, extraction, scoring, search."""
