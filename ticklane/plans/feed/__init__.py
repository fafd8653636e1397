"""Raw exchange feed frames and the trades extracted from them."""
