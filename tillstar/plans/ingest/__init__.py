"""Load CSV deliveries into staging and archive them."""
