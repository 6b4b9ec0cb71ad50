"""Text search over security findings and nearest-neighbour search over document vectors."""
