"""Writers for publication folders and incrementally updated tables."""
