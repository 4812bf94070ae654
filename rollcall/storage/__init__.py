"""Storage for checkpoints, result tables and incrementally written tables."""
