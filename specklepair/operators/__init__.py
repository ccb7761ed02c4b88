"""Per-image, per-pair and per-table operations, each DataFrame in, DataFrame out."""
