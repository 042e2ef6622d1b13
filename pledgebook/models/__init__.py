"""Statistical models of on-demand usage that identify which demand is safe to cover with commitments."""
