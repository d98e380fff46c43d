"""Data quality: blocking checks, non-blocking anomaly monitors and cross-layer audits."""
