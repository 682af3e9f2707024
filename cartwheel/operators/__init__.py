"""DataFrame-to-DataFrame stages of the analyses."""
