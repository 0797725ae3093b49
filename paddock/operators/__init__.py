"""DataFrame -> DataFrame operators over the stored race tables."""
