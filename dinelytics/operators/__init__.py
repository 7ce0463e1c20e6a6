"""DataFrame -> DataFrame steps of the market job."""
