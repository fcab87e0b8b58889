"""DataFrame-to-DataFrame steps. None of them collects data to the driver."""
