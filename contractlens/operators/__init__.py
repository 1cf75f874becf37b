"""DataFrame-to-DataFrame operators of the contract reports."""
