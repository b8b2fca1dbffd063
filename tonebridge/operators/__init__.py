"""DataFrame-to-DataFrame operators, independent of where their inputs are stored."""
