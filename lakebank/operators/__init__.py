"""DataFrame-to-DataFrame operators that chain with ``DataFrame.transform``."""
