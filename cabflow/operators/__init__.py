"""DataFrame transforms used by the jobs in ``cabflow.plans``."""
