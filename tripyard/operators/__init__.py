"""DataFrame-to-DataFrame operators: reconcile, clean, unify, report, check."""
