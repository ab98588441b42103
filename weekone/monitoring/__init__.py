"""Feature and ledger monitoring: distributions, sketches and review lists."""
