"""Table readers, raw CSV uploads, saved model bundles and sinks."""
