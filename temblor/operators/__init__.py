"""DataFrame-to-DataFrame operators over feed documents, messages and the event table."""
