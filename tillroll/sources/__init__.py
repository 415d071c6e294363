"""Readers and writers: sheet tables, xlsx workbooks, rule sheets and rule CSV, versioned stored tables."""
