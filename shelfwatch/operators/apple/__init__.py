"""Operators for Apple responses and pages: typed entries, batch reconciliation, listing links and crawl progress."""
