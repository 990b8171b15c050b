"""The store's queries, reports, checks and bulk update jobs, as DataFrame functions."""
