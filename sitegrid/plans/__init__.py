"""Whole jobs built from the operators: the roster, its reports, histories and the event log."""
