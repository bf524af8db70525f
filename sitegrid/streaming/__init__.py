"""Keeping results current while captures and fetch-log events arrive."""
