"""Column functions over site and page addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..layout import ADMIN_PATH, DETAIL_PATH, LISTING_PATH, LOGIN_HOST, SITE_PATTERN
from .text import strip_whitespace


def normalize_url(col: Column) -> Column:
    """Strip whitespace, drop every trailing ``/``, then append exactly one.

    Inner characters (case, inner spaces) are untouched; ``""`` becomes ``/``; NULL stays
    NULL. Normalising twice equals normalising once.
    """
    return F.concat(F.rtrim(strip_whitespace(col), F.lit("/")), F.lit("/"))


def validate_site_url(col: Column, pattern: str = SITE_PATTERN) -> Column:
    """True when the whole string, as given, is a project-site URL; NULL gives false."""
    return F.coalesce(col.rlike(pattern), F.lit(False))


def listing_url(site_url: Column, listing_path: str = LISTING_PATH) -> Column:
    return F.concat(site_url, F.lit(listing_path))


def detail_prefix(site_url: Column, detail_path: str = DETAIL_PATH) -> Column:
    return F.concat(site_url, F.lit(detail_path))


def is_login_page(final_url: Column, login_host: str = LOGIN_HOST) -> Column:
    """Whether a capture ended on the sign-in host (substring, case-sensitive); NULL is false."""
    return F.coalesce(final_url.contains(login_host), F.lit(False))


def page_kind(url: Column, listing_path: str = LISTING_PATH, detail_path: str = DETAIL_PATH) -> Column:
    """'listing', 'detail' or 'other' by the shape of a requested URL."""
    return (
        F.when(url.endswith(listing_path), F.lit("listing"))
        .when(url.contains(detail_path), F.lit("detail"))
        .otherwise(F.lit("other"))
    )


def site_of_url(url: Column, admin_path: str = ADMIN_PATH) -> Column:
    """The part of a page URL before the admin path; NULL when the path is absent."""
    pos = F.locate(admin_path, url)
    return F.when(pos > 0, url.substr(F.lit(1), pos - 1))


def site_of_page(url: Column, listing_path: str = LISTING_PATH, detail_path: str = DETAIL_PATH) -> Column:
    """Site part of a listing or detail URL (before the page path); NULL for other URLs."""
    detail_at = F.locate(detail_path, url)
    return (
        F.when(url.endswith(listing_path), url.substr(F.lit(1), F.length(url) - len(listing_path)))
        .when(detail_at > 0, url.substr(F.lit(1), detail_at - 1))
    )


def requested_group_uid(url: Column, detail_path: str = DETAIL_PATH) -> Column:
    """Everything after the detail path of a detail URL, as is; NULL for other URLs."""
    at = F.locate(detail_path, url)
    return F.when(at > 0, url.substr(at + len(detail_path), F.length(url)))
