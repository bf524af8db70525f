"""Fixed page layout of the project-management admin pages, and output schemas.

The ids and paths below identify the pages and page elements the roster is read from.
They are defaults: every operator takes them as parameters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Page paths appended to a site URL (which always ends with "/").
LISTING_PATH = "_layouts/15/PWA/Admin/ManageGroups.aspx"
DETAIL_PATH = "_layouts/15/PWA/Admin/AddModifyGroup.aspx?groupUid="
# Common part of both page paths; what precedes it in a URL is the site.
ADMIN_PATH = "_layouts/15/PWA/Admin/"
# A URL containing this asks for some group's edit page, whatever precedes it.
DETAIL_MARKER = "AddModifyGroup.aspx?groupUid="

# Element ids: the grid rows of the listing page, and the "selected" option lists of the
# users and categories sections of a group's edit page.
ROW_ID = "GridDataRow"
USERS_ID = "ctl00_ctl00_PlaceHolderMain_PWA_PlaceHolderMain_idFormSectionUsers_ctl02_idSwpUsers_BetaList_Container"
CATEGORIES_ID = (
    "ctl00_ctl00_PlaceHolderMain_PWA_PlaceHolderMain_idFormSectionCategories_ctl02_idSwpCategories_BetaList_Container"
)

# Host of the sign-in page a capture lands on when the session had expired.
LOGIN_HOST = "login.microsoftonline.com"

# A valid project site: https://{tenant}.sharepoint.com/sites/{name}/ (whole string, case-sensitive).
SITE_PATTERN = r"\Ahttps://[a-zA-Z0-9-]+\.sharepoint\.com/sites/[a-zA-Z0-9_-]+/\z"

# Default base name of a versioned output run.
OUTPUT_NAME = "pwa_data"

# The 29 characters Python's str.strip() removes: U+0009-000D, U+001C-0020, U+0085, U+00A0,
# U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000. U+200B and U+FEFF are not among them.
WS = (
    "".join(chr(c) for c in range(0x09, 0x0E))
    + "".join(chr(c) for c in range(0x1C, 0x21))
    + "\u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


@dataclass(frozen=True)
class PageLayout:
    """Where the roster lives on the admin pages; override for a differently built site."""

    listing_path: str = LISTING_PATH
    detail_path: str = DETAIL_PATH
    row_id: str = ROW_ID
    users_id: str = USERS_ID
    categories_id: str = CATEGORIES_ID
    login_host: str = LOGIN_HOST
    site_pattern: str = SITE_PATTERN
    min_cells: int = 5


DEFAULT_LAYOUT = PageLayout()


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


GROUPS_SCHEMA = T.StructType(
    _strings("site_url", "group_uid", "group_name", "group_description", "ad_group", "last_synchronized").fields
    + [T.StructField("group_pos", T.IntegerType())]
)
USERS_SCHEMA = T.StructType(
    _strings("site_url", "group_uid", "group_name", "user_uid", "user_name").fields
    + [T.StructField("group_pos", T.IntegerType()), T.StructField("option_pos", T.IntegerType())]
)
CATEGORIES_SCHEMA = T.StructType(
    _strings("site_url", "category_uid", "category_name", "group_uid", "group_name").fields
    + [T.StructField("group_pos", T.IntegerType()), T.StructField("option_pos", T.IntegerType())]
)
FAILURES_SCHEMA = _strings("site_url", "group_uid", "url", "reason")
ROSTER_SCHEMA = T.StructType(
    _strings(
        "table_name", "site_url", "group_uid", "group_name", "group_description", "ad_group",
        "last_synchronized", "member_uid", "member_name",
    ).fields
    + [T.StructField("group_pos", T.IntegerType()), T.StructField("option_pos", T.IntegerType())]
)

TABLE_SCHEMAS = {"groups": GROUPS_SCHEMA, "users": USERS_SCHEMA, "categories": CATEGORIES_SCHEMA}

# Sheet order of a site workbook, and each sheet's header row mapped to our columns.
WORKBOOK_SHEETS = ("Users", "Groups", "Categories")
SHEET_COLUMNS = {
    "Users": (("Group UID", "group_uid"), ("Group Name", "group_name"), ("User UID", "user_uid"), ("User Name", "user_name")),
    "Groups": (
        ("Group UID", "group_uid"), ("Group Name", "group_name"), ("Group Description", "group_description"),
        ("AD Group", "ad_group"), ("Last Synchronized", "last_synchronized"),
    ),
    "Categories": (
        ("Category UID", "category_uid"), ("Category Name", "category_name"), ("Group UID", "group_uid"),
        ("Group Name", "group_name"),
    ),
}
