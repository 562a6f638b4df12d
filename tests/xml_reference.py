"""A slow, obviously-correct reading of filing documents with the standard library, used to
check the Spark extraction document by document."""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

NEW_LAYOUT_YEAR = 2013


def parse(xml: str):
    """(root, namespace) or None when the document is not well-formed."""
    text = xml[1:] if xml.startswith("﻿") else xml
    try:
        root = ET.fromstring(text.encode("utf-8"))
    except ET.ParseError:
        return None
    ns = root.tag[1:].split("}")[0] if root.tag.startswith("{") else ""
    return root, ns


def version_year(root) -> int | None:
    v = root.attrib.get("returnVersion")
    if v is None:
        return None
    try:
        return int(v.split("v")[0])
    except ValueError:
        return None


def layout(year: int) -> str:
    return "old" if year < NEW_LAYOUT_YEAR else ("mid" if year == NEW_LAYOUT_YEAR else "new")


def path_for(row: dict, lay: str) -> str:
    if lay == "old":
        return row["old_xpath"]
    if lay == "mid" and row["key"] == "organization_name" and row["new_xpath"].endswith("Txt"):
        return row["new_xpath"][:-3]
    return row["new_xpath"]


def find_all(root, ns: str, path: str) -> list[str]:
    q = "/".join(f"{{{ns}}}{p}" if ns else p for p in path.split("/"))
    return [(e.text or "").strip() for e in root.findall(q)]


def extract(xml: str, catalog_rows: list[dict]) -> dict | None:
    """Raw first-match texts per key and all officer pays, or None when unreadable/unversioned."""
    parsed = parse(xml)
    if parsed is None:
        return None
    root, ns = parsed
    year = version_year(root)
    if year is None:
        return None
    lay = layout(year)
    out = {"version_year": year, "layout": lay, "raw": {}, "pay": []}
    for row in catalog_rows:
        found = find_all(root, ns, path_for(row, lay))
        if row["data_type"] == "int_list":
            out["pay"] = found
        elif found:
            out["raw"][row["key"]] = found[0]
    return out


INT_RE = re.compile(r"[+-]?[0-9]+")
FLOAT_RE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
