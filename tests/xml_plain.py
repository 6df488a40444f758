"""A plain-Python reading of XML drops, used to check the Spark reader row by row."""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

RECORD = re.compile(r"<tag(?=[\s/>])(?:[^>]*?/>|.*?</tag>|.*)", re.S)


def records(body: str | None):
    """(record_no, well_formed, tagno, samples) for every <tag> record of a body."""
    out = []
    for i, m in enumerate(RECORD.finditer(body or "")):
        try:
            el = ET.fromstring(m.group(0))
        except ET.ParseError:
            out.append((i, False, None, None))
            continue
        samples = []
        for td in el.findall("tagdata"):
            v = td.find("value")
            c = td.find("confidence")
            samples.append((td.get("timestamp"),
                            None if v is None else (v.text or ""),
                            None if c is None else (c.text or "")))
        out.append((i, True, el.get("tagno"), samples))
    return out


def flat_readings(drops):
    """(file_path, tagno, timestamp1, value, confidence) for every sample."""
    rows = []
    for d in drops:
        for _, ok, tagno, samples in records(d["body"]):
            if ok:
                rows.extend((d["file_path"], tagno, *s) for s in samples)
    return rows


def tag_key(tagno):
    if tagno is None:
        return None
    t = tagno.strip(" ")
    return int(t) if re.fullmatch(r"[0-9]+", t) else None
